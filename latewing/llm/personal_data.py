"""Find personal data in texts, with DataFrame functions and Spark ML only.

Strict formats with their checks give spans that are certain. Looser patterns propose more,
overlapping ones. Boosted trees learn what format and context personal data have, from the
certain spans and from the same spans rewritten as people write them loosely, and select those
proposals that look like either.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewing.workspace import run_dir, save_table

KINDS = ["email", "ip", "card", "phone"]
#: A match starts where a run of its first symbols does, or right after the match before. Saying
#: so, and never giving symbols back, keeps the search linear in long runs.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Spaced, bracketed or masked forms of the same.
LOOSE = {
    "email": r"[\p{L}\p{N}._%+'-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[\p{L}\p{N}-]{1,63}+(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?)[\p{L}\p{N}-]{1,63}+)++",
    "ip": r"[0-9]{1,3}+(?: ?\. ?[0-9]{1,3}+){3}+",
    "card": r"[0-9](?:[ ./_-]{0,2}+[0-9]){12,18}+",
    "phone": r"(?:\+|\()?+[0-9](?:[ ()./-]{0,3}+[0-9]){6,14}+",
}
#: How a certain span is rewritten to show the trees a loose one: patterns and what replaces them.
LOOSENED = {
    "email": [[("@", "(at)")], [(r"\.(?=[^@]*$)", "[dot]"), ("@", "[at]")], [("@", " @ ")]],
    "ip": [[(r"\.", ". ")], [(r"\.", " . ")], [(r"\.(?=[0-9]+$)", ". ")]],
    "card": [[("[ -]", ""), ("([0-9]{4})(?=[0-9])", f"$1{mark}")] for mark in (".", "/", "_")],
    "phone": [[(r"^\+", "")], [("-", "/")], [("[ -]+", "/")]],
}
#: A kind with fewer held-out proposals has no threshold of its own.
FEW = 20
#: Stands for all kinds together.
ALL_KINDS = -1
#: Proposals that one task holds while trees are learned.
ROWS_PER_TASK = 200_000
#: Longer spans aren't rewritten.
LONGEST_LOOSENED = 100
#: A text without any of these has no match of the kind, strict or loose.
NEEDS = {"email": r"@|\(at\)|\[at\]", "ip": "[0-9]", "card": "[0-9]", "phone": "[0-9]"}
SPAN = "array<struct<start:int,end:int,value:string>>"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
FEATURES = [
    "kind", "length", "digits", "letters", "marks", "spaces", "groups", "plus", "letter_before",
    "digit_before", "letter_after", "digit_after", "digits_around", "hint", "passes",
]
HINT = r"(?i)mail|contact|phone|tel|call|fax|card|visa|pay|addr|host|server|ip\b"


def matches(text: Column, pattern: str) -> Column:
    """All matches with their places, in code points, from the gaps between them."""
    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    both = F.arrays_zip(values.alias("value"), F.split(text, pattern, -1).alias("gap"))

    def add(acc: Column, m: Column) -> Column:
        start = acc["at"] + F.length(m["gap"])
        end = start + F.length(m["value"])
        span = F.struct(start.alias("start"), end.alias("end"), m["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(F.filter(both, lambda m: m["value"].isNotNull()), zero, add, lambda acc: acc["spans"])


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def certain(text: Column, kind: str) -> Column:
    """The spans of one kind that pass its check; a match that fails is not tried anew."""
    found = F.when(text.rlike(NEEDS[kind]), matches(text, STRICT[kind])).otherwise(F.array().cast(SPAN))
    return F.filter(found, lambda s: valid(kind, s["value"]))


def described(text: Column, kind: str, spans: Column) -> Column:
    """Spans of one kind with what the trees look at: their format, context and check."""
    count = lambda value, pattern: F.length(F.regexp_replace(value, f"[^{pattern}]", "")).cast("double")

    def describe(s: Column) -> Column:
        value = s["value"]
        before = F.substring(text, F.greatest(s["start"] - 29, F.lit(1)), F.least(s["start"], F.lit(30)))
        after = F.substring(text, s["end"] + 1, F.lit(10))
        flag = lambda c, pattern: c.rlike(pattern).cast("double")
        columns = {
            "kind": F.lit(float(KINDS.index(kind))),
            "length": F.length(value).cast("double"),
            "digits": count(value, "0-9"),
            "letters": count(value, r"\p{L}"),
            "marks": count(value, "().,:/_@-"),
            "spaces": count(value, " "),
            "groups": F.size(F.split(value, r"[^\p{L}0-9]+")).cast("double"),
            "plus": flag(value, r"^\+"),
            "letter_before": flag(before, r"\p{L}$"),
            "digit_before": flag(before, r"[0-9][.,]?$"),
            "letter_after": flag(after, r"^\p{L}"),
            "digit_after": flag(after, "^[.,-]?[0-9]"),
            "digits_around": count(F.concat(before, after), "0-9"),
            "hint": flag(before, HINT),
            "passes": F.coalesce(valid(kind, F.regexp_replace(value, r" ?\. ?", ".")), F.lit(False)).cast("double"),
        }
        return F.struct("row", s["start"].alias("start"), s["end"].alias("end"), *[columns[f].alias(f) for f in FEATURES])

    return F.transform(spans, describe)


def proposals(text: Column, kind: str) -> Column:
    """The loose matches of one kind."""
    return F.when(text.rlike(NEEDS[kind]), matches(text, LOOSE[kind])).otherwise(F.array().cast(SPAN))


def loosened(spans: Column, kind: str) -> Column:
    """Certain spans in each of the loose forms that the loose pattern finds, at their old places."""

    def rewrite(form: list[tuple[str, str]]) -> Column:
        def one(s: Column) -> Column:
            value = reduce(lambda v, step: F.regexp_replace(v, *step), form, s["value"])
            changed = (value != s["value"]) & value.rlike(f"^(?:{LOOSE[kind]})$")
            return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.when(changed, value).alias("value"))

        return F.transform(F.filter(spans, lambda s: F.length(s["value"]) <= LONGEST_LOOSENED), one)

    return F.filter(F.concat(*[rewrite(form) for form in LOOSENED[kind]]), lambda s: s["value"].isNotNull())


def fit_selector(
    proposed: DataFrame, most_weight: int, precision: float
) -> tuple[GBTClassificationModel, dict[int, float]] | None:
    """Boosted trees for the probability that a proposal is personal data, with a threshold per kind.

    Three quarters of all proposals are learned from. The proposals of one kind and label
    weigh as much as ``most_weight`` rows there at most, so that a kind is learned however rare
    it is among all. On the rest, the threshold of a kind is the lowest probability from which
    on a share of at least ``precision`` has the label 1. Kinds with fewer than ``FEW``
    proposals there share the threshold of all kinds together. A kind for which the precision
    isn't reached gets none. None if there are no two classes to tell apart.
    """
    sizes = proposed.groupBy("kind", "label").agg(F.count("*").alias("n")).collect()
    if len({s["label"] for s in sizes}) < 2:
        return None
    weight = F.coalesce(*[
        F.when((F.col("kind") == s["kind"]) & (F.col("label") == s["label"]), min(1.0, most_weight / s["n"]))
        for s in sizes
    ])
    place = F.xxhash64("row", "start", "end", "kind")
    rows = proposed.withColumn("weight", weight).withColumn("fit", F.pmod(F.shiftright(place, 40), F.lit(4)) > 0)
    # The same rows in the same order, however the table was split.
    parts = 1 + sum(s["n"] for s in sizes) // ROWS_PER_TASK
    rows = rows.repartition(parts, place).sortWithinPartitions(place, *FEATURES).cache()
    try:
        if rows.where("fit").select("label").distinct().count() < 2:
            return None
        # Loose spans in the texts are labelled 0. Leaves of some size keep the trees from learning single ones.
        trees = GBTClassifier(
            labelCol="label", weightCol="weight", maxIter=8, maxDepth=3, stepSize=0.4, seed=7, cacheNodeIds=False,
            minInstancesPerNode=10,
        )
        model = trees.fit(rows.where("fit"))
        rest = model.transform(rows.where("not fit"))
        scored = rest.select("kind", vector_to_array("probability")[1].alias("p"), "label")
        found = {r["kind"]: r for r in lowest_thresholds(scored, precision).collect()}
    finally:
        rows.unpersist()
    of_kind = {k: found[k if k in found and found[k]["n"] >= FEW else ALL_KINDS]["p"] for k in range(len(KINDS)) if found}
    return model, {kind: p for kind, p in of_kind.items() if p is not None}


def lowest_thresholds(scored: DataFrame, precision: float) -> DataFrame:
    """Per kind, and for all together, the lowest probability from which on enough rows have the label 1.

    Returns ``kind``, the number ``n`` of its rows and ``p``, null if the precision isn't reached.
    Rows are first counted by probability, of which a few trees give few.
    """
    counts = (
        scored.groupBy("kind", "p").agg(F.sum("label").alias("hits"), F.count("*").alias("n"))
        .select(F.explode(F.array("kind", F.lit(float(ALL_KINDS)))).alias("kind"), "p", "hits", "n")
    )
    from_here = Window.partitionBy("kind").orderBy(F.desc("p"))
    share = F.sum("hits").over(from_here) / F.sum("n").over(from_here)
    return counts.withColumn("share", share).groupBy("kind").agg(
        F.sum("n").alias("n"), F.min(F.when(F.col("share") >= precision, F.col("p"))).alias("p")
    )


def find_personal_data(
    docs: DataFrame,
    most_weight: int = 2000,
    precision: float = 0.98,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in every text.

    Returns ``id_col``, ``certain`` and ``spans`` for every row: arrays of (``start``,
    ``kind_no``, ``end``) in code points, end exclusive, sorted; ``kind_no`` is the place in
    ``KINDS``. ``certain`` holds what matches a kind's strict format and check, ``spans``
    that and the selected proposals, which overlap no certain span. Of all spans that look like
    the selected ones, a share of at least ``precision`` is certain or a certain one rewritten.
    The proposals of one kind and label weigh as much as ``most_weight`` at most while the trees
    are learned. A null or empty text has none; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = lambda spans, kind: F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), s["end"].alias("end"))
    )
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text")
    )
    found = save_table(
        rows.select("*", *[certain(text, k).alias(k) for k in KINDS]).select(
            "row", "id",
            F.array_sort(F.concat(*[plain(F.col(k), k) for k in KINDS])).alias("certain"),
            F.concat(*[described(text, k, proposals(text, k)) for k in KINDS]).alias("proposed"),
            F.concat(*[described(text, k, loosened(F.col(k), k)) for k in KINDS]).alias("loosened"),
        ),
        f"{run_dir(docs.sparkSession, 'personal-data')}/spans",
    )
    # A proposal is labelled by whether it covers a certain span of its kind, or lies in one.
    meets = lambda same: F.exists(
        "certain",
        lambda s: (s["start"] < F.col("p.end")) & (s["end"] > F.col("p.start"))
        & ((s["kind_no"] == F.col("p.kind")) if same else F.lit(True)),
    )
    proposed = found.where(F.size("proposed") > 0).select("certain", F.explode("proposed").alias("p")).select(
        "p.*", meets(True).cast("double").alias("label"), meets(False).alias("taken")
    )
    made = found.select(F.explode("loosened").alias("p")).select(
        "p.*", F.lit(1.0).alias("label"), F.lit(True).alias("taken")
    )
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features").transform
    proposed = assemble(proposed)
    fitted = fit_selector(proposed.unionByName(assemble(made)), most_weight, precision)
    if fitted is None or not fitted[1]:
        return found.select(F.col("id").alias(id_col), "certain", F.col("certain").alias("spans"))
    model, thresholds = fitted
    p = vector_to_array("probability")[1]
    enough = reduce(lambda a, b: a | b, [(F.col("kind") == k) & (p >= t) for k, t in thresholds.items()])
    added = (
        model.transform(proposed.where("not taken"))
        .where(enough)
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", F.col("kind").cast("int").alias("kind_no"), "end")).alias("added"))
    )
    spans = F.when(F.col("added").isNull(), F.col("certain")).otherwise(F.array_sort(F.concat("certain", "added")))
    return found.join(added, "row", "left").select(F.col("id").alias(id_col), "certain", spans.alias("spans"))

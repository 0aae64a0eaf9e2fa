"""Drop lines that many documents repeat, with DataFrame functions only.

Hashes of long lines are dealt out by range and sorted by document, so that one pass over
each partition meets the first holder of a line before the others. What comes back per
document is a small bitmap of the lines to keep, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewing.workspace import run_dir, save_table

#: White space that doesn't count at the ends of a line.
BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Lines with more than this share of all line rows are counted apart. At most 1 / SHARE exist.
SHARE = 1 / 1000
KEY = ["hash", "check"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A to Z in lower case and other letters as they are."""
    bare = F.btrim(line, F.lit(BLANKS))
    # lower() is faster, and the same for text that is all ASCII.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.translate(bare, UPPER, UPPER.lower())
    )


def lines_of(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def keep_bitmaps(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Which lines to keep in documents that lose some: ``id_col`` and ``keep``.

    Lines count as equal if their ``line_key`` is. A key of at least ``min_chars`` code
    points that at least ``min_docs`` documents hold loses all its lines, except in the
    document with the largest id. ``keep`` is an array of 64-bit words: bit i % 64 of word
    i // 64 is 1 if line i, from 0, is kept. It ends with the last word that drops a line;
    lines beyond it are kept. Documents that lose nothing have no row. Rows that share an
    id count as one document; a null text is one empty line.

    Very common lines, found with a sketch, are counted by partial aggregation and their
    statistics, of a fixed number at most, are sent to all tasks. All other lines are
    streamed in the order of their hash.
    """
    long_lines = (
        docs.select(F.col(id_col).alias("id"), F.posexplode(lines_of(text_col)).alias("line_no", "line"))
        .select("id", "line_no", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select(F.xxhash64("key").alias("hash"), F.hash("key").alias("check"), "id", "line_no")
    )
    where = run_dir(docs.sparkSession, "line-dedup")
    table = save_table(long_lines, f"{where}/lines")
    sketch = F.expr(f"approx_top_k(hash, {round(1 / SHARE)}, {round(16 / SHARE)})")
    top = table.agg(F.count("*").alias("n"), sketch.alias("top"))
    common = F.broadcast(
        top.select("n", F.explode("top").alias("found"))
        .where(F.col("found.count") > F.col("n") * SHARE)
        .select(F.col("found.item").alias("hash"))
    )
    holders = (
        table.join(common, "hash", "left_semi")
        .groupBy(*KEY, "id")
        .agg(F.collect_list("line_no").alias("line_nos"))
    )
    known = holders.groupBy(*KEY).agg(F.count("*").alias("n"), F.max("id").alias("last"))
    from_common = holders.join(F.broadcast(known), KEY).where(
        (F.col("n") >= min_docs) & (F.col("id") != F.col("last"))
    )
    by_key = Window.partitionBy(*KEY).orderBy(F.desc("id"))
    # Of at least m rows, each has m or more within m - 1 rows before and after it.
    near = by_key.rowsBetween(1 - min_docs, min_docs - 1)
    streamed = (
        table.join(common, "hash", "left_anti")
        .repartitionByRange(*KEY)
        .groupBy(*KEY, "id")
        .agg(F.collect_list("line_no").alias("line_nos"))
        .select("id", "line_nos", F.row_number().over(by_key).alias("place"), F.count("*").over(near).alias("n"))
        .where((F.col("place") > 1) & (F.col("n") >= min_docs))
    )
    dropped = (
        from_common.select("id", "line_nos")
        .unionByName(streamed.select("id", "line_nos"))
        .select("id", F.explode("line_nos").alias("line_no"))
        .repartition("id")
    )
    bit = F.expr("~shiftleft(1L, line_no % 64)")
    words = dropped.groupBy("id", F.expr("line_no div 64").cast("int").alias("word")).agg(F.bit_and(bit).alias("bits"))
    sparse = words.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"), F.max("word").alias("last")
    )
    dense = F.transform(
        F.sequence(F.lit(0), F.col("last")), lambda w: F.coalesce(F.try_element_at("words", w), F.lit(-1))
    )
    return sparse.select(F.col("id").alias(id_col), dense.alias("keep"))


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` without the lines that ``keep_bitmaps`` drops, joined by line ends.

    Adds ``n_lines``, the number of lines before, and ``n_dropped``; columns of these names
    are replaced. A document that loses nothing keeps its text as it is, null included.
    """
    bitmaps = keep_bitmaps(docs, min_chars, min_docs, id_col, text_col).select(
        F.col(id_col).alias("_id"), F.col("keep").alias("_keep")
    )
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    joined = docs.select(*columns).join(bitmaps.hint("shuffle_hash"), F.col(id_col) == F.col("_id"), "left")
    kept = F.filter(
        lines_of(text_col),
        lambda line, i: F.coalesce(
            F.getbit(F.get(F.col("_keep"), F.floor(i / 64).cast("int")), i % 64) == 1, F.lit(True)
        ),
    )
    loses = F.col("_keep").isNotNull()
    return (
        joined.withColumn("n_lines", F.size(lines_of(text_col)).cast("long"))
        .withColumn("_kept", F.when(loses, kept))
        .withColumn("n_dropped", F.when(loses, F.col("n_lines") - F.size("_kept")).otherwise(F.lit(0)).cast("long"))
        .withColumn(text_col, F.when(loses, F.array_join("_kept", "\n")).otherwise(F.col(text_col)))
        .select(*columns, "n_lines", "n_dropped")
    )

"""Rate-driven category collapse.

A high-cardinality categorical column is reduced to the levels whose outcome
rate is extreme, with every other level merged into one bucket. For each level
``v`` of a stage's column:

1. ``rate(v)`` is positives / (positives + negatives) over the rate source;
2. ``support(v)`` counts the stage's input rows holding ``v``, labelled or not;
3. a level with no positive or no negative row in the rate source is *dropped*,
   and its rows are removed;
4. a remaining level keeps its name when ``(rate > high or rate < low)`` and, if
   the stage has a support test, ``support > min_support``; comparisons are
   strict and on unrounded values;
5. every other level becomes the bucket (``'others'``); a real level of that name
   merges with it.

Stages run in order, each on the rows the previous stages left, so drops shrink
the supports of later stages. Null is a level like any other.

The fitted state of a chain is a *level map*: one row per stage column and level
present among that stage's input, with its rate, support and outcome ('kept',
'others' or 'dropped'). Fitting takes two passes over the rows: one aggregate
for the rates of all stages, and one pass that attaches those rates to each row
to count the supports of every stage at once. Applying a map is one more pass of
broadcast joins against the (size-checked) map. New rows can be mapped with
``unmatched='other'``, which sends unseen and dropped levels to the bucket and
removes no row. ``latewing.operators.stages`` wraps both steps for ML pipelines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.functions.columns import is_negative, is_positive, level_text, ratio
from latewing.operators.joins import join_levels
from latewing.operators.profile import unpivot_levels
from latewing.workspace import cut_lineage

BUCKET = "others"


@dataclass(frozen=True)
class Stage:
    """One collapse: input column, output column and thresholds."""

    column: str
    output: str
    low: float
    high: float
    min_support: int | None = None

    def keep(self, rate: str = "rate", support: str = "support"):
        extreme = (F.col(rate) > F.lit(self.high)) | (F.col(rate) < F.lit(self.low))
        if self.min_support is None:
            return extreme
        return extreme & (F.col(support) > F.lit(self.min_support))


def stage_rates(source: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """(column, level, rate): rate of every level of ``columns``, null unless two-class."""
    long = unpivot_levels(source, columns, [label])
    counts = long.groupBy(F.col("attribute").alias("column"), "level").agg(
        F.count_if(is_positive(label)).alias("n_pos"),
        F.count_if(is_negative(label)).alias("n_neg"),
    )
    two = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return counts.select(
        "column",
        "level",
        F.when(two, ratio("n_pos", F.col("n_pos") + F.col("n_neg"))).alias("rate"),
    )


def _slice(table: DataFrame, column: str, *cols: str) -> DataFrame:
    return table.where(F.col("column") == column).select("level", *cols)


def _as_text(df: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    return df.select(
        "*", *[level_text(s.column).alias(f"_v{i}") for i, s in enumerate(stages)]
    )


def fit_level_map(
    rows: DataFrame,
    stages: Sequence[Stage],
    label: str,
    rate_source: DataFrame | None = None,
) -> DataFrame:
    """Fit a collapse chain; returns its level map (column, level, rate, support, outcome).

    ``rate_source`` gives the rows rates are computed over; by default ``rows``.
    The rate table is checkpointed to the shared folder before it is joined back,
    so its size check is cheap and a lost executor never recomputes it.
    """
    source = rows if rate_source is None else rate_source
    rates = cut_lineage(stage_rates(source, [s.column for s in stages], label))

    staged = _as_text(rows, stages)
    for i, s in enumerate(stages):
        staged = join_levels(
            staged, _slice(rates, s.column, "rate").withColumnRenamed("rate", f"_r{i}"), f"_v{i}"
        )
    # A row is in stage i's input when every earlier stage's level is two-class.
    flags = []
    alive = F.lit(True)
    for i, _ in enumerate(stages):
        flags.append(alive.alias(f"_in{i}"))
        alive = alive & F.col(f"_r{i}").isNotNull()
    staged = staged.select(*[f"_v{i}" for i in range(len(stages))], *flags)
    long = staged.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(s.column).alias("column"),
                        F.col(f"_v{i}").alias("level"),
                        F.col(f"_in{i}").alias("inside"),
                    )
                    for i, s in enumerate(stages)
                ]
            )
        )
    ).where("inside")
    supports = long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("support"))
    named = rates.select(
        F.col("column").alias("_column"), F.col("level").alias("_level"), F.col("rate")
    )
    fitted = supports.join(
        named,
        (F.col("column") == F.col("_column")) & F.col("level").eqNullSafe(F.col("_level")),
        "left",
    ).select("column", "level", "rate", "support")
    outcome = F.lit(None).cast("string")
    for s in stages:
        kept = F.when(s.keep(), F.lit("kept")).otherwise(F.lit(BUCKET))
        outcome = F.when(
            F.col("column") == s.column,
            F.when(F.col("rate").isNull(), F.lit("dropped")).otherwise(kept),
        ).otherwise(outcome)
    return fitted.withColumn("outcome", outcome)


def apply_level_map(
    rows: DataFrame,
    level_map: DataFrame,
    stages: Sequence[Stage],
    unmatched: str = "drop",
    keep_null: bool = True,
) -> DataFrame:
    """Add each stage's output column to ``rows`` by its fitted outcome.

    ``unmatched='drop'`` removes rows whose level was dropped or is missing from
    the map, as fitting does. ``unmatched='other'`` keeps every row and maps such
    levels to the bucket. Null stays null where its stage kept it, unless
    ``keep_null`` is false: then it goes to the bucket, so that a model that learned
    from rows without nulls meets none.
    """
    if unmatched not in ("drop", "other"):
        raise ValueError("unmatched must be 'drop' or 'other'")
    out = _as_text(rows, stages)
    for i, s in enumerate(stages):
        fate = _slice(level_map, s.column, "outcome").withColumnRenamed("outcome", f"_o{i}")
        out = join_levels(out, fate, f"_v{i}")
        if unmatched == "drop":
            out = out.where(F.col(f"_o{i}").isNotNull() & (F.col(f"_o{i}") != "dropped"))
        keep = F.col(f"_o{i}") == "kept"
        if not keep_null:
            keep = keep & F.col(f"_v{i}").isNotNull()
        out = out.withColumn(
            s.output, F.when(keep, F.col(f"_v{i}")).otherwise(F.lit(BUCKET))
        )
    helpers = [c for i in range(len(stages)) for c in (f"_v{i}", f"_o{i}")]
    return out.drop(*helpers)


def level_map_cardinality(level_map: DataFrame) -> DataFrame:
    """Per stage column: distinct levels entering the stage and distinct values leaving it."""
    after = (
        level_map.where(F.col("outcome") != "dropped")
        .select(
            "column",
            F.when(F.col("outcome") == "kept", F.col("level")).otherwise(F.lit(BUCKET)).alias("v"),
        )
        .groupBy("column", "v")
        .count()
        .groupBy("column")
        .agg(F.count(F.lit(1)).alias("n_after"))
    )
    before = level_map.groupBy("column").agg(F.count(F.lit(1)).alias("n_before"))
    return before.join(after, "column", "left").select(
        "column", "n_before", F.coalesce("n_after", F.lit(0)).cast("bigint").alias("n_after")
    )


def level_map_flow(level_map: DataFrame) -> DataFrame:
    """Per stage column: rows in, dropped, kept under a real name, and sent to the bucket."""
    bucketed = (F.col("outcome") == BUCKET) | (
        (F.col("outcome") == "kept") & F.col("level").eqNullSafe(F.lit(BUCKET))
    )
    named = (F.col("outcome") == "kept") & ~bucketed

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("support"))), F.lit(0)).cast("bigint")

    return level_map.groupBy("column").agg(
        F.sum("support").cast("bigint").alias("n_in"),
        total(F.col("outcome") == "dropped").alias("n_dropped"),
        total(named).alias("n_named"),
        total(bucketed).alias("n_others"),
    )


def compare_level_maps(old: DataFrame, new: DataFrame) -> DataFrame:
    """Levels whose outcome differs between two saved level maps, or that only one has.

    Levels are matched per column, null with null. Each map's outcome, rate and support
    are given; the rate of a dropped level is null.
    """

    def side(level_map: DataFrame, name: str) -> DataFrame:
        rate = F.when(F.col("outcome") != "dropped", F.col("rate"))
        return level_map.select(
            F.col("column").alias(f"{name}_column"), F.col("level").alias(f"{name}_level"),
            F.col("outcome").alias(f"{name}_outcome"), rate.alias(f"{name}_rate"),
            F.col("support").cast("bigint").alias(f"{name}_support"),
        )

    same = (F.col("old_column") == F.col("new_column")) & F.col("old_level").eqNullSafe(F.col("new_level"))
    return (
        side(old, "old").join(side(new, "new"), same, "full_outer")
        .where(~F.col("old_outcome").eqNullSafe(F.col("new_outcome")))
        .select(
            F.coalesce("old_column", "new_column").alias("column"),
            F.coalesce("old_level", "new_level").alias("level"),
            "old_outcome", "new_outcome", "old_rate", "new_rate", "old_support", "new_support",
        )
    )


def threshold_sweep(
    stats: DataFrame,
    lows: Sequence[float],
    highs: Sequence[float],
    min_supports: Sequence[int],
) -> DataFrame:
    """Outcome counts of one-stage collapses over a grid of thresholds.

    ``stats`` has one row per ``level`` with ``rate`` (null unless two-class) and
    ``support``. A real level with the bucket's name counts as part of the bucket. All settings are evaluated in one aggregate over the level table.
    """
    grid = [(lo, hi, ms) for lo in lows for hi in highs for ms in min_supports]
    two = F.col("rate").isNotNull()
    aggs = []
    for g, (lo, hi, ms) in enumerate(grid):
        keep = two & ~F.col("level").eqNullSafe(BUCKET) & ((F.col("rate") > hi) | (F.col("rate") < lo)) & (F.col("support") > ms)
        aggs += [
            F.count_if(keep).alias(f"a{g}"),
            F.coalesce(F.sum(F.when(keep, F.col("support"))), F.lit(0)).alias(f"b{g}"),
            F.coalesce(F.sum(F.when(two & ~keep, F.col("support"))), F.lit(0)).alias(f"c{g}"),
        ]
    aggs.append(F.coalesce(F.sum(F.when(~two, F.col("support"))), F.lit(0)).alias("d"))
    wide = stats.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(lo)).alias("low"),
                F.lit(float(hi)).alias("high"),
                F.lit(int(ms)).cast("bigint").alias("min_support"),
                F.col(f"a{g}").cast("bigint").alias("n_named_levels"),
                F.col(f"b{g}").cast("bigint").alias("n_named_legs"),
                F.col(f"c{g}").cast("bigint").alias("n_others_legs"),
                F.col("d").cast("bigint").alias("n_dropped_legs"),
            )
            for g, (lo, hi, ms) in enumerate(grid)
        ]
    )
    return wide.select(F.inline(rows))

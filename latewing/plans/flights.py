"""Flight-delay configuration and the DataFrame-level steps of the delay model.

The outcome is ``arr_del15``: 1 is a late arrival (the positive class), 0 on
time, anything else unlabelled. Every step here takes and returns DataFrames;
the query functions in ``latewing.plans.reports`` read the tables and call them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.functions.columns import clock_time_valid, time_block
from latewing.operators.collapse import Stage, apply_level_map, fit_level_map
from latewing.operators.current import latest_versions
from latewing.operators.prepare import any_null, first_failure

LABEL = "arr_del15"
KEY = "leg_id"
STAMP = "loaded_at"

# The twelve attributes profiled against the outcome, in report order.
PROFILE_KEYS = [
    "day_of_month",
    "day_of_week",
    "op_unique_carrier",
    "tail_num",
    "op_carrier_fl_num",
    "origin",
    "dest",
    "dep_time_blk",
    "dep_del15",
    "arr_time",
    "diverted",
    "distance",
]

# The four collapses, in the order they run: input column, output column,
# low and high rate thresholds, and the support a kept level must exceed.
STAGES = [
    Stage("tail_num", "tail_number", 0.05, 0.2, 150),
    Stage("op_carrier_fl_num", "flight_number", 0.05, 0.2, 150),
    Stage("origin", "origin_airport", 0.1, 0.2, None),
    Stage("dest", "destination_airport", 0.1, 0.2, None),
]
COLLAPSED = [s.output for s in STAGES]

# Categorical model columns, in feature-vector order, then the numeric ones.
CATEGORICAL = [
    "carrier",
    "tail_number",
    "flight_number",
    "origin_airport",
    "destination_airport",
    "departure_delay",
    "departure_time_block",
    "arrival_time_block",
]
NUMERIC = ["day_of_month", "day_of_week", "distance"]
FEATURE_NAMES = CATEGORICAL + NUMERIC
INDEX_COLUMNS = [f"{c}_index" for c in CATEGORICAL]

MODEL_COLUMNS = [
    "label",
    "day_of_month",
    "day_of_week",
    "carrier",
    "tail_number",
    "flight_number",
    "origin_airport",
    "destination_airport",
    "departure_delay",
    "departure_time_block",
    "arrival_time_block",
    "distance",
]

# Feed columns read by the collapse, cleaning and model steps.
MODEL_INPUT = [
    "day_of_month",
    "day_of_week",
    "op_unique_carrier",
    "op_carrier_airline_id",
    "tail_num",
    "op_carrier_fl_num",
    "origin",
    "dest",
    "dep_del15",
    "dep_time_blk",
    "arr_time",
    "arr_del15",
    "cancelled",
    "distance",
]

# Sampling and splitting: every late row and a quarter of on-time rows, then 70/30.
SAMPLE_FRACTIONS = {1: 1.0, 0: 0.25}
TRAIN_FRACTION = 0.7
SEED = 7


def current_legs(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One current row per leg: its latest delivery; conflicting legs left out.

    ``columns`` keeps only those columns (plus leg_id and loaded_at).
    """
    return latest_versions(feed, KEY, STAMP, columns)


def left_after_midnight():
    """Whether a leg left on the day after its flight date: late, and at an earlier clock time than scheduled."""
    scheduled = F.left("dep_time_blk", F.lit(4)).try_cast("int")
    return F.coalesce((F.col("dep_del15") == 1) & (F.col("dep_time") < scheduled), F.lit(False))


def departed(legs: DataFrame) -> DataFrame:
    """Legs that weren't cancelled and have a possible departure time."""
    return legs.where(~F.col("cancelled").eqNullSafe(1) & clock_time_valid("dep_time"))


def fit_collapses(legs: DataFrame, stages=STAGES, rate_source: DataFrame | None = None) -> DataFrame:
    """The level map of the collapse chain over ``legs``."""
    cols = [LABEL] + [s.column for s in stages]
    src = None if rate_source is None else rate_source.select(LABEL, *[s.column for s in stages])
    return fit_level_map(legs.select(*cols), stages, LABEL, src)


def collapse(
    legs: DataFrame, level_map: DataFrame, stages=STAGES, unmatched: str = "drop", keep_null: bool = True
) -> DataFrame:
    """``legs`` with the collapsed columns added by a fitted level map."""
    return apply_level_map(legs, level_map, stages, unmatched, keep_null)


# Cleaning checks in order; a row's reason is the first that fails.
REQUIRED = [
    "day_of_month",
    "day_of_week",
    "op_unique_carrier",
    "op_carrier_airline_id",
    *COLLAPSED,
    "dep_del15",
    "dep_time_blk",
    "distance",
]


def clean_checks(required=REQUIRED):
    return [
        ("no_arrival_time", F.col("arr_time").isNull()),
        ("cancelled", F.col("cancelled").isNull() | (F.col("cancelled") != 0)),
        ("unlabelled", ~F.coalesce(F.col(LABEL).isin(0, 1), F.lit(False))),
        ("missing_value", any_null(required)),
    ]


def with_model_columns(legs: DataFrame) -> DataFrame:
    """``legs`` with the model's columns that don't come from a collapse, beside their own."""
    return legs.select(
        "*",
        F.col(LABEL).cast("int").alias("label"),
        F.col("op_unique_carrier").alias("carrier"),
        F.col("dep_del15").cast("string").alias("departure_delay"),
        F.col("dep_time_blk").alias("departure_time_block"),
        time_block("arr_time").alias("arrival_time_block"),
    )


def clean_reason(collapsed: DataFrame) -> DataFrame:
    """Collapsed legs with ``reason``: the first failed cleaning check, null when kept."""
    return collapsed.withColumn("reason", first_failure(clean_checks()))


def model_rows(collapsed: DataFrame, id_col: str = KEY) -> DataFrame:
    """The typed model table from collapsed legs: kept rows, twelve model columns plus the id."""
    kept = clean_reason(collapsed).where(F.col("reason").isNull())
    return kept.select(
        F.col(id_col),
        F.col(LABEL).cast("int").alias("label"),
        F.col("day_of_month").cast("int"),
        F.col("day_of_week").cast("int"),
        F.col("op_unique_carrier").alias("carrier"),
        *COLLAPSED,
        F.col("dep_del15").cast("string").alias("departure_delay"),
        F.col("dep_time_blk").alias("departure_time_block"),
        time_block("arr_time").alias("arrival_time_block"),
        F.col("distance").cast("int"),
    )

"""Report jobs over a data folder: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds the tables as ``<name>.parquet``: ``flight_legs`` (the feed of
leg deliveries), ``open_legs``, ``ontime_csv`` (raw export lines), ``carriers``
and ``airports``. Jobs that must leave tables behind write them under a fresh
run folder in the shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewing.functions.columns import clock_time_valid, is_negative, is_positive, ratio, time_block
from latewing.operators import approx, collapse, current, profile, quality
from latewing.operators.prepare import mark_rows
from latewing.operators.sampling import hash_split
from latewing.plans import delay_model, flights
from latewing.sources import export_csv
from latewing.sources.tables import read_table, table_path
from latewing.workspace import fingerprint, run_dir, save_table, saved_once

# ---------------------------------------------------------------- inputs


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flight_legs")


def reported_times(df: DataFrame, columns=("loaded_at", "first_loaded_at", "last_loaded_at")) -> DataFrame:
    """Load stamps as session-zone timestamps, the type reports carry.

    The feed stores wall-clock stamps without a zone; all comparisons and lag
    arithmetic run on those, and only finished reports convert.
    """
    return df.select(
        *[F.col(c).cast("timestamp").alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def legs(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Current legs: one row per leg, its latest delivery; conflicting legs left out.

    Naming ``columns`` keeps only those (plus leg_id and loaded_at), so the
    reduction shuffles no more than the job reads.
    """
    return flights.current_legs(feed(spark, base_dir), list(columns) or None)


def stored_legs(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Current legs written to a run folder, for jobs that pass over them several times.

    By default only the columns the collapse and model steps read are kept.
    """
    cols = list(columns) or flights.MODEL_INPUT
    return save_table(legs(spark, base_dir, *cols), f"{run_dir(spark, 'current_legs')}/current")


# ---------------------------------------------------------------- current legs


def current_flight_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the feed into one current row per leg; conflicting deliveries go to a side table.

    The feed is reduced once. The keys in conflict, which are few, are saved apart, so
    that finding their deliveries is a filter on the feed and not a second reduction.
    """
    out = run_dir(spark, "current_flight_legs")
    rows = feed(spark, base_dir)
    resolved = save_table(current.resolve_versions(rows, flights.KEY, flights.STAMP), f"{out}/resolved")
    keys = save_table(
        resolved.where("conflict").select(flights.KEY, flights.STAMP), f"{out}/conflicting_keys"
    )
    save_table(current.conflicting_rows(rows, keys, flights.KEY, flights.STAMP), f"{out}/conflicts")
    return reported_times(resolved.where("not conflict").drop("conflict"))


def incremental_leg_merge(
    spark: SparkSession, base_dir: str, cutoff=None, folder: str | None = None
) -> DataFrame:
    """Build the stored current legs from rows loaded up to ``cutoff``, then merge the rest.

    The merge keeps each leg's top rows (its distinct rows with the greatest load
    stamp), so it is idempotent and any cutoff gives the full rebuild. Without a
    cutoff, the median load stamp is used. Each step writes a new committed
    version, so a stop part-way leaves the stored table as it was. A call with the
    same ``folder`` (by default a new one) reads only rows loaded since then.
    """
    from latewing.streaming.feed import FeedMerge

    rows = feed(spark, base_dir)
    stamp = F.col(flights.STAMP)
    merge = FeedMerge(
        spark, f"{folder or run_dir(spark, 'incremental_leg_merge')}/tables", flights.KEY, flights.STAMP, rows.columns
    )
    last = merge.tables.latest()
    if last is None:
        if cutoff is None:
            cutoff = rows.agg(F.percentile_approx(flights.STAMP, 0.5)).first()[0]
        merge(rows.where(stamp <= F.lit(cutoff)), 0)
        merge(rows.where(stamp > F.lit(cutoff)), 1)
    else:
        # Rows of the newest stamp may have come since; merging the others again changes nothing.
        newest = merge.state().agg(F.max(stamp)).first()[0]
        merge(rows.where(stamp >= F.lit(newest)) if newest else rows, last + 1)
    return reported_times(
        merge.current().select(
            "leg_id", "fl_date", "op_unique_carrier", "tail_num", "arr_time", "arr_del15",
            "cancelled", "loaded_at",
        )
    )


def duplicate_leg_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legs delivered more than once: deliveries, distinct versions, load range, conflict."""
    rep = current.delivery_report(feed(spark, base_dir), flights.KEY, flights.STAMP)
    return reported_times(
        rep.select(
            "leg_id",
            "n_rows",
            "n_versions",
            F.col("first_loaded").alias("first_loaded_at"),
            F.col("last_loaded").alias("last_loaded_at"),
            "conflict",
        )
    )


def late_leg_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per flight date: feed rows, rows loaded more than seven days after the date began, max lag."""
    return quality.lag_report(feed(spark, base_dir), "fl_date", flights.STAMP, 7)


# ---------------------------------------------------------------- profiles


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of late and on-time current legs."""
    return profile.label_distribution(legs(spark, base_dir, flights.LABEL), flights.LABEL)


def label_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write late and on-time legs as two tables; return (leg_id, class) for both."""
    out = run_dir(spark, "label_split")
    cur = save_table(legs(spark, base_dir), f"{out}/legs")
    late, on_time = profile.label_split(cur, flights.LABEL)
    a = save_table(late, f"{out}/delay")
    b = save_table(on_time, f"{out}/on_time")
    return a.select("leg_id", F.lit("delay").alias("class")).unionByName(
        b.select("leg_id", F.lit("on time").alias("class"))
    )


def class_counts_by_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late, on-time and unlabelled legs per tail number, every tail included."""
    return profile.class_counts(legs(spark, base_dir, "tail_num", flights.LABEL), "tail_num", flights.LABEL)


def value_counts_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current legs per origin airport, largest first."""
    return profile.value_counts(legs(spark, base_dir, "origin"), "origin")


def _rate_by(key: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return profile.rate_by(legs(spark, base_dir, key, flights.LABEL), key, flights.LABEL)

    job.__name__ = f"delay_rate_by_{key}"
    job.__doc__ = f"Late-arrival rate per level of {key}, over levels seen in both classes."
    return job


delay_rate_by_day_of_month = _rate_by("day_of_month")
delay_rate_by_day_of_week = _rate_by("day_of_week")
delay_rate_by_carrier = _rate_by("op_unique_carrier")
delay_rate_by_tail_number = _rate_by("tail_num")
delay_rate_by_flight_number = _rate_by("op_carrier_fl_num")
delay_rate_by_origin = _rate_by("origin")
delay_rate_by_destination = _rate_by("dest")
delay_rate_by_departure_block = _rate_by("dep_time_blk")
delay_rate_by_departure_delay = _rate_by("dep_del15")
delay_rate_by_arrival_time = _rate_by("arr_time")
delay_rate_by_diverted = _rate_by("diverted")
delay_rate_by_distance = _rate_by("distance")


def delay_rate_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """All twelve rate profiles in one long table, from one scan."""
    return profile.rate_profiles(
        legs(spark, base_dir, *flights.PROFILE_KEYS, flights.LABEL), flights.PROFILE_KEYS, flights.LABEL
    )


def delay_rate_by_arrival_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late-arrival rate per arrival hour block (the model's bucketed arrival time)."""
    blocks = legs(spark, base_dir, "arr_time", flights.LABEL).where(F.col("arr_time").isNotNull()).select(
        time_block("arr_time").alias("arrival_time_block"), flights.LABEL
    )
    return profile.rate_by(blocks, "arrival_time_block", flights.LABEL)


def route_delay_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legs and late-arrival rate per directed (origin, dest) pair."""
    return profile.group_rates(legs(spark, base_dir, "origin", "dest", flights.LABEL), ["origin", "dest"], flights.LABEL)


def route_delay_profile_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late-arrival rate per route and departure block, and each block's part of the route's late legs."""
    route = ["origin", "dest"]
    cells = profile.group_rates(
        legs(spark, base_dir, *route, "dep_time_blk", flights.LABEL), [*route, "dep_time_blk"], flights.LABEL
    )
    late = F.sum("n_pos").over(Window.partitionBy(*route))
    return cells.withColumn("share_of_route_late", ratio("n_pos", late))


def carrier_origin_delay_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legs and late-arrival rate per (carrier, origin) pair."""
    return profile.group_rates(
        legs(spark, base_dir, "op_unique_carrier", "origin", flights.LABEL), ["op_unique_carrier", "origin"], flights.LABEL
    )


def departure_arrival_contingency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legs per (departure-delay flag, arrival-delay flag) pair."""
    return profile.cross_counts(legs(spark, base_dir, "dep_del15", "arr_del15"), ["dep_del15", "arr_del15"])


def two_class_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per collapsible column: levels and legs, and how many of each are in both classes."""
    return profile.level_coverage(
        legs(spark, base_dir, *[s.column for s in flights.STAGES], flights.LABEL),
        [s.column for s in flights.STAGES],
        flights.LABEL,
    )


def daily_operations_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per flight date: legs, cancellations, diversions, late and on-time legs, late share."""
    return legs(spark, base_dir, "fl_date", "cancelled", "diverted", flights.LABEL).groupBy("fl_date").agg(
        F.count(F.lit(1)).alias("n_legs"),
        F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
        F.count_if(F.col("diverted") == 1).alias("n_diverted"),
        F.count_if(is_positive(flights.LABEL)).alias("n_pos"),
        F.count_if(is_negative(flights.LABEL)).alias("n_neg"),
    ).withColumn("rate", ratio("n_pos", F.col("n_pos") + F.col("n_neg")))


def carrier_rolling_delay_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day trailing late-arrival rate per carrier and flight date."""
    rows = legs(spark, base_dir, "op_unique_carrier", "fl_date", flights.LABEL).where(
        F.col("op_unique_carrier").isNotNull()
    )
    return quality.rolling_rate(rows, "op_unique_carrier", "fl_date", flights.LABEL, 7)


# ---------------------------------------------------------------- data quality


def carrier_code_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legs per (carrier code, carrier id) pair, and whether the carrier list holds the pair."""
    pairs = legs(spark, base_dir, "op_unique_carrier", "op_carrier_airline_id").groupBy(
        "op_unique_carrier", "op_carrier_airline_id"
    ).agg(
        F.count(F.lit(1)).alias("n_legs")
    )
    listed = read_table(spark, base_dir, "carriers").select(
        F.col("carrier_code").alias("_code"), F.col("airline_id").alias("_id"), F.lit(True).alias("_hit")
    ).dropDuplicates(["_code", "_id"])
    cond = (pairs.op_unique_carrier == listed._code) & (pairs.op_carrier_airline_id == listed._id)
    return pairs.join(listed, cond, "left").select(
        "op_unique_carrier",
        "op_carrier_airline_id",
        "n_legs",
        F.coalesce("_hit", F.lit(False)).alias("listed"),
    )


def airport_code_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role and (code, id, id version): legs, and legs with no airport version valid that day."""
    cur = legs(
        spark, base_dir, "origin", "origin_airport_id", "origin_airport_seq_id",
        "dest", "dest_airport_id", "dest_airport_seq_id", "fl_date",
    )
    roles = []
    for role, prefix in (("origin", "origin"), ("dest", "dest")):
        roles.append(
            cur.select(
                F.lit(role).alias("role"),
                F.col(prefix).alias("code"),
                F.col(f"{prefix}_airport_id").alias("airport_id"),
                F.col(f"{prefix}_airport_seq_id").alias("airport_seq_id"),
                "fl_date",
            )
        )
    # Reduce legs to one row per triple and date before matching against the versions.
    per_day = roles[0].unionByName(roles[1]).groupBy(
        "role", "code", "airport_id", "airport_seq_id", "fl_date"
    ).agg(F.count(F.lit(1)).alias("_n"))
    versions = read_table(spark, base_dir, "airports").select(
        F.col("airport_seq_id").alias("_seq"),
        F.col("airport_id").alias("_id"),
        F.col("code").alias("_code"),
        "valid_from",
        "valid_to",
    )
    cond = (
        (per_day.airport_seq_id == versions._seq)
        & (per_day.airport_id == versions._id)
        & (per_day.code == versions._code)
        & (versions.valid_from <= per_day.fl_date)
        & (versions.valid_to.isNull() | (per_day.fl_date <= versions.valid_to))
    )
    matched = per_day.join(versions, cond, "left").withColumn("_hit", F.col("_seq").isNotNull())
    return matched.groupBy("role", "code", "airport_id", "airport_seq_id").agg(
        F.sum("_n").cast("bigint").alias("n_legs"),
        F.coalesce(F.sum(F.when(~F.col("_hit"), F.col("_n"))), F.lit(0)).cast("bigint").alias(
            "n_unmatched"
        ),
    )


def enrich_legs_with_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current leg with its carrier name and origin and destination airport names."""
    cur = legs(
        spark, base_dir, "op_unique_carrier", "origin", "origin_airport_seq_id", "dest", "dest_airport_seq_id"
    ).select(
        "leg_id", "op_unique_carrier", "origin", "origin_airport_seq_id", "dest", "dest_airport_seq_id"
    )
    carriers = read_table(spark, base_dir, "carriers").select(
        F.col("carrier_code").alias("_cc"), quality.trim_blanks(F.col("carrier_name")).alias("carrier_name")
    )
    airports = read_table(spark, base_dir, "airports").select(
        F.col("airport_seq_id").alias("_seq"), F.col("display_name")
    )
    out = cur.join(carriers, cur.op_unique_carrier == carriers._cc, "left")
    o = airports.select(F.col("_seq").alias("_oseq"), F.col("display_name").alias("origin_name"))
    d = airports.select(F.col("_seq").alias("_dseq"), F.col("display_name").alias("dest_name"))
    out = out.join(o, out.origin_airport_seq_id == o._oseq, "left")
    out = out.join(d, out.dest_airport_seq_id == d._dseq, "left")
    return out.select(
        "leg_id", "op_unique_carrier", "carrier_name", "origin", "origin_name", "dest", "dest_name"
    )


def clock_time_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, valid and impossible departure and arrival clock times of current legs."""
    cur = legs(spark, base_dir, "dep_time", "arr_time", "cancelled").select(
        "dep_time", "arr_time", "cancelled"
    )
    long = cur.unpivot(["cancelled"], ["dep_time", "arr_time"], "column", "t")
    return long.groupBy("column").agg(
        F.count_if(F.col("t").isNull()).alias("n_null"),
        F.count_if(clock_time_valid("t")).alias("n_valid"),
        F.count_if(F.col("t").isNotNull() & ~clock_time_valid("t")).alias("n_invalid"),
        F.count_if((F.col("cancelled") == 1) & F.col("t").isNotNull()).alias(
            "cancelled_with_time"
        ),
    )


def code_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tail and flight numbers written several ways (case, surrounding space, leading zeros)."""
    cur = legs(spark, base_dir, "tail_num", "op_carrier_fl_num").select("tail_num", "op_carrier_fl_num")
    tails = quality.spelling_variants(cur, "tail_num", quality.trim_upper(F.col("variant")))
    flights_ = quality.spelling_variants(
        cur,
        "op_carrier_fl_num",
        quality.strip_leading_zeros(quality.trim_upper(F.col("variant"))),
    )
    return tails.select(F.lit("tail_num").alias("column"), "*").unionByName(
        flights_.select(F.lit("op_carrier_fl_num").alias("column"), "*")
    )


def route_distance_consistency(
    spark: SparkSession, base_dir: str, max_distance: int = 6000
) -> DataFrame:
    """Per directed airport pair: reported distances, missing, impossible, distinct, modal."""
    cur = legs(spark, base_dir, "origin", "dest", "distance").where(
        F.col("origin").isNotNull() & F.col("dest").isNotNull()
    )
    valid = (F.col("distance") >= 1) & (F.col("distance") <= max_distance)
    spread = quality.value_spread(cur, ["origin", "dest"], "distance", valid)
    return spread.withColumn(
        "consistent", (F.col("n_distinct") == 1) & (F.col("n_invalid") == 0)
    ).select(
        "origin", "dest", "n_legs", "n_null", "n_invalid", "n_distinct", "modal_distance", "consistent"
    )


def arrival_time_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current leg's arrival time and its hour block."""
    return legs(spark, base_dir, "arr_time").where(F.col("arr_time").isNotNull()).select(
        "leg_id", "arr_time", time_block("arr_time").alias("arrival_time_block")
    )


# ---------------------------------------------------------------- collapses


def level_stats_tail_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per two-class tail number: its late-arrival rate and its support among current legs."""
    counts = profile.class_counts(legs(spark, base_dir, "tail_num", flights.LABEL), "tail_num", flights.LABEL)
    return profile.with_rate(counts).select(
        "level", "rate", (F.col("n_pos") + F.col("n_neg") + F.col("n_other")).alias("support")
    )


def attach_tail_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current legs with their tail's rate and support; legs of one-class tails drop out."""
    cur = stored_legs(spark, base_dir)
    stats = save_table(
        profile.with_rate(profile.class_counts(cur, "tail_num", flights.LABEL)).select(
            "level", "rate", (F.col("n_pos") + F.col("n_neg") + F.col("n_other")).alias("support")
        ),
        f"{run_dir(spark, 'tail_stats')}/stats",
    )
    from latewing.operators.joins import join_levels

    return join_levels(cur.select("leg_id", "tail_num"), stats, "tail_num", how="inner")


def _chain(spark: SparkSession, base_dir: str, n_stages: int = 4):
    cur = stored_legs(spark, base_dir)
    stages = flights.STAGES[:n_stages]
    level_map = save_table(
        flights.fit_collapses(cur, stages), f"{run_dir(spark, 'level_map')}/level_map"
    )
    return cur, stages, level_map


def _collapse_stage(n: int):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        cur, stages, level_map = _chain(spark, base_dir, n)
        out = flights.collapse(cur.select("leg_id", *[s.column for s in stages]), level_map, stages)
        return out.select("leg_id", stages[-1].output)

    return job


collapse_tail_number = _collapse_stage(1)
collapse_tail_number.__doc__ = "Tail-number collapse: leg_id and its tail_number or 'others'."
collapse_flight_number = _collapse_stage(2)
collapse_flight_number.__doc__ = "Flight-number collapse, after the tail-number collapse."
collapse_origin = _collapse_stage(3)
collapse_origin.__doc__ = "Origin collapse, after the flight-number collapse."
collapse_destination = _collapse_stage(4)
collapse_destination.__doc__ = "Destination collapse, after the origin collapse."


def collapse_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the four collapses in order; write each surviving leg with its collapsed values."""
    cur, stages, level_map = _chain(spark, base_dir)
    out = flights.collapse(cur.select("leg_id", *[s.column for s in stages]), level_map, stages)
    return save_table(
        out.select("leg_id", *flights.COLLAPSED), f"{run_dir(spark, 'collapse_all')}/legs"
    )


def collapse_level_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted level map of the four collapses, saved for reuse."""
    return _chain(spark, base_dir)[2]


def collapse_level_map_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels that the collapses treat otherwise than in the month before, with both months' figures."""
    out = run_dir(spark, "collapse_level_map_compare")

    def level_map(table: str) -> DataFrame:
        month = flights.current_legs(read_table(spark, base_dir, table), flights.MODEL_INPUT)
        month = save_table(month, f"{out}/{table}")
        return save_table(flights.fit_collapses(month), f"{out}/{table}_level_map")

    return collapse.compare_level_maps(level_map("prior_legs"), level_map("flight_legs"))


def cardinality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct levels of each collapsed column just before and just after its collapse."""
    return collapse.level_map_cardinality(_chain(spark, base_dir)[2])


def collapse_dropped_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stage: legs in, dropped for a one-class level, kept under a name, sent to 'others'."""
    return collapse.level_map_flow(_chain(spark, base_dir)[2])


def distinct_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vocabulary left by the collapses: each value of the four collapsed columns and its legs."""
    rows = collapse_all(spark, base_dir)
    long = rows.unpivot(["leg_id"], flights.COLLAPSED, "column", "level")
    return long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("n_legs"))


def collapse_threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels and legs kept, bucketed and dropped by tail-number collapses over a threshold grid."""
    counts = profile.class_counts(legs(spark, base_dir, "tail_num", flights.LABEL), "tail_num", flights.LABEL)
    stats = counts.select(
        "level",
        F.when(
            (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
            ratio("n_pos", F.col("n_pos") + F.col("n_neg")),
        ).alias("rate"),
        (F.col("n_pos") + F.col("n_neg") + F.col("n_other")).alias("support"),
    )
    return collapse.threshold_sweep(stats, [0.05, 0.1], [0.2, 0.3], [0, 50, 150])


def collapse_fit_train_apply_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the collapses on training legs only and map test legs, sending unknowns to 'others'."""
    cur = stored_legs(spark, base_dir)
    split = hash_split(cur, "leg_id", flights.TRAIN_FRACTION, flights.SEED)
    train = split.where(F.col("split") == "train")
    level_map = save_table(
        flights.fit_collapses(train), f"{run_dir(spark, 'level_map_train')}/level_map"
    )
    test = split.where(F.col("split") == "test").select(
        "leg_id", *[s.column for s in flights.STAGES]
    )
    return flights.collapse(test, level_map, unmatched="other").select(
        "leg_id", *flights.COLLAPSED
    )


# ---------------------------------------------------------------- model table


def _collapsed_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    cur, stages, level_map = _chain(spark, base_dir)
    return flights.collapse(cur, level_map, stages)


def clean_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every collapsed leg marked kept or rejected with its first failed check; rejects written."""
    marked = save_table(
        mark_rows(_collapsed_legs(spark, base_dir), "leg_id", flights.clean_checks()),
        f"{run_dir(spark, 'clean_flights')}/marked",
    )
    marked.where(~F.col("kept")).write.mode("overwrite").parquet(
        f"{run_dir(spark, 'clean_flights')}/rejects"
    )
    return marked


def model_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned, typed twelve-column model table, written as the training input."""
    rows = flights.model_rows(_collapsed_legs(spark, base_dir))
    return save_table(rows, f"{run_dir(spark, 'model_table')}/rows")


def model_table_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten model-table rows with the smallest leg ids."""
    return flights.model_rows(_collapsed_legs(spark, base_dir)).orderBy("leg_id").limit(10)


# ---------------------------------------------------------------- model


def _model_key(spark: SparkSession, base_dir: str, settings: delay_model.ModelSettings) -> list[str]:
    return [base_dir, fingerprint(spark, table_path(base_dir, "flight_legs")), repr(settings)]


def model_data(
    spark: SparkSession, base_dir: str, settings: delay_model.ModelSettings | None = None
) -> delay_model.ModelData:
    """Sampled, split and encoded legs: those saved for the same files and settings, or new ones."""
    s = settings or delay_model.ModelSettings()
    folder = saved_once(
        spark, "model_data", _model_key(spark, base_dir, s),
        lambda folder: delay_model.prepare(spark, stored_legs(spark, base_dir), folder, s),
    )
    return delay_model.load_data(spark, folder)


def trained_model(
    spark: SparkSession, base_dir: str, settings: delay_model.ModelSettings | None = None
) -> delay_model.ModelRun:
    """The forest saved for the same files and settings, or a new one.

    A feed that has grown or changed is trained on anew.
    """
    s = settings or delay_model.ModelSettings()
    data = model_data(spark, base_dir, s)
    folder = saved_once(
        spark, "delay_model", _model_key(spark, base_dir, s),
        lambda folder: delay_model.fit(spark, data, folder, s),
    )
    return delay_model.load(spark, folder, data)


def stratified_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every late model row and a hash-chosen quarter of on-time rows."""
    return model_data(spark, base_dir).split.select("leg_id", "label")


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sampled rows split 70/30 by a hash of the leg id."""
    return model_data(spark, base_dir).split


def string_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category codes of the eight categorical columns, fitted on the training split."""
    return model_data(spark, base_dir).codes


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sampled row as its eleven-slot feature vector, one column per slot."""
    return model_data(spark, base_dir).vectors


def forest_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of the trained forest: trees, features, training rows, deepest tree.

    The saved forest is reloaded and must reproduce the saved test predictions.
    """
    run = trained_model(spark, base_dir)
    if delay_model.reload_mismatches(run):
        raise RuntimeError(f"the forest saved under {run.folder} does not reproduce its predictions")
    n_train = run.split.where(F.col("split") == "train").count()
    depth = max(t.depth for t in run.forest.trees)
    return spark.createDataFrame(
        [(run.forest.getNumTrees, run.forest.numFeatures, n_train, depth)],
        "num_trees int, num_features int, n_train bigint, max_depth int",
    )


def feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity importance of each of the eleven features, in vector order."""
    from latewing.operators.model import importances

    rows = importances(trained_model(spark, base_dir).forest, flights.FEATURE_NAMES)
    return spark.createDataFrame(rows, "slot int, feature string, importance double")


def forest_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-split legs with the forest's late-arrival probability and 0/1 prediction."""
    return trained_model(spark, base_dir).predictions


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts of the test predictions, late arrival positive."""
    return trained_model(spark, base_dir).metrics.select("tp", "fn", "tn", "fp")


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive-class F1, recall, precision and accuracy on the test split."""
    return trained_model(spark, base_dir).metrics.select("f1", "recall", "precision", "accuracy")


def model_drift_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per flight date: test legs, late share, predicted late share and accuracy of the forest."""
    dates = legs(spark, base_dir, "fl_date").select("leg_id", "fl_date")
    share = lambda c: F.avg(c.cast("double"))
    return trained_model(spark, base_dir).predictions.join(dates, "leg_id").groupBy("fl_date").agg(
        F.count("*").alias("n_test"),
        share(F.col("label") == 1).alias("positive_rate"),
        share(F.col("prediction") == 1).alias("predicted_rate"),
        share(F.col("label") == F.col("prediction")).alias("accuracy"),
    )


def score_open_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score legs awaiting an outcome with the saved model; write scores and unscorable legs."""
    run = trained_model(spark, base_dir)
    open_rows = flights.current_legs(read_table(spark, base_dir, "open_legs"), flights.MODEL_INPUT)
    scores, rejects = delay_model.score(open_rows, run)
    out = run_dir(spark, "score_open_legs")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return save_table(scores, f"{out}/scores")


# ---------------------------------------------------------------- raw CSV export


def _parsed_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_csv.parse_export_lines(read_table(spark, base_dir, "ontime_csv"))


def ontime_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the export lines into typed records; write records and quarantined lines."""
    out = run_dir(spark, "ontime_csv_ingest")
    parsed = save_table(_parsed_export(spark, base_dir), f"{out}/parsed")
    export_csv.quarantined_lines(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    return save_table(export_csv.accepted_records(parsed), f"{out}/records")


def ingest_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse the export's text files under ``path`` into typed records; rejected lines are written."""
    out = run_dir(spark, "export_files")
    lines = export_csv.read_export_files(spark, path, f"{out}/lines")
    parsed = save_table(export_csv.parse_export_lines(lines), f"{out}/parsed")
    export_csv.quarantined_lines(parsed).write.parquet(f"{out}/quarantine")
    return save_table(export_csv.accepted_records(parsed), f"{out}/records")


def ontime_csv_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export lines the ingest rejects, with the first reason.

    The reasons are stored before they are filtered: Spark would move the filter below the parsing
    and so split each line again for every field that a reason depends on.
    """
    reasons = _parsed_export(spark, base_dir).select("file_name", "line_no", "line", "reason")
    return export_csv.quarantined_lines(save_table(reasons, f"{run_dir(spark, 'ontime_csv_quarantine')}/reasons"))


def ontime_csv_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each export file's header as (file_name, position, name)."""
    return export_csv.export_headers(read_table(spark, base_dir, "ontime_csv"))


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export file: data lines, accepted records, rejected lines, record width."""
    return export_csv.export_shape(_parsed_export(spark, base_dir))


def delay_model_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw export lines to a trained, saved forest and its test metrics, in one job."""
    from latewing.plans.end_to_end import run_from_export

    return run_from_export(spark, f"{base_dir.rstrip('/')}/ontime_csv.parquet")


# ---------------------------------------------------------------- estimates


def approx_distinct_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimates of the distinct values of five categorical columns."""
    cols = ["op_unique_carrier", "tail_num", "op_carrier_fl_num", "origin", "dest"]
    return approx.approx_distinct(legs(spark, base_dir, *cols), cols, 0.01)


def approx_delay_rate_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of the per-tail late-arrival rate, for picking thresholds."""
    rates = profile.rate_by(legs(spark, base_dir, "tail_num", flights.LABEL), "tail_num", flights.LABEL)
    return approx.approx_quantiles(rates, "rate", [0.1, 0.25, 0.5, 0.75, 0.9])


def approx_top_tails(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most-flown tail numbers with their leg counts."""
    return approx.top_values(legs(spark, base_dir, "tail_num"), "tail_num", 20)

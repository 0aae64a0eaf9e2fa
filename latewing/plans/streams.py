"""Streaming jobs over a data folder: each takes (spark, base_dir) and returns a DataFrame.

Each job reads its table with ``readStream``, processes all that is available in
micro-batches (``availableNow``), keeps its progress in a checkpoint folder and
its state in versioned tables under ``folder``, and returns the final table. A later call
with the same folder goes on where the last one stopped; by default each call gets a new
run folder in the shared checkpoint folder. A long-running deployment starts the same
handler with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latewing.plans import flights
from latewing.plans.reports import reported_times, trained_model
from latewing.sources.tables import read_stream
from latewing.streaming.daily import DailyGroupCounts
from latewing.streaming.export import ExportIngest
from latewing.streaming.feed import CarrierRates, FeedMerge, ScoredFeed, run_available
from latewing.workspace import run_dir

UPSERT_COLUMNS = [
    "leg_id",
    "fl_date",
    "op_unique_carrier",
    "tail_num",
    "arr_time",
    "arr_del15",
    "cancelled",
    "loaded_at",
]
INGEST_COLUMNS = [
    "file_name",
    "line_no",
    "op_unique_carrier",
    "tail_num",
    "origin",
    "dest",
    "arr_time",
    "arr_del15",
    "distance",
]


class LegUpsert(FeedMerge):
    """Feed merge that also writes the conflicting deliveries as a side table."""

    def derive(self, changed, incoming, step):
        self.replace("conflicts", changed.where("_n > 1").drop("_n"), step)


def _columns(stream: DataFrame) -> list[str]:
    return list(stream.columns)


def streaming_leg_upsert(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Upsert the flight feed stream into a current-legs table; conflicts to a side table."""
    out = folder or run_dir(spark, "streaming_leg_upsert")
    stream = read_stream(spark, base_dir, "flight_legs")
    merge = LegUpsert(spark, f"{out}/tables", flights.KEY, flights.STAMP, _columns(stream))
    run_available(stream, merge, f"{out}/checkpoint")
    return reported_times(merge.current().select(*UPSERT_COLUMNS))


def streaming_delay_rate_by_carrier(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Late-arrival rate per carrier, kept up to date as feed rows stream in."""
    out = folder or run_dir(spark, "streaming_delay_rate_by_carrier")
    stream = read_stream(spark, base_dir, "flight_legs")
    merge = CarrierRates(
        spark,
        f"{out}/tables",
        flights.KEY,
        flights.STAMP,
        _columns(stream),
        level="op_unique_carrier",
        label=flights.LABEL,
    )
    run_available(stream, merge, f"{out}/checkpoint")
    return merge.rates()


def streaming_daily_carrier_rates(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Daily late-arrival counts per carrier from the feed stream; rows over a week late dropped."""
    out = folder or run_dir(spark, "streaming_daily_carrier_rates")
    stream = read_stream(spark, base_dir, "flight_legs")
    job = DailyGroupCounts(
        spark,
        f"{out}/tables",
        flights.KEY,
        flights.STAMP,
        _columns(stream),
        date="fl_date",
        group="op_unique_carrier",
        label=flights.LABEL,
        max_days=7,
    )
    run_available(stream, job, f"{out}/checkpoint")
    return job.result()


def streaming_csv_ingest(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Ingest export files as they land, each once; typed records and quarantine as tables."""
    out = folder or run_dir(spark, "streaming_csv_ingest")
    stream = read_stream(spark, base_dir, "ontime_csv")
    job = ExportIngest(spark, f"{out}/tables")
    run_available(stream, job, f"{out}/checkpoint")
    return job.records().select(*INGEST_COLUMNS)


def streaming_open_leg_scoring(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Score open legs as their deliveries stream in; a newer delivery replaces the score."""
    from latewing.plans import delay_model

    run = trained_model(spark, base_dir)
    out = folder or run_dir(spark, "streaming_open_leg_scoring")
    stream = read_stream(spark, base_dir, "open_legs")
    job = ScoredFeed(
        spark,
        f"{out}/tables",
        flights.KEY,
        flights.STAMP,
        _columns(stream),
        scorer=lambda rows: delay_model.score(rows, run)[0],
    )
    run_available(stream, job, f"{out}/checkpoint")
    return job.scores()

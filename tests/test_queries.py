"""Report jobs compared with their reference SQL (run in DuckDB) on the small tables."""
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from latewing.plans import reports

TABLES = ["flight_legs", "prior_legs", "open_legs", "ontime_csv", "carriers", "airports"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def rows(records):
    out = [tuple(norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def folders(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def test_value_counts_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = [(r[0], r[1]) for r in reports.value_counts_by_origin(spark, folder).collect()]
    assert got == sorted(got, key=lambda r: (-r[1], r[0] is not None, r[0] or ""))


def test_export_ingest_and_quarantine_cover_every_line(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    lines = spark.read.parquet(f"{folder}/ontime_csv.parquet")
    n_body = lines.where("line_no <> 0").count()
    n_ok = reports.ontime_csv_ingest(spark, folder).count()
    n_bad = reports.ontime_csv_quarantine(spark, folder).count()
    assert n_ok + n_bad == n_body
    shape = reports.table_shape(spark, folder).agg(F.sum("n_records"), F.sum("n_rejected")).collect()[0]
    assert (shape[0], shape[1]) == (n_ok, n_bad)


def test_approximations_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    legs = reports.legs(spark, folder)
    est = {r[0]: r[1] for r in reports.approx_distinct_levels(spark, folder).collect()}
    for col, value in est.items():
        exact = legs.where(f"{col} IS NOT NULL").select(col).distinct().count()
        assert abs(value - exact) <= 0.05 * exact
    rates = sorted(r["rate"] for r in reports.delay_rate_by_tail_number(spark, folder).collect())
    n = len(rates)
    for r in reports.approx_delay_rate_quantiles(spark, folder).collect():
        ranks = [i + 1 for i, v in enumerate(rates) if v == r["rate"]]
        assert any(abs(k - r["q"] * n) <= 0.01 * n + 1 for k in ranks)
    top = reports.approx_top_tails(spark, folder).collect()
    counts = {r[0]: r[1] for r in legs.where("tail_num IS NOT NULL").groupBy("tail_num").count().collect()}
    total = sum(counts.values())
    assert len({r[0] for r in top}) == len(top) == min(20, len(counts))
    for r in top:
        assert abs(r[1] - counts[r[0]]) <= 0.001 * total

import datetime as dt
import os

import pytest
from latewing.streaming.daily import DailyGroupCounts
from latewing.streaming.export import ExportIngest
from latewing.streaming.feed import CarrierRates, FeedMerge, run_available

SCHEMA = "leg_id bigint, fl_date date, carrier string, arr_del15 int, loaded_at timestamp_ntz"
COLUMNS = ["leg_id", "fl_date", "carrier", "arr_del15", "loaded_at"]
D = dt.date(2023, 1, 3)


def at(days, hours=0):
    return dt.datetime(2023, 1, 3) + dt.timedelta(days=days, hours=hours)


# Feed rows in load order: a re-delivery, a correction, a conflict settled later,
# a null carrier and rows loaded more than seven days after the flight date.
FEED = [
    (1, D, "Q1", 1, at(1)),
    (2, D, "Q1", 0, at(1)),
    (1, D, "Q1", 1, at(1)),
    (3, D, None, 0, at(1, 2)),
    (2, D, "Q1", 1, at(2)),
    (4, D, "Q2", 0, at(2)),
    (4, D, "Q2", 1, at(2)),
    (5, D + dt.timedelta(days=1), "Q2", 1, at(3)),
    (4, D, "Q2", 0, at(3)),
    (6, D, "Q2", 1, at(8)),
    (7, D, "Q3", 0, at(9)),
    (8, D + dt.timedelta(days=10), "Q1", 0, at(11)),
    (9, D + dt.timedelta(days=10), "Q1", 1, at(11)),
]


def write_files(spark, folder, rows, sizes):
    start = 0
    for i, n in enumerate(sizes):
        part = rows[start:start + n]
        start += n
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{folder}/batch{i:03d}")


def stream_of(spark, folder):
    return (
        spark.readStream.schema(SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def rows_of(df):
    return {tuple(r) for r in df.collect()}


class StopsHalfWay(FeedMerge):
    """Writes the new state and fails before it is committed, as when its process is lost."""

    def derive(self, changed, incoming, step):
        if step.version == 1:
            raise RuntimeError("lost")


def test_a_batch_of_one_leg_writes_one_bucket(spark, scratch_dir):
    merge = FeedMerge(spark, f"{scratch_dir}/tables", "leg_id", "loaded_at", COLUMNS)
    first = [(i, D, "Q1", i % 2, at(1)) for i in range(100)]
    merge(spark.createDataFrame(first, SCHEMA), 0)
    for version in (1, 2, 3):
        merge(spark.createDataFrame([(7, D, "Q1", 0, at(1 + version))], SCHEMA), version)
    _, held_by = merge.tables.layout(3)["state"]
    assert len(held_by) == 4 and sorted(held_by.values()) == [0, 0, 0, 3]
    assert rows_of(merge.current()) == set(first) - {first[7]} | {(7, D, "Q1", 0, at(4))}
    # Another number of shuffle partitions later on doesn't move rows between buckets.
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = FeedMerge(spark, f"{scratch_dir}/tables", "leg_id", "loaded_at", COLUMNS)
        again(spark.createDataFrame([(i, D, "Q2", 0, at(9)) for i in range(100)], SCHEMA), 4)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert rows_of(again.current()) == {(i, D, "Q2", 0, at(9)) for i in range(100)}
    # A batch without rows leaves everything where it was.
    again(spark.createDataFrame([], SCHEMA), 5)
    assert again.current().count() == 100 and again.conflicts().count() == 0


def test_carrier_rates_drop_superseded_rows(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    write_files(spark, src, FEED, [3, 3, 3, 4])
    cols = ["leg_id", "fl_date", "carrier", "arr_del15", "loaded_at"]
    job = CarrierRates(spark, f"{scratch_dir}/t", "leg_id", "loaded_at", cols, "carrier", "arr_del15")
    run_available(stream_of(spark, src), job, f"{scratch_dir}/ckpt")
    got = {r["level"]: (r["n_pos"], r["n_neg"]) for r in job.rates().collect()}
    # Current: 1 Q1 pos, 2 Q1 pos, 3 null neg, 4 Q2 neg, 5 Q2 pos, 6 Q2 pos, 7 Q3 neg, 8 Q1 neg, 9 Q1 pos.
    assert got == {"Q1": (3, 1), "Q2": (2, 1)}


def brute_daily(rows):
    groups, kept = {}, []
    for r in rows:
        key = (r[1], r[2])
        late = r[4] > dt.datetime.combine(r[1], dt.time()) + dt.timedelta(days=7)
        groups[key] = groups.get(key, 0) + late
        if not late:
            kept.append(r)
    top = {}
    for r in kept:
        best = top.get(r[0])
        if best is None or r[4] > next(iter(best))[4]:
            top[r[0]] = {r}
        elif r[4] == next(iter(best))[4]:
            best.add(r)
    counts = {}
    for rs in top.values():
        if len(rs) == 1:
            (r,) = rs
            c = counts.setdefault((r[1], r[2]), [0, 0])
            if r[3] == 1:
                c[0] += 1
            elif r[3] == 0:
                c[1] += 1
    return {k: tuple(counts.get(k, [0, 0])) + (n,) for k, n in groups.items()}


MOVED = [
    (8, D, "Q1", 1, at(1)),
    (9, D, "Q1", 1, at(1)),
    (10, D + dt.timedelta(days=20), "Q1", 0, at(20)),
    (8, D + dt.timedelta(days=20), "Q1", 0, at(21)),  # another date, long after the first one's limit
    (9, D, "Q4", 0, at(2)),  # an old correction that comes last
]


@pytest.mark.parametrize("rows,sizes", [
    (FEED, [4, 4, 5]),
    (FEED + MOVED, [len(FEED), 3, 2]),
    (list(reversed(FEED + MOVED)), [2, 3, len(FEED)]),
])
def test_daily_counts_match_brute_force(spark, scratch_dir, rows, sizes):
    src = f"{scratch_dir}/src"
    write_files(spark, src, rows, sizes)
    cols = ["leg_id", "fl_date", "carrier", "arr_del15", "loaded_at"]
    job = DailyGroupCounts(spark, f"{scratch_dir}/t", "leg_id", "loaded_at", cols, "fl_date", "carrier", "arr_del15", 7)
    run_available(stream_of(spark, src), job, f"{scratch_dir}/ckpt")
    got = {(r[0], r[1]): (r["n_pos"], r["n_neg"], r["n_too_late"]) for r in job.result().collect()}
    assert got == brute_daily(rows)


def test_export_ingest_takes_each_file_once(spark, scratch_dir):
    header = "A," * 21
    good = "5,4,Q1,20001,Q1,N1,42,1,1,AAA,2,2,BBB,605,0,0600-0659,812,1,0,0,812,"
    lines = lambda f: [(f, 0, header), (f, 1, good), (f, 2, "junk"), (f, 3, good)]
    schema = "file_name string, line_no bigint, line string"
    src = f"{scratch_dir}/src"
    spark.createDataFrame(lines("a.csv"), schema).coalesce(1).write.parquet(f"{src}/p0")
    spark.createDataFrame(lines("b.csv"), schema).coalesce(1).write.parquet(f"{src}/p1")
    job = ExportIngest(spark, f"{scratch_dir}/t")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
    run_available(stream.parquet(src), job, f"{scratch_dir}/ckpt")
    # The same export file delivered again later is not ingested twice.
    spark.createDataFrame(lines("a.csv"), schema).coalesce(1).write.parquet(f"{src}/p2")
    run_available(stream.parquet(src), ExportIngest(spark, f"{scratch_dir}/t"), f"{scratch_dir}/ckpt")
    recs = job.records()
    assert sorted((r[0], r[1]) for r in recs.select("file_name", "line_no").collect()) == [
        ("a.csv", 1), ("a.csv", 3), ("b.csv", 1), ("b.csv", 3),
    ]
    assert job.quarantine().count() == 2

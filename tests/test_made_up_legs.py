"""Leg reports on a few deliveries made up for the test, with results worked out by hand."""
import datetime as dt
import hashlib

import pytest

from latewing.operators import model
from latewing.plans import flights, reports
from latewing.plans.delay_model import ModelSettings
from latewing.plans.end_to_end import run_from_export

SCHEMA = (
    "leg_id long, fl_date date, day_of_month int, day_of_week int, op_unique_carrier string, "
    "op_carrier_airline_id int, tail_num string, op_carrier_fl_num string, origin string, dest string, "
    "dep_del15 int, dep_time_blk string, arr_time int, arr_del15 int, cancelled int, distance int, "
    "loaded_at timestamp_ntz"
)


def leg(leg_id, late, tail="A", arrival=930, cancelled=0, distance=500, hour=1):
    return (
        leg_id, dt.date(2023, 1, 5), 5, 4, "ZZ", 1, tail, "10", "XAA", "YBB", 0, "0800-0859",
        arrival, late, cancelled, distance, dt.datetime(2023, 1, 6, hour),
    )


LEGS = [
    leg(1, 1),
    leg(2, 0, arrival=1),
    leg(3, 1, arrival=None),
    leg(4, 0, cancelled=1),
    leg(5, None),
    leg(6, 0, distance=None),
    leg(7, 1, tail="B"),  # the only leg of its tail, so the tail has one class
    leg(8, 0), leg(8, 1, hour=2), leg(8, 1, hour=2),  # corrected, and sent again
    leg(9, 0), leg(9, 1),  # two versions of one load stamp
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("legs"))
    spark.createDataFrame(LEGS, SCHEMA).write.parquet(f"{path}/flight_legs.parquet")
    return path


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_current_legs(spark, folder):
    got = reports.current_flight_legs(spark, folder)
    assert got.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert {(r.leg_id, r.arr_del15) for r in got.collect()} == {
        (1, 1), (2, 0), (3, 1), (4, 0), (5, None), (6, 0), (7, 1), (8, 1)
    }
    assert got.count() == 8


def test_label_split(spark, folder):
    assert rows(reports.label_split(spark, folder)) == {
        *((i, "delay") for i in (1, 3, 7, 8)), *((i, "on time") for i in (2, 4, 6))
    }


def test_tail_stats(spark, folder):
    got = reports.attach_tail_stats(spark, folder).select("leg_id", "tail_num", "rate", "support")
    assert rows(got) == {(i, "A", 0.5, 7) for i in (1, 2, 3, 4, 5, 6, 8)}


def test_cleaning_names_the_first_failure(spark, folder):
    assert rows(reports.clean_flights(spark, folder)) == {
        (1, True, None), (2, True, None), (8, True, None),
        (3, False, "no_arrival_time"), (4, False, "cancelled"), (5, False, "unlabelled"),
        (6, False, "missing_value"),
    }


def test_model_table(spark, folder):
    def row(leg_id, late, block):
        return (leg_id, late, 5, 4, "ZZ", "others", "others", "XAA", "YBB", "0", "0800-0859", block, 500)

    want = [row(1, 1, "0900-0959"), row(2, 0, "0001-0559"), row(8, 1, "0900-0959")]
    got = reports.model_table(spark, folder)
    assert got.columns == ["leg_id", *flights.MODEL_COLUMNS]
    assert rows(got) == set(want)
    assert [tuple(r) for r in reports.model_table_preview(spark, folder).collect()] == want


def test_codes_and_vectors(spark):
    df = spark.createDataFrame([(x, float(i)) for i, x in enumerate("cbabcab")], "c string, n double")
    codes = model.fit_category_codes(df, ["c"])
    assert {(r.level, r.code) for r in codes.collect()} == {("b", 0), ("a", 1), ("c", 2)}
    new = spark.createDataFrame([("a", 7.0), ("z", 8.0)], df.schema)
    packed = model.with_features(model.encode_categories(new, codes, ["c"]), ["c_index", "n"])
    assert {r.c: r.features.toArray().tolist() for r in packed.collect()} == {"a": [1.0, 7.0], "z": [3.0, 8.0]}


def test_distinct_levels(spark, folder):
    # Tail B is seen late only, so its leg goes; the other seven stay, under names that are extreme.
    assert rows(reports.distinct_levels(spark, folder)) == {
        ("tail_number", "others", 7), ("flight_number", "others", 7),
        ("origin_airport", "XAA", 7), ("destination_airport", "YBB", 7),
    }


def test_a_merge_goes_on_with_newer_rows(spark, tmp_path):
    feed = spark.createDataFrame(LEGS, SCHEMA)
    # The second call must not read what was loaded before: here, those rows are gone.
    later = [leg(1, 0, hour=5), leg(20, 1, hour=6)]
    for name, df in (("a", feed), ("b", spark.createDataFrame(later, SCHEMA))):
        df.write.parquet(f"{tmp_path}/{name}/flight_legs.parquet")
    state = str(tmp_path / "state")
    first = rows(reports.incremental_leg_merge(spark, f"{tmp_path}/a", folder=state).select("leg_id", "arr_del15"))
    assert first == {(1, 1), (2, 0), (3, 1), (4, 0), (5, None), (6, 0), (7, 1), (8, 1)}
    for _ in range(2):
        again = reports.incremental_leg_merge(spark, f"{tmp_path}/b", folder=state).select("leg_id", "arr_del15")
        assert rows(again) == first - {(1, 1)} | {(1, 0), (20, 1)}


def export_line(tail="A", arrival="0930", late="0", cancelled="0", distance="500"):
    return f"5,4,ZZ,1,ZZ,{tail},10,1,11,XAA,2,22,YBB,0800,0,0800-0859,{arrival},{late},{cancelled},0,{distance},"


def test_the_whole_job_counts_its_rows(spark, tmp_path):
    """The counts of the job from raw lines to a tested forest, with its draws made again in Python."""
    lines = ["DAY_OF_MONTH," * 21] + [export_line(late=str(i % 2)) for i in range(60)]
    lines += [export_line(tail="B", late="1")]  # one class only
    lines += [export_line(arrival=""), export_line(cancelled="1"), export_line(late=""), export_line(distance="")]
    lines += ["5,4,ZZ", "", "not a record"]
    table = [("f.csv", i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(table, "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/lines")
    got = run_from_export(spark, f"{tmp_path}/lines", ModelSettings(id_col="record_id", num_trees=2)).first()
    draw = lambda salt, i: int(hashlib.md5(f"{salt}:7:f.csv:{i}".encode()).hexdigest()[:8], 16) / 2**32
    sample = [i for i in range(1, 61) if (i - 1) % 2 or draw("sample", i) < 0.25]
    n_train = sum(draw("split", i) < 0.7 for i in sample)
    assert tuple(got)[:4] == (65, 60, n_train, len(sample) - n_train)
    assert got.tp + got.fn + got.tn + got.fp == got.n_test

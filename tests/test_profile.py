from latewing.operators.profile import (
    class_counts,
    label_distribution,
    level_coverage,
    rate_by,
    rate_profiles,
    value_counts,
)

ROWS = [
    ("A", 10, 1), ("A", 10, 0), ("A", 200, 0), ("B", 1000, 1), ("B", 1000, 1),
    (None, 200, 1), (None, 200, 0), ("C", None, 0), ("C", 30, None), ("a", 30, 2),
]
SCHEMA = "c string, n int, y int"


def test_rate_by_keeps_two_class_levels_in_level_order(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = [tuple(r) for r in rate_by(df, "c", "y").collect()]
    assert got == [(None, 1, 1, 0.5), ("A", 1, 2, 1 / 3)]
    nums = [tuple(r) for r in rate_by(df, "n", "y").collect()]
    assert nums == [(10, 1, 1, 0.5), (200, 1, 2, 1 / 3)]


def test_class_counts_cover_every_row(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r[0]: tuple(r[1:]) for r in class_counts(df, "c", "y").collect()}
    assert got == {"A": (1, 2, 0), "B": (2, 0, 0), None: (1, 1, 0), "C": (0, 1, 1), "a": (0, 0, 1)}
    assert sum(sum(v) for v in got.values()) == len(ROWS)


def test_label_distribution_always_two_rows(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r[0]: (r[1], r[2]) for r in label_distribution(df, "y").collect()}
    assert got == {"delay": (4, 0.5), "on time": (4, 0.5)}
    empty = spark.createDataFrame([("A", 1, None)], SCHEMA)
    assert {r[0]: (r[1], r[2]) for r in label_distribution(empty, "y").collect()} == {
        "delay": (0, None),
        "on time": (0, None),
    }


def test_value_counts_order(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = [tuple(r) for r in value_counts(df, "c").collect()]
    assert got == [("A", 3), (None, 2), ("B", 2), ("C", 2), ("a", 1)]


def test_rate_profiles_match_single_profiles(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    long = {(r[0], r[1]): tuple(r[2:]) for r in rate_profiles(df, ["c", "n"], "y").collect()}
    for col in ["c", "n"]:
        for r in rate_by(df, col, "y").collect():
            level = None if r[0] is None else str(r[0])
            assert long.pop((col, level)) == (r[1], r[2], r[3])
    assert not long


def test_level_coverage(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r[0]: tuple(r[1:]) for r in level_coverage(df, ["c"], "y").collect()}
    assert got == {"c": (5, 2, 10, 5)}

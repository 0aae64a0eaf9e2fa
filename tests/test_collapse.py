from pyspark.sql import functions as F

from latewing.operators.collapse import (
    Stage,
    apply_level_map,
    fit_level_map,
    level_map_cardinality,
    level_map_flow,
)

SCHEMA = "id bigint, y int, a string, b string"


def rows_for(level_a, level_b, pos, neg, other=0, start=0):
    out = []
    for i in range(pos):
        out.append((start + len(out), 1, level_a, level_b))
    for i in range(neg):
        out.append((start + len(out), 0, level_a, level_b))
    for i in range(other):
        out.append((start + len(out), None, level_a, level_b))
    return out


def build(spark):
    rows = []
    # a: 'hi' rate 0.5 support 4 -> kept; 'mid' rate exactly 0.2 -> others; 'one' only
    # positives -> dropped with its unlabelled row; null rate 0.5 -> kept as null;
    # a real level 'others' with an extreme rate merges with the bucket.
    rows += rows_for("hi", "x", 2, 2)
    rows += rows_for("mid", "x", 1, 4, start=100)
    rows += rows_for("one", "y", 2, 0, other=1, start=200)
    rows += rows_for(None, "y", 1, 1, start=300)
    rows += rows_for("others", "z", 3, 1, start=400)
    # b: 'y' is two-class over all rows but only 2 of its rows survive stage a.
    return spark.createDataFrame(rows, SCHEMA)


STAGES = [Stage("a", "a_out", 0.1, 0.2, 3), Stage("b", "b_out", 0.1, 0.2, 1)]


def test_collapse_rules(spark):
    df = build(spark)
    level_map = fit_level_map(df, STAGES, "y")
    fates = {(r["column"], r["level"]): (r["outcome"], r["support"]) for r in level_map.collect()}
    assert fates[("a", "hi")] == ("kept", 4)
    assert fates[("a", "mid")] == ("others", 5)
    assert fates[("a", "one")] == ("dropped", 3)
    assert fates[("a", None)] == ("others", 2)  # support 2 is not above 3
    assert fates[("a", "others")] == ("kept", 4)
    # Stage b sees only rows surviving stage a: y keeps the null-level rows only.
    assert fates[("b", "y")][1] == 2
    assert ("b", "y") in fates and fates[("b", "x")][1] == 9

    out = apply_level_map(df, level_map, STAGES)
    got = {r["id"]: (r["a_out"], r["b_out"]) for r in out.collect()}
    assert len(got) == 15  # 18 rows minus the 3 of the dropped level
    assert got[0][0] == "hi" and got[100][0] == "others" and got[400][0] == "others"
    assert all(i not in got for i in (200, 201, 202))
    assert set(out.columns) == set(df.columns) | {"a_out", "b_out"}


def test_unmatched_other_keeps_every_row(spark):
    df = build(spark)
    level_map = fit_level_map(df, STAGES, "y")
    fresh = spark.createDataFrame(
        [(1, None, "one", "x"), (2, None, "never", "w"), (3, None, None, None), (4, None, "hi", "x")],
        SCHEMA,
    )
    got = {r["id"]: (r["a_out"], r["b_out"]) for r in apply_level_map(fresh, level_map, STAGES, "other").collect()}
    assert got[1][0] == "others" and got[2] == ("others", "others") and got[3] == ("others", "others")
    assert got[4][0] == "hi"


def test_flow_and_cardinality_add_up(spark):
    df = build(spark)
    level_map = fit_level_map(df, STAGES, "y")
    flow = {r["column"]: r for r in level_map_flow(level_map).collect()}
    assert flow["a"]["n_in"] == 18
    for r in flow.values():
        assert r["n_in"] == r["n_dropped"] + r["n_named"] + r["n_others"]
    assert flow["b"]["n_in"] == flow["a"]["n_named"] + flow["a"]["n_others"]
    out = apply_level_map(df, level_map, STAGES)
    card = {r["column"]: (r["n_before"], r["n_after"]) for r in level_map_cardinality(level_map).collect()}
    assert card["a"] == (5, out.select("a_out").distinct().count())

import hashlib

from pyspark.sql import functions as F

from latewing.functions.columns import clock_time_valid, hash_draw, time_block, whole_number


def block_by_rule(t):
    if 1 <= t <= 559:
        return "0001-0559"
    if 600 <= t <= 2259 and t % 100 < 60:
        h = t // 100
        return f"{h:02d}00-{h:02d}59"
    if 2300 <= t <= 2400:
        return "2300-2400"
    return None


def test_time_block_matches_rule_for_every_clock_value(spark):
    df = spark.range(-5, 2600).select(F.col("id").cast("int").alias("t"))
    got = dict(df.select("t", time_block("t").alias("b")).collect())
    assert got == {t: block_by_rule(t) for t in range(-5, 2600)}
    assert sum(b is not None for b in got.values()) == 1680
    assert got[75] == "0001-0559" and got[2375] == "2300-2400" and got[860] is None


def test_clock_time_valid(spark):
    rows = spark.createDataFrame([(t,) for t in [0, 1, 59, 60, 860, 1275, 2400, 2401, 2460, 99999, None]], "t int")
    got = [r[0] for r in rows.select(clock_time_valid("t")).collect()]
    assert got == [False, True, True, False, False, False, True, False, False, False, None]


def test_whole_number_parsing(spark):
    texts = ["0605", " 812", "1.00", "0.00", "1.5", "abc", "NaN", "", "-3", "99999999999", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(whole_number("s")).collect()]
    assert got == [605, 812, 1, 0, None, None, None, None, -3, None, None]


def test_hash_draw_is_md5_prefix(spark):
    ids = [0, 1, 42, 123456789012345, -7]
    df = spark.createDataFrame([(i,) for i in ids], "leg_id bigint")
    got = [r[0] for r in df.select(hash_draw("leg_id", "split", 7)).collect()]
    want = [int(hashlib.md5(f"split:7:{i}".encode()).hexdigest()[:8], 16) / 2**32 for i in ids]
    assert got == want

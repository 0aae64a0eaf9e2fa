"""Reference SQL for the report jobs, in DuckDB's dialect.

Each constant states, in plain SQL over the tables registered as views under
their own names (``flight_legs``, ``open_legs``, ``ontime_csv``, ``carriers``,
``airports``), what one job returns. Tests run a job and its SQL over the same
small tables and compare the results. Jobs whose output depends on a trained
forest or on an estimate have no SQL here.
"""

from __future__ import annotations

# Current legs: per leg, the distinct rows carrying its greatest loaded_at; legs
# left with two or more such rows are in conflict and left out.
CURRENT_LEGS_CTE = """
WITH top_rows AS (
    SELECT DISTINCT * FROM flight_legs
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY leg_id)
),
cur AS (
    SELECT * FROM top_rows QUALIFY count(*) OVER (PARTITION BY leg_id) = 1
)
"""

# Hour block of an HHMM clock time, as the model buckets arrival times.
ARRIVAL_BLOCK_EXPR = """
CASE
    WHEN arr_time BETWEEN 1 AND 559 THEN '0001-0559'
    WHEN arr_time BETWEEN 600 AND 2259 AND arr_time % 100 < 60
        THEN lpad(CAST(arr_time // 100 AS VARCHAR), 2, '0') || '00-'
             || lpad(CAST(arr_time // 100 AS VARCHAR), 2, '0') || '59'
    WHEN arr_time BETWEEN 2300 AND 2400 THEN '2300-2400'
END"""

CURRENT_FLIGHT_LEGS = CURRENT_LEGS_CTE + "SELECT * FROM cur"

CURRENT_LEGS_NARROW = (
    CURRENT_LEGS_CTE
    + """SELECT leg_id, fl_date, op_unique_carrier, tail_num, arr_time, arr_del15, cancelled, loaded_at
FROM cur"""
)

DUPLICATE_LEG_REPORT = """
WITH raw AS (
    SELECT leg_id, count(*) AS n_rows, min(loaded_at) AS first_loaded_at,
           max(loaded_at) AS last_loaded_at
    FROM flight_legs GROUP BY leg_id HAVING count(*) >= 2
),
versions AS (SELECT DISTINCT * FROM flight_legs),
per_leg AS (
    SELECT leg_id, count(*) AS n_versions, max(loaded_at) AS top FROM versions GROUP BY leg_id
),
at_top AS (
    SELECT v.leg_id, count(*) AS n_top
    FROM versions v JOIN per_leg p ON v.leg_id = p.leg_id AND v.loaded_at = p.top
    GROUP BY v.leg_id
)
SELECT r.leg_id, r.n_rows, p.n_versions, r.first_loaded_at, r.last_loaded_at,
       t.n_top >= 2 AS conflict
FROM raw r JOIN per_leg p USING (leg_id) JOIN at_top t USING (leg_id)
"""

LATE_LEG_REPORT = """
SELECT fl_date, count(*) AS n_rows,
       count(*) FILTER (WHERE loaded_at > CAST(fl_date AS TIMESTAMP) + INTERVAL 7 DAY) AS n_late,
       max(epoch_us(loaded_at) - epoch_us(CAST(fl_date AS TIMESTAMP))) / 3600000000.0 AS max_lag_hours
FROM flight_legs GROUP BY fl_date
"""

LABEL_DISTRIBUTION = (
    CURRENT_LEGS_CTE
    + """,
t AS (
    SELECT count(*) FILTER (WHERE arr_del15 = 1) AS p, count(*) FILTER (WHERE arr_del15 = 0) AS q
    FROM cur
)
SELECT 'delay' AS class, p AS n, p / nullif(p + q, 0) AS share FROM t
UNION ALL
SELECT 'on time' AS class, q AS n, q / nullif(p + q, 0) AS share FROM t
"""
)

LABEL_SPLIT = (
    CURRENT_LEGS_CTE
    + """SELECT leg_id, CASE WHEN arr_del15 = 1 THEN 'delay' ELSE 'on time' END AS class
FROM cur WHERE arr_del15 IN (0, 1)"""
)

CLASS_COUNTS_BY_TAIL = (
    CURRENT_LEGS_CTE
    + """SELECT tail_num AS level,
       count(*) FILTER (WHERE arr_del15 = 1) AS n_pos,
       count(*) FILTER (WHERE arr_del15 = 0) AS n_neg,
       count(*) FILTER (WHERE arr_del15 IS NULL OR arr_del15 NOT IN (0, 1)) AS n_other
FROM cur GROUP BY tail_num"""
)

VALUE_COUNTS_BY_ORIGIN = (
    CURRENT_LEGS_CTE
    + """SELECT origin AS level, count(*) AS n FROM cur GROUP BY origin
ORDER BY n DESC, level ASC NULLS FIRST"""
)


def _rate_profile(column: str) -> str:
    """Two-class rate profile of one column of the current legs."""
    return (
        CURRENT_LEGS_CTE
        + f""",
counts AS (
    SELECT {column} AS level,
           count(*) FILTER (WHERE arr_del15 = 1) AS n_pos,
           count(*) FILTER (WHERE arr_del15 = 0) AS n_neg
    FROM cur GROUP BY {column}
)
SELECT level, n_pos, n_neg, n_pos / (n_pos + n_neg) AS rate
FROM counts WHERE n_pos > 0 AND n_neg > 0
ORDER BY level ASC NULLS FIRST"""
    )


DELAY_RATE_BY_DAY_OF_MONTH = _rate_profile("day_of_month")
DELAY_RATE_BY_DAY_OF_WEEK = _rate_profile("day_of_week")
DELAY_RATE_BY_CARRIER = _rate_profile("op_unique_carrier")
DELAY_RATE_BY_TAIL_NUMBER = _rate_profile("tail_num")
DELAY_RATE_BY_FLIGHT_NUMBER = _rate_profile("op_carrier_fl_num")
DELAY_RATE_BY_ORIGIN = _rate_profile("origin")
DELAY_RATE_BY_DESTINATION = _rate_profile("dest")
DELAY_RATE_BY_DEPARTURE_BLOCK = _rate_profile("dep_time_blk")
DELAY_RATE_BY_DEPARTURE_DELAY = _rate_profile("dep_del15")
DELAY_RATE_BY_ARRIVAL_TIME = _rate_profile("arr_time")
DELAY_RATE_BY_DIVERTED = _rate_profile("diverted")
DELAY_RATE_BY_DISTANCE = _rate_profile("distance")

# The twelve profiled attributes, in report order.
PROFILED = [
    "day_of_month", "day_of_week", "op_unique_carrier", "tail_num", "op_carrier_fl_num",
    "origin", "dest", "dep_time_blk", "dep_del15", "arr_time", "diverted", "distance",
]

DELAY_RATE_PROFILES = (
    CURRENT_LEGS_CTE
    + ",\nlong AS (\n"
    + "\n    UNION ALL\n".join(
        f"    SELECT '{c}' AS attribute, CAST({c} AS VARCHAR) AS level, arr_del15 FROM cur"
        for c in PROFILED
    )
    + """
),
counts AS (
    SELECT attribute, level,
           count(*) FILTER (WHERE arr_del15 = 1) AS n_pos,
           count(*) FILTER (WHERE arr_del15 = 0) AS n_neg
    FROM long GROUP BY attribute, level
)
SELECT attribute, level, n_pos, n_neg, n_pos / (n_pos + n_neg) AS rate
FROM counts WHERE n_pos > 0 AND n_neg > 0"""
)

DELAY_RATE_BY_ARRIVAL_BLOCK = (
    CURRENT_LEGS_CTE
    + f""",
counts AS (
    SELECT {ARRIVAL_BLOCK_EXPR} AS level,
           count(*) FILTER (WHERE arr_del15 = 1) AS n_pos,
           count(*) FILTER (WHERE arr_del15 = 0) AS n_neg
    FROM cur WHERE arr_time IS NOT NULL GROUP BY 1
)
SELECT level, n_pos, n_neg, n_pos / (n_pos + n_neg) AS rate
FROM counts WHERE n_pos > 0 AND n_neg > 0"""
)


def _group_rates(*keys: str) -> str:
    k = ", ".join(keys)
    return (
        CURRENT_LEGS_CTE
        + f""",
counts AS (
    SELECT {k}, count(*) AS n_legs,
           count(*) FILTER (WHERE arr_del15 = 1) AS n_pos,
           count(*) FILTER (WHERE arr_del15 = 0) AS n_neg
    FROM cur GROUP BY {k}
)
SELECT {k}, n_legs, n_pos, n_neg, n_pos / nullif(n_pos + n_neg, 0) AS rate FROM counts"""
    )


ROUTE_DELAY_RATES = _group_rates("origin", "dest")
CARRIER_ORIGIN_DELAY_RATES = _group_rates("op_unique_carrier", "origin")

DEPARTURE_ARRIVAL_CONTINGENCY = (
    CURRENT_LEGS_CTE + "SELECT dep_del15, arr_del15, count(*) AS n FROM cur GROUP BY dep_del15, arr_del15"
)

TWO_CLASS_LEVELS = (
    CURRENT_LEGS_CTE
    + """,
long AS (
    SELECT 'tail_num' AS col, tail_num AS level, arr_del15 FROM cur
    UNION ALL SELECT 'op_carrier_fl_num', op_carrier_fl_num, arr_del15 FROM cur
    UNION ALL SELECT 'origin', origin, arr_del15 FROM cur
    UNION ALL SELECT 'dest', dest, arr_del15 FROM cur
),
per_level AS (
    SELECT col, level, count(*) AS n,
           count(*) FILTER (WHERE arr_del15 = 1) AS p, count(*) FILTER (WHERE arr_del15 = 0) AS q
    FROM long GROUP BY col, level
)
SELECT col AS "column", count(*) AS n_levels,
       count(*) FILTER (WHERE p > 0 AND q > 0) AS n_two_class,
       CAST(sum(n) AS BIGINT) AS n_legs,
       CAST(coalesce(sum(n) FILTER (WHERE p > 0 AND q > 0), 0) AS BIGINT) AS n_legs_two_class
FROM per_level GROUP BY col"""
)

DAILY_OPERATIONS_SUMMARY = (
    CURRENT_LEGS_CTE
    + """,
counts AS (
    SELECT fl_date, count(*) AS n_legs,
           count(*) FILTER (WHERE cancelled = 1) AS n_cancelled,
           count(*) FILTER (WHERE diverted = 1) AS n_diverted,
           count(*) FILTER (WHERE arr_del15 = 1) AS n_pos,
           count(*) FILTER (WHERE arr_del15 = 0) AS n_neg
    FROM cur GROUP BY fl_date
)
SELECT *, n_pos / nullif(n_pos + n_neg, 0) AS rate FROM counts"""
)

CARRIER_ROLLING_DELAY_RATE = (
    CURRENT_LEGS_CTE
    + """,
daily AS (
    SELECT op_unique_carrier, fl_date,
           count(*) FILTER (WHERE arr_del15 = 1) AS p, count(*) FILTER (WHERE arr_del15 = 0) AS q
    FROM cur WHERE op_unique_carrier IS NOT NULL GROUP BY op_unique_carrier, fl_date
),
rolled AS (
    SELECT a.op_unique_carrier, a.fl_date,
           CAST(sum(b.p) AS BIGINT) AS n_pos, CAST(sum(b.q) AS BIGINT) AS n_neg
    FROM daily a JOIN daily b
      ON a.op_unique_carrier = b.op_unique_carrier
     AND b.fl_date BETWEEN a.fl_date - 6 AND a.fl_date
    GROUP BY a.op_unique_carrier, a.fl_date
)
SELECT *, n_pos / nullif(n_pos + n_neg, 0) AS rate FROM rolled"""
)

CARRIER_CODE_CONSISTENCY = (
    CURRENT_LEGS_CTE
    + """,
pairs AS (
    SELECT op_unique_carrier, op_carrier_airline_id, count(*) AS n_legs
    FROM cur GROUP BY op_unique_carrier, op_carrier_airline_id
)
SELECT p.*, EXISTS (
    SELECT 1 FROM carriers c
    WHERE c.carrier_code = p.op_unique_carrier AND c.airline_id = p.op_carrier_airline_id
) AS listed
FROM pairs p"""
)

AIRPORT_CODE_CONSISTENCY = (
    CURRENT_LEGS_CTE
    + """,
roles AS (
    SELECT 'origin' AS role, origin AS code, origin_airport_id AS airport_id,
           origin_airport_seq_id AS airport_seq_id, fl_date FROM cur
    UNION ALL
    SELECT 'dest', dest, dest_airport_id, dest_airport_seq_id, fl_date FROM cur
),
flagged AS (
    SELECT r.*, NOT EXISTS (
        SELECT 1 FROM airports a
        WHERE a.airport_seq_id = r.airport_seq_id AND a.airport_id = r.airport_id
          AND a.code = r.code AND a.valid_from <= r.fl_date
          AND (a.valid_to IS NULL OR r.fl_date <= a.valid_to)
    ) AS miss
    FROM roles r
)
SELECT role, code, airport_id, airport_seq_id, count(*) AS n_legs,
       count(*) FILTER (WHERE miss) AS n_unmatched
FROM flagged GROUP BY role, code, airport_id, airport_seq_id"""
)

ENRICH_LEGS_WITH_LOOKUPS = (
    CURRENT_LEGS_CTE
    + """SELECT c.leg_id, c.op_unique_carrier,
       regexp_replace(k.carrier_name, '^\\s+|\\s+$', '', 'g') AS carrier_name,
       c.origin, o.display_name AS origin_name, c.dest, d.display_name AS dest_name
FROM cur c
LEFT JOIN carriers k ON k.carrier_code = c.op_unique_carrier
LEFT JOIN airports o ON o.airport_seq_id = c.origin_airport_seq_id
LEFT JOIN airports d ON d.airport_seq_id = c.dest_airport_seq_id"""
)


def _clock_counts(column: str) -> str:
    valid = f"({column} BETWEEN 1 AND 2400 AND {column} % 100 < 60)"
    return f"""SELECT '{column}' AS "column",
       count(*) FILTER (WHERE {column} IS NULL) AS n_null,
       count(*) FILTER (WHERE {valid}) AS n_valid,
       count(*) FILTER (WHERE {column} IS NOT NULL AND NOT {valid}) AS n_invalid,
       count(*) FILTER (WHERE cancelled = 1 AND {column} IS NOT NULL) AS cancelled_with_time
FROM cur"""


CLOCK_TIME_VALIDATION = (
    CURRENT_LEGS_CTE + _clock_counts("dep_time") + "\nUNION ALL\n" + _clock_counts("arr_time")
)

# Normal form of a code: white space trimmed at both ends, letters upper-cased.
_TRIM_UPPER = "upper(regexp_replace(variant, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'))"

CODE_VARIANTS = (
    CURRENT_LEGS_CTE
    + f""",
tails AS (
    SELECT 'tail_num' AS "column", tail_num AS variant, count(*) AS n_legs
    FROM cur WHERE tail_num IS NOT NULL GROUP BY tail_num
),
flight_numbers AS (
    SELECT 'op_carrier_fl_num' AS "column", op_carrier_fl_num AS variant, count(*) AS n_legs
    FROM cur WHERE op_carrier_fl_num IS NOT NULL GROUP BY op_carrier_fl_num
),
normal AS (
    SELECT "column", variant, {_TRIM_UPPER} AS normal, n_legs FROM tails
    UNION ALL
    SELECT "column", variant,
           CASE WHEN {_TRIM_UPPER} <> '' AND ltrim({_TRIM_UPPER}, '0') = '' THEN '0'
                ELSE ltrim({_TRIM_UPPER}, '0') END,
           n_legs
    FROM flight_numbers
)
SELECT "column", variant, normal, n_legs FROM normal
QUALIFY count(*) OVER (PARTITION BY "column", normal) >= 2"""
)

ROUTE_DISTANCE_CONSISTENCY = (
    CURRENT_LEGS_CTE
    + """,
per_value AS (
    SELECT origin, dest, distance, count(*) AS n
    FROM cur WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest, distance
),
modal AS (
    SELECT origin, dest, distance AS modal_distance FROM per_value
    WHERE distance BETWEEN 1 AND 6000
    QUALIFY row_number() OVER (PARTITION BY origin, dest ORDER BY n DESC, distance ASC) = 1
),
spread AS (
    SELECT origin, dest, CAST(sum(n) AS BIGINT) AS n_legs,
           CAST(coalesce(sum(n) FILTER (WHERE distance IS NULL), 0) AS BIGINT) AS n_null,
           CAST(coalesce(sum(n) FILTER (WHERE distance < 1 OR distance > 6000), 0) AS BIGINT) AS n_invalid,
           count(*) FILTER (WHERE distance BETWEEN 1 AND 6000) AS n_distinct
    FROM per_value GROUP BY origin, dest
)
SELECT s.origin, s.dest, s.n_legs, s.n_null, s.n_invalid, s.n_distinct, m.modal_distance,
       s.n_distinct = 1 AND s.n_invalid = 0 AS consistent
FROM spread s LEFT JOIN modal m USING (origin, dest)"""
)

ARRIVAL_TIME_BLOCK = (
    CURRENT_LEGS_CTE
    + f"SELECT leg_id, arr_time, {ARRIVAL_BLOCK_EXPR} AS arrival_time_block\nFROM cur WHERE arr_time IS NOT NULL"
)

TAIL_STATS_CTE = """,
tail_stats AS (
    SELECT tail_num AS level,
           count(*) FILTER (WHERE arr_del15 = 1) AS p, count(*) FILTER (WHERE arr_del15 = 0) AS q,
           count(*) AS support
    FROM cur GROUP BY tail_num
)
"""

LEVEL_STATS_TAIL_NUMBER = (
    CURRENT_LEGS_CTE
    + TAIL_STATS_CTE
    + "SELECT level, p / (p + q) AS rate, support FROM tail_stats WHERE p > 0 AND q > 0"
)

ATTACH_TAIL_STATS = (
    CURRENT_LEGS_CTE
    + TAIL_STATS_CTE
    + """SELECT c.leg_id, c.tail_num, s.p / (s.p + s.q) AS rate, s.support
FROM cur c JOIN tail_stats s ON c.tail_num IS NOT DISTINCT FROM s.level
WHERE s.p > 0 AND s.q > 0"""
)


def _rates_over(source: str, column: str, name: str) -> str:
    return f"""{name} AS (
    SELECT {column} AS v,
           count(*) FILTER (WHERE arr_del15 = 1) AS p, count(*) FILTER (WHERE arr_del15 = 0) AS q
    FROM {source} GROUP BY {column}
)"""


def _support_over(source: str, column: str, name: str) -> str:
    return f"{name} AS (SELECT {column} AS v, count(*) AS s FROM {source} GROUP BY {column})"


def _collapse_chain(base: str) -> str:
    """CTEs s1..s4: the four collapses applied in order to the rows of ``base``.

    Rates come from ``base`` (all rows, before any collapse); supports from each
    stage's input. Also defines r1..r4 (rates) and u1..u4 (supports).
    """
    return f""",
{_rates_over(base, 'tail_num', 'r1')},
{_support_over(base, 'tail_num', 'u1')},
s1 AS (
    SELECT b.*, CASE WHEN (r.p / (r.p + r.q) > 0.2 OR r.p / (r.p + r.q) < 0.05) AND u.s > 150
                     THEN b.tail_num ELSE 'others' END AS tail_number
    FROM {base} b
    JOIN r1 r ON b.tail_num IS NOT DISTINCT FROM r.v
    JOIN u1 u ON b.tail_num IS NOT DISTINCT FROM u.v
    WHERE r.p > 0 AND r.q > 0
),
{_rates_over(base, 'op_carrier_fl_num', 'r2')},
{_support_over('s1', 'op_carrier_fl_num', 'u2')},
s2 AS (
    SELECT b.*, CASE WHEN (r.p / (r.p + r.q) > 0.2 OR r.p / (r.p + r.q) < 0.05) AND u.s > 150
                     THEN b.op_carrier_fl_num ELSE 'others' END AS flight_number
    FROM s1 b
    JOIN r2 r ON b.op_carrier_fl_num IS NOT DISTINCT FROM r.v
    JOIN u2 u ON b.op_carrier_fl_num IS NOT DISTINCT FROM u.v
    WHERE r.p > 0 AND r.q > 0
),
{_rates_over(base, 'origin', 'r3')},
{_support_over('s2', 'origin', 'u3')},
s3 AS (
    SELECT b.*, CASE WHEN r.p / (r.p + r.q) > 0.2 OR r.p / (r.p + r.q) < 0.1
                     THEN b.origin ELSE 'others' END AS origin_airport
    FROM s2 b JOIN r3 r ON b.origin IS NOT DISTINCT FROM r.v
    WHERE r.p > 0 AND r.q > 0
),
{_rates_over(base, 'dest', 'r4')},
{_support_over('s3', 'dest', 'u4')},
s4 AS (
    SELECT b.*, CASE WHEN r.p / (r.p + r.q) > 0.2 OR r.p / (r.p + r.q) < 0.1
                     THEN b.dest ELSE 'others' END AS destination_airport
    FROM s3 b JOIN r4 r ON b.dest IS NOT DISTINCT FROM r.v
    WHERE r.p > 0 AND r.q > 0
)
"""


COLLAPSE_CHAIN = CURRENT_LEGS_CTE + _collapse_chain("cur")

COLLAPSE_TAIL_NUMBER = COLLAPSE_CHAIN + "SELECT leg_id, tail_number FROM s1"
COLLAPSE_FLIGHT_NUMBER = COLLAPSE_CHAIN + "SELECT leg_id, flight_number FROM s2"
COLLAPSE_ORIGIN = COLLAPSE_CHAIN + "SELECT leg_id, origin_airport FROM s3"
COLLAPSE_DESTINATION = COLLAPSE_CHAIN + "SELECT leg_id, destination_airport FROM s4"
COLLAPSE_ALL = (
    COLLAPSE_CHAIN
    + "SELECT leg_id, tail_number, flight_number, origin_airport, destination_airport FROM s4"
)


def _level_map_rows(column: str, rates: str, supports: str, keep: str) -> str:
    two = "(r.p > 0 AND r.q > 0)"
    rate = f"CASE WHEN {two} THEN r.p / (r.p + r.q) END"
    return f"""SELECT '{column}' AS "column", u.v AS level, {rate} AS rate, u.s AS support,
       CASE WHEN NOT {two} THEN 'dropped' WHEN {keep} THEN 'kept' ELSE 'others' END AS outcome
FROM {supports} u JOIN {rates} r ON u.v IS NOT DISTINCT FROM r.v"""


_RATE = "r.p / (r.p + r.q)"

COLLAPSE_LEVEL_MAP = (
    COLLAPSE_CHAIN
    + ",\n"
    + _support_over("s2", "origin", "u3_in")
    + ",\n"
    + _support_over("s3", "dest", "u4_in")
    + "\n"
    + "\nUNION ALL\n".join(
        [
            _level_map_rows("tail_num", "r1", "u1", f"({_RATE} > 0.2 OR {_RATE} < 0.05) AND u.s > 150"),
            _level_map_rows(
                "op_carrier_fl_num", "r2", "u2", f"({_RATE} > 0.2 OR {_RATE} < 0.05) AND u.s > 150"
            ),
            _level_map_rows("origin", "r3", "u3_in", f"({_RATE} > 0.2 OR {_RATE} < 0.1)"),
            _level_map_rows("dest", "r4", "u4_in", f"({_RATE} > 0.2 OR {_RATE} < 0.1)"),
        ]
    )
)


def _distinct_count(source: str, column: str) -> str:
    return f"(SELECT count(*) FROM (SELECT DISTINCT {column} FROM {source}))"


CARDINALITY_REPORT = (
    COLLAPSE_CHAIN
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{col}' AS \"column\", {_distinct_count(src_in, col)} AS n_before, "
        f"{_distinct_count(src_out, out)} AS n_after"
        for col, src_in, src_out, out in [
            ("tail_num", "cur", "s1", "tail_number"),
            ("op_carrier_fl_num", "s1", "s2", "flight_number"),
            ("origin", "s2", "s3", "origin_airport"),
            ("dest", "s3", "s4", "destination_airport"),
        ]
    )
)


def _flow(col: str, src_in: str, src_out: str, out: str) -> str:
    n_in = f"(SELECT count(*) FROM {src_in})"
    n_out = f"(SELECT count(*) FROM {src_out})"
    n_others = f"(SELECT count(*) FROM {src_out} WHERE {out} = 'others')"
    return (
        f"SELECT '{col}' AS \"column\", {n_in} AS n_in, {n_in} - {n_out} AS n_dropped, "
        f"{n_out} - {n_others} AS n_named, {n_others} AS n_others"
    )


COLLAPSE_DROPPED_LEGS = (
    COLLAPSE_CHAIN
    + "\n"
    + "\nUNION ALL\n".join(
        [
            _flow("tail_num", "cur", "s1", "tail_number"),
            _flow("op_carrier_fl_num", "s1", "s2", "flight_number"),
            _flow("origin", "s2", "s3", "origin_airport"),
            _flow("dest", "s3", "s4", "destination_airport"),
        ]
    )
)

DISTINCT_LEVELS = (
    COLLAPSE_CHAIN
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", {c} AS level, count(*) AS n_legs FROM s4 GROUP BY {c}"
        for c in ["tail_number", "flight_number", "origin_airport", "destination_airport"]
    )
)

COLLAPSE_THRESHOLD_SWEEP = (
    CURRENT_LEGS_CTE
    + TAIL_STATS_CTE
    + """,
levels AS (
    SELECT CASE WHEN p > 0 AND q > 0 THEN p / (p + q) END AS rate, support FROM tail_stats
),
grid AS (
    SELECT CAST(l.low AS DOUBLE) AS low, CAST(h.high AS DOUBLE) AS high,
           CAST(m.min_support AS BIGINT) AS min_support
    FROM (VALUES (0.05), (0.1)) l(low), (VALUES (0.2), (0.3)) h(high),
         (VALUES (0), (50), (150)) m(min_support)
),
judged AS (
    SELECT g.low, g.high, g.min_support, v.support, v.rate IS NOT NULL AS two,
           v.rate IS NOT NULL AND (v.rate > g.high OR v.rate < g.low)
               AND v.support > g.min_support AS keep
    FROM grid g, levels v
)
SELECT low, high, min_support,
       count(*) FILTER (WHERE keep) AS n_named_levels,
       CAST(coalesce(sum(support) FILTER (WHERE keep), 0) AS BIGINT) AS n_named_legs,
       CAST(coalesce(sum(support) FILTER (WHERE two AND NOT keep), 0) AS BIGINT) AS n_others_legs,
       CAST(coalesce(sum(support) FILTER (WHERE NOT two), 0) AS BIGINT) AS n_dropped_legs
FROM judged GROUP BY low, high, min_support"""
)


def _draw(salt: str, id_expr: str = "leg_id") -> str:
    """Uniform draw in [0, 1) from the MD5 of '<salt>:7:<id>'."""
    return (
        f"CAST(('0x' || substr(md5('{salt}:7:' || CAST({id_expr} AS VARCHAR)), 1, 8)) AS UBIGINT)"
        " / 4294967296.0"
    )


COLLAPSE_FIT_TRAIN_APPLY_TEST = (
    CURRENT_LEGS_CTE
    + f""",
train AS (SELECT * FROM cur WHERE {_draw('split')} < 0.7),
test AS (SELECT * FROM cur WHERE {_draw('split')} >= 0.7)
"""
    + _collapse_chain("train")
    + f""",
{_support_over('s2', 'origin', 'u3_in')},
{_support_over('s3', 'dest', 'u4_in')},
kept AS (
    SELECT 'tail_num' AS col, u.v FROM u1 u JOIN r1 r ON u.v IS NOT DISTINCT FROM r.v
    WHERE r.p > 0 AND r.q > 0 AND ({_RATE} > 0.2 OR {_RATE} < 0.05) AND u.s > 150
    UNION ALL
    SELECT 'op_carrier_fl_num', u.v FROM u2 u JOIN r2 r ON u.v IS NOT DISTINCT FROM r.v
    WHERE r.p > 0 AND r.q > 0 AND ({_RATE} > 0.2 OR {_RATE} < 0.05) AND u.s > 150
    UNION ALL
    SELECT 'origin', u.v FROM u3_in u JOIN r3 r ON u.v IS NOT DISTINCT FROM r.v
    WHERE r.p > 0 AND r.q > 0 AND ({_RATE} > 0.2 OR {_RATE} < 0.1)
    UNION ALL
    SELECT 'dest', u.v FROM u4_in u JOIN r4 r ON u.v IS NOT DISTINCT FROM r.v
    WHERE r.p > 0 AND r.q > 0 AND ({_RATE} > 0.2 OR {_RATE} < 0.1)
)
SELECT t.leg_id,
       CASE WHEN EXISTS (SELECT 1 FROM kept WHERE col = 'tail_num' AND v IS NOT DISTINCT FROM t.tail_num)
            THEN t.tail_num ELSE 'others' END AS tail_number,
       CASE WHEN EXISTS (SELECT 1 FROM kept WHERE col = 'op_carrier_fl_num' AND v IS NOT DISTINCT FROM t.op_carrier_fl_num)
            THEN t.op_carrier_fl_num ELSE 'others' END AS flight_number,
       CASE WHEN EXISTS (SELECT 1 FROM kept WHERE col = 'origin' AND v IS NOT DISTINCT FROM t.origin)
            THEN t.origin ELSE 'others' END AS origin_airport,
       CASE WHEN EXISTS (SELECT 1 FROM kept WHERE col = 'dest' AND v IS NOT DISTINCT FROM t.dest)
            THEN t.dest ELSE 'others' END AS destination_airport
FROM test t"""
)

_CLEAN_REASON = """CASE
    WHEN arr_time IS NULL THEN 'no_arrival_time'
    WHEN cancelled IS NULL OR cancelled <> 0 THEN 'cancelled'
    WHEN arr_del15 IS NULL OR arr_del15 NOT IN (0, 1) THEN 'unlabelled'
    WHEN day_of_month IS NULL OR day_of_week IS NULL OR op_unique_carrier IS NULL
      OR op_carrier_airline_id IS NULL OR tail_number IS NULL OR flight_number IS NULL
      OR origin_airport IS NULL OR destination_airport IS NULL OR dep_del15 IS NULL
      OR dep_time_blk IS NULL OR distance IS NULL THEN 'missing_value'
END"""

CLEAN_FLIGHTS = (
    COLLAPSE_CHAIN
    + f"SELECT leg_id, ({_CLEAN_REASON}) IS NULL AS kept, {_CLEAN_REASON} AS reason FROM s4"
)

_MODEL_ROWS = f""",
model_rows AS (
    SELECT leg_id, arr_del15 AS label, day_of_month, day_of_week, op_unique_carrier AS carrier,
           tail_number, flight_number, origin_airport, destination_airport,
           CAST(dep_del15 AS VARCHAR) AS departure_delay, dep_time_blk AS departure_time_block,
           {ARRIVAL_BLOCK_EXPR} AS arrival_time_block, distance
    FROM s4 WHERE ({_CLEAN_REASON}) IS NULL
)
"""

MODEL_TABLE = COLLAPSE_CHAIN + _MODEL_ROWS + "SELECT * FROM model_rows"
MODEL_TABLE_PREVIEW = COLLAPSE_CHAIN + _MODEL_ROWS + "SELECT * FROM model_rows ORDER BY leg_id LIMIT 10"

_SAMPLE = f""",
sampled AS (
    SELECT * FROM model_rows
    WHERE label = 1 OR (label = 0 AND {_draw('sample')} < 0.25)
),
split_rows AS (
    SELECT *, CASE WHEN {_draw('split')} < 0.7 THEN 'train' ELSE 'test' END AS split FROM sampled
)
"""

STRATIFIED_SAMPLE = COLLAPSE_CHAIN + _MODEL_ROWS + _SAMPLE + "SELECT leg_id, label FROM sampled"
TRAIN_TEST_SPLIT = COLLAPSE_CHAIN + _MODEL_ROWS + _SAMPLE + "SELECT leg_id, label, split FROM split_rows"

CATEGORICAL = [
    "carrier", "tail_number", "flight_number", "origin_airport", "destination_airport",
    "departure_delay", "departure_time_block", "arrival_time_block",
]

_CODES = (
    ",\nlong AS (\n"
    + "\n    UNION ALL\n".join(
        f"    SELECT '{c}' AS col, {c} AS level FROM split_rows WHERE split = 'train'"
        for c in CATEGORICAL
    )
    + """
),
codes AS (
    SELECT col, level, count(*) AS n,
           CAST(row_number() OVER (PARTITION BY col ORDER BY count(*) DESC, level ASC) - 1 AS INTEGER) AS code
    FROM long WHERE level IS NOT NULL GROUP BY col, level
),
sizes AS (SELECT col, count(*) AS k FROM codes GROUP BY col)
"""
)

STRING_INDEX = (
    COLLAPSE_CHAIN + _MODEL_ROWS + _SAMPLE + _CODES
    + 'SELECT col AS "column", level, n, code FROM codes'
)


def _code_of(c: str) -> str:
    return (
        f"CAST(coalesce((SELECT code FROM codes WHERE col = '{c}' AND level = r.{c}), "
        f"(SELECT k FROM sizes WHERE col = '{c}'), 0) AS DOUBLE) AS {c}_index"
    )


FEATURE_VECTORS = (
    COLLAPSE_CHAIN + _MODEL_ROWS + _SAMPLE + _CODES
    + "SELECT r.leg_id, r.split, r.label,\n       "
    + ",\n       ".join(_code_of(c) for c in CATEGORICAL)
    + """,
       CAST(r.day_of_month AS DOUBLE) AS day_of_month, CAST(r.day_of_week AS DOUBLE) AS day_of_week,
       CAST(r.distance AS DOUBLE) AS distance
FROM split_rows r"""
)

ONTIME_CSV_HEADER = """
WITH head AS (
    SELECT file_name, string_split(regexp_replace(line, '\\r$', ''), ',') AS names
    FROM ontime_csv WHERE line_no = 0
),
fields AS (
    SELECT file_name, names, generate_subscripts(names, 1) AS i FROM head
)
SELECT file_name, CAST(i - 1 AS INTEGER) AS position, names[i] AS name
FROM fields
WHERE NOT (i = len(names) AND names[i] = '')
"""

# Daily counts per carrier from the feed, rows loaded over seven days after the
# flight date set aside, the rest reduced to current legs among themselves.
STREAMING_DAILY_CARRIER_RATES = """
WITH flagged AS (
    SELECT *, loaded_at > CAST(fl_date AS TIMESTAMP) + INTERVAL 7 DAY AS too_late FROM flight_legs
),
groups AS (
    SELECT fl_date, op_unique_carrier, count(*) FILTER (WHERE too_late) AS n_too_late
    FROM flagged GROUP BY fl_date, op_unique_carrier
),
top_rows AS (
    SELECT DISTINCT * EXCLUDE (too_late) FROM flagged WHERE NOT too_late
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY leg_id)
),
cur AS (SELECT * FROM top_rows QUALIFY count(*) OVER (PARTITION BY leg_id) = 1),
counts AS (
    SELECT fl_date, op_unique_carrier,
           count(*) FILTER (WHERE arr_del15 = 1) AS p, count(*) FILTER (WHERE arr_del15 = 0) AS q
    FROM cur GROUP BY fl_date, op_unique_carrier
)
SELECT g.fl_date, g.op_unique_carrier,
       coalesce(c.p, 0) AS n_pos, coalesce(c.q, 0) AS n_neg,
       coalesce(c.p, 0) / nullif(coalesce(c.p, 0) + coalesce(c.q, 0), 0) AS rate,
       g.n_too_late
FROM groups g LEFT JOIN counts c
  ON g.fl_date = c.fl_date AND g.op_unique_carrier IS NOT DISTINCT FROM c.op_unique_carrier
"""


# ---------------------------------------------------------------- what was known when, and what followed


def _current_of(table: str, name: str) -> str:
    """The current legs of ``table`` as common table expressions ``<name>_top`` and ``name``."""
    return f"""{name}_top AS (
    SELECT DISTINCT * FROM {table} QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY leg_id)
),
{name} AS (SELECT * FROM {name}_top QUALIFY count(*) OVER (PARTITION BY leg_id) = 1)"""


def _history_join(column: str, name: str) -> str:
    return f"""LEFT JOIN (
    SELECT d, {column} AS v, count(*) AS n, avg(arr_del15) AS rate FROM known GROUP BY ALL
) {name} ON {name}.d = c.fl_date AND {name}.v IS NOT DISTINCT FROM c.{column}"""


_HISTORY = {"tail": "tail_num", "flight_number": "op_carrier_fl_num", "origin": "origin", "dest": "dest"}

# Every day's own reduction of all rows loaded before it.
LEG_HISTORY_FEATURES = (
    CURRENT_LEGS_CTE
    + """,
both_months AS (SELECT * FROM flight_legs UNION ALL BY NAME SELECT * FROM prior_legs),
loaded AS (
    SELECT DISTINCT d, b.* FROM (SELECT DISTINCT fl_date AS d FROM flight_legs) JOIN both_months b ON b.loaded_at < d
),
newest AS (SELECT * FROM loaded QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY d, leg_id)),
settled AS (SELECT * FROM newest QUALIFY count(*) OVER (PARTITION BY d, leg_id) = 1),
known AS (SELECT * FROM settled WHERE fl_date < d AND arr_del15 IN (0, 1))
SELECT c.leg_id, """
    + ", ".join(f"coalesce({n}_h.n, 0) AS {n}_n, {n}_h.rate AS {n}_rate" for n in _HISTORY)
    + "\nFROM cur c\n"
    + "\n".join(_history_join(column, f"{n}_h") for n, column in _HISTORY.items())
)

DAILY_RATES_AS_REPORTED = """
WITH grid AS (
    SELECT fl_date, CAST(unnest(generate_series(fl_date, last, INTERVAL 1 DAY)) AS DATE) AS as_of
    FROM (SELECT DISTINCT fl_date FROM flight_legs),
         (SELECT CAST(max(loaded_at) AS DATE) AS last FROM flight_legs)
),
loaded AS (
    SELECT DISTINCT as_of, f.* FROM (SELECT DISTINCT as_of FROM grid) g
    JOIN flight_legs f ON CAST(f.loaded_at AS DATE) <= as_of
),
newest AS (SELECT * FROM loaded QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY as_of, leg_id)),
settled_legs AS (SELECT * FROM newest QUALIFY count(*) OVER (PARTITION BY as_of, leg_id) = 1),
counts AS (
    SELECT g.fl_date, g.as_of, count(s.leg_id) AS n_legs, count(*) FILTER (WHERE s.arr_del15 = 1) AS n_pos,
           count(*) FILTER (WHERE s.arr_del15 = 0) AS n_neg
    FROM grid g LEFT JOIN settled_legs s USING (fl_date, as_of) GROUP BY ALL
)
SELECT *, n_pos / nullif(n_pos + n_neg, 0) AS rate,
       NOT EXISTS (
           SELECT 1 FROM counts l WHERE l.fl_date = c.fl_date AND l.as_of > c.as_of
           AND (l.n_pos, l.n_neg) <> (c.n_pos, c.n_neg)
       ) AS settled
FROM counts c"""

LATE_RATE_CHANGE_BREAKDOWN = (
    "WITH "
    + _current_of("prior_legs", "old")
    + ",\n"
    + _current_of("flight_legs", "new")
    + ",\nlong AS (\n"
    + "\n    UNION ALL\n".join(
        f"    SELECT '{c}' AS attribute, CAST({c} AS VARCHAR) AS level, arr_del15 AS y, {month} AS month"
        f" FROM {table} WHERE arr_del15 IN (0, 1)"
        for c in PROFILED
        for month, table in ((0, "old"), (1, "new"))
    )
    + """
),
counts AS (
    SELECT attribute, level, count(*) FILTER (WHERE month = 0) AS n_before,
           count(*) FILTER (WHERE month = 0 AND y = 1) AS late_before,
           count(*) FILTER (WHERE month = 1) AS n_now, count(*) FILTER (WHERE month = 1 AND y = 1) AS late_now
    FROM long GROUP BY attribute, level
),
parts AS (
    SELECT *, coalesce(late_before / nullif(n_before, 0), late_now / n_now) AS r0,
           coalesce(late_now / nullif(n_now, 0), late_before / n_before) AS r1,
           n_before / (SELECT count(*) FROM old WHERE arr_del15 IN (0, 1)) AS s0,
           n_now / (SELECT count(*) FROM new WHERE arr_del15 IN (0, 1)) AS s1,
           ((SELECT avg(arr_del15) FROM old WHERE arr_del15 IN (0, 1))
            + (SELECT avg(arr_del15) FROM new WHERE arr_del15 IN (0, 1))) / 2 AS overall
    FROM counts
)
SELECT attribute, level, n_before, late_before, n_now, late_now,
       (s1 - s0) * ((r0 + r1) / 2 - overall) AS mix_effect, (r1 - r0) * (s0 + s1) / 2 AS rate_effect
FROM parts"""
)

# A late leg with an earlier clock time than scheduled left on the next day.
_DEPARTED = (
    CURRENT_LEGS_CTE
    + """,
gone AS (
    SELECT *, coalesce(dep_del15 = 1 AND dep_time < TRY_CAST(left(dep_time_blk, 4) AS INT), false) AS next_day,
           fl_date + to_minutes(CAST(dep_time // 100 * 60 + dep_time % 100 AS BIGINT)) + to_days(CAST(next_day AS INT)) AS left_at
    FROM cur WHERE cancelled IS DISTINCT FROM 1 AND dep_time BETWEEN 1 AND 2400 AND dep_time % 100 < 60
)"""
)

TAIL_ROTATION_DELAY_PROPAGATION = (
    _DEPARTED
    + """,
named AS (SELECT *, tail_num AS variant, """
    + _TRIM_UPPER
    + """ AS aircraft FROM gone),
pairs AS (
    SELECT aircraft, fl_date, arr_del15, lead(dep_del15) OVER (
        PARTITION BY aircraft, fl_date ORDER BY next_day, dep_time, leg_id) AS next_late
    FROM named WHERE aircraft <> ''
),
counts AS (
    SELECT aircraft, fl_date, count(*) AS n_legs,
           count(*) FILTER (WHERE arr_del15 = 1 AND next_late IN (0, 1)) AS n_late_arrivals,
           count(*) FILTER (WHERE arr_del15 = 1 AND next_late = 1) AS n_followed_late
    FROM pairs GROUP BY aircraft, fl_date
)
SELECT *, CASE WHEN n_late_arrivals > 0 THEN n_followed_late > 0 END AS propagated FROM counts"""
)

# Of two days' clock times, the arrival is the one that lies in the day from two hours before departure.
ORIGIN_RECENT_ARRIVALS = (
    _DEPARTED
    + """,
landed AS (
    SELECT leg_id, dest, arr_del15, landed_at FROM (
        SELECT leg_id, dest, arr_del15, left_at, unnest([
            CAST(fl_date + to_days(k) + to_minutes(CAST(arr_time // 100 * 60 + arr_time % 100 AS BIGINT)) AS TIMESTAMP)
            for k in [-2, -1, 0, 1, 2]
        ]) AS landed_at
        FROM gone WHERE arr_time BETWEEN 1 AND 2400 AND arr_time % 100 < 60
    ) WHERE landed_at >= left_at - INTERVAL 2 HOUR AND landed_at < left_at + INTERVAL 22 HOUR
)
SELECT g.leg_id, count(l.leg_id) AS n_arrivals, count(*) FILTER (WHERE l.arr_del15 = 1) AS n_late,
       n_late / nullif(n_arrivals, 0) AS late_share
FROM gone g LEFT JOIN landed l
  ON l.dest = g.origin AND l.leg_id <> g.leg_id AND l.landed_at >= g.left_at - INTERVAL 2 HOUR AND l.landed_at < g.left_at
GROUP BY g.leg_id"""
)

ASSOCIATED = [
    "day_of_month", "day_of_week", "op_unique_carrier", "op_carrier_airline_id", "op_carrier", "tail_num",
    "op_carrier_fl_num", "origin_airport_id", "origin_airport_seq_id", "origin", "dest_airport_id",
    "dest_airport_seq_id", "dest", "dep_time", "dep_del15", "dep_time_blk", "arr_time", "arr_del15", "cancelled",
    "diverted", "distance",
]


def _association(column: str, other: str) -> str:
    return f"""
SELECT '{column}' AS "column", '{other}' AS other, count(DISTINCT coalesce('=' || {column}, '')) AS r,
       count(DISTINCT coalesce('=' || {other}, '')) AS c, sum(1.0 * n / a / b) - 1 AS phi, sum(share) AS total
FROM (
    SELECT {column}, {other}, n * n AS n, n AS share, sum(n) OVER (PARTITION BY {column}) AS a,
           sum(n) OVER (PARTITION BY {other}) AS b
    FROM (SELECT {column}, {other}, count(*) AS n FROM labelled GROUP BY ALL)
)"""


ATTRIBUTE_ASSOCIATIONS = (
    CURRENT_LEGS_CTE
    + ",\nlabelled AS (SELECT * FROM cur WHERE arr_del15 IN (0, 1)),\npairs AS ("
    + "\nUNION ALL".join(_association(a, b) for i, a in enumerate(ASSOCIATED) for b in ASSOCIATED[i + 1 :])
    + """
),
parts AS (
    SELECT *, greatest(phi - (r - 1) * (c - 1) / (total - 1), 0) AS p,
           least(r - 1 - (r - 1) * (r - 1) / (total - 1), c - 1 - (c - 1) * (c - 1) / (total - 1)) AS m
    FROM pairs
)
SELECT "column", other, r, c, CASE WHEN m > 0 THEN CASE WHEN sqrt(p / m) < 0.00001 THEN 0 ELSE sqrt(p / m) END END AS association
FROM parts"""
)

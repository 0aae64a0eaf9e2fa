"""Scalar column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage code
generation and never start a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text matched by an integer field: optional spaces, an optional sign, digits, an
# optional fraction made of zeros only, optional spaces ("0605", " 812", "1.00").
WHOLE_NUMBER_PATTERN = r"^\s*([+-]?[0-9]+)(\.0*)?\s*$"
# Characters of whole-number text needing no pattern: digits, signs and the white
# space the pattern's \s matches (space, tab, line feed, vertical tab, form feed, CR).
PLAIN_CHARACTERS = "0123456789+- \t\n\x0b\x0c\r"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_positive(label: str | Column) -> Column:
    """True for the positive class (label 1); false or null otherwise."""
    return _col(label) == 1


def is_negative(label: str | Column) -> Column:
    """True for the negative class (label 0); false or null otherwise."""
    return _col(label) == 0


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def level_text(c: str | Column) -> Column:
    """A level rendered as text: integers in plain decimal, null kept null."""
    return _col(c).cast("string")


def hash_draw(id_text: str | Column, salt: str, seed: int = 7) -> Column:
    """A repeatable uniform draw in [0, 1) from the MD5 of '<salt>:<seed>:<id>'.

    The first eight hex digits of the digest are read as an unsigned 32-bit integer
    and divided by 2^32. The draw depends only on the id, never on partitioning or
    row order, so sampling and splitting are the same on any cluster layout.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), _col(id_text).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def time_block(hhmm: str | Column) -> Column:
    """Bucket an HHMM clock time into the hour block used as a category.

    1..559 gives '0001-0559'; HH00..HH59 for HH 06..22 gives 'HH00-HH59';
    2300..2400 gives '2300-2400'; anything else (0, negatives, minutes 60..99 in
    hours 06..22, above 2400, null) gives null.
    """
    t = _col(hhmm)
    hour = F.floor(t / 100).cast("int")
    return (
        F.when((t >= 1) & (t <= 559), F.lit("0001-0559"))
        .when(
            (t >= 600) & (t <= 2259) & (t % 100 < 60),
            F.format_string("%02d00-%02d59", hour, hour),
        )
        .when((t >= 2300) & (t <= 2400), F.lit("2300-2400"))
    )


def clock_time_valid(hhmm: str | Column) -> Column:
    """True for a possible HHMM time: 1..2400 with minutes below 60 (2400 is midnight)."""
    t = _col(hhmm)
    return (t >= 1) & (t <= 2400) & (t % 100 < 60)


def whole_number(text: str | Column) -> Column:
    """Parse text holding a whole number ('0605', ' 812', '1.00') to int, else null.

    Returns null for empty text as well as for text that is not a whole number
    ('1.5', 'abc', 'NaN') or does not fit an int; callers tell the two apart.
    """
    t = _col(text)
    # Text made only of digits, signs and white space is settled by a plain cast,
    # which agrees with the pattern on such text; only the rest (such as '1.00'
    # or 'abc') pays for the regular expression.
    plain = F.translate(t, PLAIN_CHARACTERS, "") == ""
    digits = F.regexp_extract(t, WHOLE_NUMBER_PATTERN, 1)
    return F.when(plain, t.try_cast("int")).when(digits != "", digits.try_cast("int"))

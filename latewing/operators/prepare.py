"""Row cleaning with a reason for every rejected row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first check whose failure condition holds, else null.

    ``checks`` is an ordered list of (reason, fails) pairs; a null condition
    counts as not failing, so write conditions that are never null.
    """
    reason = F.lit(None).cast("string")
    for name, fails in reversed(list(checks)):
        reason = F.when(F.coalesce(fails, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def any_null(columns: Sequence[str]) -> Column:
    """True when any of ``columns`` is null."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def mark_rows(df: DataFrame, key: str, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """(key, kept, reason) for every row: reason is the first failed check."""
    reason = first_failure(checks)
    return df.select(key, reason.isNull().alias("kept"), reason.alias("reason"))

"""Outcome profiles: class balance, per-level counts and rates, supports.

Every profile is a keyed count, which Spark runs as a partial aggregate in each
task followed by one exchange of the partial rows and a final aggregate. Partial
aggregation also absorbs hot keys: a level holding a third of all rows still
sends one row per task to the exchange. Profiles of many columns are computed
from one scan by unpivoting the columns into (attribute, level) pairs first.

A row is in the positive class when its label is 1 and in the negative class when
it is 0; any other value, and null, is in neither. Null is an ordinary level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.functions.columns import is_negative, is_positive, level_text, ratio


def class_counts(df: DataFrame, key: str, label: str) -> DataFrame:
    """Per level of ``key``: positive, negative and unlabelled row counts."""
    return df.groupBy(F.col(key).alias("level")).agg(
        F.count_if(is_positive(label)).alias("n_pos"),
        F.count_if(is_negative(label)).alias("n_neg"),
        F.count_if(~F.coalesce(is_positive(label) | is_negative(label), F.lit(False))).alias(
            "n_other"
        ),
    )


def with_rate(counts: DataFrame, require_both: bool = True) -> DataFrame:
    """Add rate = n_pos / (n_pos + n_neg); keep only two-class levels unless told not to."""
    out = counts.withColumn("rate", ratio("n_pos", F.col("n_pos") + F.col("n_neg")))
    if require_both:
        out = out.where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    return out


def rate_by(df: DataFrame, key: str, label: str, require_both: bool = True) -> DataFrame:
    """Rate profile of one column: (level, n_pos, n_neg, rate), ordered by level.

    With ``require_both`` a level seen in only one class is left out, so every
    rate lies strictly between 0 and 1.
    """
    counts = class_counts(df, key, label).drop("n_other")
    return with_rate(counts, require_both).orderBy(F.asc_nulls_first("level"))


def unpivot_levels(df: DataFrame, keys: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per input row and key: ``keep`` columns, attribute and the level as text."""
    staged = df.select(*keep, *[level_text(k).alias(k) for k in keys])
    return staged.unpivot(list(keep), list(keys), "attribute", "level")


def rate_profiles(
    df: DataFrame, keys: Sequence[str], label: str, require_both: bool = True
) -> DataFrame:
    """Rate profiles of many columns in one long table, from one scan and one exchange."""
    long = unpivot_levels(df, keys, [label])
    counts = long.groupBy("attribute", "level").agg(
        F.count_if(is_positive(label)).alias("n_pos"),
        F.count_if(is_negative(label)).alias("n_neg"),
    )
    return with_rate(counts, require_both)


def group_rates(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Per combination of ``keys``: all rows, positives, negatives and the rate.

    Every combination present is kept; the rate is null when it has no labelled row.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_legs"),
        F.count_if(is_positive(label)).alias("n_pos"),
        F.count_if(is_negative(label)).alias("n_neg"),
    ).withColumn("rate", ratio("n_pos", F.col("n_pos") + F.col("n_neg")))


def label_distribution(
    df: DataFrame, label: str, names: tuple[str, str] = ("delay", "on time")
) -> DataFrame:
    """Class balance: exactly two rows (class, n, share), even when a class is empty."""
    totals = df.agg(
        F.count_if(is_positive(label)).alias("p"), F.count_if(is_negative(label)).alias("q")
    )
    rows = F.array(
        F.struct(F.lit(names[0]).alias("class"), F.col("p").alias("n")),
        F.struct(F.lit(names[1]).alias("class"), F.col("q").alias("n")),
    )
    return totals.select(F.inline(rows), (F.col("p") + F.col("q")).alias("_t")).select(
        "class", "n", ratio("n", "_t").alias("share")
    )


def label_split(df: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """The positive rows and the negative rows; rows in neither class are in neither."""
    return df.where(is_positive(label)), df.where(is_negative(label))


def value_counts(df: DataFrame, key: str) -> DataFrame:
    """Support per level, labelled or not: (level, n), largest first, then by level."""
    return (
        df.groupBy(F.col(key).alias("level"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_first("level"))
    )


def cross_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per combination of ``keys``, nulls counting as values."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def level_coverage(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Per column: levels, two-class levels, rows, and rows whose level is two-class.

    Levels that are not two-class are the ones a rate-driven collapse deletes.
    """
    long = unpivot_levels(df, keys, [label])
    per_level = long.groupBy("attribute", "level").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_positive(label)).alias("n_pos"),
        F.count_if(is_negative(label)).alias("n_neg"),
    )
    two = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return per_level.groupBy(F.col("attribute").alias("column")).agg(
        F.count(F.lit(1)).alias("n_levels"),
        F.count_if(two).alias("n_two_class"),
        F.sum("n").cast("bigint").alias("n_legs"),
        F.coalesce(F.sum(F.when(two, F.col("n"))), F.lit(0)).cast("bigint").alias(
            "n_legs_two_class"
        ),
    )

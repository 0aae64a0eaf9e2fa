"""Mix the sources of a corpus to target weights by repeating documents at random."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.workspace import run_dir, save_table


def uniform(seed: int, *columns: Column | str) -> Column:
    """A number in [0, 1) that depends only on the seed and the columns' values."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return bits / F.lit(float(2**53))


def tempered_weights(docs: DataFrame, temperature: float = 2.0, source_col: str = "source") -> DataFrame:
    """``source`` and ``weight``: the number of documents to the power 1 / temperature.

    At 1 the mix stays as it is; the higher the temperature, the more even it gets.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    return sizes.select("source", F.pow("n", F.lit(1 / temperature)).alias("weight"))


def poisson_cdf(rate: Column) -> Column:
    """P(X <= k) of a Poisson distribution for k = 0, 1, ... until the rest is below 1e-15.

    Terms are summed from their logarithms, so large rates don't underflow.
    """
    start = F.struct(
        F.exp(-rate).alias("total"), (-rate).alias("log"), F.array(F.exp(-rate)).alias("cdf")
    )

    def add(acc: Column, k: Column) -> Column:
        log = acc["log"] + F.log(rate) - F.log(k.cast("double"))
        total = acc["total"] + F.exp(log)
        return F.struct(
            total.alias("total"), log.alias("log"), F.concat(acc["cdf"], F.array(total)).alias("cdf")
        )

    last = F.ceil(rate + 9 * F.sqrt(rate) + 20).cast("int")
    summed = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc["cdf"])
    return F.when(rate > 0, summed).otherwise(F.array(F.lit(1.0)))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total: int | None = None,
    seed: int = 17,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Repeat or leave out documents so that sources take shares like ``weights``.

    ``weights`` has ``source`` and ``weight`` (not negative), one row per source; a
    null source is a source. A source that ``weights`` lacks, or with weight null or
    0, gets no documents. The result has ``total`` documents in expectation (default:
    as many as ``docs``), with the columns of ``docs``, in an order shuffled over all
    partitions.

    A source's mean repetition rate is its target share over its present share. The
    number of copies of a document is the inverse of the Poisson distribution with
    that mean, at a uniform number made from the seed and the document's id. So it
    doesn't depend on partitions or reruns, and rows that share an id, or have
    none, are repeated alike.
    """
    sizes = docs.groupBy(F.col(source_col).alias("_source")).agg(F.count("*").alias("_n"))
    known = sizes.join(
        weights.select(F.col("source").alias("_key"), F.col("weight").alias("_weight")),
        F.col("_source").eqNullSafe(F.col("_key")),
    )
    sums = known.agg(F.sum("_n"), F.sum("_weight")).first()
    whole = docs.count() if total is None else total
    scale = whole / sums[1] if sums[1] else 0.0
    rate = F.coalesce(F.col("_weight") * scale / F.col("_n"), F.lit(0.0))
    # Read from a file, the table has a known size, so few sources are joined without a shuffle.
    rates = save_table(
        known.select("_source", poisson_cdf(rate).alias("_cdf")),
        f"{run_dir(docs.sparkSession, 'source-mix')}/rates",
    )
    repeated = (
        docs.select(
            F.struct("*").alias("_doc"),
            F.col(source_col).alias("_from"),
            F.col(id_col).alias("_id"),
            uniform(seed, F.col(id_col)).alias("_at"),
        )
        .join(rates, F.col("_from").eqNullSafe(F.col("_source")))
        .withColumn("_copies", F.size(F.filter("_cdf", lambda p: p <= F.col("_at"))))
        .where("_copies > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select("_doc", F.xxhash64(F.lit(seed + 1), "_id", "_copy").alias("_place"))
    )
    return repeated.repartition("_place").sortWithinPartitions("_place").select("_doc.*")

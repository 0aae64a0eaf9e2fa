"""From raw documents to token ids for training, in five stages.

``run`` applies the stages in order. What a stage returns is written to the shared folder
as Parquet and read again, so that a later failure doesn't repeat it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.llm import byte_bpe, language, line_dedup, mixing, ngram_join
from latewing.llm.queries import read
from latewing.workspace import run_dir, save_table

#: Share of a text's n-grams that labelled texts must have. Held-out documents had 0.75 or more
#: when the languages were learned from others; Polish had 0.5, and random letters 0.3.
MIN_FAMILIAR = 0.6


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns``, and the others as one column, so that none gets mixed up with an operator's own."""
    rest = [c for c in docs.columns if c not in columns]
    return docs.select(*columns, F.struct(F.lit(0).alias("_packed"), *rest).alias("document"))


def unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from rows that were ``packed``; ``changed`` ones get a new value."""
    rest = rows.schema["document"].dataType.names
    own = lambda c: F.col("document")[c] if c in rest else F.col(c)
    return rows.select(*[changed.get(c, own(c)).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; a missing label is filled in.

    Goes: a text that is null, has no letter or resembles none of the languages. If no
    document is labelled, all texts with letters stay.
    """
    model = language.train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = language.identify_languages(packed(docs, "text", "lang"), model)
    return unpacked(named.where(F.col("familiar") >= MIN_FAMILIAR), docs, lang=F.coalesce("lang", "lang_pred"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long lines that others repeat; those that keep no line go."""
    found = line_dedup.drop_repeated_lines(packed(docs, "doc_id", "text")).where(F.col("n_dropped") < F.col("n_lines"))
    return unpacked(found, docs, n_chars=F.length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of exact and near copies.

    Rows that share an id stay or go together.
    """
    kept = ngram_join.link_similar_texts(docs.select("doc_id", "text")).where("kept").select(F.col("doc_id").alias("_kept"))
    rows = packed(docs, "doc_id").join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    return unpacked(rows, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that large sources weigh less, in random order."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit) of every document."""
    return byte_bpe.encode_texts(docs, kept_pieces=200_000).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stages applied to the ``documents`` of a data folder."""
    docs, where = read(spark, data_dir, "documents"), run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = save_table(stage(spark, docs, data_dir), f"{where}/{number}")
    return docs

"""The operators of this package applied to the tables of a data folder.

Each function takes (spark, data_dir) and returns the operator's whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.llm import (
    byte_bpe,
    language,
    licenses,
    line_dedup,
    mixing,
    ngram_join,
    passage_dedup,
    personal_data,
    token_counts,
    top_k,
    vector_dedup,
)
from latewing.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources take shares like the root of their size."""
    docs = read(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of the labels.

    ``held_out`` marks the fifth that was not learned from, on which the share of right
    predictions is the accuracy to expect on new texts.
    """
    docs = read(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    )
    model = language.train_language_model(docs.where("not held_out"))
    return language.identify_languages(docs.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact and near copies among the documents: classes and numbers of links."""
    return ngram_join.link_similar_texts(read(spark, data_dir, "documents"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of equal label with a cosine of at least 0.93: links and components."""
    return vector_dedup.link_near_vectors(read(spark, data_dir, "embeddings"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token counts, and whether a document is longer than 4096 tokens."""
    counted = token_counts.count_tokens(read(spark, data_dir, "documents"), budget=4096)
    return counted.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"), "budget_chars"
    )


def top_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    vectors = read(spark, data_dir, "embeddings")
    return top_k.top_inner_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = byte_bpe.encode_texts(read(spark, data_dir, "documents"))
    return byte_bpe.decode_ids(encoded).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states, with the closest one and its score."""
    found = licenses.find_licenses(read(spark, data_dir, "documents"))
    closest = F.array_max(F.transform("matches", lambda m: F.struct(m["dice"], m["license"])))
    return found.select(
        "doc_id",
        F.size("matches").cast("long").alias("n_licenses"),
        F.array_join("matches.license", ",").alias("licenses"),
        closest["license"].alias("closest"),
        closest["dice"].alias("dice"),
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that many documents repeat: how many each loses, and a digest of what it keeps."""
    return line_dedup.drop_repeated_lines(read(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: numbers by kind, and all spans as text."""
    kinds = F.array(*[F.lit(k) for k in personal_data.KINDS])
    number = lambda k: F.size(F.filter("certain", lambda s: s["kind_no"] == personal_data.KINDS.index(k)))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind_no"]), s["start"], s["end"])), ","
    )
    return personal_data.find_personal_data(read(spark, data_dir, "documents")).select(
        "doc_id",
        *[number(k).cast("long").alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(written("certain"), 256).alias("base_sha256"),
        written("spans").alias("spans"),
    )


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that an earlier document holds too: how many words each loses, and a digest of the rest."""
    return passage_dedup.drop_repeated_passages(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )

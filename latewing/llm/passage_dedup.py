"""Remove passages that an earlier document holds too, by windows of doubled length.

A long window is repeated only if the shorter ones in it are. So windows of half the length are
compared first, one chosen from each long window: the one with the least hash, which is the same
wherever the long window stands. Only long windows around a repeated short one are compared then.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewing.llm.blocks import stored

#: A word is anything between white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Words that are hashed at a time.
CHUNK = 250_000
NO_WINDOW = np.uint64(2**64 - 1)


def words_of(text: str) -> Column:
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(f"({WORD})"))


def window_hashes(words: np.ndarray, length: int, base: int) -> np.ndarray:
    """The hash of ``length`` words from each position on; shorter by ``length - 1`` than ``words``."""
    n = len(words) - length + 1
    found = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        found = found * np.uint64(base) + words[i : i + n]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0x9E3779B97F4A7C15)
    return found ^ (found >> np.uint64(29))


def _chunks(batches: Iterable[pa.RecordBatch], min_words: int) -> Iterator[tuple]:
    """Of some whole texts at a time: batch, row of each word, word hashes, and where windows start."""
    for batch in batches:
        hashes = batch.column("words")
        ends = np.cumsum(pa.compute.list_value_length(hashes).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + CHUNK, "right")))
            sizes = np.diff(ends[first:last], prepend=before)
            words = hashes.slice(first, last - first).flatten().to_numpy().view(np.uint64)
            rows = np.repeat(np.arange(first, last), sizes)
            if len(words) >= min_words:
                starts = np.flatnonzero(rows[: len(rows) - min_words + 1] == rows[min_words - 1 :])
                yield batch, rows, words, starts
            first = last


def _chosen(words: np.ndarray, starts: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the short windows, and for each long window at ``starts`` the position of its chosen one."""
    short = (min_words + 1) // 2
    hashes = window_hashes(words, short, 0x100000001B3)
    best, least = starts.copy(), hashes[starts]
    for i in range(1, min_words - short + 1):
        value = hashes[starts + i]
        less = value < least
        best[less], least[less] = starts[less] + i, value[less]
    return hashes, best


def _short_windows(min_words: int) -> Callable:
    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, words, starts in _chunks(batches, min_words):
            hashes, best = _chosen(words, starts, min_words)
            best = np.unique(best)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[best].view(np.int64)), batch.column("id").take(pa.array(rows[best]))],
                names=["hash", "id"],
            )

    return choose


def _long_windows(min_words: int) -> Callable:
    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, words, starts in _chunks(batches, min_words):
            hashes, best = _chosen(words, starts, min_words)
            own = batch.column("repeated").slice(rows[0], rows[-1] - rows[0] + 1)
            repeated = np.unique(own.flatten().to_numpy().view(np.uint64))
            starts = starts[np.isin(hashes[best], repeated)]
            first_word = np.searchsorted(rows, rows[starts])
            window, check = (window_hashes(words, min_words, b)[starts] for b in (0x100000001B3, 0x5851F42D4C957F2D))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(window.view(np.int64)), pa.array((check >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                    *[batch.column(c).take(pa.array(rows[starts])) for c in ("id", "variant")],
                    pa.array((starts - first_word).astype(np.int32)),
                ],
                names=["hash", "check", "id", "variant", "start"],
            )

    return extend


def _hashed(docs: DataFrame, *more: str) -> DataFrame:
    """``id``, the hashes of the text's words, and ``more``."""
    return docs.select("id", F.transform(words_of("text"), lambda w: F.xxhash64(w)).alias("words"), *more)


def digest(text: str) -> Column:
    return F.unhex(F.sha2(text, 256))


def repeated_windows(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Each text once, and where windows of ``min_words`` words begin that a document with a smaller id holds.

    ``docs`` has ``id`` and ``text``. Returns ``digest`` (of the text), ``id`` (the smallest that
    has it) and ``starts``, the places of the windows' first words, or null. Of equal texts only
    the one with the smallest id is compared with others: the rest hold nothing that it hasn't.
    """
    docs = docs.where("id is not null and text is not null")
    kind = dict(docs.dtypes)["id"]
    # Different texts that share an id are numbered, so that their places aren't mixed up.
    texts = stored(
        docs.groupBy(digest("text").alias("digest"))
        .agg(F.min("id").alias("id"))
        .withColumn("variant", F.row_number().over(Window.partitionBy("id").orderBy("digest"))),
        "passages", release=True,
    )
    short = stored(_hashed(docs).mapInArrow(_short_windows(min_words), f"hash long, id {kind}"), "passages")
    # Stored apart, so that Spark can send them to all tasks if they are few, or split a very common one.
    ends = short.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    repeated = stored(ends.where("first <> last").select("hash"), "passages", release=True)
    candidates = short.join(repeated, "hash", "left_semi").groupBy("id").agg(F.collect_set("hash").alias("repeated"))
    around = stored(
        candidates.join(texts, "id").toDF("_id", "repeated", "_digest", "variant"), "passages", release=True
    )
    # Texts are shuffled here, not their words' hashes, which are larger.
    whole = docs.join(around, (F.col("id") == F.col("_id")) & (digest("text") == F.col("_digest")))
    windows = stored(
        _hashed(whole, "repeated", "variant").mapInArrow(
            _long_windows(min_words), f"hash long, check int, id {kind}, variant int, start int"
        ),
        "passages", release=True,
    )
    ends = windows.groupBy("hash", "check").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    first = stored(ends.where("first <> last").drop("last"), "passages", release=True)
    starts = (
        windows.join(first, ["hash", "check"])
        .where(F.col("id") > F.col("first"))
        .groupBy("id", "variant")
        .agg(F.collect_set("start").alias("starts"))
    )
    return stored(texts.join(starts, ["id", "variant"], "left").select("digest", "id", "starts"), "passages", release=True)


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the words of passages that a document with a smaller id holds too.

    A word goes if it lies in a run of ``min_words`` words that also occurs in such a document as
    it was given. The kept words are joined by one space. Adds ``n_words``, the number of words
    before, and ``n_removed``; the document's own columns of these names are left out. A null text
    has no words and becomes empty. Rows with a null id keep all words and take none from others;
    rows that share an id take none from each other.
    """
    own = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    found = repeated_windows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), min_words)
    found = found.toDF("_passage_digest", "_passage_id", "_passage_starts")

    @F.arrow_udf("text string, n_words long, n_removed long")
    def without(texts: pa.Array, starts: pa.Array, copies: pa.Array) -> pa.Array:
        rows = []
        for text, places, copy in zip(texts, starts, copies):
            words = kept = re.findall(WORD, text.as_py() or "")
            if copy.as_py():
                kept = words if len(words) < min_words else []
            elif copy.is_valid and places.is_valid:
                places = places.values.to_numpy()
                edges = np.bincount(places, minlength=len(words) + 1)
                edges -= np.bincount(places + min_words, minlength=len(words) + 1)
                kept = [w for w, inside in zip(words, np.cumsum(edges)) if not inside]
            rows.append((" ".join(kept), len(words), len(words) - len(kept)))
        columns = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, ("string", "int64", "int64"))], names=["text", "n_words", "n_removed"]
        )

    joined = docs.select(*own).join(found.hint("shuffle_hash"), digest(text_col) == F.col("_passage_digest"), "left")
    # An earlier row with the same text holds all that this one does.
    copy = F.col(id_col) > F.col("_passage_id")
    kept = joined.withColumn("_passage_kept", without(F.col(text_col), F.col("_passage_starts"), copy))
    return kept.select(
        *[F.col("_passage_kept.text").alias(c) if c == text_col else F.col(c) for c in own],
        "_passage_kept.n_words",
        "_passage_kept.n_removed",
    )

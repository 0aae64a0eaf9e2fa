"""Language identification with string kernels.

The kernel of two texts is the share of letter n-grams, of one to four letters, that
both contain: the size of the intersection over the root of the product of the set
sizes. A sample of labelled texts serves as landmarks (Nyström's method), and a ridge
regression per language against all others is fitted on the kernels with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from latewing.llm.blocks import stored

#: N-grams are numbered by a hash of this many bits.
BITS = 18
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point its lower-case letter's code point, or 0 if it is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            table[c] = ord(chr(c).lower()[0])
    return table


def gram_set(text: str, seen: np.ndarray) -> np.ndarray | None:
    """The numbers of the text's n-grams, or None if it has no letter.

    What isn't a letter separates words and takes part as one border symbol. ``seen``
    is a scratch array of 2**BITS falses and is left as it was.
    """
    codes = letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    if not codes.any():
        return None
    codes = np.concatenate([[0], codes[(codes != 0) | np.r_[True, codes[:-1] != 0]], [0]]).astype(np.uint32)
    gram = np.zeros(len(codes), dtype=np.uint32)
    for n in range(1, 5):
        gram = gram[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1 :] + np.uint32(n)
        mixed = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x9E3779B1)
        seen[mixed >> np.uint32(32 - BITS)] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found


@dataclass
class LanguageModel:
    languages: list[str]
    #: The n-grams that landmarks contain, and their presence in each landmark, scaled.
    grams: np.ndarray
    landmarks: np.ndarray
    #: From kernels with the landmarks to a score per language, and what is added to it.
    weights: np.ndarray
    constant: np.ndarray

    def scores(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """A score per text and language, near 1 for the language and near 0 for others.

        Also, per text, the share of its n-grams that any landmark has.
        """
        column = np.full(1 << BITS, -1, dtype=np.int32)
        column[self.grams] = np.arange(len(self.grams))
        present = np.zeros((len(sets), len(self.grams)), dtype=np.float32)
        for row, found in zip(present, sets):
            at = column[found]
            row[at[at >= 0]] = 1
        sizes = np.array([[len(s)] for s in sets])
        kernels = (present @ self.landmarks) / np.sqrt(sizes)
        return kernels @ self.weights + self.constant, (present.sum(axis=1, keepdims=True) / sizes)[:, 0]


def fit(sets: list[np.ndarray], labels: list[str], n_landmarks: int, ridge: float) -> LanguageModel:
    """Landmarks are taken in turn from the languages, the rest as it comes."""
    languages = sorted(set(labels))
    target = np.array([[lang == x for lang in languages] for x in labels], dtype=float)
    turn = np.argsort(target.cumsum(0)[target > 0], kind="stable")
    chosen = turn[:n_landmarks]
    grams = np.unique(np.concatenate([sets[i] for i in chosen]))
    marks = np.zeros((len(grams), len(chosen)), dtype=np.float32)
    for column, i in enumerate(chosen):
        marks[np.searchsorted(grams, sets[i]), column] = len(sets[i]) ** -0.5
    plain = LanguageModel(languages, grams, marks, np.eye(len(chosen), dtype=np.float32), np.zeros(1))
    kernels = np.concatenate([plain.scores(sets[i : i + 256])[0] for i in range(0, len(sets), 256)]).astype(float)
    # Nyström: with K = U S U', the features of a text are its kernels times U S^-1/2.
    values, vectors = np.linalg.eigh(kernels[chosen])
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = np.c_[kernels @ root, np.ones(len(sets))]
    # Every language weighs the same, however many texts it has in the sample.
    weight = (target / target.sum(0)).sum(1)[:, None]
    inner = features.T @ (weight * features) + ridge * np.eye(features.shape[1])
    solved = np.linalg.solve(inner, features.T @ (weight * target))
    return LanguageModel(languages, grams, marks, root @ solved[:-1], solved[-1])


def train_language_model(
    docs: DataFrame,
    per_language: int = 400,
    n_landmarks: int = 96,
    ridge: float = 1e-3,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit on at most ``per_language`` labelled rows of each language.

    The sample is drawn by a hash of the id. Rows without language, and texts that are
    null or have no letter, are left out. Only sets of n-gram numbers reach the driver,
    at most 2**18 each, however long the texts are. If nothing is left to learn from,
    the model knows no language.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where("lang is not null and text is not null")
    place = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # Read from a file, the table has a known size: few languages are joined without a shuffle.
    sizes = stored(rows.groupBy("lang").agg(F.count("*").alias("n")), "language-sizes")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id", F.lit("sample")), "id")
    # A first draw keeps somewhat more than is needed, so that little is sorted.
    sample = (
        rows.join(sizes, "lang")
        .where(place < (2.0 * per_language + 50) / F.col("n"))
        .withColumn("_row", F.row_number().over(order))
        .where(F.col("_row") <= per_language)
        .select("lang", "text")
    )

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << BITS, dtype=bool)
        for batch in batches:
            found = [gram_set(text.as_py(), seen) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array(found, pa.list_(pa.int32()))], names=["lang", "grams"]
            )

    drawn = sample.mapInArrow(grams, "lang string, grams array<int>").where("grams is not null").toArrow()
    if not drawn.num_rows:
        none = np.zeros((0, 0), dtype=np.float32)
        return LanguageModel([], np.zeros(0, dtype=np.int64), none, none, np.zeros(0))
    sets = [np.asarray(x.values.to_numpy()) for x in drawn["grams"]]
    return fit(sets, drawn["lang"].to_pylist(), n_landmarks, ridge)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", chunk: int = 256
) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``familiar``, predicted from the whole text alone.

    ``lang_pred`` is the language with the highest score, the first in the alphabet of
    equal ones, and ``score`` is that score held between 0 and 1. The scores of a text add up
    to about 1, so one of them is high for any text. ``familiar``, the share of the text's n-grams
    that a landmark has, tells texts in other languages apart. A text that is null or has no
    letter gets ``und`` and 0, as all do if the model knows no language. Columns of these names
    are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score", "familiar")
    at = kept.columns.index(text_col)
    schema = StructType(
        [
            *kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
            StructField("familiar", DoubleType()),
        ]
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << BITS, dtype=bool)
        for batch in batches:
            for start in range(0, batch.num_rows, chunk):
                part = batch.slice(start, chunk)
                sets = [gram_set(text.as_py() or "", seen) for text in part.column(at)]
                lang, score, familiar = [UNKNOWN] * len(sets), np.zeros(len(sets)), np.zeros(len(sets))
                known = [i for i, s in enumerate(sets) if s is not None]
                if known and sent.value.languages:
                    found, familiar[known] = sent.value.scores([sets[i] for i in known])
                    for i, best, value in zip(known, found.argmax(1), found.max(1)):
                        lang[i], score[i] = sent.value.languages[best], min(1.0, max(0.0, value))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(lang, "string"), pa.array(score), pa.array(familiar)], names=schema.names
                )

    return kept.mapInArrow(predict, schema)

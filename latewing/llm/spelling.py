"""Group the spelling variants of words: those that one inserted, deleted or replaced letter turns into another.

Two words differ by a single edit exactly if their common prefix and suffix together reach the
longer length less one. So they share their first half or their last half, and only words that
do are compared: as matrices of code points, one block of words with another.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.llm.blocks import into_cells, runs, stored
from latewing.llm.line_dedup import UPPER

#: Letters that make up a word.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Letters per block of words. A pair of blocks is compared as a whole.
BLOCK_LETTERS = 20_000


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case, other letters as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def count_words(docs: DataFrame, min_chars: int = 5, min_count: int = 3, text_col: str = "text") -> DataFrame:
    """``word`` and its number ``n`` over all texts, for words that are long and frequent enough.

    Words are the longest runs of ``LETTERS``; null texts have none.
    """
    found = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(f"({LETTERS})"))).alias("written"))
    # Forms are counted as written first, so that few are put in lower case.
    written = found.where(F.length("written") >= min_chars).groupBy("written").agg(F.count("*").alias("n"))
    return written.groupBy(lower_ascii(F.col("written")).alias("word")).agg(F.sum("n").alias("n")).where(
        F.col("n") >= min_count
    )


def group_spellings(words: DataFrame, min_ratio: float = 2) -> DataFrame:
    """What each word is probably a variant of.

    ``words`` has distinct words ``word``, not null, and how often each occurs, ``n``. Two words
    are near if they differ by exactly one inserted, deleted or replaced code point. Returns per
    word ``n``; ``n_near``, the number of near words; ``form``, the most frequent near word (of
    equally frequent ones the first in code-point order) if it is at least ``min_ratio`` times as
    frequent as the word, else null; ``form_n``; and ``root``, where following forms ends.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, or forms could lead in circles")
    words = stored(words.select("word", F.col("n").cast("long").alias("n")), "spelling")
    near = (
        _halves(words)
        .mapInArrow(_near_words, "word string, n_near long, form_n long, form string")
        .groupBy("word")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.min(F.struct((-F.col("form_n")).alias("less"), F.col("form"))).alias("best"),
        )
        .withColumnRenamed("word", "_word")
    )
    frequent = -F.col("best.less") >= min_ratio * F.col("n")
    found = stored(
        words.join(near, F.col("word") == F.col("_word"), "left").select(
            "word", F.when(frequent, F.col("best.form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "spelling",
    )
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots.withColumnRenamed("word", "_word"), F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the end of its chain of forms. Each turn doubles how far ``root`` reaches.

    Frequencies at least multiply by the ratio along a chain, so it takes a few turns only.
    """
    while True:
        ahead = forms.select(F.col("word").alias("_word"), F.col("root").alias("_next"))
        forms = stored(
            forms.join(ahead, F.col("root") == F.col("_word"), "left").select(
                "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")
            ),
            "spelling",
        )
        if forms.where("moved").isEmpty():
            return forms.drop("moved")
        forms = forms.drop("moved")


def _halves(words: DataFrame) -> DataFrame:
    """Words gathered by a half that they share, once for each length that the longer word may have.

    With the longer length ``size``, near words share their first ``(size + 1) div 2`` code
    points or their last ``size div 2``. Large groups are cut in blocks.
    """
    keyed = (
        words.withColumn("size", F.explode(F.array(F.length("word"), F.length("word") + 1)))
        .withColumn("head", F.explode(F.array(F.lit(True), F.lit(False))))
        .withColumn(
            "half",
            F.when(F.col("head"), F.expr("left(word, (size + 1) div 2)")).otherwise(F.expr("right(word, size div 2)")),
        )
        .select("word", "n", "size", "head", F.xxhash64("size", "head", "half").alias("group"))
    )
    letters = keyed.groupBy(F.col("group").alias("_group")).agg(
        F.count("*").alias("members"), F.ceil(F.sum("size") / BLOCK_LETTERS).alias("blocks")
    )
    shared = keyed.join(letters.where("members > 1"), F.col("group") == F.col("_group")).drop("_group", "members")
    return into_cells(shared, ["group"], "word", F.col("blocks")).select(
        "group", "cell_a", "cell_b", "block", "word", "n", "size", "head"
    )


def code_points(words: list[str]) -> np.ndarray:
    """One row of code points per word, padded with zeros."""
    found = np.array(words, dtype=str)
    return found.view(np.uint32).reshape(len(words), -1)


def common_prefixes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The length of the common prefix of each row of ``a`` with each of ``b``."""
    same = np.ones((len(a), len(b)), dtype=bool)
    length = np.zeros(same.shape, dtype=np.int32)
    for x, y in zip(a.T, b.T):
        same &= (x[:, None] == y) & (y != 0)
        if not same.any():
            break
        length += same
    return length


def single_edits(a: list[str], b: list[str], size: int, head: bool) -> np.ndarray:
    """Which pairs differ by a single edit, their longer word having ``size`` code points.

    With ``head``, pairs that share their first half; else those that share only their last.
    """
    prefix = common_prefixes(code_points(a), code_points(b))
    suffix = common_prefixes(code_points([w[::-1] for w in a]), code_points([w[::-1] for w in b]))
    longer = np.maximum.outer([len(w) for w in a], [len(w) for w in b])
    first_half = prefix >= (size + 1) // 2
    different = prefix < size
    return (longer == size) & (prefix + suffix >= size - 1) & different & (first_half == head)


def _near_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each cell, how many near words the cell has and the most frequent one."""
    for cell in runs(batches, ["group", "cell_a", "cell_b"]):
        words, blocks = np.array(cell["word"].to_pylist(), dtype=object), cell["block"].to_numpy()
        size, head = cell["size"][0].as_py(), cell["head"][0].as_py()
        n = cell["n"].to_numpy()
        order = np.lexsort((words.astype(str), -n))
        a, b = (order[blocks[order] == cell[c][0].as_py()] for c in ("cell_a", "cell_b"))
        if not len(a) or not len(b):
            continue
        near = single_edits(list(words[a]), list(words[b]), size, head)
        sides = [(a, b, near)] if cell["cell_a"][0] == cell["cell_b"][0] else [(a, b, near), (b, a, near.T)]
        for mine, others, pairs in sides:
            some = pairs.any(axis=1)
            best = others[pairs[some].argmax(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(words[mine[some]], "string"), pa.array(pairs[some].sum(axis=1), "int64"),
                    pa.array(n[best], "int64"), pa.array(words[best], "string"),
                ],
                names=["word", "n_near", "form_n", "form"],
            )

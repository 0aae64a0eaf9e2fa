"""Exact token counts of texts and of all their prefixes under a SentencePiece BPE model."""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.llm.prefix_bpe import Memo, PrefixBPE

SPACE = "▁"


class TokenCounter:
    """Counts tokens as the model's library does, with a stored count for every prefix.

    No token has a space after another symbol, so a text falls into units (spaces, then
    what follows them) that are encoded alone. Prefix counts of a unit are computed once.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        own = [i for i in ids if not (self.library.is_control(i) or self.library.is_byte(i) or self.library.is_unknown(i))]
        pieces = {self.library.id_to_piece(i): -self.library.get_score(i) for i in own}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the model has tokens that run over a space")
        self.pieces = pieces
        self.bpe = PrefixBPE({p: rank for p, rank in pieces.items() if len(p) > 1})
        self.units = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.sizes = Memo(self._size)
        self.prefixes = Memo(self._prefixes)
        self.total = Memo(lambda unit: self._prefixes(unit)[-1])

    def _size(self, token: str) -> int:
        return 1 if token in self.pieces else len(token.encode())  # unknown symbols become bytes

    def _prefixes(self, unit: str) -> list[int]:
        return self.bpe.counts(self.bpe.last_tokens(unit), self.sizes)

    def _units(self, text: str) -> tuple[list[str], list[int]]:
        """The text's units and the number of tokens of each."""
        units = self.units.findall(self.library.normalize(text))
        return units, list(map(self.total.__getitem__, units))

    def count(self, text: str) -> int:
        return sum(self._units(text)[1])

    def prefix_counts(self, text: str) -> array:
        """The count of text[:0], text[:1] and so on, where normalising keeps every symbol."""
        if self.library.normalize(text) != SPACE * bool(text) + text.replace(" ", SPACE):
            raise ValueError("the model's normaliser changes the text")
        found, before = array("q", [0]), 0
        for unit in self.units.findall(self.library.normalize(text)):
            counts = self.prefixes[unit]
            found.extend(before + c for c in counts[1:])
            before += counts[-1]
        if text:
            del found[1]  # the space that the model puts before a text
        return found

    def count_and_cut(self, text: str, budget: int) -> tuple[int, int]:
        """The count, and the length of the longest prefix with at most ``budget`` tokens."""
        units, counts = self._units(text)
        total = sum(counts)
        if total <= budget:
            return total, len(text)
        fitting = bisect_right(list(accumulate(counts)), budget)
        left = budget - sum(counts[:fitting])
        # A longer prefix can have fewer tokens, so the last that fits is looked for from the end.
        inside = self._prefixes(units[fitting])
        more = next((i for i in range(len(inside) - 1, 0, -1) if inside[i] <= left), 0)
        # The model puts a space before a text.
        return total, max(0, sum(map(len, units[:fitting])) + more - 1)


@lru_cache(maxsize=2)
def counter(model: bytes) -> TokenCounter:
    """One counter for all tasks of a worker process."""
    return TokenCounter(model)


def model_bytes(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def count_tokens(
    docs: DataFrame,
    model_path: str | None = None,
    budget: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``budget_chars`` for every row.

    Tokens are counted over the whole text as the library for the model gives them,
    without begin, end or added special tokens. ``budget_chars`` is the length of the
    longest prefix that has at most ``budget`` tokens; it may end inside a word. A null
    text counts as empty; other columns are ignored.

    ``model_path`` is read where the job is started and defaults to
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model = model_bytes(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("_text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(sent.value)
        for batch in batches:
            n, cut = array("q"), array("q")
            for text in batch.column(1):
                total, chars = tokens.count_and_cut(text.as_py(), budget)
                n.append(total)
                cut.append(chars)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.compute.binary_length(batch.column(1)).cast("int64"), pa.array(n, "int64"), pa.array(cut, "int64")],
                names=[id_col, "n_bytes", "n_tokens", "budget_chars"],
            )

    kind = dict(rows.dtypes)[id_col]
    return rows.mapInArrow(count, f"`{id_col}` {kind}, n_bytes long, n_tokens long, budget_chars long")

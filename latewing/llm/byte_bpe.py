"""Byte-level BPE encoding and decoding under a table of ranks."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from latewing.llm.prefix_bpe import Memo, PrefixBPE

#: Words, numbers and marks with the space before them, endings such as 's, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def symbols(piece: str) -> str:
    """The text's UTF-8 bytes, each as the symbol of the same number."""
    return piece.encode().decode("latin-1")


def vocabulary(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of every token, by id."""
    pairs = (line.split() for line in rank_file.splitlines() if line)
    return {int(rank): base64.b64decode(token) for token, rank in pairs}


class ByteBPE:
    """Encodes each match of a split pattern alone, by the last token of every byte prefix."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT, kept_pieces: int = 500_000):
        self.ids = {token.decode("latin-1"): i for i, token in vocabulary(rank_file).items()}
        self.bpe = PrefixBPE(self.ids)
        self.pattern = regex.compile(pattern)
        self.packed = Memo(self._packed, kept_pieces)

    def _packed(self, piece: str) -> bytes:
        return self.pack(self.bpe.last_tokens(symbols(piece)))

    def pack(self, last: list[str]) -> bytes:
        return array("I", map(self.ids.__getitem__, self.bpe.tokens(last))).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.packed.__getitem__, self.pattern.findall(text)))

    def edited(self, text: str) -> Edited:
        return Edited(self, text)


class Edited:
    """A text with its ids, which stay exact under edits and are only renewed near them."""

    def __init__(self, bpe: ByteBPE, text: str):
        self.bpe, self.text = bpe, ""
        self.starts: list[int] = []
        self.parts: list[bytes] = []
        #: The last piece's bytes with the last token of each of its prefixes.
        self.tail: tuple[str, list[str]] = "", []
        self.replace(0, 0, text)

    @property
    def ids(self) -> bytes:
        return b"".join(self.parts)

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in the place of text[start:end].

        Pieces are split anew from the one before the edit until a border after the
        edit falls on an old one; the pieces from there on stay.
        """
        text, moved = self.text[:start] + new + self.text[end:], len(new) - (end - start)
        # A piece can depend on the symbol after it, so the one before the edit is redone too.
        first = max(0, sum(s < start for s in self.starts) - 2)
        at = self.starts[first] if first < len(self.starts) else 0
        old = {s + moved: i for i, s in enumerate(self.starts) if s >= end}
        starts, parts, rest = [], [], len(self.starts)
        for match in self.bpe.pattern.finditer(text, at):
            if match.start() in old and match.start() >= start + len(new):
                rest = old[match.start()]
                break
            starts.append(match.start())
            parts.append(self._encode(match.group()))
        self.starts = self.starts[:first] + starts + [s + moved for s in self.starts[rest:]]
        self.parts = self.parts[:first] + parts + self.parts[rest:]
        self.text = text

    def _encode(self, piece: str) -> bytes:
        data, (before, last) = symbols(piece), self.tail
        known = last if before and data.startswith(before) else []
        last = self.bpe.bpe.last_tokens(data, known)
        self.tail = data, last
        return self.bpe.pack(last)


@lru_cache(maxsize=2)
def encoder(rank_file: bytes, pattern: str, kept_pieces: int) -> ByteBPE:
    """One encoder for all tasks of a worker process."""
    return ByteBPE(rank_file, pattern, kept_pieces)


@lru_cache(maxsize=2)
def token_array(rank_file: bytes) -> pa.Array:
    """The bytes of token i at place i, null where no token has that id."""
    tokens = vocabulary(rank_file)
    return pa.array(map(tokens.get, range(max(tokens) + 1)), "binary")


def joined_tokens(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """The bytes that each row's ids stand for; null where the ids are null."""
    filled = ids.fill_null(b"")
    found = tokens.take(pa.array(np.frombuffer(b"".join(filled.to_pylist()), "<u4")))
    if found.null_count:
        raise ValueError("ids that no token has")
    ends = np.cumsum(pc.binary_length(filled).to_numpy(), dtype="int64") // 4
    rows = pa.ListArray.from_arrays(pa.array(np.append(0, ends), "int32"), found)
    return pc.if_else(ids.is_valid(), pc.binary_join(rows, b""), pa.scalar(None, "binary"))


def ranks(path: str | None) -> bytes:
    """The rank file at ``path``, by default byte_bpe_multi_50k.tiktoken in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_texts(
    docs: DataFrame,
    ranks_path: str | None = None,
    pattern: str = SPLIT,
    id_col: str = "doc_id",
    text_col: str = "text",
    kept_pieces: int = 500_000,
) -> DataFrame:
    """``id_col`` and ``ids`` for every row: the whole text's token ids.

    ``ids`` is binary, little-endian unsigned 32-bit integers. Special tokens are
    neither added nor recognised. A null text counts as empty and gives no ids; other
    columns are ignored. Each worker keeps up to ``kept_pieces`` encoded pieces for
    reuse: fewer take less memory and more time, and give the same ids.
    """
    sent = docs.sparkSession.sparkContext.broadcast((ranks(ranks_path), pattern, kept_pieces))
    rows = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("_text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(*sent.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = pa.array([bpe.encode(text.as_py()) for text in part.column(1)], "binary")
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=[id_col, "ids"])

    return rows.mapInArrow(encode, f"`{id_col}` {dict(rows.dtypes)[id_col]}, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str | None = None, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that the ids stand for.

    Null ids give null. Unknown ids are an error.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(ranks(ranks_path))
    names = [*encoded.columns, "decoded"]
    schema = StructType([*encoded.schema, StructField("decoded", BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_array(sent.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = joined_tokens(part.column(ids_col), tokens)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=names)

    return encoded.mapInArrow(decode, schema)

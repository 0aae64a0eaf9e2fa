"""Link documents whose sets of word n-grams are alike, by their Jaccard similarity.

MinHash values give candidates and are then compared a few at a time. A pair is dropped
as soon as the values seen so far make it improbable that it reaches the threshold. The
rest are verified exactly on their n-gram sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.llm.blocks import into_cells, runs, smallest_linked, stored
from latewing.llm.components import connected_components

N_HASHES = 128
#: Candidates agree on all values of one band; at similarity 0.8 all bands differ once in 20,000 pairs.
BAND_ROWS, N_BANDS = 5, 25
#: MinHash values compared between two looks at the posterior.
STEP = 16
#: Bounds of a block of rows that are compared together.
BLOCK_ROWS, BLOCK_BYTES = 4096, 16 << 20

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(1, 1 << 32, N_HASHES, dtype=np.uint32) | np.uint32(1)
_TERMS = _RANDOM.integers(0, 1 << 32, N_HASHES, dtype=np.uint32)
_BAND_FACTORS = _RANDOM.integers(1, 1 << 63, (N_BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A hash of 64-bit numbers in which every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str, n: int) -> np.ndarray:
    """The distinct runs of ``n`` words as sorted 64-bit hashes; a shorter text is one run."""
    words = text.split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(n, len(words))
    run = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        run = run * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(run)]
    return np.unique(mixed(run))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash values of sets that aren't empty, a row each."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    low = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), N_HASHES), dtype=np.uint32)
    for k in range(N_HASHES):
        out[:, k] = np.minimum.reduceat(low * _FACTORS[k] + _TERMS[k], starts)
    return out


def fewest_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """How many of the first n values must agree for a pair to be kept, for each look.

    With every similarity equally probable beforehand, m matches of n values leave a
    probability of P(Binomial(n + 1, threshold) <= m) that the similarity is at least
    the threshold. Pairs for which it is below ``tolerance`` are dropped.
    """
    found = {}
    for n in range(STEP, N_HASHES + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        found[n] = m
    return found


def probable_links(values: np.ndarray, fewest: dict[int, int]) -> np.ndarray:
    """For each row, the first row it is connected with over pairs that aren't dropped."""
    hub, rest = np.arange(len(values)), np.arange(len(values))
    while len(rest):
        root, waiting, rest = rest[0], [rest[0]], rest[1:]
        while waiting and len(rest):
            row, near, matches = values[waiting.pop()], np.arange(len(rest)), 0
            for n, least in fewest.items():
                matches = matches + (values[rest[near], n - STEP : n] == row[n - STEP : n]).sum(1)
                near, matches = near[matches >= least], matches[matches >= least]
            hub[rest[near]] = root
            waiting.extend(rest[near])
            rest = np.delete(rest, near)
    return hub


def similar_pairs(
    left: list[np.ndarray], right: list[np.ndarray], threshold: float, tile: int = 1024, columns: int = 8192
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The positions of all pairs of sets with a Jaccard similarity of at least ``threshold``.

    Intersections are counted by matrix products over the n-grams that both sides have.
    If both sides are the same list, each pair is found in at least one direction.
    """
    for i in range(0, len(left), tile):
        a = left[i : i + tile]
        a_all, a_row = np.concatenate(a), np.repeat(np.arange(len(a)), [len(s) for s in a])
        for j in range(i if left is right else 0, len(right), tile):
            b = right[j : j + tile]
            b_all, b_row = np.concatenate(b), np.repeat(np.arange(len(b)), [len(s) for s in b])
            both = np.intersect1d(a_all, b_all)
            common = np.zeros((len(a), len(b)), dtype=np.float32)
            a_at, b_at = np.searchsorted(both, a_all), np.searchsorted(both, b_all)
            a_in = (a_at < len(both)) & (both[np.minimum(a_at, len(both) - 1)] == a_all) if len(both) else a_at < 0
            b_in = (b_at < len(both)) & (both[np.minimum(b_at, len(both) - 1)] == b_all) if len(both) else b_at < 0
            for c in range(0, len(both), columns):
                x = np.zeros((len(a), columns), dtype=np.float32)
                y = np.zeros((len(b), columns), dtype=np.float32)
                take = a_in & (a_at >= c) & (a_at < c + columns)
                x[a_row[take], a_at[take] - c] = 1
                take = b_in & (b_at >= c) & (b_at < c + columns)
                y[b_row[take], b_at[take] - c] = 1
                common += x @ y.T
            union = np.array([len(s) for s in a])[:, None] + np.array([len(s) for s in b]) - common
            p, q = np.nonzero(common >= threshold * union - 1e-6 * union)
            yield p + i, q + j


def link_similar_texts(
    docs: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    tolerance: float = 1e-4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Link documents whose sets of ``n`` successive words have a Jaccard similarity of at
    least ``threshold``.

    Returns one row per row of ``docs``: ``id_col``, ``class_id`` (the smallest id reachable
    by links), ``n_links`` (other rows linked directly) and ``kept`` (whether ``class_id``
    is the row's own id). Words are separated by white space and compared as written. A
    text of fewer than ``n`` words has one set member, all its words; one that is null or
    has no words links with nothing. Other columns are ignored.

    Texts with equal sets are compared once and counted with their number. Pairs of other
    texts are never returned or stored: every comparison sums the links of each row.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                sets = [shingles(t.as_py() or "", n) for t in part.column("text")]
                full = [s for s in sets if len(s)]
                at_set = np.cumsum([bool(len(s)) for s in sets]) - 1
                values = signatures(full) if full else np.zeros((0, N_HASHES), dtype=np.uint32)
                used = values[:, : N_BANDS * BAND_ROWS].reshape(-1, N_BANDS, BAND_ROWS).astype(np.uint64)
                bands = mixed((used * _BAND_FACTORS).sum(2) + np.arange(N_BANDS, dtype=np.uint64))
                low = values.astype("<u2")
                # Two sums over mixed members tell sets apart.
                marks = [(int(s.sum()), int(mixed(s + np.uint64(1)).sum())) for s in full]
                pick = lambda items: [items[i] if len(s) else None for s, i in zip(sets, at_set)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array(pick([b"%016x%016x" % m for m in marks]), "binary").cast("string"),
                        pa.array(pick([v.tobytes() for v in low]), "binary"),
                        pa.array(pick(list(bands.astype(np.int64))), pa.list_(pa.int64())),
                    ],
                    names=["id", "same", "signature", "bands"],
                )

    described = stored(
        rows.mapInArrow(describe, f"id {kind}, same string, signature binary, bands array<long>"),
        "similar-texts",
    )
    distinct = stored(
        described.where("same is not null").groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
        "similar-texts",
    )
    first = described.join(distinct.select("id", "same"), ["id", "same"], "left_semi").dropDuplicates(["id"])
    bands = first.select("id", F.explode("bands").alias("band"))
    # Bands that hold the same documents are looked at once.
    shared = (
        bands.groupBy("band")
        .agg(F.count("*").alias("n"), F.min("id").alias("low"), F.bit_xor(F.xxhash64("id")).alias("who"))
        .where("n > 1")
        .groupBy("n", "low", "who")
        .agg(F.min("band").alias("band"))
    )
    members = bands.join(shared.select("band", "n"), "band").join(first.select("id", "signature"), "id")
    fewest = fewest_matches(threshold, tolerance)

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs(batches, ["band", "cell_a", "cell_b"]):
            ids = cell["id"].to_numpy()
            values = np.frombuffer(b"".join(cell["signature"].to_pylist()), "<u2").reshape(-1, N_HASHES)
            hub = probable_links(values, fewest)
            moved = np.flatnonzero(hub != np.arange(len(hub)))
            if len(moved):
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[hub[moved]])], names=["id", "hub"])

    cells = into_cells(members, ["band"], "id", F.ceil(F.col("n") / BLOCK_ROWS))
    groups = connected_components(cells.mapInArrow(connect, f"id {kind}, hub {kind}"))
    texts = stored(
        rows.join(groups, "id").join(distinct, "id").dropDuplicates(["id"])
        .select("id", "component", "copies", "text"),
        "similar-texts",
    )
    sizes = texts.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES)).alias("n")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs(batches, ["component", "cell_a", "cell_b"]):
            ids, copies, block = (cell[c].to_numpy() for c in ("id", "copies", "block"))
            own = cell["cell_a"][0].as_py() == cell["cell_b"][0].as_py()
            cut = 0 if own else int(np.searchsorted(block, cell["cell_b"][0].as_py()))
            sets = [shingles(t.as_py(), n) for t in cell["text"]]
            links, hub = np.zeros(len(ids)), ids.copy()
            for a, b in similar_pairs(*((sets, sets) if own else (sets[:cut], sets[cut:])), threshold):
                a, b = (a[a < b], b[a < b]) if own else (a, b + cut)
                links += np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
                # Links found so far and these together give the smallest id reached.
                place = np.searchsorted(np.sort(ids), hub)
                back = np.argsort(ids)[place]
                hub = smallest_linked(ids, np.r_[a, np.arange(len(ids))], np.r_[b, back])
            hit = np.flatnonzero(links)
            if len(hit):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[hit]), pa.array(hub[hit]), pa.array(links[hit].astype(np.int64))],
                    names=["id", "hub", "links"],
                )

    cells = into_cells(texts.join(sizes, "component"), ["component"], "id", F.col("n"))
    found = stored(cells.mapInArrow(verify, f"id {kind}, hub {kind}, links long"), "similar-texts")
    classes = (
        distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(connected_components(found.select("id", "hub")), "id", "left")
        .select(
            "same",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "id").alias("class"),
        )
    )
    class_id = F.coalesce("class", "id")
    return described.select("id", "same").join(classes, "same", "left").select(
        F.col("id").alias(id_col),
        class_id.alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        class_id.eqNullSafe(F.col("id")).alias("kept"),
    )

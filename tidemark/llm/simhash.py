"""Near-duplicate documents by SimHash fingerprints under a Gray-ordered index.

``fingerprints`` gives each text 64 bits, ``near_duplicates`` links fingerprints
that differ in few bits and names each document's group.

Equal fingerprints are one entry of the index, so copies cost nothing more. The
index has two kinds of nodes. An upper node is a masked bit pattern: the 64 bits
are cut into ``max_distance + 2`` pieces, and two fingerprints within the distance
agree in two pieces at least, so they meet under some pair of pieces. Below it the
fingerprints stand in Gray order, where neighbours share long runs of bits; each
run of entries keeps the bits that all of them share, and two runs whose shared
bits already differ too often are never opened. Runs already known to be one group
are skipped too, which keeps thousands of near copies from being compared pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.llm.graph import connected_components, local_components

SEED = 42
#: Entries of a run that are compared one by one, and runs under each node.
FAN = 16
#: Hashes whose bits are counted at a time.
CHUNK = 1 << 15


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of one UTF-8 text; no words: 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    parts = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(x, SEED) for x in map(b" ".join, parts)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, CHUNK):
        octets = hashes[i:i + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """(id, bits) for each row; ASCII capitals are lowered, null and empty texts get 0."""

    @F.pandas_udf("long")
    def bits(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(x, shingle_words) for x in batch], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), bits(F.col(text_col).cast("binary")).alias("bits"))


def masks(max_distance: int) -> list[int]:
    """The bit masks of the upper nodes: each pair of ``max_distance + 2`` pieces."""
    edges = np.linspace(0, 64, max_distance + 3).round().astype(int).tolist()
    pieces = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(pieces, 2)]


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each value in the Gray sequence (the inverse of ``r ^ r >> 1``)."""
    rank = bits.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank ^ (rank >> np.uint64(shift))
    return rank


def _levels(bits: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(value, shared-bit mask) of the entries, then of each level of runs above them."""
    levels = [(bits, np.full(len(bits), ~np.uint64(0)))]
    while len(levels[-1][0]) > FAN:
        value, shared = levels[-1]
        starts = np.arange(0, len(value), FAN)
        every = np.bitwise_and.reduceat(value & shared, starts)
        some = np.bitwise_or.reduceat(value | ~shared, starts)
        levels.append((every, ~(every ^ some)))
    return levels


def linked(bits: np.ndarray, max_distance: int) -> np.ndarray:
    """For each entry of one node, in Gray order, the first entry of its group."""
    n = len(bits)
    near = [np.flatnonzero(np.bitwise_count(bits[k:] ^ bits[:-k]) <= max_distance) for k in range(1, min(n, 5))]
    first = local_components(n, np.concatenate(near), np.concatenate([x + k for k, x in enumerate(near, 1)]))
    levels = _levels(bits)
    top = len(levels) - 1
    a, b = np.triu_indices(len(levels[top][0]))
    todo = [(top, a, b)]
    while todo:
        level, a, b = todo.pop()
        if len(a) > 4096:
            todo += [(level, a[i:i + 4096], b[i:i + 4096]) for i in range(0, len(a), 4096)]
            continue
        value, shared = levels[level]
        open_ = np.bitwise_count((value[a] ^ value[b]) & shared[a] & shared[b]) <= max_distance
        a, b = a[open_], b[open_]
        if level == 0:
            if (first[a] != first[b]).any():
                first = local_components(n, first[a], first[b])[first]
            continue
        starts = np.arange(0, n, FAN ** level)
        low, high = np.minimum.reduceat(first, starts), np.maximum.reduceat(first, starts)
        open_ = (low[a] != high[b]) | (low[b] != high[a])
        a, b = a[open_], b[open_]
        below = len(levels[level - 1][0])
        grid = np.arange(FAN)
        a, b = np.broadcast_arrays(a[:, None, None] * FAN + grid[:, None], b[:, None, None] * FAN + grid)
        a, b = a.ravel(), b.ravel()
        inside = (a <= b) & (b < below)
        if inside.any():
            todo.append((level - 1, a[inside], b[inside]))
    return first


def links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (u, v) of fingerprints that join all linked ones; not every pair in a group."""
    nodes = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(signed(m))).alias("pattern"))
                                for i, m in enumerate(masks(max_distance)))))
    entries = distinct.select("bits", nodes.alias("node")).select("node.mask", "node.pattern", "bits")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            held = np.concatenate([held, rows]) if len(held) else rows
            same = (held[:, :2] == held[-1, :2]).all(axis=1)
            whole = len(held) - int(np.argmin(same[::-1])) if not same.all() else 0
            if whole:
                yield from found(held[:whole])
                held = held[whole:]
        if len(held):
            yield from found(held)

    def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
        sizes = np.diff(np.r_[starts, len(rows)])
        bits, group = np.ascontiguousarray(rows[:, 2]).view(np.uint64), np.repeat(np.arange(len(starts)), sizes)
        small = np.repeat(sizes <= FAN, sizes)
        u, v = [], []
        for k in range(1, FAN):
            i = np.flatnonzero((group[k:] == group[:-k]) & small[k:] & (np.bitwise_count(bits[k:] ^ bits[:-k]) <= max_distance))
            u.append(bits[i + k])
            v.append(bits[i])
        for s, n in zip(starts[sizes > FAN], sizes[sizes > FAN]):
            own = bits[s:s + n]
            own = own[np.argsort(gray_rank(own), kind="stable")]
            first = linked(own, max_distance)
            i = np.flatnonzero(first != np.arange(n))
            u.append(own[i])
            v.append(own[first[i]])
        u, v = np.concatenate(u).view(np.int64), np.concatenate(v).view(np.int64)
        if len(u):
            yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])

    return (entries.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
            .mapInArrow(search, "u long, v long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """(id, bits, component) for each row of ``docs``.

    Two documents are linked when their fingerprints differ in ``max_distance`` bits
    or fewer; ``component`` is the smallest id reachable over links. Texts without a
    word have fingerprint 0 and link like any other. Rows without an id get a
    fingerprint but link nothing; their component is the group of equal fingerprints'
    smallest id, or null. Other columns are not read. An empty table gives no rows.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    entries = stored(marked.groupBy("bits").agg(F.min("id").alias("id")), "simhash-index")
    roots = connected_components(links(entries.where("id is not null").select("bits"), max_distance))
    placed = entries.join(roots.withColumnRenamed("node", "bits"), "bits", "left") \
        .select("bits", "id", F.coalesce("root", "bits").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("id").alias("component"))
    return marked.join(placed.join(smallest, "root").select("bits", "component"), "bits")

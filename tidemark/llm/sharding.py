"""Even shards by a histogram sort.

Rows are ordered by a hash of their text, then of their id. The boundaries between
shards start unknown: each pass counts the exact bytes between candidate keys over all
partitions and looks closer only around the boundaries that are not yet within the
tolerance. Then every row finds its shard from the boundaries, and is moved there once, whole.

Equal texts stay together. Those so long, or with so many copies, that they would bend a boundary
are few; each is given a shard first, and the boundaries share out what is left.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import join_small, stored

#: Bits of a key that one pass tells apart, and passes over each of the two keys.
DIGIT, PASSES = 12, 5
BITS = DIGIT * PASSES
Boundary = tuple[int, int]


def measures(text: Column) -> tuple[Column, Column]:
    """size, the text's UTF-8 bytes and 8 more, and text_crc32."""
    octets = F.coalesce(text, F.lit("")).cast("binary")
    return (F.octet_length(octets) + 8).cast("long").alias("size"), F.crc32(octets).alias("text_crc32")


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, id, size, text_crc32, text_key, row_key): the whole row, then what decides its place."""
    octets = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    drop = 64 - BITS
    return docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), *measures(F.col(text_col)),
                       F.shiftrightunsigned(F.xxhash64(octets), drop).alias("text_key"), F.shiftrightunsigned(F.xxhash64(id_col), drop).alias("row_key"))


def place_heavy(rows: DataFrame, shards: int, share: float, least: float) -> tuple[dict[int, int], np.ndarray]:
    """The shard of each text that with its copies weighs over ``least`` of a ``share``, and the bytes that these texts take in each shard.

    There are at most ``shards / least`` such texts. The heaviest goes first, each to the emptiest shard.
    One that fits in none is left out, for its copies to be split.
    """
    heavy = rows.groupBy("text_key").agg(F.sum("size").alias("size")).where(F.col("size") > least * share)
    placed, taken = {}, np.zeros(shards)
    for key, size in sorted(heavy.collect(), key=lambda r: (-r["size"], r.text_key)):
        s = int(taken.argmin())
        if taken[s] + size <= share:
            placed[key] = s
            taken[s] += size
    return placed, taken


def splitters(rows: DataFrame, wanted: np.ndarray, share: float, tolerance: float = 0.001, split_copies: float = 0.02) -> list[Boundary]:
    """The least (text_key, row_key) of each shard but the first, if each is to have the bytes ``wanted``.

    Bytes below each boundary come within ``tolerance`` of a whole shard's ``share``, as far as
    whole rows allow. Equal texts stay in one shard unless that would miss by more than
    ``split_copies`` of it. The driver holds at most 4096 counts for each boundary.
    """
    shards, goal = len(wanted), np.cumsum(wanted).tolist()
    open_ = {s: (0, 0) for s in range(1, shards)}  # boundary: the digits known so far, and the bytes below them
    found: dict[int, Boundary] = {}
    for level in range(2 * PASSES):
        if not open_:
            break
        key, other = ("text_key", None) if level < PASSES else ("row_key", "text_key")
        shift = BITS - DIGIT * (level % PASSES + 1)
        prefix = F.shiftright(key, shift + DIGIT) if other is None else F.shiftright(key, shift + DIGIT) + F.col(other).cast("decimal(38,0)") * (1 << DIGIT * (level % PASSES))
        near = rows if level == 0 else rows.where(prefix.isin([p if other is None else Decimal(p) for p in {p for p, _ in open_.values()}]))
        counts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for p, digit, size, n in near.groupBy(prefix.alias("prefix"), F.shiftright(key, shift).bitwiseAND((1 << DIGIT) - 1).alias("digit")).agg(F.sum("size"), F.count("*")).collect():
            sizes, ns = counts.setdefault(int(p), (np.zeros(1 << DIGIT, np.int64), np.zeros(1 << DIGIT, np.int64)))
            sizes[digit], ns[digit] = size, n
        allowed = (split_copies if level == PASSES - 1 else tolerance) * share
        for s, (p, below) in list(open_.items()):
            sizes, ns = counts.get(p, (np.zeros(1 << DIGIT, np.int64),) * 2)
            upto = below + np.cumsum(sizes)
            digit = min(int(np.searchsorted(upto, goal[s - 1])), (1 << DIGIT) - 1)
            before = int(upto[digit - 1]) if digit else below
            miss_low, miss_high = goal[s - 1] - before, int(upto[digit]) - goal[s - 1]
            if min(miss_low, miss_high) <= allowed or ns[digit] <= 1 or level == 2 * PASSES - 1:
                value = (p << DIGIT) + digit + (miss_high < miss_low)
                found[s] = (value << shift, 0) if level < PASSES else (value >> DIGIT * (level % PASSES + 1), (value << shift) & ((1 << BITS) - 1))
                del open_[s]
            else:
                open_[s] = ((p << DIGIT) + digit, before)
    return [found[s] for s in sorted(found)]


def shard_of(boundaries: list[Boundary]) -> Column:
    """The shard of a row with (text_key, row_key)."""
    above = (F.when((F.col("text_key") > a) | (F.col("text_key") == a) & (F.col("row_key") >= b), 1).otherwise(0) for a, b in boundaries)
    return reduce(Column.__add__, above, F.lit(0))


def assign_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text", heavy: float = 0.02) -> DataFrame:
    """(row, id, size, text_crc32, shard, slot) for each row of ``docs``, moved to its shard; shards hold near-equal bytes.

    Slots count from 0 in each shard without a gap. Null and empty texts weigh 8 bytes. Rows with
    equal texts share a shard, unless they are too many for one; rows that are equal in id too
    always do. Texts that with their copies weigh over ``heavy`` of a shard are placed first. ``row`` has all columns.
    """
    moved = keyed(docs, id_col, text_col)
    rows = stored(moved.select("size", "text_key", "row_key"), "shard-keys")
    share = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    placed, taken = place_heavy(rows, shards, share, heavy)
    own = F.broadcast(rows.sparkSession.createDataFrame(list(placed.items()), "text_key long, own_shard int"))
    rows = rows.join(own, "text_key", "left")
    boundaries = splitters(rows.where("own_shard is null"), np.maximum(share - taken, 0), share)

    def with_place(keys: DataFrame) -> DataFrame:
        part = F.shiftright("text_key", BITS - 8) * 64 + F.shiftright("row_key", BITS - 6)
        return keys.withColumn("shard", F.coalesce("own_shard", shard_of(boundaries))).withColumn("part", part)

    order = Window.partitionBy("shard").orderBy("part")
    parts = with_place(rows).groupBy("shard", "part").agg(F.count("*").alias("n")).select("shard", "part", (F.sum("n").over(order) - F.col("n")).alias("before"))
    # in ranges, so that a shard is the work of few tasks, and a task writes to few shards
    moved = with_place(moved.join(own, "text_key", "left")).repartitionByRange("shard", "part")
    moved = moved.withColumn("place", F.row_number().over(Window.partitionBy("shard", "part").orderBy("text_key", "row_key", "id")))
    return join_small(moved, parts, ["shard", "part"]).select("row", "id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the rows of ``docs`` to Parquet files under ``path``, a folder for each shard, and read them back.

    The files have all columns of ``docs``, then ``shard_slot`` and, as the folder's name, ``shard_number``. See ``assign_shards``.
    """
    placed = assign_shards(docs, shards, id_col, text_col).select("row.*", F.col("slot").alias("shard_slot"), F.col("shard").alias("shard_number"))
    placed.write.partitionBy("shard_number").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)

"""Mixing sources to target weights, in blocks of words.

Each source's documents are laid end to end and cut into blocks of equal length. A
mix is a list of block numbers: every source gets as many slots as its target needs,
each slot draws one of the output shards, and slot k of a source takes block
``permutation(k)``. A source with more slots than blocks starts over, so no block is
taken twice before every block is taken once. The last slot takes only the first words of
its block, as many as the target still lacks.

A shard's counts per source are thus a multinomial draw, made source by source with
the totals held at their targets: free draws would stray from the targets and could
take a block more often than allowed. Everything is built from DataFrame operations;
the draws are hashes, so reruns agree.

Slots are generated from a few rows, so Spark takes them for a small table that could be
broadcast. The joins with them ask for a merge join, as their number grows with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import WORD, join_small, stored

#: Parts of a source whose word counts are summed before positions are given out: so many at least, and one for so many documents.
PARTS, PART_ROWS = 512, 50_000
#: Slots that one row generates, and such rows for each task.
SLOTS, TASK_ROWS = 8192, 32
#: Rounds of the shuffle that permutes block numbers.
ROUNDS = 20


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``share``
    times all sizes by weight. No target exceeds ``most`` times its source's size; what
    is above is shared out again by weight. The sources that end at their limit are those
    with the least limit for their weight, so one pass in that order settles all.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("place", F.row_number().over(order) - 1).withColumn("weight", weight) \
        .withColumn("limit", F.col("source_size") * float(most))
    full = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    every, before = Window.partitionBy(), full.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / weights_left).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    # the level of the first source that stays below its limit holds for all after it
    level = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), F.col("place"), F.col("level")))).over(every)["level"]
    return rows.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight")).alias("target"))


def permuted(k: Column, n: Column, *key: Column) -> Column:
    """A pseudorandom permutation of 0 .. n-1 at ``k``: a swap-or-not shuffle.

    Each round pairs x with c - x (mod n) and swaps the pair or not by a hash that both
    share, so every round, and with it the whole, is one to one for any n.
    """
    def swap(x: Column, i: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(i, *key), n) - x, n)
        return F.when(F.xxhash64(i, F.greatest(x, other), *key) % 2 == 0, x).otherwise(other)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), k, swap)


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        block_words: int = 128, shards: int = 64, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """(pieces, slots): where each document lies in its source's blocks, and the mix.

    ``pieces`` has, for each row of ``docs``, one row per block that it touches: id, row
    (tells rows with equal ids apart), source, source_size, target, size, block, at (its place in the block), first
    (word, from 0) and words. Rows without words have one piece with a null block. ``slots``
    has shard, slot (place in the mix of its source), source_key and block. Null sources are a source of their
    own; null texts have no words. Other columns are not read; no rows give no rows. A slot takes
    the first ``take`` words of its block.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), F.xxhash64(text_col).alias("digest"))
    key = F.xxhash64(F.col("source").isNull(), F.coalesce("source", F.lit("")))
    docs = stored(docs.withColumn("source_key", key), "mix")
    docs = docs.withColumn("part", F.pmod(F.xxhash64("id", "digest"), F.lit(max(PARTS, docs.count() // PART_ROWS))))
    parts = docs.groupBy("source_key", "part").agg(F.first("source").alias("source"), F.sum("size").alias("part_size"))
    in_source = Window.partitionBy("source_key")
    starts = F.sum("part_size").over(in_source.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("*", F.coalesce(starts, F.lit(0)).alias("part_start"))
    sources = parts.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("part_size").alias("source_size"))
    # whole turns through all blocks, then some full blocks, and the last of them in part
    wanted = F.round("target").cast("long")
    sources = stored(sources.join(targets(sources.select("source", "source_size"), weights, share, most).select(F.col("source").alias("s"), "target"), F.col("source").eqNullSafe(F.col("s")))
                     .where("source_size > 0").select("source_key", "source_size", "target", F.ceil(F.col("source_size") / block_words).alias("blocks"), wanted.alias("wanted"))
                     .selectExpr("*", "wanted div source_size as turns", "wanted % source_size as rest")
                     .withColumn("slots", F.col("turns") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
                     .unionByName(sources.where("source_size = 0").select("source_key", "source_size", F.lit(0.0).alias("target")), allowMissingColumns=True), "mix-sources")

    chunks = sources.where("slots > 0").select("*", F.explode(F.sequence(F.lit(0), F.expr(f"(slots - 1) div {SLOTS}"))).alias("chunk"))
    slot = F.explode(F.sequence(F.col("chunk") * SLOTS, F.least((F.col("chunk") + 1) * SLOTS, "slots") - 1)).alias("slot")
    # the number of tasks is given, as Spark would merge these few short rows into one task
    tasks = (sources.agg(F.sum("slots")).first()[0] or 0) // (SLOTS * TASK_ROWS) + 1
    slots = chunks.repartition(tasks, "source_key", "chunk").select("source_key", "source_size", "blocks", "turns", "rest", slot)
    turn, place = F.expr("slot div blocks"), F.col("slot") % F.col("blocks")
    # a source's last block may be short, so the turn that is not whole has it last
    full = F.when(turn < F.col("turns"), F.col("blocks")).otherwise(F.expr(f"source_size div {block_words}"))
    take = F.when(turn < F.col("turns"), block_words).otherwise(F.least(F.lit(block_words), F.col("rest") - place * block_words)).cast("long")
    block = F.when(place < full, permuted(place, F.greatest(full, F.lit(1)), F.lit(seed), F.col("source_key"), turn)).otherwise(place)
    slots = slots.select(F.pmod(F.xxhash64(F.lit(seed), "source_key", "slot"), F.lit(shards)).cast("int").alias("shard"), "slot", "source_key",
                         block.alias("block"), take.alias("take"))

    order = Window.partitionBy("source_key", "part").orderBy("id", "size", "digest")
    placed = docs.withColumn("row", F.row_number().over(order)) \
        .withColumn("before", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    placed = placed.join(join_small(parts.select("source_key", "part", "part_start"), sources.select("source_key", "source_size", "target"), ["source_key"]), ["source_key", "part"]) \
        .withColumn("start", F.col("part_start") + F.col("before"))
    last = F.expr(f"(start + size - 1) div {block_words}")
    touched = F.when(F.col("size") > 0, F.sequence(F.expr(f"start div {block_words}"), last))
    pieces = placed.select("id", "digest", "row", "source", "source_key", "source_size", "target", "size", "start", F.explode_outer(touched).alias("block"))
    first = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    end = F.least((F.col("block") + 1) * block_words - F.col("start"), "size")
    return pieces.select("id", "digest", "row", "source", "source_key", "source_size", "target", "size", "block",
                         (F.col("start") + first - F.col("block") * block_words).alias("at"), first.alias("first"),
                         F.when(F.col("block").isNotNull(), end - first).otherwise(0).alias("words")), slots


def words_taken(pieces: DataFrame, slots: DataFrame) -> DataFrame:
    """For each document: id, size, source_size, target and the words that the mix takes of it."""
    uses = slots.groupBy("source_key", "block").agg(F.collect_list("take").alias("takes"))  # at most twice or so
    taken = F.aggregate("takes", F.lit(0).cast("long"), lambda n, take: n + F.greatest(F.lit(0), F.least(F.col("words"), take - F.col("at"))))
    return pieces.join(uses.hint("merge"), ["source_key", "block"], "left") \
        .groupBy("id", "source_key", "row", "size", "source_size", "target") \
        .agg(F.sum(F.coalesce(taken, F.lit(0))).alias("taken")) \
        .select("id", "size", "source_size", "target", "taken")


def mixed_texts(docs: DataFrame, pieces: DataFrame, slots: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mix itself: the columns of ``docs`` with the text cut to each piece taken, and shard.

    A piece keeps the white space after its words, so the pieces of a document add up to it
    from its first word on. Documents without words are in no mix. Rows equal in id and text
    are as one here: all their pieces are cut from one of them.
    """
    key = [F.coalesce(F.col("id"), F.lit(0)).alias("_id"), F.col("id").isNull().alias("_no_id"), F.col("digest").alias("_digest")]
    names = ["_id", "_no_id", "_digest"]
    taken = pieces.where("words > 0").join(slots.hint("merge"), ["source_key", "block"]).where("take > at").withColumn("words", F.least("words", F.col("take") - F.col("at"))) \
        .groupBy(*key).agg(F.collect_list(F.struct("shard", "first", "words")).alias("_pieces"))
    rows = docs.select("*", F.coalesce(F.col(id_col), F.lit(0)).alias("_id"), F.col(id_col).isNull().alias("_no_id"), F.xxhash64(text_col).alias("_digest"))
    rows = rows.withColumn("_copy", F.row_number().over(Window.partitionBy(*names).orderBy(*names))).where("_copy = 1").join(taken.hint("merge"), names)
    unit = F.regexp_extract_all(F.col(text_col), F.lit(rf"({WORD}[\x20\x09-\x0D]*)"), 1)
    cut = F.transform("_pieces", lambda p: F.struct(p["shard"].alias("shard"), F.array_join(F.slice("_units", (p["first"] + 1).cast("int"), p["words"].cast("int")), "").alias("text")))
    rows = rows.withColumn("_units", unit).withColumn("_piece", F.explode(cut))
    return rows.select(*(F.col("_piece.text").alias(c) if c == text_col else F.col(c) for c in docs.columns), F.col("_piece.shard").alias("_shard"))

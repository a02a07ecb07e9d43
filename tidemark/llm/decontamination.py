"""Benchmark decontamination: find copies of test items in training text, edited ones too.

Neighbouring words (grams of two) that a document shares with any test item mark passages
of it. Some of the item's grams are the seeds that join passages to items; a Smith-Waterman
alignment of the words then scores each pair, so a copy with changed, dropped or added
words is still found and a phrase that both happen to use is not.

No copy is missed for its seeds. An added word costs the alignment one point and breaks one
gram of the item, a changed or dropped one two of each, a missing end one for each word. A copy
that may lose k points so holds all but k of the item's grams, and at least one of any k + 1.
The rarest k + 1 are the seeds, however common they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import join_small, stored

#: Bits of the filter that holds the items' grams: 8 MB, whatever their number.
FILTER_BITS = 26
#: Words of a gram. The count of broken grams holds for two only.
GRAM = 2
words = re.compile(r"\w+").findall


def grams(tokens: list[str], n: int) -> np.ndarray:
    """A 64-bit hash of each run of ``n`` words."""
    if len(tokens) < n:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    out = np.zeros(len(tokens) - n + 1, np.uint64)
    for i in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(out) + i]
    return out ^ (out >> np.uint64(29))


def gram_filter(table: DataFrame) -> Broadcast[np.ndarray]:
    """A bit for each value that the first bits of the grams in ``table`` take."""
    place = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    bits = table.groupBy(F.shiftright(place, 3).alias("octet")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1), place.bitwiseAND(7).cast("int"))).alias("bits"))
    known = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for octet, value in bits.coalesce(8).toLocalIterator():  # a job for each partition
        known[octet] = value
    return table.sparkSession.sparkContext.broadcast(known)


def held(found: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where the grams ``found`` are in a filter."""
    at = found >> np.uint64(64 - FILTER_BITS)
    return np.flatnonzero(known[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1)


def similarity(text: list[str], item: list[str]) -> float:
    """The share of ``item`` that ``text`` holds, from their best local alignment.

    A matching word counts 1; a changed, dropped or added one -1. With e of the item's
    words changed, the score is 1 - 2e of its length, and this returns 1 - e.
    """
    number = {w: i for i, w in enumerate(dict.fromkeys(item))}
    a = np.array([number.get(w, -1) for w in text])
    steps = np.arange(len(a) + 1)
    row, best = np.zeros(len(a) + 1, np.int64), 0
    for w in item:
        up = np.maximum(row - 1, 0)
        up[1:] = np.maximum(up[1:], row[:-1] + np.where(a == number[w], 1, -1))
        row = np.maximum.accumulate(up + steps) - steps  # the best way to come from the left
        best = max(best, int(row.max()))
    return (best / len(item) + 1) / 2 if best else 0.0


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text",
                 min_words: int = 5, min_similarity: float = 0.8) -> DataFrame:
    """(id, item_id, similarity, passage): each copy of a test item in ``docs``.

    A pair of document and item comes once, with its best passage. Letter case and
    punctuation don't count. Items of fewer than ``min_words`` words are too short to
    tell from chance and are never reported; null and empty texts match nothing. A row
    without an id is reported with a null id. Repeated rows are reported once. Other
    columns are not read. Without documents or items the result is empty.
    """
    def item_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = [words((t or "").lower()) for t in batch["text"]]
            n = np.array([len(t) for t in tokens], np.int64)
            yield pd.DataFrame({"item_id": batch["id"], "n": n, "lost": np.floor(2 * (1 - min_similarity) * n + 1e-9).astype(np.int64),
                                "item": [" ".join(t) for t in tokens], "gram": [grams(t, GRAM).view(np.int64) for t in tokens]})

    tests = stored(items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"))
                   .mapInPandas(item_grams, "item_id long, n int, lost int, item string, gram array<long>").where(F.col("n") >= min_words), "benchmark")
    shared = tests.select("item_id", "lost", F.explode("gram").alias("gram"))
    # two grams that a copy keeps are no further apart
    margin = tests.agg(F.max(F.greatest("n", 2 * F.col("lost") + 1))).first()[0] or 0
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = gram_filter(shared)

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [g[held(g, known.value)] for g in (grams(words((t or "").lower()), GRAM) for t in batch["text"])]
            gram, n = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            yield pd.DataFrame({"gram": gram.view(np.int64), "n": n})

    often = rows.select("text").mapInPandas(counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("often"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("often").asc_nulls_first(), "gram"))
    seeds = stored(shared.join(often, "gram", "left").withColumn("rank", rank).where("rank <= lost + 1").select("gram", "item_id").distinct(), "seeds")
    sown = gram_filter(seeds)

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text in zip(batch["id"], batch["text"]):
                tokens = words((text or "").lower())
                g = grams(tokens, GRAM)
                hits = held(g, sown.value)
                for run in np.split(hits, np.flatnonzero(np.diff(hits) > margin) + 1) if len(hits) else ():
                    part = " ".join(tokens[max(0, run[0] - margin):run[-1] + GRAM + margin])
                    out.append((key, xxhash.xxh3_128_hexdigest(part), part, np.unique(g[run]).view(np.int64)))
            yield pd.DataFrame(out, columns=["id", "key", "passage", "gram"]).astype({"id": "Int64"})

    found = stored(rows.mapInPandas(passages, "id long, key string, passage string, gram array<long>"), "passages")
    hits = found.select("key", F.explode("gram").alias("gram"))
    pairs = join_small(hits, seeds, ["gram"], "inner").select("key", "item_id").distinct()
    texts = found.groupBy("key").agg(F.first("passage").alias("passage"))

    @F.pandas_udf("double")
    def aligned(passage: pd.Series, item: pd.Series) -> pd.Series:
        return pd.Series([similarity(a.split(" "), b.split(" ")) for a, b in zip(passage, item)], dtype="float64")

    copies = pairs.join(texts, "key").join(tests.select("item_id", "item"), "item_id") \
        .select("key", "item_id", "passage", aligned("passage", "item").alias("similarity")).where(F.col("similarity") >= min_similarity)
    return found.select("id", "key").join(copies, "key").groupBy("id", "item_id") \
        .agg(F.max_by(F.struct("similarity", "passage"), F.struct("similarity", "passage")).alias("best")).select("id", "item_id", "best.*")

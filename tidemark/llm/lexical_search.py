"""Ranked lexical search: the best documents for each of many queries.

The documents become an index of the queries' terms: for each document its length and how often it
has each term. Each task then searches its own documents and the best of all tasks are ranked.

A task takes a query's terms one at a time, the rarest first, and adds up the documents' scores.
Once the terms still to come cannot lift a new document to the k-th best score so far, no document
is added any more, and common terms only update the few that are left. Every score is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

#: Terms are runs of ASCII letters, digits and all other characters beyond ASCII.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Bytes of query text that are searched for in one pass over the documents.
BLOCK = 4 << 20
#: Bytes of document text whose terms are looked up at a time.
CHUNK = 4 << 20


def terms(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


def slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``size`` bytes of its second column."""
    ends = np.cumsum([len(x.as_py() or b"") for x in batch.column(1)])
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        yield batch.slice(a, b - a)


def index(texts: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, tfs) of each document with terms: how many, and those of ``vocabulary`` with their numbers of occurrences."""
    known = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(known.value) + 1
        for batch in (part for whole in batches for part in slices(whole, CHUNK)):
            found = [terms(t.as_py() or b"") for t in batch.column(1)]
            n = np.array([len(t) for t in found], np.int64)
            at = np.fromiter((x for t in found for x in map(known.value.get, t, repeat(size - 1))), np.int64, int(n.sum()))
            pair, tf = np.unique(np.repeat(np.arange(len(n)), n) * size + at, return_counts=True)
            kept = pair % size < size - 1
            pair, tf = pair[kept], tf[kept]
            ends = np.searchsorted(pair, np.arange(len(n) + 1) * size).astype(np.int32)
            lists = (pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (pair % size, tf))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), *lists], names=["id", "n", "terms", "tfs"]).filter(pa.array(n > 0))

    return texts.mapInArrow(look_up, "id long, n long, terms array<int>, tfs array<int>")


def best_of(postings: list[np.ndarray], gains: list[np.ndarray], bounds: np.ndarray, k: int, floor: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of the up to ``k`` best of ``n`` documents, and others that tie with the last.

    For each term, rarest first, ``postings`` has the documents that hold it, in order, ``gains`` what it adds to
    each and ``bounds`` the most that it adds to any. ``floor`` is a score that k documents reach elsewhere.
    """
    scores = np.zeros(n, np.int64)
    left = np.append(np.cumsum(bounds[::-1])[::-1], 0)
    alive: np.ndarray | None = None
    for i, (docs, gain) in enumerate(zip(postings, gains)):
        if alive is None:
            kth = max(floor, int(np.partition(scores, n - k)[n - k]) if n >= k else 0)
            if left[i] < kth:
                # a document without a score yet can no longer reach the k-th
                alive = np.flatnonzero(scores + left[i] >= kth)
            else:
                scores[docs] += gain
                continue
        at = np.minimum(np.searchsorted(docs, alive), max(len(docs) - 1, 0))
        if len(docs):
            held = docs[at] == alive
            scores[alive[held]] += gain[at[held]]
    found = np.flatnonzero(scores) if alive is None else alive[scores[alive] > 0]
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], len(found) - k)[len(found) - k]]
    return found, scores[found]


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` documents that score highest for each query, those above 0 only.

    Only A-Z are lower-cased. A query's terms count once each. With N documents that have terms, L terms in
    all of them, df documents that hold a term, and a document of n terms that holds it tf times, the term adds
    w (10^9 tf div (1000 tf + 8 m)), where w = floor(1000 ln((2N + 2) / (2df + 1))) and m = 10 + 90 n N div L.
    Equal scores go by ascending id, null ids last.

    Null and empty texts have no terms. Repeated documents are ranked each. Queries that share an id, or have
    none, are one query with the terms of all. Other columns are not read; without documents or queries the
    result is empty. Queries are searched in blocks of about ``BLOCK`` bytes, each in one pass over the documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id_col).cast("long").alias("query_id"), F.col(query_text_col).cast("binary").alias("text")).where("text is not null")
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK + 1
    found = [_search(texts, asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == b), k) for b in range(blocks)]
    best = found[0]
    for other in found[1:]:
        best = best.unionByName(other)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _search(texts: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """(query_id, id, score): for each query of one block the best documents of each task."""
    wanted: dict[int | None, set[bytes]] = {}
    for query, text in asked.toLocalIterator():
        wanted.setdefault(query, set()).update(terms(bytes(text)))
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*wanted.values())))}
    found = stored(index(texts, vocabulary), "terms")

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            df += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(df))
        at = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(df[at])], names=["term", "df"])

    n_docs, n_terms = found.agg(F.count("*"), F.sum("n")).first()
    df = np.zeros(len(vocabulary), np.int64)
    for term, n in found.select("terms").mapInArrow(holders, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        df[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)
    rarest = {q: np.array(sorted((vocabulary[t] for t in ts if df[vocabulary[t]]), key=lambda t: (df[t], t)), np.int64) for q, ts in wanted.items()}
    plan = texts.sparkSession.sparkContext.broadcast((rarest, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarest, weights = plan.value
        best: dict[int | None, list[tuple[int, bool, int]]] = {q: [] for q in rarest}
        for batch in batches:
            missing = batch.column(0).is_null().to_numpy(zero_copy_only=False)
            ids = batch.column(0).fill_null(0).to_numpy()
            m = 10 + 90 * batch.column(1).to_numpy() * n_docs // n_terms
            sizes = batch.column(2).value_lengths().to_numpy()
            term, tf = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            doc = np.repeat(np.arange(len(ids)), sizes)
            order = np.argsort(term, kind="stable")
            doc, term, tf = doc[order], term[order], tf[order]
            gain = weights[term] * (10**9 * tf // (1000 * tf + 8 * m[doc]))
            ends = np.searchsorted(term, np.arange(len(weights) + 1))
            most = np.zeros(len(weights), np.int64)
            np.maximum.at(most, term, gain)
            for query, own in rarest.items():
                held = best[query]
                spans = list(zip(ends[own].tolist(), ends[own + 1].tolist()))
                docs, scores = best_of([doc[a:b] for a, b in spans], [gain[a:b] for a, b in spans], most[own], k, -held[-1][0] if len(held) == k else 0, len(ids))
                if len(docs):
                    best[query] = sorted([*held, *zip((-scores).tolist(), missing[docs].tolist(), ids[docs].tolist())])[:k]
        rows = [(q, None if gone else i, -s) for q, held in best.items() for s, gone, i in held]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])

    return found.mapInArrow(rank, "query_id long, id long, score long")

"""A document quality classifier trained by co-training.

Two classifiers see different views of a document: one its text, one its metadata. From
few labels each learns on its own, then labels the unlabelled documents that it is most sure
of for the other, round after round. A last model, fitted on labels that neither has seen,
weighs the two scores into one calibrated probability that a document is fit for training:
of good quality and not toxic.

The text view has shares of symbols, capitals and repetitions, and the evidence of single
words: how much more often a word, or its beginning, occurs in unfit than in fit documents.
The given labels are a bounded sample. The labels that the classifiers exchange are sought
among all other documents, and every document is scored.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import filterfalse

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.llm.quality_rules import measures

#: Hash buckets of word features, and most words whose evidence a worker remembers.
BUCKETS, WORDS = 1 << 20, 700_000
#: Lengths of the beginnings of a word that count beside the whole word.
STARTS = (4, 5, 6)
STRIP = b".,;:!?\"'()[]%&*#$|"
#: Metadata values with a weight of their own: those that most labelled documents have.
META = 64


def features(word: bytes) -> list[int]:
    """The hash buckets of a word and its beginnings."""
    return [zlib.crc32(word + b"$") % BUCKETS, *(zlib.crc32(word[:n]) % BUCKETS for n in STARTS if len(word) >= n)]


def tokens(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


@dataclass
class Evidence:
    """In how many toxic and other documents each hash bucket's words occur, and of how many."""

    toxic: np.ndarray
    other: np.ndarray
    n_toxic: int
    n_other: int

    def odds(self, seen_in: int | None = None) -> np.ndarray:
        """For each bucket the log odds of a toxic document, 0 where nothing is known or less likely.

        With ``seen_in`` (1 toxic, 0 other) the odds are for a document that is itself in the counts,
        and leave it out.
        """
        toxic, other = self.toxic - (seen_in == 1), self.other - (seen_in == 0)
        share = self.n_toxic / max(self.n_toxic + self.n_other, 1)
        odds = np.log((np.maximum(toxic, 0) + share) / (np.maximum(other, 0) + 1 - share)) - np.log(share / (1 - share)) if 0 < share < 1 else toxic * 0
        return np.where(toxic > 0, np.maximum(odds, 0), 0).astype(np.float32)


def evidence(sample: DataFrame) -> Evidence:
    """Count words by hash bucket over a sample of (text, toxic)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found = {f for w in {w.strip(STRIP) for w in tokens(text)} for f in features(w)}
                seen[int(toxic), list(found)] += 1
        at = np.flatnonzero(seen.any(axis=0))
        yield pd.DataFrame({"bucket": at, "other": seen[0, at], "toxic": seen[1, at]})

    rows = sample.select("text", "toxic").mapInPandas(count, "bucket long, other long, toxic long") \
        .groupBy("bucket").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).where("toxic > 1").toPandas()
    n_toxic, n = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    toxic, other = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    toxic[rows["bucket"]], other[rows["bucket"]] = rows["toxic"], rows["other"]
    return Evidence(toxic, other, n_toxic, n - n_toxic)


def text_view(texts: list[bytes | None], odds: np.ndarray, known: dict[bytes, float]) -> np.ndarray:
    """A row of text measures for each text; ``known`` remembers the evidence of words."""
    out = np.empty((len(texts), 11), np.float64)
    for i, text in enumerate(texts):
        words = set(tokens(text))
        if len(known) > WORDS:
            known.clear()
        for w in filterfalse(known.__contains__, words):
            known[w] = float(odds[features(w.strip(STRIP))].max())
        found = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
        n_words, chars, symbols, dup_lines, repeated, lines, capitals, exclaims = measures(text)
        chars, n, lines = max(chars, 1), max(n_words, 1), max(lines, 1)
        top = np.sort(found)[-2:]
        out[i] = (symbols / chars, capitals / chars, exclaims / chars, dup_lines / lines, repeated / n, min(chars / n, 30) / 10, len(words) / n,
                  np.log1p(n_words) / 5, top.max(initial=0), top.min(initial=0), (found > 5).sum() / 5)
    return np.minimum(out, 10)


def value_numbers(meta: pd.DataFrame) -> dict[tuple[str, str | None], int]:
    """Numbers the most frequent metadata values from 1; the others, which few labels or none tell about, are 0."""
    seen = Counter((c, v) for c in meta.columns for v in meta[c])
    return {value: i for i, (value, _) in enumerate(sorted(seen.items(), key=lambda kv: (-kv[1], str(kv[0])))[:META], 1)}


def meta_view(numbers: np.ndarray) -> np.ndarray:
    """An indicator for each numbered metadata value."""
    out = np.zeros((len(numbers), META + 1))
    out[np.arange(len(numbers))[:, None], numbers] = 1
    return out


@dataclass
class Logistic:
    """Logistic regression with a small ridge penalty, fitted by Newton steps."""

    middle: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @staticmethod
    def design(x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.ones(len(x))])

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> Logistic:
        middle, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x = cls.design((x - middle) / scale)
        w, penalty = np.zeros(x.shape[1]), np.r_[np.full(x.shape[1] - 1, ridge), 1e-3]
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
            w = w + step * min(1, 5 / (np.abs(step).max() + 1e-9))
            if np.abs(step).max() < 1e-6:
                break
        return cls(middle, scale, w)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.design((x - self.middle) / self.scale) @ self.weights, -30, 30)


#: The classifiers of the text and the metadata.
Views = tuple[Logistic, Logistic]


def logits(views: Views, text: np.ndarray, meta: np.ndarray) -> np.ndarray:
    return np.column_stack([views[0].logit(text), views[1].logit(meta_view(meta))])


def arrays(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The two views of some rows, as matrices."""
    return np.stack(rows["text"]).astype(float), np.stack(rows["meta"]).astype(int)


def co_train(given: pd.DataFrame, surest: Callable[[Views], pd.DataFrame], rounds: int = 5) -> Views:
    """Classifiers of the two views, from rows with text, meta and fit.

    Each round, ``surest`` finds the documents that each view is most certain of, and the other view learns from them.
    """
    known = [given[["text", "meta", "fit"]]] * 2
    for turn in range(rounds + 1):
        (text, _), (_, meta) = map(arrays, known)
        views = Logistic.fit(text, known[0]["fit"].to_numpy()), Logistic.fit(meta_view(meta), known[1]["fit"].to_numpy())
        if turn == rounds:
            break
        found = surest(views)
        known = [pd.concat([rows, found.loc[found["view"] == 1 - own, ["text", "meta", "fit"]]]) for own, rows in enumerate(known)]
    return views


def search(seen: DataFrame, labelled: set[int], batch: int, sure: float) -> Callable[[Views], pd.DataFrame]:
    """Finds, among all documents that are not ``labelled``, up to ``batch`` new ones a class that each view is most certain of.

    A view is certain enough at log odds of ``sure``: 95%.
    """
    told: tuple[set[int], set[int]] = set(), set()

    def surest(views: Views) -> pd.DataFrame:
        def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                rows = rows[~rows["id"].isin(labelled)]
                if not len(rows):
                    continue
                odds = logits(views, *arrays(rows))
                for view in (0, 1):
                    new = (np.abs(odds[:, view]) >= sure) & ~rows["place"].isin(told[view]).to_numpy()
                    for fit in (0, 1):
                        at = np.flatnonzero(new & ((odds[:, view] > 0) == fit))
                        at = at[np.argsort(-np.abs(odds[at, view]), kind="stable")[:batch]]
                        yield rows.iloc[at][["place", "text", "meta"]].assign(view=view, fit=fit, odds=np.abs(odds[at, view]))

        best = F.row_number().over(Window.partitionBy("view", "fit").orderBy(F.desc("odds"), "place"))
        found = seen.select("id", "place", "text", "meta").mapInPandas(candidates, "place long, text array<double>, meta array<int>, view int, fit int, odds double") \
            .withColumn("rank", best).where(F.col("rank") <= batch).orderBy("view", "fit", "rank").toPandas()
        for view in (0, 1):
            told[view].update(found.loc[found["view"] == view, "place"])
        return found

    return surest


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, meta_cols: tuple[str, ...], most: int) -> DataFrame:
    """About ``most`` labelled documents at most, drawn by a hash of the id, so reruns agree; a third of them are ``last``."""
    labels = labels.where(F.col(id_col).isNotNull() & F.col("quality").isNotNull()).groupBy(F.col(id_col).alias("id")) \
        .agg(F.min("quality").alias("quality"), F.max((F.coalesce("toxic", F.lit(0)) == 1).cast("int")).alias("toxic"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1_000_000)) / 1e6
    # the hash thins the labels to the bound, so what is broadcast is bounded too
    few = labels.where(draw < most / max(labels.count(), 1))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), *(F.col(c).cast("string").alias(c) for c in meta_cols))
    return stored(rows.join(F.broadcast(few), "id").withColumn("last", F.pmod(F.xxhash64("id"), F.lit(3)) == 0), "quality-sample")


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  meta_cols: tuple[str, ...] = ("source", "lang"), keep_from: float = 0.5, carry: tuple[str, ...] = (),
                  max_labelled: int = 16_000, batch: int = 500, sure: float = 3.0) -> DataFrame:
    """(id, score, kept) for each row of ``docs``, and the columns named by ``carry``, which must not be called text, meta or place.

    ``score`` is the probability that the document is fit for training; ``kept`` is whether it reaches
    ``keep_from``. Null and empty texts are scored as texts without words, null metadata as a value of its
    own. If the labels lack a class, nothing can be told: the score is null and every row is kept.

    At most about ``max_labelled`` labelled documents are used. A third of them calibrates, the rest trains the
    views. The words' evidence comes from all of them, each document's own words left out where it is judged
    itself. In each round each view labels up to ``batch`` documents a class for the other, the surest of all.
    """
    own = [F.col(c) for c in carry]
    sample = labelled_sample(docs, labels, id_col, text_col, meta_cols, max_labelled)
    counted = evidence(sample)
    odds = {k: counted.odds(k) for k in (None, 0, 1)}
    numbers = value_numbers(sample.select(*meta_cols).toPandas())

    def numbered(meta: pd.DataFrame) -> list[list[int]]:
        return [[numbers.get((c, v), 0) for c, v in zip(meta_cols, row)] for row in meta.itertuples(index=False, name=None)]

    def view_labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[int, dict[bytes, float]] = {0: {}, 1: {}}
        for b in batches:
            yield pd.DataFrame({"id": b["id"], "last": b["last"], "fit": ((b["quality"] == 1) & (b["toxic"] == 0)).astype(int),
                                "text": [text_view([t], odds[k], known[k])[0] for t, k in zip(b["text"], b["toxic"])], "meta": numbered(b[list(meta_cols)])})

    given = sample.mapInPandas(view_labelled, "id long, last boolean, fit int, text array<double>, meta array<int>").toPandas().sort_values("id", kind="stable")
    last = given["last"].to_numpy(bool)
    if any(given.loc[m, "fit"].nunique() < 2 for m in (last, ~last)):
        return docs.select(F.col(id_col).alias("id"), F.lit(None).cast("double").alias("score"), F.lit(True).alias("kept"), *own)
    shared = docs.sparkSession.sparkContext.broadcast(odds[None])

    @F.pandas_udf("text array<double>, meta array<int>")
    def view(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, float] = {}
        for text, *meta in batches:
            yield pd.DataFrame({"text": list(text_view(text.tolist(), shared.value, known)), "meta": numbered(pd.concat(meta, axis=1))})

    views_of = view(F.col(text_col).cast("binary"), *(F.col(c).cast("string") for c in meta_cols))
    seen = stored(docs.select(F.col(id_col).alias("id"), views_of.alias("views"), F.monotonically_increasing_id().alias("place"), *own)
                  .select("id", "views.*", "place", *carry), "quality-views")
    views = co_train(given[~last], search(seen, set(given["id"]), batch, sure))
    both = Logistic.fit(logits(views, *arrays(given[last])), given.loc[last, "fit"].to_numpy())

    @F.pandas_udf("double")
    def score(text: pd.Series, meta: pd.Series) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-both.logit(logits(views, np.stack(text), np.stack(meta))))))

    return seen.select("id", score("text", "meta").alias("score"), *carry).withColumn("kept", F.col("score") >= keep_from).select("id", "score", "kept", *carry)

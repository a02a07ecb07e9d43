"""Quality rules whose cutoffs are chosen under a bound on false rejection.

Each rule rejects texts whose share of something (symbols, repeated lines, capitals)
lies above a cutoff. Labelled good documents of each stratum test the cutoffs, from the
loosest to the strictest: a cutoff passes if, were its true rate of rejecting good texts
above the allowed one, so few rejections would be seen with a chance of ``risk`` at most
(exact binomial). Testing stops at the first cutoff that fails, so no correction is
needed along a rule; across rules and strata the risk is divided (Bonferroni). With too
few labels nothing passes, and the rule rejects nothing in that stratum.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import join_small, stored

SYMBOLS, CAPITALS = b"#*$%&|<>", bytes(range(65, 91))
#: Each rule: the measured share that it bounds.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "exclaims": "n_exclaims / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}
#: Cutoffs to test: every half percent of the share.
STEPS = 200
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long, n_exclaims long"
WINDOW = 5


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found twice or more, the first included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    if len(number) == len(words):
        return 0
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    run, base = ids[:n], len(number)
    for k in range(1, window):  # number the runs of k + 1 words
        run = np.unique(run * base + ids[k:k + n], return_inverse=True)[1]
    twice = np.bincount(run)[run] > 1
    edge = np.zeros(len(words) + 1, np.int64)
    edge[:n] += twice
    edge[window:] -= twice
    return int((np.cumsum(edge) > 0).sum())


def measures(text: bytes | None) -> tuple[int, ...]:
    """The counts of one UTF-8 text, in the order of ``COUNTS``."""
    text = text or b""
    words = text.split()
    joined = b"".join(words)
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    without = lambda of: len(joined) - len(joined.translate(None, of))
    tails = without(bytes(range(0x80, 0xC0)))  # all bytes of a character but its first
    return (len(words), len(joined) - tails, without(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words),
            len(lines), without(CAPITALS), without(b"!"))


def passes(rejected: int, n: int, rate: float, risk: float) -> bool:
    """Whether at most ``rejected`` of ``n`` draws at ``rate`` has a chance of ``risk`` or less."""
    if rejected >= n * rate:
        return False
    k = np.arange(1, rejected + 1)
    logs = np.r_[0.0, np.cumsum(np.log((n - k + 1) / k))] + np.arange(rejected + 1) * log(rate / (1 - rate)) + n * log(1 - rate)
    return bool(np.exp(logs).sum() <= risk)


def cutoffs(good: DataFrame, strata: int, rate: float, risk: float) -> DataFrame:
    """(stratum, rule, cutoff) from good texts' (stratum, shares by rule).

    ``rate`` is the share of good texts that all rules together may reject.
    """
    step = F.ceil(F.col("share") * STEPS).cast("int")
    counted = good.select("stratum", F.explode(F.create_map(*(x for r in RULES for x in (F.lit(r), F.col(r))))).alias("rule", "share")) \
        .groupBy("stratum", "rule", F.least(step, F.lit(STEPS)).alias("step")).agg(F.count("*").alias("n"))
    each_rate, each_risk = rate / len(RULES), risk / len(RULES) / max(strata, 1)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        n = np.bincount(rows["step"], rows["n"], STEPS + 1).astype(int)
        above = n.sum() - np.cumsum(n)  # good texts over each cutoff
        cutoff = None
        for i in range(STEPS - 1, -1, -1):
            if not passes(int(above[i]), int(n.sum()), each_rate, each_risk):
                break
            cutoff = i / STEPS
        return pd.DataFrame({"stratum": rows["stratum"][:1], "rule": rows["rule"][:1], "cutoff": [cutoff]})

    return counted.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, cutoff double")


def apply_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
                good_col: str = "quality", rate: float = 0.02, risk: float = 0.05,
                min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """(id, counts, base_failed, shares by rule, broken, kept) for each row of ``docs``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` in a
    hundred lie in repeated runs. ``broken`` lists the other rules that reject the text. The
    good documents (``good_col`` 1) among ``labels`` that pass the base test choose the cutoffs.
    A null text has no words; a null stratum is one of its own; labels without a document, or
    null, count for nothing. Other columns are not read. No rows give no rows.
    """
    @F.pandas_udf(COUNTS)
    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([measures(x) for x in batch], columns=[x.split()[0] for x in COUNTS.split(", ")], dtype="int64")

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
                       counts(F.col(text_col).cast("binary")).alias("counts")).select("id", "stratum", "counts.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rows = stored(rows.withColumn("base_failed", failed).withColumns({r: F.expr(x) for r, x in RULES.items()}), "quality-rules")
    good = rows.where("not base_failed").join(labels.where(F.col(good_col) == 1).select(F.col(id_col).alias("id")).distinct(), "id")
    strata = rows.agg(F.count_distinct("stratum")).first()[0]
    limits = stored(cutoffs(good, strata, rate, risk).groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits")), "quality-cutoffs")
    broken = F.array_compact(F.array(*(F.when(F.col(r) > F.col("limits")[r], r) for r in RULES)))
    return join_small(rows, limits, ["stratum"]).withColumn("broken", broken) \
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0)).drop("limits")

"""Document fingerprints from prefix hashes.

A text's prefix hashes are those of its first 0, 1, 2, ... characters, as polynomials modulo a
prime. Two of them give the hash of the span between, so any two spans are compared in one
step, and the longest common extension of two places is found by binary search.

A fingerprint keeps these hashes at a few places only: on a regular grid, and where the hashes
of short windows are least. Texts that share a passage share the windows in it, wherever it
stands, so their fingerprints can be laid side by side there and compared the same way, span by span.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The prime 2^31 - 1, by which remainders are quick, and two bases, each with hashes of its own.
BITS = 31
PRIME = (1 << BITS) - 1
BASES = (1355243683, 1094795585)
#: Characters of a window, and windows that a fingerprint keeps.
WINDOW, PLACES = 16, 32
ENTRY = np.dtype([("window", "<u4"), ("at", "<u4"), ("first", "<u4"), ("second", "<u4")])


def remainder(x: np.ndarray) -> np.ndarray:
    """Numbers from 0 to below 2^63 modulo ``PRIME``."""
    x = (x & PRIME) + (x >> BITS)
    x = (x & PRIME) + (x >> BITS)
    return np.where(x == PRIME, 0, x)


@lru_cache(maxsize=None)
def powers(doublings: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 to below 2^``doublings`` of each base, and of its inverse."""
    out = []
    for steps in (BASES, [pow(b, -1, PRIME) for b in BASES]):
        table, step = np.ones((2, 1), np.int64), np.array(steps)[:, None]
        for _ in range(doublings):
            table, step = np.concatenate([table, remainder(table * step)], axis=1), remainder(step * step)
        out.append(table)
    return out[0], out[1]


class PrefixHashes:
    """The prefix hashes of one text; column i is of its first i characters.

    Each character counts with an inverse power of its place, so sums of all prefixes take one pass.
    A span's difference is raised by the power of its end, which makes it the same wherever it stands.
    """

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) + 1
        self.powers, inverse = powers(max(12, len(codes).bit_length()))
        self.sums = np.zeros((2, len(codes) + 1), np.int64)
        terms = codes * inverse[:, :len(codes)]
        self.sums[:, 1:] = remainder(np.cumsum((terms & PRIME) + (terms >> BITS), axis=1))

    def __len__(self) -> int:
        return self.sums.shape[1] - 1

    def spans(self, start: int | np.ndarray, end: int | np.ndarray) -> np.ndarray:
        """Both hashes of the characters from ``start`` to before ``end``."""
        return remainder((self.sums[:, end] - self.sums[:, start] + PRIME) * self.powers[:, end])

    def windows(self) -> np.ndarray:
        """The first hash of each span of ``WINDOW`` characters."""
        sums = self.sums[0]
        return remainder((sums[WINDOW:] - sums[:-WINDOW] + PRIME) * self.powers[0, WINDOW:len(sums)]) if len(self) >= WINDOW else sums[:0]


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """How many characters are equal from place ``i`` of one text and ``j`` of the other on."""
    most = min(len(a) - i, len(b) - j)
    return bisect_left(range(1, most + 1), True, key=lambda n: (a.spans(i, i + n) != b.spans(j, j + n)).any())


def fingerprint_of(text: str) -> str:
    hashes = PrefixHashes(text)
    windows = hashes.windows()
    cut = np.partition(windows, PLACES * 4)[PLACES * 4] if len(windows) > PLACES * 8 else None
    near = np.arange(len(windows)) if cut is None else np.flatnonzero(windows <= cut)
    least, first = np.unique(windows[near], return_index=True)
    if cut is not None and len(least) < PLACES:  # few different windows, often repeated
        near = np.arange(len(windows))
        least, first = np.unique(windows, return_index=True)
    step = 1 << max(0, len(hashes).bit_length() - 4)
    grid = np.arange(0, len(hashes), step)
    least, at = least[:PLACES], near[first[:PLACES]]
    order = np.argsort(at)
    out = np.zeros(len(grid) + len(at) + 1, ENTRY)
    out["at"] = np.r_[grid, at[order], len(hashes)]
    out["window"][len(grid):-1] = least[order] + 1
    out["first"], out["second"] = hashes.spans(np.zeros(len(out), np.int64), out["at"].astype(np.int64))
    return base64.b64encode(out.tobytes()).decode()


def in_common(pairs: list[tuple[tuple[int, int, int], tuple[int, int, int]]]) -> int:
    """Characters in equal spans between places of two texts, each given with its prefix hashes.

    From each pair of places, the longest run with equal spans is found by binary search.
    """
    def differ(i: int, k: int) -> bool:
        (a0, b0), (a1, b1) = pairs[i], pairs[k]
        n = a1[0] - a0[0]
        return n != b1[0] - b0[0] or any((a1[h] - b1[h] - (a0[h] - b0[h]) * pow(base, n, PRIME)) % PRIME for h, base in enumerate(BASES, 1))

    shared, i = 0, 0
    while i < len(pairs) - 1:
        if differ(i, i + 1):
            i += 1
            continue
        last = bisect_left(range(i + 2, len(pairs)), True, key=lambda k: differ(i, k)) + i + 1
        shared += pairs[last][0][0] - pairs[i][0][0]
        i = last
    return shared


def likeness_of(a: str, b: str) -> float:
    """The share of the longer text that both have in common, as far as their fingerprints tell.

    Passages may stand elsewhere, but in the same order. Two empty texts are alike.
    """
    if a == b:
        return 1.0
    x, y = (np.frombuffer(base64.b64decode(t), ENTRY).tolist() for t in (a, b))
    moved = {window: place for window, *place in y if window}
    grid = {place[0]: place for window, *place in y if not window}
    ends = x[-1][1:], y[-1][1:]
    by_window = [((0, 0, 0), (0, 0, 0)), *((place, moved[window]) for window, *place in x if window in moved), ends]
    by_grid = [*((place, grid[place[0]]) for window, *place in x[:-1] if not window and place[0] in grid), ends]
    return min(1.0, max(in_common(by_window), in_common(by_grid)) / max(ends[0][0], ends[1][0]))


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text column as a string; equal texts have equal ones, a null counts as empty."""
    @F.pandas_udf("string")
    def marks(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint_of(t or "") for t in batch], dtype=object)

    return marks(text)


def likeness(a: str | Column, b: str | Column) -> Column:
    """How much two fingerprinted texts have in common, from 0 to 1; null if either is null."""
    @F.pandas_udf("double")
    def alike(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([None if s is None or t is None else likeness_of(s, t) for s, t in zip(x, y)], dtype="float64")

    return alike(a, b)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_chars, fingerprint) for each row of ``docs``.

    Null texts count as empty. Rows are taken one by one, so repeated rows and null ids change
    nothing; other columns are not read, and no rows give no rows.
    """
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.char_length(text_col), F.lit(0)).cast("long").alias("n_chars"), fingerprint(text_col).alias("fingerprint"))

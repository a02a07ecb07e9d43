"""Phrases whose words stand together more often than chance would have it.

Counting is done in passes over the text, a phrase length at a time: a phrase can only be
frequent if both phrases one word shorter in it are, so each pass counts few more than it keeps.
Those passes count hashes and leave bit filters; the last one counts the phrases themselves.

The frequent phrases then form a sorted stream, in which each stands right after the phrases
that it begins with. One walk over the stream gives every phrase the counts of its beginnings,
and shows which phrases only occur within a longer one: its single successor has the same count.
The same walk over the reversed phrases gives the counts of their endings. Nothing is joined.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import LONG_ROWS, join_small, stored
from tidemark.sources.sinks import stable

BREAKS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(b"\t" + BREAKS, b" " + b"." * len(BREAKS))
#: Bytes of text whose phrases are counted together before they leave a task.
CHUNK = 4 << 20
#: Bits of a filter for each phrase in it, and the most that one has (128 MB). A fuller filter lets more through, nothing is lost.
BITS_EACH, MOST_BITS = 16, 30
#: Bits of a phrase's hash that are shuffled to count it. Phrases that share them may let more through, nothing is lost.
KEY_BITS = 48
#: Keys are counted in parts by their first bits: about so many keys to a part, and more parts than this.
PART_KEYS, LEAST_PARTS = 1 << 21, 63
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Phrases that leave a task together.
SENT = 1 << 16
#: Phrases of one language that are ranked by one task.
RANKED = 1_000_000


def pieces(text: bytes) -> Iterator[bytes]:
    """The text in parts of about ``CHUNK`` bytes, cut where no phrase goes on."""
    while len(text) > CHUNK and (end := max(text.rfind(b".", 0, CHUNK), text.find(b".", CHUNK))) > 0:
        yield text[:end]
        text = text[end:]
    yield text


def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, words, hashes, ids) for each language in about ``CHUNK`` bytes of text.

    These are the different words with their hashes, and the text as places among them. The first word is a full stop. It stands before each run of words.
    """
    def rows() -> Iterator[pa.RecordBatch]:
        for lang, texts in held.items():
            place: defaultdict[bytes, int] = defaultdict(count().__next__)
            tokens = b".".join([b"", *texts]).replace(b".", b" . ").split()
            ids = np.fromiter(map(place.__getitem__, tokens), np.int32, len(tokens))
            seed = xxhash.xxh64_intdigest(lang)
            hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in place), np.uint64, len(place)).view(np.int64)
            columns = [pa.array([lang]), pa.array([list(place)], pa.list_(pa.binary())), pa.array([hashes]), pa.array([ids])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "words", "hashes", "ids"])

    held: defaultdict[str, list[bytes]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for part in pieces((text.as_py() or b"").lower().translate(PLAIN)):
                held[lang].append(part)
                size += len(part)
                if size > CHUNK:
                    yield from rows()
                    held.clear()
                    size = 0
    yield from rows()


def values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows one by one, lists of numbers as arrays."""
    for batch in batches:
        for hashes, ids, *rest in zip(*batch.columns):
            yield hashes.values.to_numpy(), ids.values.to_numpy(), *(x.as_py() for x in rest)


def runs(hashes: np.ndarray, ids: np.ndarray, filters: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(starts, keys, from) for phrases of 1, 2, ... words that may be frequent.

    A phrase of n + 1 words counts if the ``filters`` of length n hold both shorter ones in it. ``from``
    tells the place of the phrase without its last word among the starts of the length before.
    """
    at = np.flatnonzero(ids)
    keys = hashes[ids[at]]
    came = at
    for n, known in enumerate([*filters, None], 1):
        if known is not None:
            place = keys >> np.uint64(64 - (len(known).bit_length() + 2))
            kept = np.flatnonzero(known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
            at, keys, came = at[kept], keys[kept], came[kept]
        yield at, keys, came
        came = np.flatnonzero(at[1:] == at[:-1] + 1)
        at = at[came]
        keys = keys[came] * STEP + hashes[ids[at + n]]


def phrase_filter(frequent: DataFrame) -> Broadcast[np.ndarray]:
    """A bit for each value that the first bits of the keys in ``frequent`` take, packed by the executors."""
    bits = min(max((frequent.count() * BITS_EACH).bit_length(), 16), MOST_BITS)
    low = bits - 6

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the places come in order, so one part is open at a time
        held, marks = -1, np.zeros(1 << low, bool)
        packed = lambda: pa.RecordBatch.from_pydict({"part": [held], "octets": [np.packbits(marks, bitorder="little").tobytes()]})
        for batch in batches:
            place = batch.column(0).to_numpy()
            for part in np.unique(place >> low).tolist():
                if part != held:
                    if held >= 0:
                        yield packed()
                    held = part
                    marks[:] = False
                marks[place[place >> low == part] & (1 << low) - 1] = True
        if held >= 0:
            yield packed()

    place = F.shiftright("key", KEY_BITS - bits)
    known = np.zeros(1 << bits - 3, np.uint8)
    for part, octets in frequent.select(place.alias("place")).repartition(F.shiftright("place", low)).sortWithinPartitions("place").mapInArrow(pack, "part long, octets binary").toLocalIterator():
        known[part << low - 3:part + 1 << low - 3] |= np.frombuffer(octets, np.uint8)
    return frequent.sparkSession.sparkContext.broadcast(known)


def phrase_counts(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, phrase, n) of each phrase of up to ``longest`` words that occurs ``least`` times; the empty phrase counts all words."""
    filters: list[Broadcast[np.ndarray]] = []
    # counts are cut at ``least``, as the sums only tell which keys reach it
    few = np.min_scalar_type(least)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # sorted keys are sent as their distances, octets of one rank side by side, as those take half the room
        known = [f.value for f in filters]
        bounds = np.arange(1 << part_bits, dtype=np.uint64) << np.uint64(KEY_BITS - part_bits)
        for hashes, ids in values(batches):
            *_, (_, found, _) = runs(hashes.view(np.uint64), ids, known)
            key, n = np.unique(found >> np.uint64(64 - KEY_BITS), return_counts=True)
            n = np.minimum(n, least).astype(few)
            ends = np.r_[np.searchsorted(key, bounds), len(key)].tolist()
            filled = [(part, a, b) for part, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
            steps = [np.diff(key[a:b], prepend=bounds[part]).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BITS // 8].T.tobytes() for part, a, b in filled]
            yield pa.RecordBatch.from_arrays([pa.array([part for part, _, _ in filled], pa.int64()), pa.array(steps, pa.binary()),
                                              pa.array([n[a:b].tobytes() for _, a, b in filled], pa.binary())], names=["part", "steps", "n"])

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the parts come in order, so one is held at a time
        rows = ((part.as_py(), steps.as_py(), n.as_py()) for batch in batches for part, steps, n in zip(*batch.columns))
        for part, same in groupby(rows, itemgetter(0)):
            held, counts = [], []
            for _, steps, n in same:
                counts.append(np.frombuffer(n, few))
                octets = np.zeros((len(counts[-1]), 8), np.uint8)
                octets[:, :KEY_BITS // 8] = np.frombuffer(steps, np.uint8).reshape(KEY_BITS // 8, -1).T
                held.append(np.cumsum(octets.view("<u8")[:, 0]).astype(np.int64) + (part << KEY_BITS - part_bits))
            key, at = np.unique(np.concatenate(held), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(key[np.bincount(at, np.concatenate(counts)) >= least])], names=["key"])

    def counted(lang: str, found: list[bytes], n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found, pa.binary()).cast(pa.string()), pa.array(n)], names=["lang", "phrase", "n"])

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [f.value for f in filters]
        for hashes, ids, lang, words in values(batches):
            yield counted(lang, [b""], np.array([np.count_nonzero(ids)]))
            same = ids[:0]
            for length, (at, _, came) in enumerate(runs(hashes.view(np.uint64), ids, known), 1):
                # equal phrases get one number: that of the phrase without its last word, and the word
                code = ids[at] if length == 1 else same[came] * len(words) + ids[at + length - 1]
                _, first, same, n = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
                for i in range(0, len(first), SENT):
                    yield counted(lang, [b" ".join(words[w] for w in ids[j:j + length]) for j in at[first[i:i + SENT]].tolist()], n[i:i + SENT])

    texts = stored(texts.mapInArrow(encoded, "lang string, words array<binary>, hashes array<long>, ids array<int>"), "phrase-words", **LONG_ROWS)
    part_bits = max((texts.agg(F.sum(F.size("ids"))).first()[0] or 0) // PART_KEYS, LEAST_PARTS).bit_length()
    for _ in range(1, longest):
        sent = texts.select("hashes", "ids").mapInArrow(keys, "part long, steps binary, n binary")
        filters.append(phrase_filter(stored(sent.repartition("part").sortWithinPartitions("part").mapInArrow(frequent, "key long"), "phrase-keys")))
    found = texts.select("hashes", "ids", "lang", "words").mapInArrow(phrases, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return found.where((F.col("n") >= least) | (F.col("phrase") == ""))


def with_beginnings(phrases: DataFrame) -> DataFrame:
    """Adds ``parts``, the counts of each phrase's beginnings by length, and to ``inside`` whether it only occurs in a longer one.

    ``phrases`` (lang, words, a, parts, inside) holds the beginnings of all its phrases. The old ``parts``
    become ``others``. The stream is cut into ranges, so no language or word makes a task long. Of
    each range the driver gets its first row and its last of each length: what the ranges beside it must know.
    """
    stream = stable(phrases.repartitionByRange("lang", "words").sortWithinPartitions("lang", "words"))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = None, {}
        for batch in batches:
            if batch.num_rows:
                first = first or batch.slice(0, 1).to_pylist()[0]
                size = batch.column(1).value_lengths().to_numpy()
                last |= {int(n): batch.column(2)[int(np.flatnonzero(size == n)[-1])].as_py() for n in np.unique(size)}
        if first:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "lang": [first["lang"]], "words": [first["words"]], "a": [first["a"]],
                                              "sizes": [list(last)], "counts": [list(last.values())]})

    found = stream.mapInArrow(edges, "part long, lang string, words array<string>, a long, sizes array<long>, counts array<long>").collect()
    known: dict[int, tuple[dict[int, int], tuple | None]] = {}
    before: dict[int, int] = {}
    rows = sorted(found, key=lambda r: r.part)
    for r, after in zip(rows, [*rows[1:], None]):
        known[r.part] = before, after and (after.lang, after.words, after.a)
        before = before | dict(zip(r.sizes, r.counts))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, after = known.get(TaskContext.get().partitionId(), ({}, None))
        counts, held = dict(counts), None
        for batch in batches:
            langs, words, ns = (batch.column(i).to_pylist() for i in range(3))
            parts = []
            for w, n in zip(words, ns):
                parts.append([counts[i] for i in range(1, len(w))])
                counts[len(w)] = n
            # whether a row's successor is one word longer, begins with it and is as frequent
            whole = [b == n and x[:-1] == w and k == j for j, w, n, k, x, b in zip(langs, words, ns, langs[1:], words[1:], ns[1:])]
            batch = pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(parts, pa.list_(pa.int64())), batch.column(3), pa.array(np.array([*whole, False]) | batch.column(4).to_numpy(zero_copy_only=False))],
                                               names=["lang", "words", "a", "parts", "others", "inside"]) if langs else None
            if batch is None:
                continue
            if held is not None:
                yield settled(held, (langs[0], words[0], ns[0]))
            held = batch
        if held is not None:
            yield settled(held, after)

    def settled(batch: pa.RecordBatch, after: tuple | None) -> pa.RecordBatch:
        last = batch.slice(batch.num_rows - 1).to_pylist()[0]
        if after and after == (last["lang"], [*last["words"], after[1][-1]], last["a"]):
            inside = batch.column(5).to_numpy(zero_copy_only=False).copy()
            inside[-1] = True
            return batch.set_column(5, "inside", pa.array(inside))
        return batch

    return stream.mapInArrow(walk, "lang string, words array<string>, a long, parts array<long>, others array<long>, inside boolean")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    Words are lower-cased (A-Z only) and end at spaces and tabs; phrases do not cross ``. , ; : ! ?`` or line breaks.
    Of n words in the language, a phrase of 2 to ``longest`` words occurs a times, at least ``least``. It is cut
    in two where its parts, with l and r occurrences, explain it best: where the score 1000 a n / (l r),
    rounded down, is lowest, at the first such place. Phrases that occur only within one longer phrase of up to
    ``longest`` words are left out. Equal scores go by a, then by the phrase's bytes.

    Null languages are ``und``, null and empty texts have no words. Repeated rows count each time, other columns
    are not read. Without frequent phrases the result is empty.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    counts = stored(phrase_counts(texts, longest, least), "phrases")
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    rows = counts.where("phrase <> ''").select("lang", F.reverse(F.split("phrase", " ")).alias("words"), F.col("n").alias("a"),
                                               F.array().cast("array<long>").alias("parts"), F.lit(False).alias("inside"))
    endings = with_beginnings(rows).select("lang", F.reverse("words").alias("words"), "a", "parts", "inside")
    whole = with_beginnings(endings).where((F.size("words") > 1) & ~F.col("inside"))

    exact = lambda c: c.cast("decimal(19,0)")
    whole = join_small(whole, totals, ["lang"], "inner")
    product = F.lit(1000).cast("decimal(4,0)") * (exact(F.col("a")) * exact(F.col("total"))).cast("decimal(34,0)")

    def cut(l, k):
        r = F.element_at("others", F.size("words") - k - 1)
        return F.struct(F.call_function("div", product, exact(l) * exact(r)).alias("score"), k.alias("k"), l.alias("l"), r.alias("r"))

    scored = whole.select("lang", F.array_join("words", " ").alias("phrase"), "a", F.col("total").alias("n"), F.array_min(F.transform("parts", cut)).alias("cut")) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # each task ranks a share of a language, then the best of all shares are ranked
    shares = counts.count() // RANKED + 1
    best = scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(shares))) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

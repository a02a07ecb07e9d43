"""Tokenizing word by word: each different word is encoded once a worker, then looked up.

Byte-pair tokenizers first cut a text into pieces and encode each piece by itself, and no
piece goes on after a word's last character. A text can so be cut before the white space
after any word without changing its tokens. Most tokenizers also cut between letters and
the punctuation after them, and some read capitals as small letters, so that ``Word,`` needs
no more than ``word`` and a comma. Whether that holds for a given tokenizer is tried out when
it is loaded; if it doesn't, longer pieces or whole texts are encoded.

Texts are cut into words and put together from their ids as Arrow arrays, some megabytes at a
time. Only the different words of such a part are looked up one by one.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words kept at most. When half as many are new, those not met since the last time are forgotten.
WORDS = 700_000
#: Bytes of texts whose words are looked up at a time.
BATCH_BYTES = 1 << 22
#: White space as Unicode has it. Python also counts the separators U+001C to U+001F, tokenizers don't.
ODD_SPACE = "\t\v-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACE = f" \n{ODD_SPACE}"
by_rule = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall
#: White space of more than one character, or at either end of a text.
PROBE = "It's  one, two.\tThree\n\nfour 5,000. <|endoftext|> x ,y.. É1 #a \u00a0 \u00a0 b \u2003c a-\x1cb\n "
FIRST = "\0"
#: Texts where white space of any kind stands together or at either end, or is neither a space nor a line break.
ODD_TEXT = f"[{ODD_SPACE}\\x00]|[ \n][ \n]|^[ \n]|[ \n]$"
#: Stands between words that are encoded in one call, and how many are: each call costs as much as a few words.
BETWEEN, TOGETHER = "\x01", 128
#: Punctuation that may follow a word.
POINTS = ".,;:!?"
#: Letters that no normal form takes apart and whose small form is one letter; others may end in a mark that joins the punctuation.
LATIN = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "ªµº")
latin = re.compile(f"[{LATIN}]+").fullmatch
#: Words to try out what a tokenizer makes of punctuation and of capitals.
POINTED = "and, the. com. etc., is; why? oh!! so: a. é, über. x... mr. st. no?! naïve;".split()
CAPITALS = "The And COM Word NASA iPhone École ÜBER A Zz".split()


def units(texts: pa.Array) -> tuple[pa.Array, pa.Array | None]:
    """The words of each text, each for the white space before it and itself.

    A word after one space stands for both, one after a line break starts with it, and the
    first starts with ``FIRST``. Texts with other white space are cut by a slower rule and come
    last; then the second result tells where each text went.
    """
    odd = pc.match_substring_regex(texts, ODD_TEXT)
    plain = pc.binary_join_element_wise(FIRST, texts.filter(pc.invert(odd)), "")
    cut = pc.split_pattern(pc.replace_substring(plain, "\n", " \n"), " ")
    if len(cut) == len(texts):
        return cut, None
    slow = [[u[1:] if u[0] == " " and u[1:2] not in ("", "\n", FIRST) else u if u[0] == "\n" else FIRST + u for u in by_rule(t)] for t in texts.filter(odd).to_pylist()]
    return pa.concat_arrays([cut, pa.array(slow, cut.type)]), pa.array(np.argsort(np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable")))


def batches(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in parts of about ``BATCH_BYTES``."""
    part = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BATCH_BYTES
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    for a, b in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(a, b - a)


def listed(octets: list[bytes]) -> pa.Array:
    """Lists of token ids from their bytes."""
    ends = np.cumsum([0, *map(len, octets)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(octets), np.int32)))


def spelled(unit: str) -> str:
    """The characters that a unit stands for."""
    return unit[1:] if unit[0] == FIRST else unit if unit[0] == "\n" else " " + unit


class Encoder:
    """Token ids of texts by the ``tokenizers`` library, without added special tokens.

    ``encode_array`` takes and gives Arrow arrays. ``encode`` gives the ids as little-endian
    unsigned 32-bit integers, one after another.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.between = array("I", self._ids([" " + BETWEEN])[0])
        one = lambda text: self._ids([text])[0]
        self.cuts_points = all(one(f" {w}") == one(f" {w.rstrip(POINTS)}") + one(w[len(w.rstrip(POINTS)):]) for w in POINTED)
        self.lowers = all(one(f" {w}") == one(f" {w.lower()}") for w in CAPITALS)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        #: For each id whether it ends a piece, where the tokenizer tells.
        self.last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        if suffix:
            self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        # a plain text goes the quick way, the same with odd white space the slower one
        self.by_word = all(self._look_up(pa.array([t])).equals(listed(self._ids([t]))) for t in (PROBE, " ".join(PROBE.split()), PROBE.strip().replace("  ", " ")))

    def _ids(self, texts: Iterable[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        """Encode new words: those after white space many at a time, the others by themselves."""
        alone = [w for w in new if w[0] == FIRST]
        joint = [w for w in new if w[0] != FIRST]
        if self.last.any():  # words of common letters are one piece each, so nothing need stand between them
            letters, joint = [w for w in joint if latin(w)], [w for w in joint if not latin(w)]
            for i in range(0, len(letters), TOGETHER):
                part = letters[i:i + TOGETHER]
                octets = self._ids([" " + " ".join(part)])[0]
                ends = (np.flatnonzero(self.last[np.frombuffer(octets, np.uint32)]) * 4 + 4).tolist()
                if len(ends) == len(part) and ends[-1] == len(octets):
                    self.cache.update(zip(part, [octets[a:b] for a, b in zip([0, *ends], ends)]))
                else:
                    joint += part
        gap = " " + BETWEEN
        for i in range(0, len(joint), TOGETHER):
            part = joint[i:i + TOGETHER]
            octets = self._ids([gap.join([w if w[0] == "\n" else " " + w for w in part]) + gap])[0]
            ends = (np.flatnonzero(np.frombuffer(octets, np.uint32) == self.between[-1]) * 4 + 4).tolist() if self.between else []
            if len(ends) == len(part):
                skip = 4 * len(self.between)
                self.cache.update(zip(part, [octets[a:b - skip] for a, b in zip([0, *ends], ends)]))
            else:  # a word holds the character that stands between words
                alone += part
        for i in range(0, len(alone), TOGETHER):
            part = alone[i:i + TOGETHER]
            self.cache.update(zip(part, self._ids(map(spelled, part))))

    def _recall(self, words: Iterable[str]) -> list[str]:
        """Those of ``words`` that are not known, neither now nor from before."""
        new = list(filterfalse(self.cache.__contains__, words))
        self.cache.update((w, self.older[w]) for w in filter(self.older.__contains__, new))
        return list(filterfalse(self.cache.__contains__, new))

    def _known(self, words: list[str]) -> pa.Array:
        """The ids of each of these different words; new ones are learned."""
        if len(self.cache) > WORDS // 2:
            self.cache, self.older = {}, self.cache
        if new := self._recall(words):
            self._learn(new)
        return listed(list(map(self.cache.__getitem__, words)))

    def _spell(self, words: pa.Array) -> pa.Array:
        """The ids of different words: those of the plainer word, then those of the punctuation after it."""
        stems = pc.utf8_rtrim(words, POINTS) if self.cuts_points else words
        plain = pc.match_substring_regex(stems, f"^[{LATIN}]+$")
        stems = pc.if_else(plain, pc.utf8_lower(stems) if self.lowers else stems, words)
        points = pc.if_else(plain, pc.binary_join_element_wise(FIRST, pc.utf8_ltrim(words, LATIN), ""), FIRST)
        parts = pa.concat_arrays([stems, points]).dictionary_encode()
        known = self._known(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        both = known.take(pa.array(parts.indices.to_numpy().reshape(2, -1).T.ravel()))
        return pa.ListArray.from_arrays(pa.array(both.offsets.to_numpy()[::2]), both.values)

    def _look_up(self, texts: pa.Array) -> pa.Array:
        cut, order = units(texts)
        words = cut.values.dictionary_encode()
        ids = self._spell(words.dictionary).take(words.indices)
        whole = pa.ListArray.from_arrays(ids.offsets.take(cut.offsets), ids.values)
        return whole if order is None else whole.take(order)

    def encode_array(self, texts: pa.Array) -> Iterator[pa.Array]:
        """The ids of each text as lists, in parts; none for a null."""
        for part in batches(texts.cast(pa.string()).fill_null("")):
            yield self._look_up(part) if self.by_word else listed([self._ids([t])[0] for t in part.to_pylist()])

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; none for a null."""
        out: list[bytes] = []
        for part in self.encode_array(pa.array(list(texts), pa.string())):
            octets, at = part.values.to_numpy().tobytes(), (part.offsets.to_numpy().astype(np.int64) * 4).tolist()
            out += [octets[a:b] for a, b in zip(at, at[1:])]
        return out


_loaded: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file, loaded once."""
    if path not in _loaded:
        _loaded[path] = Encoder(path)
    return _loaded[path]

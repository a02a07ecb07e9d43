"""Collocations, lexical search and span hashes against plain versions. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tidemark.llm import collocations, lexical_search, span_hashes

DOCS = "doc_id long, text string, lang string, words string, a string, score string, query_id string, n string"


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain_collocations(rows, longest, least, top):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    often = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= least}
    inner = {(lang, w[i:j]) for (lang, w), a in often.items() for i in range(len(w)) for j in range(i + 2, len(w) + 1) if j - i < len(w) and a >= f[lang, w[i:j]]}
    found = {}
    for (lang, w), a in often.items():
        if (lang, w) not in inner:
            score, k = min((1000 * a * n[lang] // (f[lang, w[:k]] * f[lang, w[k:]]), k) for k in range(1, len(w)))
            found.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), f[lang, w[:k]], f[lang, w[k:]]))
    return sorted((lang, i, p.decode(), -a, l, r, n[lang], -s) for lang, all_ in found.items() for i, (s, a, p, l, r) in enumerate(sorted(all_)[:top], 1))


@pytest.fixture(scope="module")
def phrase_rows():
    rng = random.Random(4)
    words = ["the", "of", "New", "york", "a", "é", "a\x01", "\x02", "x y", "stop", "b"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" "] * 12 + ["\t", "  ", ". ", "\n", ",", ""]) for _ in range(n))
    rows = [(text(rng.randint(1, 90)), rng.choice(["en", "de", None, "und"])) for _ in range(300)]
    return rows + [("one fixed phrase of words here", "en")] * 40 + [("b " * 3000, "en"), (None, "en"), ("", None), (" \n", "fr"), ("New York", "")]


def as_docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, *"vwxyz") for i, (t, lang) in enumerate(rows)], DOCS)


@pytest.mark.parametrize("longest,least,top", [(5, 12, 40), (3, 5, 2000), (2, 12, 3)])
def test_collocations_equal_plain_counts(spark, phrase_rows, monkeypatch, longest, least, top):
    monkeypatch.setattr(collocations, "RANKED", 50)
    got = collocations.collocations(as_docs(spark, phrase_rows), longest=longest, least=least, top=top).collect()
    want = plain_collocations(phrase_rows, longest, least, top)
    assert want and sorted(map(tuple, got)) == want


def test_collocations_of_hardly_any_text(spark):
    assert collocations.collocations(as_docs(spark, [])).count() == 0
    assert collocations.collocations(as_docs(spark, [("only a few words", "en"), (None, None)])).count() == 0


def test_long_texts_are_cut_only_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK", 10)
    text = b"aaa bbb.ccc ddd eee fff ggg.h.iii jjj kkk lll"
    parts = list(collocations.pieces(text))
    assert b"".join(parts) == text and len(parts) > 2
    assert all(p.startswith(b".") for p in parts[1:])


def test_stored_words_take_little_memory_at_once(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(collocations, "stored", lambda df, job, stored=collocations.stored, **options: kept.append(stored(df, job, **options)) or kept[-1])
    rng = np.random.default_rng(2)
    texts = [" ".join(map(str, rng.integers(0, 1 << 30, 300_000).tolist())) + "." for _ in range(16)]
    collocations.phrase_counts(spark.createDataFrame([("en", t.encode()) for t in texts], "lang string, text binary").coalesce(1), 2, 100)
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in kept[0].inputFiles()]
    groups = [f.row_group(i).total_byte_size for f in files for i in range(f.num_row_groups)]
    assert sum(groups) > 100e6 and max(groups) < 40e6


def plain_search(docs, items, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(i, Counter(term.findall(lowered(t)))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    wanted = {}
    for i, t in items:
        wanted.setdefault(i, set()).update(term.findall(lowered(t)))
    out = []
    for item, terms in wanted.items():
        scores = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            scores += [(-s, i is None, i or 0)] if s > 0 else []
        out += [(item, rank, None if gone else i, -s) for rank, (s, gone, i) in enumerate(sorted(scores)[:k], 1)]
    return Counter(out)


@pytest.mark.parametrize("k,block", [(10, 4 << 20), (3, 50)])
def test_search_equals_scores_of_every_document(spark, monkeypatch, k, block):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    rng = random.Random(6)
    words = [f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(2000)] + ["Été", "été", "naïve", "A-b", "x_1"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(500)]
    docs += [(900 + i, docs[7][1]) for i in range(15)] + [(1000, None), (1001, ""), (1002, "--"), (None, docs[3][1]), (7, docs[7][1]), (1003, text(30_000))]
    items = [(i, text(rng.randint(1, 25))) for i in range(20)] + [(20, None), (21, "not-there"), (3, "w1 été"), (None, docs[7][1]), (22, docs[7][1] * 2)]
    docs_df = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score int, rank int")
    got = lexical_search.search(docs_df, spark.createDataFrame(items, "item_id long, text string"), k=k).collect()
    assert Counter(map(tuple, got)) == plain_search(docs, items, k)


def test_search_without_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def test_spans_and_extensions_equal_plain_comparisons():
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("aé\U0001F600 ", k=n))
    a, b = text(300), text(200)
    b += a[40:260] + text(50)
    x, y = span_hashes.PrefixHashes(a), span_hashes.PrefixHashes(b)
    for _ in range(500):
        i, j = rng.randrange(len(a)), rng.randrange(len(b))
        i, j = rng.choice([(i, j), (40 + i % 220, 200 + i % 220)])
        same = next((n for n in range(min(len(a) - i, len(b) - j)) if a[i + n] != b[j + n]), min(len(a) - i, len(b) - j))
        assert span_hashes.common_extension(x, i, y, j) == same
        n = rng.randint(0, min(len(a) - i, len(b) - j))
        assert (x.spans(i, i + n) == y.spans(j, j + n)).all() == (a[i:i + n] == b[j:j + n])


def test_likeness_tells_the_share_in_common():
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choices("abcdefghi", k=rng.randint(2, 9))) for _ in range(n))
    mark, like = span_hashes.fingerprint_of, span_hashes.likeness_of
    for n in (40, 400, 9000):
        a, b = text(n), text(n)
        half = len(a) // 2
        assert like(mark(a), mark(a)) == 1 and like(mark(a), mark(b)) < 0.02
        assert 0.35 < like(mark(a), mark(a[:half] + b[:half])) < 0.52
        assert 0.3 < like(mark(a), mark("new start " + a[half:])) <= 0.52 + 10 / len(a)
        assert like(mark(a), mark(a[:half] + "#" + a[half + 1:])) > 0.8
    line = "the same line again\n" * 400
    assert like(mark(line), mark(line + "end")) > 0.8


def test_fingerprints_of_odd_rows(spark):
    long = "word " * 200_000
    rows = [(1, "some text"), (1, "some text"), (None, "some text"), (2, None), (3, ""), (4, long), (5, "😀 x".encode("utf-16", "surrogatepass").decode("utf-16"))]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], "doc_id long, text string, fingerprint string, n_chars int")
    got = span_hashes.fingerprints(docs).collect()
    assert Counter(map(tuple, got)) == Counter((i, len(t or ""), span_hashes.fingerprint_of(t or "")) for i, t in rows)
    assert len({r.fingerprint for r in got}) == 4
    alike = span_hashes.fingerprints(docs).select(span_hashes.likeness("fingerprint", "fingerprint").alias("x")).distinct().collect()
    assert [r.x for r in alike] == [1.0]
    assert span_hashes.fingerprints(docs.limit(0)).count() == 0


def test_counts_of_all_tasks_add_up(spark):
    docs = spark.createDataFrame([("en", "red kite")] * 300, "lang string, text string").repartition(3)
    assert [(r.phrase, r.a, r.n) for r in collocations.collocations(docs, least=300).collect()] == [("red kite", 300, 600)]
    assert collocations.collocations(docs, least=301).count() == 0

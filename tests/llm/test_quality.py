"""Decontamination, quality rules and the quality classifier. All texts are made up for the tests."""

import random
import re
from collections import Counter
from math import comb

from tidemark.llm import decontamination, quality_classifier, quality_rules

DOCS = "doc_id long, text string, lang string, source string, item_id long, kept boolean"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def test_finds_exact_and_edited_copies_only(spark):
    rng = random.Random(4)
    items = [(i, sentence(rng, 40)) for i in range(20)] + [(90, None), (91, ""), (92, "too short")]
    words = items[3][1].split()
    edited = " ".join(w if i % 8 else "changed" for i, w in enumerate(words))
    shortened = " ".join(w for i, w in enumerate(words) if i % 9)
    texts = {1: sentence(rng, 300) + " " + items[0][1].upper() + ". " + sentence(rng, 20), 2: f"{sentence(rng, 9)} {edited}", 3: shortened,
             4: sentence(rng, 30) + " " + " ".join(words[:9]) + " " + sentence(rng, 30), 5: None, 6: "", 7: sentence(rng, 30_000), 8: "too short"}
    rows = [(i, t, "en", "s", 5, None) for i, t in texts.items()] + [(1, texts[1], "en", "s", 5, None), (None, items[1][1], "en", "s", 5, None)]
    found = decontamination.contaminated(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(((r.id or 0, r.item_id) for r in found)) == [(0, 1), (1, 0), (2, 3), (3, 3)]
    assert {r.similarity for r in found if r.id in (None, 1)} == {1.0}
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contaminated(spark.createDataFrame(rows, DOCS), none).count() == 0
    assert decontamination.contaminated(spark.createDataFrame([], DOCS), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_finds_edited_copies_however_common(spark):
    rng = random.Random(11)
    common, short = sentence(rng, 38), sentence(rng, 15)
    change = lambda text, at: " ".join("changed" if i in at else w for i, w in enumerate(text.split()))
    spaced = " ".join(w if i % 3 else f"added {w}" for i, w in enumerate(common.split()))
    texts = [common, *(f"{sentence(rng, 20)} {change(common, (7, 15, 23, 31))} {sentence(rng, 20)}" for _ in range(60)), change(short, (4, 8, 12)), spaced]
    rows = [(i, t, "en", "s", 5, None) for i, t in enumerate(texts)]
    items = spark.createDataFrame([(0, common), (1, short)], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, DOCS), items).collect()
    assert sorted((r.id, r.item_id) for r in found) == [(i, int(i == 61)) for i in range(63)]


def test_similarity_is_the_best_local_alignment():
    rng = random.Random(6)
    for _ in range(60):
        a, b = rng.choices("abcd", k=rng.randint(1, 12)), rng.choices("abcd", k=rng.randint(1, 9))
        best, score = 0, {}
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                score[i, j] = max(0, score.get((i - 1, j - 1), 0) + (1 if x == y else -1), score.get((i - 1, j), 0) - 1, score.get((i, j - 1), 0) - 1)
                best = max(best, score[i, j])
        assert decontamination.similarity(a, b) == ((best / len(b) + 1) / 2 if best else 0)


def test_measures_equal_plain_counts():
    rng = random.Random(7)
    for _ in range(200):
        text = "".join(rng.choice(["a ", "b ", "é# ", "\n", "A! ", "a b a b ", "\t", "a\n"]) for _ in range(rng.randint(0, 40)))
        words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        inside = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert quality_rules.measures(text.encode()) == (
            len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
            len(lines), len(re.findall("[A-Z]", text)), text.count("!"))
    assert quality_rules.measures(None) == (0,) * 8


def test_exact_binomial_bound():
    for n, k, rate in ((50, 0, 0.05), (500, 9, 0.05), (500, 14, 0.05), (80, 80, 0.5)):
        chance = sum(comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))
        assert quality_rules.passes(k, n, rate, 0.01) == (chance <= 0.01 and k < n * rate)


def corpus(n):
    """Plain texts, a tenth of them full of symbols and a tenth with words that stand for insults."""
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(n):
        words = sentence(rng, rng.randint(12, 120)).split()
        if i % 10 == 3:
            words = [w + "#%" for w in words]
        if i % 10 == 7:
            words[rng.randrange(len(words))] = "zzinsult" + rng.choice("abcdef")
        rows.append((i, " ".join(words), "en" if i % 3 else None, f"s{i % 4}", None, None))
        labels.append((i, int(i % 10 != 3), int(i % 10 == 7)))
    return rows + [(n, None, None, None, None, None), (n + 1, "", "en", None, None, None), (5, rows[5][1], "en", "s1", None, None)], labels


def test_rules_reject_junk_and_few_good_documents(spark):
    rows, labels = corpus(6000)
    known = spark.createDataFrame(labels[:5000] + [(None, 1, 0), (9, None, None)], "doc_id long, quality int, toxic int")
    got = quality_rules.apply_rules(spark.createDataFrame(rows, DOCS), known).collect()
    assert len(got) == len(rows)
    kept = {r.id: r.kept for r in got}
    unseen = range(5000, 6000)
    assert not any(kept[i] for i in unseen if i % 10 == 3)
    assert sum(not kept[i] for i in unseen if i % 10 != 3) <= 0.03 * 900
    assert not kept[6000] and not kept[6001]
    # without labels there is nothing to choose cutoffs by, so only the base test rejects
    got = quality_rules.apply_rules(spark.createDataFrame(rows[:50], DOCS), known.limit(0)).collect()
    assert all(r.kept == (not r.base_failed) for r in got)


def test_classifier_on_documents_without_labels(spark):
    rows, labels = corpus(3000)
    known = spark.createDataFrame(labels[:2000] + [(None, 1, 0), (9, None, None)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, DOCS)
    got = quality_classifier.score_quality(docs, known).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    right = [r.kept == (r.id % 10 not in (3, 7)) for r in got if 2000 <= r.id < 3000]
    assert sum(right) >= 0.97 * len(right)
    nothing_known = quality_classifier.score_quality(docs, known.where("quality = 1 and toxic = 0")).collect()
    assert all(r.kept and r.score is None for r in nothing_known)
    assert quality_classifier.score_quality(docs.limit(0), known).count() == 0

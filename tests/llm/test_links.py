"""Near duplicates, their index and connected components against plain comparisons."""

import random

import numpy as np
import xxhash

from tidemark.llm import graph, simhash

SCHEMA = "doc_id long, text string, bits string, component string"


def brute_components(ids, bits, distance):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in zip(ids, bits):
        for j, b in zip(ids, bits):
            if (a ^ b).bit_count() <= distance and find(i) != find(j):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in ids}


def test_fingerprint_counts_every_shingle():
    text = "The cat  sat on\tthe MAT and the cat sat on"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text.encode(), 4) % (1 << 64) == want
    assert simhash.simhash(b"Two words", 4) % (1 << 64) == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.simhash(None, 4) == simhash.simhash(b" \n", 4) == 0


def test_index_finds_every_link_of_a_crowded_node():
    rng = np.random.default_rng(3)
    for spread in (3, 6, 20):
        centres = rng.integers(0, 2**63, 5, dtype=np.uint64)
        bits = np.unique(np.array([int(rng.choice(centres)) ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, spread)))) for _ in range(700)], dtype=np.uint64))
        bits = bits[np.argsort(simhash.gray_rank(bits))]
        want = brute_components(range(len(bits)), [int(x) for x in bits], 4)
        assert simhash.linked(bits, 4).tolist() == [want[i] for i in range(len(bits))]


def test_any_two_near_fingerprints_meet_under_a_mask():
    rng = random.Random(5)
    for _ in range(300):
        flips = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(flips & m == 0 for m in simhash.masks(4))


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(1)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200 + i, 200 + (i + 1) % 9) for i in range(9)] + [(7, 7), (500, -3)]
    rng.shuffle(pairs)
    got = {r.node: r.root for r in graph.connected_components(spark.createDataFrame(pairs, "u long, v long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, **{i: 200 for i in range(200, 209)}, 500: -3, -3: -3}
    assert graph.connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_groups_equal_brute_force_with_odd_rows(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=300) for _ in range(6)]
    rows = []
    for i in range(120):
        text = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(300)] = rng.choice(words)
        rows.append((i, " ".join(text), "x", "y"))
    rows += [(200, None, None, None), (201, "", None, None), (3, rows[3][1], "x", "y"), (None, rows[5][1], "x", "y"), (300, "long " * 60_000, "", "")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    marks = {r[0]: simhash.simhash((r[1] or "").encode(), 4) % (1 << 64) for r in rows if r[0] is not None}
    want = brute_components(list(marks), list(marks.values()), 4)
    for r in got:
        assert r.component == want[5 if r.id is None else r.id]
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0

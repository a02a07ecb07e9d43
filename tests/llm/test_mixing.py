"""Source mixes: targets, permutations and the words taken."""

from pyspark.sql import functions as F

from tidemark.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string, target string"


def rows():
    out = [(i, f"s{i % 5}" if i % 7 else None, f" Word{i}\n" * (5 + i * 3 % 400), "clash", "clash") for i in range(400)]
    return out + [(1000, "s1", None, None, None), (1001, "empty", "", None, None), (None, "s2", "no id here", None, None), (5, "s0", out[5][2], None, None)]


def test_targets_share_out_again_what_is_above_the_limit(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, None: 90}
    got = {r.source: r.target for r in mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (3, 1, 2), 1.5, 2.0).collect()}
    # 2400 words by weights 3, 1, 2, 3: a and the null source end at twice their size, b and c share 2200 by 1 and 2, c ends at 1000
    assert got == {"a": 20.0, None: 180.0, "c": 1000.0, "b": 1200.0}


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 7, 64, 1000):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(9)).alias("x")).collect()
        assert sorted(r.x for r in got) == list(range(n))
        assert n < 7 or [r.x for r in got] != list(range(n))


def test_words_taken_come_near_the_targets(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    taken = mixing.words_taken(*mixing.mix(docs, block_words=16)).collect()
    assert len(taken) == len(rows())
    assert all(r.taken <= 2 * r["size"] for r in taken)
    source = {(r[0]): r[1] for r in rows()}
    for s in set(source.values()):
        own = [r for r in taken if source[r.id] == s]
        assert {r.source_size for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
    assert sorted(map(str, taken)) == sorted(map(str, mixing.words_taken(*mixing.mix(docs, block_words=16)).collect()))


def test_texts_hold_the_words_taken(spark):
    docs = spark.createDataFrame(rows()[:402], SCHEMA)
    pieces, slots = mixing.mix(docs, block_words=16)
    texts = mixing.mixed_texts(docs, pieces, slots)
    assert texts.columns == [*docs.columns, "_shard"]
    words = {}
    for r in texts.collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
        assert set(r.text.split()) == {f"Word{r.doc_id}"}
    assert words == {r.id: r.taken for r in mixing.words_taken(pieces, slots).collect() if r.taken}


def test_small_sources_meet_their_targets(spark):
    sizes = {"a": 130, "b": 127, "c": 3, None: 1000, "d": 256}
    docs = [(i, s, "w " * n, None, None) for i, (s, n) in enumerate(sizes.items())] + [(9, "none", "", None, None), (None, "d", None, None, None)]
    for r in mixing.words_taken(*mixing.mix(spark.createDataFrame(docs, SCHEMA))).collect():
        assert abs(r.taken - r.target) <= 0.5 if r["size"] else r.taken == 0


def test_no_documents(spark):
    assert mixing.words_taken(*mixing.mix(spark.createDataFrame([], SCHEMA))).count() == 0

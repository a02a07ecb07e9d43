"""The stages one after another, on small tables that the test writes. All texts are made up for it."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_and_drop_the_rest(spark, scratch_dir):
    rng = random.Random(9)
    sentence = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))
    texts = [sentence(rng.randint(60, 200)) for _ in range(600)]
    item = sentence(30)
    for i in range(0, 600, 10):
        texts[i] = texts[i].replace(" ", "#% ")
    texts[101], texts[203] = texts[7], f"{texts[203]} {item}"
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)] + [(700, None, None, None, None), (701, "", "en", "s1", 0), (8, texts[8], "en", "s2", 1), (None, sentence(80), "en", "s1", 1)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([(i, int(i % 10 != 0), 0) for i in range(500)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = [r.doc_id for r in docs.collect()]
    clean = {i for i in range(600) if i % 10} - {101, 203}
    assert len(clean - set(kept)) <= 5 and kept.count(8) == 1
    assert not {101, 203} & set(kept) and sum(1 for i in kept if i is not None and i < 600 and i % 10 == 0) <= 2
    final = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in final.collect()} <= set(kept)
    assert final.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_documents_that_share_an_id_or_have_none(spark, scratch_dir):
    rng = random.Random(4)
    sentence = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))
    item, a, b, c, d = sentence(30), *(sentence(80) for _ in range(4))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(1, a), (1, b), (1, b), (None, c), (None, c), (None, f"{d} {item}"), (2, f"{d} {item} {a}"), (3, c), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], DOCS)
    kept = corpus_pipeline.one_of_each(spark, docs, scratch_dir)
    assert sorted(((r.doc_id or 0), r.text or "") for r in kept.collect()) == sorted([(1, a), (1, b), (3, c), (0, f"{d} {item}"), (2, f"{d} {item} {a}"), (0, "")])
    clean = corpus_pipeline.decontaminated(spark, docs, scratch_dir)
    assert sorted(((r.doc_id or 0), r.text or "") for r in clean.collect()) == sorted(((i or 0), t or "") for i, t in rows if item not in (t or ""))
    for stage in (corpus_pipeline.one_of_each, corpus_pipeline.decontaminated):
        assert stage(spark, docs.limit(0), scratch_dir).count() == 0

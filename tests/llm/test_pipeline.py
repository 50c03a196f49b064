"""All stages of the corpus pipeline on small tables with odd rows and clashing column names."""

import random

import pytest

import corpus_pipeline

SCHEMA = "n_words string, doc_id long, text string, removed int, n_chars int, id string, block long, score double"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables: neutral prose, made-up insults, copies, a shared passage and a benchmark item."""
    rng = random.Random(15)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(2000)]
    prose = lambda n: rng.choices(words, k=n)
    item, passage = prose(20), prose(60)
    texts = {i: " ".join(prose(60) + (["blockhead", "nitwit"] if i % 5 == 0 else [])) for i in range(300)}
    texts |= {300: texts[1], 301: texts[1] + " more", 302: None, 303: "", 304: " \n", 305: "One word"}
    texts |= {310 + i: " ".join(prose(40) + passage + prose(40)) for i in range(3)}
    texts |= {320: " ".join(prose(50) + item + prose(50)), 321: " ".join(prose(20_000))}
    rows = [("w", i, t, 7, len(t or ""), "x", 1, 0.5) for i, t in texts.items()]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([*rows, rows[2], rows[2]], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)] + [(302, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_rejects_what_it_should_and_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes
        docs = corpus_pipeline.written(kept, name)
        after = {r.doc_id: r for r in docs.collect()}
        gone[name], before = set(before) - set(after), after
    # Copies of one document leave one of them, here the repeated row of document 2.
    assert gone == {"toxicity": set(range(0, 300, 5)), "near_duplicates": {300, 301}, "repeated_passages": set(), "decontamination": {320}}
    assert [len(before[310 + i].text.split()) for i in range(3)] == [80] * 3 and before[310].n_chars == len(before[310].text)
    assert before[302].text is None and before[303].text == "" and before[1].n_words == "w"
    packed = corpus_pipeline.pack(spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == set(before)


def test_the_whole_run_packs_what_the_stages_keep(spark, folder):
    got = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert got.isdisjoint(range(0, 300, 5)) and got.isdisjoint({300, 301, 320}) and {1, 2, 302, 303, 304, 305, 310, 321} <= got


def test_empty_tables_pass_every_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert not stage(spark, docs, folder).count()

"""Operators over texts against plain Python versions, on small made-up rows with odd cases."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quantweave.llm import decontamination, jaccard_join, language_id, packing, quality_sampling, substring_dedup, toxicity

SCHEMA = "doc_id long, text string, n_words string, id string, block long"


def words(text, lower=False):
    text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "") if lower else text or ""
    return [w for w in re.split("[\x20\x09-\x0d]+", text) if w]


@pytest.fixture(scope="module")
def texts():
    """Made-up prose: copies, near copies, a shared passage, repeats, empty, null and long texts."""
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(3000)]
    prose = lambda n: rng.choices(vocabulary, k=n)
    base, passage = prose(200), prose(60)
    near = [" ".join([*base[:i], "Changed", *base[i + 1 :]]) for i in (5, 90, 150)]
    own = [" ".join(prose(rng.randint(1, 300))) for _ in range(40)]
    shared = [" ".join([*prose(50), *passage, *prose(20)]) for _ in range(4)]
    return [None, "", " \n ", "One", "one", "a b c", "A b  c", " ".join(base), " ".join(base), *near, *own, *shared, "x " * 500, " ".join(prose(30_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "kept?", "other", 1) for i, t in enumerate(texts)], SCHEMA)


def test_repeated_passages_are_cut(docs, texts):
    split = [words(t) for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert len(got) == len(texts) and got[0].text is None and got[0].block == 1
    for i, w in enumerate(split):
        gone = [any(seen[tuple(w[j : j + 35])] > 1 for j in range(max(0, k - 34), min(k, len(w) - 35) + 1)) for k in range(len(w))]
        assert words(got[i].text) == [x for x, g in zip(w, gone, strict=True) if not g]
        assert (got[i].n_words, got[i].n_removed) == (len(w), sum(gone)) == (len(w), sum(r.after - r.first for r in got[i].removed))


@pytest.mark.parametrize("cell", [2048, 2])
def test_near_duplicate_groups_equal_all_pairs(docs, texts, cell, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL", cell)
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t, True)) else set() for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_packing_keeps_every_token_once(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    rows = packing.pack_documents(docs).collect()
    got, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(got.setdefault(r.doc_id, [])) and r.doc_tokens == len(want[r.doc_id])
        got[r.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert got == dict(enumerate(want))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0


def test_best_fill_comes_closest_to_the_capacity():
    assert sorted(packing.best_fill({7: 2, 5: 3, 3: 1}, 20)) == [(3, 1), (5, 2), (7, 1)] or sum(a * b for a, b in packing.best_fill({7: 2, 5: 3, 3: 1}, 20)) == 20
    assert sum(a * b for a, b in packing.best_fill({6: 5}, 20)) == 18


def test_benchmark_items_are_found_in_long_texts(spark, docs, texts):
    long = words(texts[-1])
    items = spark.createDataFrame([(1, " ".join(long[20_000:20_040]).upper()), (2, "not in any text of this test at all"), (3, "A, b c!"), (4, None), (5, "- ."), (6, "b a")], "item_id long, text string")
    got = decontamination.find_items(docs, items).collect()
    short = {i for i, t in enumerate(texts) if re.search(r"\ba\W+b\W+c\b", t or "", re.IGNORECASE)}
    assert {texts.index("a b c"), texts.index("A b  c")} <= short
    wanted = {(i, 3) for i in short} | {(i, 6) for i, t in enumerate(texts) if re.search(r"\bb\W+a\b", t or "", re.IGNORECASE)}
    assert {(r.doc_id, r.item_id) for r in got} == {(len(texts) - 1, 1)} | wanted and {r.containment for r in got} == {1.0}


def test_items_are_found_like_by_comparing_all_shingles(spark):
    # Made-up words; each document holds a part of an item, or none.
    rng = random.Random(16)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(60)] + ["日", "本", "語"]
    items = {i: rng.choices(vocabulary, k=rng.choice([1, 3, 4, 5, 8, 30, 60])) for i in range(25)}
    docs = {}
    for i in range(200):
        item = items[i % 25]
        docs[i] = rng.choices(vocabulary, k=15) + item[: max(1, int(len(item) * rng.uniform(0.5, 1)))] + rng.choices(vocabulary, k=15)
    rows = lambda table: [(i, " ".join(w).replace("日 本 語", "日本語")) for i, w in table.items()]
    runs = lambda w, n: {tuple(w[i : i + n]) for i in range(len(w) - n + 1)}
    want = set()
    for d, w in docs.items():
        for i, own in items.items():
            n = min(5, len(own))
            if len(runs(own, n) & runs(w, n)) >= 0.75 * len(runs(own, n)):
                want.add((d, i))
    got = decontamination.find_items(spark.createDataFrame(rows(docs), "doc_id long, text string"), spark.createDataFrame(rows(items), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want


def test_an_importance_weight_is_the_ratio_of_the_models(spark):
    # By hand: every n-gram's log ratio, added up, however long the text.
    ratio = np.random.default_rng(1).normal(size=quality_sampling.BUCKETS)
    texts = [None, "", "one", "one two " * 400]
    got = {r.doc_id: r.log_weight for r in quality_sampling.resample(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ratio).collect()}
    buckets = lambda t: quality_sampling.ngram_buckets(pa.array([t]))[0]
    assert got == {i: pytest.approx(sum(ratio[b] for b in buckets(t) if b < len(ratio))) if t else 0 for i, t in enumerate(texts)}


def test_toxic_texts_are_found_by_their_neighbours(spark):
    # Made-up insults among made-up neutral words.
    rng = random.Random(2)
    neutral = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(neutral, k=60) + (["blockhead", "nitwit"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "id long, text string, label int")
    examples = toxicity.learn(table.where("id < 200").select("id", "text"), table.select("id", "label"))
    new = spark.createDataFrame([(r[0], r[1]) for r in rows[200:]] + [(900, None), (901, "")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(new, examples).collect()}
    assert all((got[i] >= toxicity.THRESHOLD) == bool(label) for i, _, label in rows[200:])
    assert got[900] == got[901] == pytest.approx(0.25)


def test_an_examples_label_has_no_say_in_its_own_score(spark):
    # Made-up words and random labels: nothing but an example's own label could tell them apart.
    rng = random.Random(13)
    neutral = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(neutral, k=40)), rng.randint(0, 1)) for i in range(600)]
    table = spark.createDataFrame(rows, "id long, text string, label int")
    examples = toxicity.learn(table.select("id", "text"), table.select("id", "label"))
    got = {r.id: r for r in toxicity.score_toxicity(table.select("id", "text"), examples, "id").collect()}
    means = [np.mean([got[i].score for i, _, label in rows if label == k]) for k in (0, 1)]
    assert abs(means[0] - means[1]) < 0.1
    assert not any(e.id == i for i, r in got.items() for e in r.evidence)


def test_neighbours_equal_all_pairs(spark):
    # Made-up words; cosines by the same weights, one pair at a time.
    rng = random.Random(14)
    neutral = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(200)]
    rows = [(i, " ".join(rng.choices(neutral, k=rng.randint(1, 60))), int(i % 5 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "id long, text string, label int")
    examples = toxicity.learn(table.where("id < 200").select("id", "text"), table.select("id", "label"))
    at, weight, bounds = toxicity.vectors(pa.array([t for _, t, _ in rows]), examples.terms, examples.weights, examples.unknown)
    sparse = [dict(zip(at[a:b].tolist(), weight[a:b].tolist(), strict=True)) for a, b in zip(bounds, bounds[1:], strict=False)]
    for r in toxicity.score_toxicity(table.select("id", "text"), examples, "id").collect():
        pairs = [sum(w * sparse[e].get(t, 0) for t, w in sparse[r.id].items()) for e in range(200) if e != r.id]
        want = sorted(filter(None, pairs), reverse=True)[: toxicity.NEIGHBOURS]
        assert [e.cosine for e in r.evidence] == pytest.approx(want, abs=1e-5)


def test_one_toxic_word_does_not_decide_on_a_long_text(spark):
    # Made-up insults among made-up neutral words.
    rng = random.Random(6)
    neutral = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)]
    rows = [(i, " ".join(rng.choices(neutral, k=60) + (["blockhead", "nitwit"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "id long, text string, label int")
    examples = toxicity.learn(table.select("id", "text"), table.select("id", "label"))
    assert sorted(examples.ids) == list(range(400))
    long = rng.choices(neutral, k=5000)
    new = spark.createDataFrame([(1, " ".join(long)), (2, " ".join([*long, "nitwit"])), (3, " ".join([*long[:60], "nitwit", "blockhead"]))], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score_toxicity(new, examples).collect()}
    assert got[2].score < 0.5 < toxicity.THRESHOLD <= got[3].score
    assert any(not e.toxic for e in got[2].evidence)


def test_languages_are_told_apart_and_textless_rows_are_unknown(spark):
    # Made-up sentences of a few common words in each language.
    common = {"en": "the of and that with from this which", "de": "der und die das mit von dieser nicht", "fr": "le de et que avec dans cette pour", "es": "el los y que con por esta para"}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(common[v].split(), k=20)), v) for i in range(400) for v in [list(common)[i % 4]]]
    model = language_id.learn(spark.createDataFrame(rows[:300], "id long, text string, lang string"))
    new = spark.createDataFrame([r[:2] for r in rows[300:]] + [(900, None), (901, "12 !")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify(new, model).collect()}
    assert got.pop(900) == got.pop(901) == "und"
    assert np.mean([got[i] == v for i, _, v in rows[300:]]) > 0.95


def test_resampling_draws_the_share_and_prefers_the_target(spark):
    rng = random.Random(4)
    good, bad = "report study method result".split(), "click win free prize".split()
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=30))) for i in range(300)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = quality_sampling.resample(docs, quality_sampling.log_ratio(docs, docs.where("doc_id % 2 = 1 and doc_id < 300")), share=0.4).collect()
    drawn = [r.doc_id for r in got if r.selected]
    assert len(got) == 302 and len(drawn) == round(302 * 0.4)
    assert np.mean([i % 2 for i in drawn]) > 0.95


def test_digest_of_kept_words(spark, data_dir):
    row = substring_dedup.passage_digest(spark, str(data_dir / "sf0.001")).where("n_removed = 0").first()
    text = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")).where(f"doc_id = {row.doc_id}").first().text
    assert row.kept_sha256 == hashlib.sha256(" ".join(words(text)).encode()).hexdigest()

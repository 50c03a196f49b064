"""Phrase mining against plain counting, on made-up texts with odd cases."""

import random
import re
from collections import Counter

import pytest

from quantweave.llm import phrases


def plain(rows, least, first):
    """The rule in plain Python."""
    counts, total = Counter(), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    found, covered = {}, set()
    for (lang, p), a in counts.items():
        if a < least or len(p) < 2:
            continue
        covered |= {(lang, p[i:j], a) for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p)}
        cuts = [(1000 * a * total[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        found[lang, p] = (a, counts[lang, p[:k]], counts[lang, p[k:]], total[lang], score)
    out = []
    for lang in total:
        own = [(-v[4], -v[0], " ".join(p).encode(), v) for (x, p), v in found.items() if x == lang and (lang, p, v[0]) not in covered]
        out += [(lang, rank, p.decode(), *v) for rank, (_, _, p, v) in enumerate(sorted(own)[:first], 1)]
    return sorted(out)


@pytest.mark.parametrize("first", [2000, 15])
def test_phrases_equal_plain_counting(spark, first, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 20_000)
    monkeypatch.setattr(phrases, "BUCKET_BYTES", 50_000)
    rng = random.Random(11)
    words = ["".join(rng.choices("abcé'", k=rng.randint(1, 3))) for _ in range(40)]
    joints = [" "] * 12 + ["  ", "\t", ". ", ", ", "\n", "!", ";", ":?"]
    fixed = [" ".join(rng.choices(words, k=6)) for _ in range(3)]
    prose = lambda n: "".join(w + rng.choice(joints) for w in (rng.choice(words + fixed) for _ in range(n)))
    rows = [(prose(rng.randint(1, 90)), rng.choice(["en", "en", "de", None, "und"])) for _ in range(400)]
    rows += [("Same Words again here, and there", "en")] * 12 + [(None, "en"), ("", None), (" . ", "fr"), (prose(9000), "en")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n int, id string")
    got = phrases.collocations(docs, least=12, first=first)
    assert sorted(map(tuple, got.collect())) == plain(rows, 12, first)


def test_products_beyond_64_bits_are_exact(spark):
    a, n, l, r = 9 * 10**14, 8 * 10**17, 10**15 + 7, 10**15 + 9
    row = spark.createDataFrame([(a, n, [l, a], [r, a])], "a long, n long, firsts array<long>, lasts array<long>")
    assert row.select(phrases.cut_score(2).alias("cut")).first().cut.score == 1000 * a * n // (l * r)


def test_an_empty_table_gives_no_phrases(spark):
    assert not phrases.collocations(spark.createDataFrame([], "text string, lang string")).count()

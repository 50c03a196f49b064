"""Encoding in pieces against the tokenizer itself, on made-up texts with odd cases."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quantweave.llm import tree_encoding as T
from quantweave.llm.tokens import WordEncoder


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, long runs without white space, contractions, combining marks and special tokens."""
    rng = random.Random(8)
    runs = ["abcdefghijklmnopqrstuvwxyz", "aehinorst", "ab", "a", "=-", "!?'.", "0123456789", "aeé'srd ", "가나다라", "각", "éö", "Iİiı", "日本語中文", "🙂🙃"]
    out = ["".join(rng.choices(run, k=rng.randint(1, 900))) for run in runs for _ in range(6)]
    mixed = "".join(runs) + " \n\t 　"
    out += ["".join(rng.choices(mixed, k=700)) for _ in range(30)]
    out += ["x<|endoftext|>y" * 40, "they'restless" * 60, "we'll've" * 70, "the cat's " * 90]
    return [None, "", " ", "\n \t", *out, None]


@pytest.mark.parametrize("size", [2, 7, 50, 1 << 16])
def test_pieces_give_the_ids_of_the_whole_text(path, texts, size):
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    joiner, special = T.Joiner(encoder), ("<|startoftext|>", "<|endoftext|>")
    for text in filter(None, texts):
        parts = T.cut(text, size, special)
        assert "".join(p for _, p in parts) == text
        ids = [(met, np.array(tokenizer.encode(p, add_special_tokens=False).ids, "<u4")) for met, p in parts]
        assert joiner.tree(ids).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:80]


def test_every_row_has_the_tokenizers_ids_and_text(spark, path, texts):
    tokenizer = Tokenizer.from_file(path)
    rows = [(i, t, 1, "other") for i, t in enumerate(texts)] + [(7, texts[7], 2, "again"), (900, texts[-3], 1, "")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, ids string")
    got = sorted((r.doc_id, r.n_tokens, r.ids, r.decoded) for r in T.encode_texts(docs, path, piece=300).collect())
    want = []
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), " ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False)))
    assert got == sorted(want)


def test_an_empty_table_gives_no_rows(spark, path):
    assert not T.encode_texts(spark.createDataFrame([], "doc_id string, text string"), path).count()

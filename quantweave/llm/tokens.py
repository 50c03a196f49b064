"""Token ids of whole texts, with every distinct word encoded once a task."""

from __future__ import annotations

import re
import sys
import unicodedata
from types import ModuleType

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quantweave.llm import words as W

#: Characters whose lower case depends on what stands around them or has two characters.
CONTEXT = re.compile("[Σİ]")
#: Runs of letters, single digits and runs of other characters.
RUNS = re.compile(r"[^\W\d_]+|[0-9]|(?:[^\w]|_)+")
#: Distinct words and runs that a worker process remembers at most: about 40 and 200 bytes each, 30 MB in all.
MOST_WORDS = 500_000
MOST_RUNS = 50_000


def printable_bytes() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for U+0100 onwards.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class WordEncoder:
    """Encodes texts with a lower-casing byte-level tokenizer that splits at white space.

    Such a tokenizer gives the ids of a text as those of its words in turn, so the
    words are looked up by hash.  Plain words go straight to its merge model; others
    (apostrophes, special tokens, characters that are no letters) take the whole way.
    """

    def __init__(self, definition: str):
        self.definition, self.tokenizer = definition, Tokenizer.from_str(definition)
        self.model, self.bytes = self.tokenizer.model, printable_bytes()
        self.forget()

    def forget(self) -> None:
        """Start with no remembered words."""
        self.runs: dict[str, list[int]] = {}
        self.keys = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    @classmethod
    def shared(cls, definition: str) -> WordEncoder:
        """The encoder of this process, with the words it has met in earlier tasks.

        Spark ships these functions by value, so a global of this module would start anew
        with every task; a module entry of its own lasts as long as the Python worker.
        """
        state = sys.modules.setdefault("quantweave_worker_state", ModuleType("quantweave_worker_state"))
        kept = getattr(state, "encoder", None)
        if kept is None or kept.definition != definition:
            kept = state.encoder = cls(definition)
        return kept

    def run(self, run: str) -> list[int]:
        ids = self.runs.get(run)
        if ids is None:
            plain = run if run.isascii() and run.isalpha() else "".join([self.bytes[b] for b in run.encode()])
            ids = self.runs[run] = [t.id for t in self.model.tokenize(plain)]
        return ids

    def word(self, word: str) -> list[int]:
        if word.isascii() and word.isalpha():
            return self.run(word.lower())
        other = "".join(c for c in word if c > "\x7f") if not word.isascii() else ""
        if "'" in word or "<|" in word or (other and (not other.isalpha() or CONTEXT.search(other))):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        out: list[int] = []
        for run in RUNS.findall(unicodedata.normalize("NFC", word).lower() if other else word.lower()):
            out += self.run(run)
        return out

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self.runs) > MOST_RUNS:
            self.runs.clear()
        ids = [self.word(w) for w in words]
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum([len(x) for x in ids], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.array([i for x in ids for i in x], np.uint32)])
        place = np.arange(len(self.keys), len(self.keys) + len(hashes))
        at = np.searchsorted(self.keys, hashes)
        self.keys, self.place = np.insert(self.keys, at, hashes), np.insert(self.place, at, place)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by `end`, and the bounds of each text in them."""
        if len(self.keys) > MOST_WORDS:
            self.forget()
        words = W.split_words(*W.text_bytes(texts))
        hashes, first, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, hashes), max(len(self.keys) - 1, 0))
        new = np.flatnonzero(self.keys[at] != hashes) if len(self.keys) else np.arange(len(hashes))
        if len(new):
            data = words.data.tobytes()
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
            self.learn(hashes[new], [data[a:b].decode("utf-8", "replace") for a, b in spans])
        place = self.place[np.searchsorted(self.keys, hashes)][back]
        sizes = self.first[place + 1] - self.first[place]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        source = np.repeat(self.first[place] - ends[:-1], sizes) + np.arange(ends[-1])
        bounds = ends[words.bounds]
        return np.insert(self.ids[source], bounds[1:], end), bounds + np.arange(len(bounds))

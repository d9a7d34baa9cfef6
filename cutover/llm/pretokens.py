"""Tokenizing through a cache of pre-tokens.

A byte-pair tokenizer never joins text across the start of a run of white
space, so a text's tokens are those of its words, each taken with the white
space before it. Words repeat far more often than they are new: a dictionary
answers most of them, and only the others go through the tokenizer.
"""

from __future__ import annotations

import hashlib
import os
import re
from itertools import chain, islice

import numpy as np

#: Characters with Unicode's White_Space property, as a regular-expression class.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

#: Words a worker remembers beside the frequent ones. Beyond that it forgets the
#: later half: words met first are mostly the common ones.
WORKER_WORDS = 600_000

#: Punctuation that a tokenizer splits off the letters before it. Not the
#: apostrophe (contractions) or angle brackets (special tokens).
_MARKS = r"[!-&(-;=?@\[-`{-~]+"

_workers: dict[tuple, "WordCache"] = {}


class WordCache:
    """What a byte-level BPE tokenizer gives for each word: its ids as unsigned
    32-bit little-endian bytes, or just their number (``lengths``).

    The tokenizer must be one that splits text where letters meet other
    characters, as the usual ones do. Then a word of Latin letters, perhaps with
    marks behind it, goes straight to the library's BPE model; any other word
    takes the library's whole way.
    """

    def __init__(self, tokenizer: str, lengths: bool = False, frequent: dict | None = None, limit: int = WORKER_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.value = len if lengths else (lambda ids: np.array(ids, "<u4").tobytes())
        self.frequent = frequent or {}
        self.known = dict(self.frequent)
        self.limit = limit + len(self.frequent)
        # The form in which the model sees each Latin letter, from the tokenizer itself.
        letters = {c: self._seen(c) for c in map(chr, range(65, 592)) if c.isalpha()}
        self.letters = {ord(c): v[0] for c, v in letters.items() if len(v) == 1}
        self.letters[32] = self._seen(" a")[0].removesuffix(self.letters[97])
        self.simple = re.compile(f"( ?[{''.join(map(chr, sorted(self.letters)))[1:]}]+)({_MARKS})?").fullmatch

    def _seen(self, text: str) -> list[str]:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _encode(self, texts: list[str]) -> list:
        return [self.value(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        known, model, value = self.known, self.model, self.value
        marked, other = [], []
        for word in words:
            if not (found := self.simple(word)):
                other.append(word)
                continue
            plain, marks = found.groups()
            if plain not in known:
                known[plain] = value([t.id for t in model.tokenize(plain.translate(self.letters))])
            if marks:
                marked.append((word, plain, marks))
                if marks not in known:
                    known[marks] = self._encode([marks])[0]
        known.update((word, known[plain] + known[marks]) for word, plain, marks in marked)
        known.update(zip(other, self._encode(other)))

    def look_up(self, texts: list[str]) -> list[list]:
        """For each text, the values of its words in order."""
        words = [WORD.findall(t) for t in texts]
        if len(self.known) > self.limit:
            self.known = dict(islice(self.known.items(), self.limit // 2))
        self._learn(list(set(chain.from_iterable(words)).difference(self.known)))
        return [list(map(self.known.__getitem__, w)) for w in words]

    def ids(self, texts: list[str]) -> list[bytes]:
        return [b"".join(v) for v in self.look_up(texts)]

    def counts(self, texts: list[str]) -> list[int]:
        return [sum(v) for v in self.look_up(texts)]


def forget_words() -> None:
    """Frees this worker process's cache, for tasks that need its memory themselves."""
    _workers.clear()


def worker_cache(tokenizer: str, lengths: bool = False, frequent: dict | None = None, limit: int = WORKER_WORDS) -> WordCache:
    """This worker process's cache for a tokenizer file's content; it outlives a task."""
    key = (hashlib.sha1(tokenizer.encode()).digest(), lengths, len(frequent or {}))
    if key not in _workers:
        _workers.clear()
        _workers[key] = WordCache(tokenizer, lengths, frequent, limit)
    return _workers[key]

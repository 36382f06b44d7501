"""Token ids of whole texts, with each different word encoded once per worker.

Byte-pair tokenizers first cut a text into words that no token crosses.  Words repeat
far more often than texts, so a worker remembers their ids and only looks them up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain, islice

import numpy as np


#: The ids of all texts or words in a row, and where each one's begin (and the last ends).
Coded = tuple[np.ndarray, np.ndarray]


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Runs of ``values``, one behind another."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


class Numbers(dict):
    """Gives each new word the next number, and lists it."""

    def __init__(self, known: Iterable = ()):
        super().__init__(known)
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number


class WordIds:
    """Encodes texts word by word.

    ``cut`` gives the words of a text, and ``encode`` the ids of each of a list of words.
    After ``most`` different words, or eight times as many ids (some texts have no spaces,
    so their words are long), the later half is forgotten: common words come early.
    """

    def __init__(self, cut: Callable[[str], list[str]], encode: Callable[[list[str]], Coded], most: int = 500_000):
        self.cut, self.encode, self.most = cut, encode, most
        self.numbers = Numbers()
        self.ids, self.starts, self.lengths = (np.empty(0, np.int64) for _ in range(3))

    def forget(self) -> None:
        half = len(self.numbers) // 2
        self.numbers = Numbers(islice(self.numbers.items(), half))
        self.ids, self.starts, self.lengths = self.ids[: self.starts[half]].copy(), self.starts[:half].copy(), self.lengths[:half].copy()

    def learn(self) -> None:
        ids, at = self.encode(self.numbers.new)
        self.starts = np.concatenate([self.starts, len(self.ids) + at[:-1]])
        self.lengths = np.concatenate([self.lengths, np.diff(at)])
        self.ids = np.concatenate([self.ids, ids])
        self.numbers.new = []

    def __call__(self, texts: list[str]) -> Coded:
        while len(self.numbers) > self.most or len(self.ids) > 8 * self.most:
            self.forget()
        cut = [self.cut(t) for t in texts]
        n_words = np.cumsum([0, *map(len, cut)])
        words = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(cut)), np.int64, int(n_words[-1]))
        if self.numbers.new:
            self.learn()
        lengths = self.lengths[words]
        return gather(self.ids, self.starts[words], lengths), np.concatenate([[0], np.cumsum(lengths)])[n_words]


def in_a_row(coded: Iterable[list[int]]) -> Coded:
    """Lists of ids, one behind another."""
    coded = list(coded)
    at = np.cumsum([0, *map(len, coded)])
    return np.fromiter(chain.from_iterable(coded), np.int64, int(at[-1])), at


def encode_joined(tokenizer, words: list[str], between: str) -> Coded:
    """Ids of words that the tokenizer cuts apart again when they stand in one text, many at a time."""
    ids, lengths = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for at in range(0, len(words), 1000):
        part = words[at : at + 1000]
        coded = tokenizer.encode(between.join(part), add_special_tokens=False)
        n_ids = np.bincount(np.array(coded.word_ids, np.int64))
        found = (np.array(coded.ids, np.int64), np.cumsum([0, *n_ids]))
        if len(n_ids) != len(part) or not n_ids.all():
            found = in_a_row(x.ids for x in tokenizer.encode_batch(part, add_special_tokens=False))
        ids.append(found[0])
        lengths.append(np.diff(found[1]))
    return np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(lengths))])

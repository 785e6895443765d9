"""Fast token ids of whole texts for tokenizers that treat white-space-separated words alone."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from riskframe.llm.words import split_words

#: Distinct words whose ids a worker remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 2_000_000


def tokenizer_file(path: str | None = None) -> str:
    """Contents of a tokenizer file, by default the word-level one in ``$TOKENIZER_DIR``.

    The driver reads it once and ships it with the tasks, so executors need no copy.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        return f.read()

_SIMPLE = re.compile(r"([a-zß-öø-ÿ]+)([.,;:!?%#$*&]*)")


def byte_letters() -> dict[int, int]:
    """How byte-level tokenizers write a byte: printable Latin-1 as itself, others from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + i for i, b in enumerate(hidden)}


_BYTE_LETTERS = byte_letters()


class WordTokenizer:
    """Encodes each distinct word once.

    This equals encoding the whole text when the tokenizer lower-cases, drops
    white space and never joins two words.  Texts that hold the literal string
    of a special token are encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        probe = self.encode_whole
        if probe("An example, two.") != probe("an") + probe("example,") + probe("two."):
            raise ValueError("this tokenizer does not encode words independently")
        self.forget()
        self.bytewise = True
        probes = ["word", "été,", "größe***", "niño."]
        self.bytewise = all(self._word(w) == self.encode_whole(w) for w in probes)

    def forget(self) -> None:
        """Known words by hash, in order, each with the place of its ids in one long array."""
        self.hashes, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.begin = array("I"), array("q", [0])

    def encode_whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _piece(self, piece: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(piece)]

    def _word(self, word: str) -> list[int]:
        """Ids of one word; letters of Latin-1 with a tail of marks need no normaliser."""
        simple = _SIMPLE.fullmatch(word.lower()) if self.bytewise else None
        if not simple:
            return self.encode_whole(word)
        letters, marks = simple.groups()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return self._piece(letters) + self._piece(marks) if marks else self._piece(letters)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        slots = len(self.begin) - 1 + np.arange(len(words))
        for word in words:
            self.ids.extend(self._word(word.decode("utf-8", "surrogatepass")))
            self.begin.append(len(self.ids))
        place = np.searchsorted(self.hashes, hashes)
        self.hashes, self.slots = np.insert(self.hashes, place, hashes), np.insert(self.slots, place, slots)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids begin (one entry more than texts)."""
        if any(s in t for t in texts for s in self.special):
            parts = [np.array(self.encode_whole(t), np.uint32) for t in texts]
            return np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        block = split_words(texts)
        if not len(block.hash):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        distinct, first, inverse = np.unique(block.hash, return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED_WORDS:
            self.forget()
        place = np.searchsorted(self.hashes, distinct)
        known = np.append(self.hashes, np.uint64(0))[place] == distinct
        known &= place < len(self.hashes)
        if not known.all():
            new = ~known
            self._learn(distinct[new], [block.word(i) for i in first[new]])
            place = np.searchsorted(self.hashes, distinct)
        slot = self.slots[place]
        store, begin = np.frombuffer(self.ids, np.uint32), np.frombuffer(self.begin, np.int64)
        size = (begin[slot + 1] - begin[slot])[inverse]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = store[np.arange(ends[-1]) + np.repeat(begin[slot][inverse] - ends[:-1], size)]
        del store, begin  # the arrays cannot grow while a view of them lives
        return ids, ends[block.first]


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return WordTokenizer(definition)

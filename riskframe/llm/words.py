"""Whole texts as flat numpy arrays of word hashes, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

#: Bytes of text handled at once; one longer text makes a block of its own.
BLOCK_BYTES = 1 << 20

#: Multiplier of the polynomial word hash (odd, so it has an inverse modulo 2**64).
BASE = 0x9E3779B97F4A7C15

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PUNCTUATED = np.ones(256, bool)
_PUNCTUATED[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


@dataclass
class WordBlock:
    """Words of several texts, in order: a word's text number, hash and bytes."""

    raw: bytes
    text: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # where each text's words begin; one entry more than texts

    def word(self, i: int) -> bytes:
        return self.raw[self.start[i]:self.end[i]]


def blocks(frames: Iterable[pd.DataFrame], column: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[pd.DataFrame]:
    """Split Arrow batches so that each part holds about ``size`` characters of text.

    Null texts become empty ones.
    """
    for frame in frames:
        texts = frame[column].fillna("")
        ends = texts.str.len().astype("int64").cumsum().to_numpy()
        part = np.maximum(ends - 1, 0) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(frame)]
        frame = frame.assign(**{column: texts})
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield frame.iloc[a:b].reset_index(drop=True)


def exact_id(column: Column) -> Column:
    """An id as text: pandas turns whole numbers beside nulls into rounded ones."""
    return column.cast("string").alias("id")


def restored_id(found: DataFrame, docs: DataFrame, id_column: str) -> DataFrame:
    """Give the ids of results the type and name that they have in ``docs``."""
    return found.withColumn("id", found["id"].cast(docs.schema[id_column].dataType)).withColumnRenamed("id", id_column)


def text_blocks(batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids, as Arrow holds them, and texts of blocks with about ``size`` bytes of text.

    Batches have an id column first and a text column second.  Ids keep their
    exact values beside nulls.  Null texts become empty ones.
    """
    for batch in batches:
        ids, texts = batch.column(0), pc.fill_null(batch.column(1), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        part = np.maximum(ends - 1, 0) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield ids.slice(a, b - a), texts.slice(a, b - a).to_pylist()


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, b, np.uint64)]))
                 for b in (BASE, inverse))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; distinct numbers stay distinct."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes between each start and end."""
    # Two sizes serve nearly all blocks, so that the tables are seldom made anew; short blocks need little memory.
    power, inverse = _powers(1 << (19 if len(data) < 1 << 19 else max(21, len(data).bit_length())))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def split_words(texts: list[str], punctuation: bool = False, lower: bool = True) -> WordBlock:
    """Split at ASCII white space, or with ``punctuation`` at every ASCII non-alphanumeric.

    ``lower`` turns A-Z, and no other letter, into lower case first.
    """
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    raw = b"\n".join(encoded)
    raw = raw.lower() if lower else raw
    data = np.frombuffer(raw, np.uint8)
    gap = (_PUNCTUATED if punctuation else _SPACE)[data]
    edges = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    start, end = edges[::2], edges[1::2]
    hashes = span_hashes(data, start, end)
    offsets = np.cumsum([0] + [len(e) + 1 for e in encoded])
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return WordBlock(raw, text, hashes, start, end, first)


def windows(block: WordBlock, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``k`` words that lies inside one text."""
    n = len(block.hash) - k + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = np.flatnonzero(block.text[:n] == block.text[k - 1:])
    rolled = np.zeros(n, np.uint64)
    for i in range(k):
        rolled = rolled * np.uint64(BASE) + block.hash[i:i + n]
    return inside, mix(rolled[inside])


class HashSet:
    """Membership of many hashes at once: a bit table answers most, a search settles the rest."""

    def __init__(self, hashes: np.ndarray):
        self.known = np.unique(hashes)
        self.bits = np.uint64(64 - max(20, 4 + int(len(self.known)).bit_length()))
        self.table = np.zeros(1 << (64 - int(self.bits)), bool)
        self.table[self.known >> self.bits] = True

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = self.table[hashes >> self.bits]
        maybe = np.flatnonzero(found)
        place = np.minimum(np.searchsorted(self.known, hashes[maybe]), len(self.known) - 1)
        found[maybe] = self.known[place] == hashes[maybe]
        return found


class HashPlaces:
    """Places of hashes in an ascending array; the leading bits tell where to look."""

    BITS = 20

    def __init__(self, known: np.ndarray):
        self.known = known
        self.start = np.searchsorted(self.bucket(known), np.arange((1 << self.BITS) + 1)).astype(np.int32)

    def bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.BITS)) + (1 << (self.BITS - 1))

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each signed hash, or -1."""
        found, bucket = np.full(len(hashes), -1), self.bucket(hashes)
        at, end = self.start[bucket], self.start[bucket + 1]
        left = np.flatnonzero(at < end)
        at, end = at[left], end[left]
        while len(left):
            same = self.known[at] == hashes[left]
            found[left[same]] = at[same]
            more = ~same & (at + 1 < end)
            left, at, end = left[more], at[more] + 1, end[more]
        return found

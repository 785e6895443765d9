"""Which tokens of two tokenizers cover the same bytes, and how usual each such pair is.

Tokens and bytes form sparse incidence matrices in compressed rows.  Their
product A B' has an entry wherever two tokens overlap.  Where both tokenizers
end a token at the same byte, a group ends; the product of the two token-group
matrices links all tokens within a group.

Both tokenizers treat a word and the space before it alone, so each distinct
word is encoded and aligned once, and a document is the sum of its words.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskframe.llm.tokens import byte_letters
from riskframe.llm.words import span_hashes, text_blocks
from riskframe.session import run_folder

#: Bytes of text whose words are aligned together.
BLOCK_BYTES = 2 << 20
#: Distinct words whose tokens a worker remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 1_000_000
#: Bytes in one encoded string, and strings encoded at once.
SEGMENT_BYTES = 1 << 13
ENCODED_SEGMENTS = 16


# --- sparse matrices ---------------------------------------------------------------------

@dataclass
class Rows:
    """A sparse matrix in compressed rows: row i has ``columns[start[i]:start[i + 1]]``."""
    start: np.ndarray
    columns: np.ndarray
    values: np.ndarray | None = None  # all 1 if None

    @property
    def count(self) -> int:
        return len(self.start) - 1


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``start``, one after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)


def row_products(a: Rows, b: Rows, width: int) -> Rows:
    """The product a b of width ``width``: each row of a adds up the rows of b that its columns name."""
    size = np.diff(b.start)[a.columns]
    entries = ranges(b.start[a.columns], size)
    row = np.repeat(np.repeat(np.arange(a.count), np.diff(a.start)), size)
    key = row * width + b.columns[entries]
    value = None
    if a.values is not None or b.values is not None:
        value = np.ones(len(key), np.int64) if a.values is None else np.repeat(a.values, size)
        value = value if b.values is None else value * b.values[entries]
    if len(key) and (np.diff(key) < 0).any():
        order = np.argsort(key, kind="stable")
        key, value = key[order], None if value is None else value[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    total = np.diff(np.append(first, len(key))) if value is None else \
        np.add.reduceat(value, first) if len(first) else value
    key = key[first]
    return Rows(np.searchsorted(key, np.arange(a.count + 1) * width), key % width, total)


def transposed_labels(label: np.ndarray, count: int) -> Rows:
    """Rows 0 to ``count`` - 1, each with the places whose ascending label it is."""
    return Rows(np.searchsorted(label, np.arange(count + 1)), np.arange(len(label)))


def one_each(column: np.ndarray) -> Rows:
    return Rows(np.arange(len(column) + 1), column)


def align(length_a: np.ndarray, length_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, Rows]:
    """Group of each token of both sides, and the links between tokens of one group.

    The arguments are the tokens' lengths in bytes; both sides cover the same bytes.
    """
    tokens_a = Rows(np.concatenate([[0], np.cumsum(length_a)]), np.arange(length_a.sum()))
    byte_b = one_each(np.repeat(np.arange(len(length_b)), length_b))
    overlap = row_products(tokens_a, byte_b, len(length_b))
    a, b = np.repeat(np.arange(overlap.count), np.diff(overlap.start)), overlap.columns
    # Neighbouring overlaps that share no token lie on both sides of a common end.
    group = np.cumsum((np.diff(a, prepend=-1) > 0) & (np.diff(b, prepend=-1) > 0)) - 1
    group_a = group[overlap.start[:-1]]
    group_b = np.zeros(len(length_b), np.int64)
    group_b[b] = group
    count = int(group[-1]) + 1 if len(group) else 0
    return group_a, group_b, row_products(one_each(group_a), transposed_labels(group_b, count), len(length_b))


# --- words and their tokens --------------------------------------------------------------

def word_starts(data: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Where words begin, each with the space before it; ``begin`` holds the texts' first bytes.

    A space after white space, or after what may end a white-space character,
    starts no word: both tokenizers look at such runs as a whole.
    """
    at = np.flatnonzero(data == 32)
    at = at[at > 0]
    starts = at[~blank_end(data, at)]
    return np.union1d(starts, begin)


def blank_end(data: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether the character before each place is, or may be, white space or a control character."""
    last, second, third = (data[np.maximum(end - back, 0)] for back in (1, 2, 3))
    return (last < 33) | (last == 127) | ((second == 0xC2) & np.isin(last, [0x85, 0xA0])) \
        | (np.isin(third, [0xE1, 0xE2, 0xE3]) & np.isin(second, [0x80, 0x81, 0x9A]))


class PairedTokenizers:
    """Token ids of distinct words by two tokenizers, kept between blocks of text."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a, self.b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        letters = {chr(byte_letters().get(b, b)): b for b in range(256)}
        size = self.a.get_vocab_size()
        self.bytes_a = [bytes(letters.get(c, 63) for c in self.a.id_to_token(i) or "") for i in range(size)]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("these pieces reach over the space between two words")
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.length_a, self.length_b = (np.array([len(x) for x in t]) for t in (self.bytes_a, self.bytes_b))
        self.forget()

    def forget(self) -> None:
        """Known words by hash, in order, each with the place of its tokens in two long arrays."""
        self.hashes, self.slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.start = [np.zeros(0, np.int32)] * 2, [np.zeros(1, np.int64)] * 2
        self.sound = np.zeros(0, bool)

    def _encode(self, segments: list[bytes]) -> tuple[list[list[np.ndarray]], np.ndarray]:
        """Ids of each segment by both sides, and whether both give its bytes back; a few segments at a time."""
        found, sound = ([], []), []
        for first in range(0, len(segments), ENCODED_SEGMENTS):
            part = segments[first:first + ENCODED_SEGMENTS]
            texts = [s.decode("utf-8", "surrogatepass") for s in part]
            # The second tokenizer puts a space before every text itself.
            sides = ([e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)],
                     self.b.encode([t[1:] for t in texts], num_threads=1))
            sound += [all(b"".join(map(table.__getitem__, ids)) == segment for ids, table in
                          zip(both, (self.bytes_a, self.bytes_b))) for segment, *both in zip(part, *sides)]
            for kept, side in zip(found, sides):
                kept += [np.array(ids, np.int32) for ids in side]
        return found, np.array(sound, bool)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Encode new words, many in one string; words that end in white space stand alone."""
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes)
        cut = blank_end(np.frombuffer(b"".join(words), np.uint8), ends)
        cut |= np.diff(ends // SEGMENT_BYTES, append=-1) != 0
        bounds = [0, *(np.flatnonzero(cut) + 1).tolist()]
        ids, sound = self._encode([b"".join(words[i:j]) for i, j in zip(bounds, bounds[1:])])
        self._add(hashes, sizes, bounds, ids, sound)
        # Where a segment does not come back whole, its words are encoded one by one.
        alone = np.flatnonzero(np.repeat(~sound, np.diff(bounds)))
        if len(alone):
            ids, sound = self._encode([words[i] for i in alone])
            self._add(hashes[alone], sizes[alone], range(len(alone) + 1), ids, sound)
            lost = alone[~sound]
            self._keep(hashes[lost], np.zeros((2, len(lost)), np.int64), [np.zeros(0, np.int32)] * 2, False)

    def _add(self, hashes: np.ndarray, sizes: np.ndarray, bounds: Sequence[int], ids: Sequence[list[np.ndarray]],
             sound: np.ndarray) -> None:
        """Cut the ids of sound segments, which hold the words between two ``bounds``, into those of each word."""
        inside = np.repeat(sound, np.diff(bounds))
        kept = [np.concatenate([i for i, s in zip(side, sound) if s] or [np.zeros(0, np.int32)]) for side in ids]
        ends = np.cumsum(sizes[inside])
        last = [np.searchsorted(np.cumsum(length[i]), ends, side="right")
                for i, length in zip(kept, (self.length_a, self.length_b))]
        self._keep(hashes[inside], last, kept, True)

    def _keep(self, hashes: np.ndarray, last: Sequence[np.ndarray], ids: list[np.ndarray], sound: bool) -> None:
        """Remember words; their ids end at ``last``."""
        order = np.argsort(hashes)
        place, slots = np.searchsorted(self.hashes, hashes[order]), len(self.sound) + order
        self.hashes, self.slot = np.insert(self.hashes, place, hashes[order]), np.insert(self.slot, place, slots)
        self.start = [np.append(s, s[-1] + n) for s, n in zip(self.start, last)]
        self.ids = [np.append(known, new) for known, new in zip(self.ids, ids)]
        self.sound = np.append(self.sound, np.full(len(hashes), sound))

    def tokens(self, hashes: np.ndarray, word) -> tuple[list[Rows], np.ndarray]:
        """For distinct ascending hashes: each word's ids by both tokenizers, and whether they give its bytes."""
        if len(self.hashes) > REMEMBERED_WORDS:
            self.forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        if len(new):
            self._learn(hashes[new], [word(i) for i in new])
        slot = self.slot[np.searchsorted(self.hashes, hashes)]
        found = []
        for ids, start in zip(self.ids, self.start):
            size = start[slot + 1] - start[slot]
            found.append(Rows(np.concatenate([[0], np.cumsum(size)]), ids[ranges(start[slot], size)].astype(np.int64)))
        return found, self.sound[slot]


@lru_cache(maxsize=1)
def paired_tokenizers(byte_level: str, pieces: bytes) -> PairedTokenizers:
    """One pair for all tasks that a Python worker runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PairedTokenizers(byte_level, pieces)


def group_strings(sides: list[Rows], groups: list[np.ndarray], firsts: np.ndarray) -> list[str]:
    """Each word's groups as ``a1,a2|b1;a3|b2``; ``firsts`` holds the first group of each word and the end."""
    parts = []
    for side, group in zip(sides, groups):
        names, start = side.columns.astype("U").tolist(), np.searchsorted(group, np.arange(firsts[-1] + 1)).tolist()
        parts.append([",".join(names[i:j]) if j - i > 1 else names[i] for i, j in zip(start, start[1:])])
    joined, firsts = list(map("|".join, zip(*parts))), firsts.tolist()
    return [";".join(joined[i:j]) for i, j in zip(firsts, firsts[1:])]


def align_texts(texts: list[str], pair: PairedTokenizers) -> tuple[dict[str, np.ndarray], list[str], Rows, np.ndarray]:
    """Per text: counts and digest of its groups, and how often it links each of the returned id pairs.

    An id pair is a * 2**32 + b.
    """
    encoded = [b" " + t.encode("utf-8", "surrogatepass") for t in texts]
    raw = b"".join(encoded)
    data, begin = np.frombuffer(raw, np.uint8), np.cumsum([0, *map(len, encoded)])
    start = word_starts(data, begin[:-1])
    end = np.append(start[1:], len(data))
    distinct, place, word = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
    (a, b), sound = pair.tokens(distinct, lambda i: raw[start[place[i]]:end[place[i]]])
    group_a, group_b, links = align(pair.length_a[a.columns], pair.length_b[b.columns])
    # No group reaches over two words, as both sides end a token with each word.
    per_word = [np.diff(a.start), np.diff(b.start)]
    firsts = np.append(group_a, group_a[-1] + 1 if len(group_a) else 0)[a.start]
    per_word += [np.diff(firsts), np.diff(links.start[a.start])]
    names = group_strings([a, b], [group_a, group_b], firsts)

    keys = a.columns[np.repeat(np.arange(links.count), np.diff(links.start))] << 32 | b.columns[links.columns]
    pairs, column = np.unique(keys, return_inverse=True)
    # Only texts that both tokenizers give back whole, and that are not empty, have tokens.
    first_word = np.searchsorted(start, begin)
    whole = np.array([len(t) > 0 for t in texts]) & (np.add.reduceat(~sound[word], first_word[:-1]) == 0)
    size = np.where(whole, np.diff(first_word), 0)
    words = Rows(np.concatenate([[0], np.cumsum(size)]), word[ranges(first_word[:-1], size)])
    linked = row_products(words, Rows(links.start[a.start], column), len(pairs))
    counts = {}
    for name, value in zip(("n_a", "n_b", "n_groups", "n_links"), per_word):
        total = np.concatenate([[0], np.cumsum(value[words.columns])])
        counts[name] = total[words.start[1:]] - total[words.start[:-1]]
    used, bounds = words.columns.tolist(), words.start.tolist()
    digests = [hashlib.sha256(";".join([names[w] for w in used[i:j]]).encode()).hexdigest() if j > i else ""
               for i, j in zip(bounds, bounds[1:])]
    return counts, digests, linked, pairs


# --- on Spark ----------------------------------------------------------------------------

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def align_tokenizers(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: tokens by both tokenizers, groups, links, and how usual its links are.

    ``byte_level`` (A) and ``pieces`` (B) are files of a byte-level tokenizer and
    of a piece model, by default those in ``$TOKENIZER_DIR``.  A link is a pair
    of one A and one B token in the same group.  Its count is the number of
    documents that hold the same pair of ids linked.  ``n_best`` counts links
    with the highest count of their A id, ``count_sum`` adds up all links'
    counts, and ``groups_sha256`` is the digest of the groups' ids.

    Null and empty texts, and texts that either tokenizer does not give back
    byte for byte, have no tokens: zeros and an empty digest.  Null ids pass
    through.  A repeated row counts as another document.  Very long texts are
    aligned whole.  Other columns are ignored whatever their names; no rows
    give no result.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    with open(pieces or os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per block of texts; documents refer to the block's id pairs by number."""
        pair, block = paired_tokenizers(definition, model), TaskContext.get().partitionId() << 32
        for ids, texts in text_blocks(batches, BLOCK_BYTES):
            counts, digests, linked, pairs = align_texts(texts, pair)
            holders = np.bincount(linked.columns, minlength=len(pairs))
            held = holders > 0
            number = np.cumsum(held) - 1
            one = lambda values, of=None: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()),
                                                                   pa.array(values, of))
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.concat_arrays([ids])),
                 *(one(counts[c]) for c in COUNTS), one(digests, pa.string()),
                 *(pa.array([x.astype(np.int32).tobytes()]) for x in
                   (np.diff(linked.start), number[linked.columns], linked.values)),
                 one(pairs[held], pa.int64()), one(holders[held], pa.int64())],
                ["block", "ids", *COUNTS, "digests", "sizes", "places", "times", "pairs", "holders"])
            block += 1

    spark, table = docs.sparkSession, run_folder(docs.sparkSession, "alignment")
    docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).mapInArrow(
        run, f"block long, ids array<{kind}>, " + "".join(f"{c} array<long>, " for c in COUNTS) +
             "digests array<string>, sizes binary, places binary, times binary, pairs array<long>, holders array<long>") \
        .write.parquet(table)
    blocks = spark.read.parquet(table)

    held = blocks.select("block", F.inline(F.arrays_zip("pairs", "holders")).alias("pair", "holders"))
    # At most one row per id of the second vocabulary shares an A id.
    same = Window.partitionBy(F.shiftright("pair", 32))
    usual = held.groupBy("pair").agg(F.sum("holders").alias("count")) \
        .withColumn("best", F.col("count") == F.max("count").over(same))
    known = held.select(F.col("block").alias("of"), "pair").join(usual, "pair")

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        """Add up the links' counts, which arrive in any order, over the documents of a block."""
        row = {c: left[c].combine_chunks()[0] for c in left.schema.names}
        order = np.argsort(right["pair"].to_numpy())
        count, best = (right[c].to_numpy()[order].astype(np.int64) for c in ("count", "best"))
        size, place, times = (np.frombuffer(row[c].as_py(), np.int32) for c in ("sizes", "places", "times"))
        start = np.concatenate([[0], np.cumsum(size)])
        sums = [np.concatenate([[0], np.cumsum(times * value[place])]) for value in (best, count)]
        return pa.table([row["ids"].values, *(row[c].values for c in COUNTS),
                         *(pa.array(s[start[1:]] - s[start[:-1]]) for s in sums), row["digests"].values],
                        names=["id", *COUNTS, "n_best", "count_sum", "groups_sha256"])

    return blocks.drop("pairs", "holders").groupBy("block").cogroup(known.groupBy("of")).applyInArrow(
        finish, f"id {kind}, " + "".join(f"{c} long, " for c in [*COUNTS, "n_best", "count_sum"]) +
                "groups_sha256 string").withColumnRenamed("id", id_column)


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers cut every document under ``root``."""
    return align_tokenizers(spark.read.parquet(f"{root}/documents.parquet"))

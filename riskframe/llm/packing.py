"""Pack tokenized documents into training sequences of equal length and similar attention cost."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.tokens import tokenizer_file, word_tokenizer
from riskframe.llm.words import blocks, exact_id, restored_id

SEQUENCE_TOKENS = 4096
END_ID = 2
#: Tokens that are packed together: about 500 sequences, of which one may stay partly empty.
GROUP_TOKENS = 1 << 21
#: Cost of a piece of n tokens: n (projections) + n * n / 4096 (attention within the piece).
QUADRATIC = 1 / 4096


def assign(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS,
           quadratic: float = QUADRATIC) -> list[tuple[int, int, int, int, int]]:
    """Place documents into the fewest sequences that can hold all tokens.

    Full stretches of a long document fill sequences of their own.  What is
    left goes, longest first, to the sequence of lowest cost that has room.
    A document that fits nowhere whole is cut over the roomiest sequences.
    Returns (document, start, length, sequence, offset); ties go to the first.
    """
    lengths = np.asarray(lengths, np.int64)
    pieces, sequence = [], 0
    for doc in np.flatnonzero(lengths >= capacity):
        for start in range(0, lengths[doc] - capacity + 1, capacity):
            pieces.append((int(doc), start, capacity, sequence, 0))
            sequence += 1
    rest = lengths % capacity
    count = -(-int(rest.sum()) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    for doc in np.argsort(-rest, kind="stable"):
        left, start = int(rest[doc]), int(lengths[doc] - rest[doc])
        while left:
            fits = room >= left
            place = int(np.where(fits, cost, np.inf).argmin() if fits.any() else room.argmax())
            size = min(left, int(room[place]))
            pieces.append((int(doc), start, size, sequence + place, capacity - int(room[place])))
            room[place] -= size
            cost[place] += size + quadratic * size * size
            left, start = left - size, start + size
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   id_column: str = "doc_id", text_column: str = "text",
                   with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: where it lies in which sequence, and its token ids.

    Each task packs the documents it reads in groups of about two million
    tokens, so nothing is shuffled and at most one sequence of a group has
    padding.  Every document ends with one end token; null and empty texts are
    that token alone.  Null ids and repeated rows are packed like others.
    ``tokenizer`` is a file's path; no rows give no pieces.
    """
    def packed(ids: list[np.ndarray], names: list, base: int) -> tuple[pd.DataFrame, int]:
        pieces = assign([len(x) for x in ids], capacity)
        cut = [ids[d][start:start + size] for d, start, size, _, _ in pieces]
        out = pd.DataFrame({
            "id": pd.Series([names[d] for d, *_ in pieces], dtype=object),
            "start": [p[1] for p in pieces], "length": [p[2] for p in pieces],
            "ids_crc32": [zlib.crc32(x.astype("<u4").tobytes()) for x in cut],
            "doc_tokens": [len(ids[p[0]]) for p in pieces],
            "sequence_id": [base + p[3] for p in pieces], "offset": [p[4] for p in pieces]})
        if with_ids:
            out["ids"] = cut
        return out, base + 1 + max(p[3] for p in pieces)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_tokenizer(definition)
        ids, names, total, base = [], [], 0, TaskContext.get().partitionId() << 40
        for part in blocks(frames):
            flat, begin = encoder.encode(part["text"].tolist())
            ids += [np.append(flat[a:b], np.uint32(END_ID)) for a, b in zip(begin, begin[1:])]
            names += part["id"].tolist()
            total += len(flat) + len(part)
            if total >= GROUP_TOKENS:
                out, base = packed(ids, names, base)
                yield out
                ids, names, total = [], [], 0
        if ids:
            yield packed(ids, names, base)[0]

    definition = tokenizer_file(tokenizer)
    pairs = docs.select(exact_id(docs[id_column]), docs[text_column].alias("text"))
    schema = ("id string, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long") + ", ids array<int>" * with_ids
    return restored_id(pairs.mapInPandas(run, schema), docs, id_column)


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every document under ``root`` lies in sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), with_ids=False)

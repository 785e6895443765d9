"""Quality rules on repetition inside a text, read off a suffix array of its words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.words import blocks, exact_id, restored_id, split_words

#: Repeats of fewer words are ordinary phrases and cover nothing.
MIN_REPEAT = 8
#: Largest share of a text's words that repeated passages may cover, and the longest one allowed.
MAX_COVERED = 0.3
MAX_LONGEST = 200

COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, covered_words long, longest_repeat long")


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest substring that starts there and occurs again.

    Prefix doubling sorts the suffixes; only those that still share a prefix
    with another are sorted again.  A position's value is the larger of the
    longest common prefixes with its two neighbours in the suffix array: the
    LCP intervals around it have no longer repeat.
    """
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1]
    counts = np.bincount(rank, minlength=1)
    rank = (np.cumsum(counts) - counts)[rank]
    levels, h = [(1, rank)], 1
    active = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
    while len(active):
        after = np.where(active + h < n, rank[np.minimum(active + h, n - 1)] + 1, 0)
        order = np.lexsort((after, rank[active]))
        active, after = active[order], after[order]
        old = rank[active]
        group = np.flatnonzero(np.diff(old, prepend=-1))
        same = (np.diff(old, prepend=-1) == 0) & (np.diff(after, prepend=-1) == 0)
        place = np.arange(len(active))
        begin = np.maximum.accumulate(np.where(same, 0, place))
        offset = begin - np.repeat(group, np.diff(np.append(group, len(active))))
        rank = rank.copy()
        rank[active] = old + offset
        h *= 2
        levels.append((h, rank))
        size = np.bincount(begin, minlength=len(active))[begin]
        active = active[size > 1]
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    pair = np.flatnonzero(levels[0][1][left] == levels[0][1][right])
    a, b, common = left[pair], right[pair], np.zeros(len(pair), np.int64)
    for step, ranks in reversed(levels):
        inside = np.maximum(a, b) < n
        equal = inside & (ranks[np.minimum(a, n - 1)] == ranks[np.minimum(b, n - 1)])
        a, b, common = a + step * equal, b + step * equal, common + step * equal
    longest = np.zeros(n, np.int64)
    longest[left[pair]] = common
    longest[right[pair]] = np.maximum(longest[right[pair]], common)
    return longest


def covered(length: np.ndarray) -> np.ndarray:
    """Whether each position lies in one of the spans ``[i, i + length[i])``."""
    reach = np.maximum.accumulate(np.where(length > 0, np.arange(len(length)) + length, 0))
    return np.arange(len(length)) < reach


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def _repeated_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def measure(texts: list[str], min_repeat: int = MIN_REPEAT) -> pd.DataFrame:
    """Counts of each text: words, characters, symbols, repeated lines, windows and passages."""
    block = split_words(texts, lower=False)
    # a word of another text is another symbol, so no repeat crosses texts
    salted = block.hash + block.text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    longest = longest_repeats(salted) if len(salted) else np.zeros(0, np.int64)
    passages = np.where(longest >= min_repeat, longest, 0)
    peak = pd.Series(longest).groupby(block.text).max().reindex(range(len(texts)), fill_value=0)
    return pd.DataFrame({
        "n_words": np.diff(block.first),
        "word_chars": [len(t) - sum(map(t.count, " \t\n\v\f\r")) for t in texts],
        "n_symbols": [sum(map(t.count, "#*$%&|<>")) for t in texts],
        "n_dup_lines": [_repeated_lines(t) for t in texts],
        "n_repeat_words": _per_text(covered(np.where(longest >= 3, 3, 0)), block.first),
        "covered_words": _per_text(covered(passages), block.first),
        "longest_repeat": peak.to_numpy(),
    })


def judge(measures: pd.DataFrame, max_covered: float = MAX_COVERED,
          max_longest: int = MAX_LONGEST) -> pd.DataFrame:
    """Add ``base_failed`` (short or mostly repeated windows) and ``kept`` (the repetition verdict)."""
    words = measures["n_words"]
    failed = (words < 50) | (100 * measures["n_repeat_words"] > 50 * words)
    calm = ((measures["covered_words"] <= max_covered * words)
            & (measures["longest_repeat"] <= max_longest))
    return measures.assign(base_failed=failed, kept=~failed & calm)


def repetition_report(docs: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """One row of counts and the verdict for every row of ``docs``.

    Whole texts are read, in blocks; nothing is shuffled.  A null or empty
    text has no words and fails; null ids and repeated rows pass through;
    other columns are not read.  No rows give no rows.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(frames):
            yield judge(measure(part["text"].tolist())).assign(id=part["id"])[names]

    names = ["id", *(c.split()[0] for c in COLUMNS.split(", "))]
    pairs = docs.select(exact_id(docs[id_column]), docs[text_column].alias("text"))
    return restored_id(pairs.mapInPandas(run, f"id string, {COLUMNS}"), docs, id_column)


def drop_repetitive(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns unchanged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pandas().to_frame("text")
            kept = [judge(measure(x["text"].tolist()))["kept"] for x in blocks([texts])]
            if kept:
                yield batch.filter(pa.array(pd.concat(kept).to_numpy(bool)))

    place = docs.columns.index(text_column)
    return docs.mapInArrow(run, docs.schema)


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts and verdict of every document under ``root``."""
    return repetition_report(spark.read.parquet(f"{root}/documents.parquet"))

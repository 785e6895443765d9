"""Find passages of benchmark items in documents, also where some words were edited.

The CGK random walk copies a word sequence into a longer one, repeating words
by coin flips that depend on the word and the step.  Sequences at a small edit
distance mostly fall into step again, so their copies agree in most places,
and a few sampled places make a hash key that they often share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.words import HashSet, WordBlock, blocks, exact_id, mix, restored_id, split_words, windows

#: Items of fewer words are only found where no word was edited.
MIN_WORDS = 8
#: Items of fewer words say too little inside a text: they must be all of it.
MIN_PASSAGE = 4
#: Edited words that a match may have, as a share of the item's words.
EDITS = 0.2
#: Sampled places per key, and independent walks.
PLACES = 3
WALKS = 12
#: Items that one pass over the documents looks for; more items make more passes.
ITEMS_PER_PASS = 20_000


@dataclass
class SizeClass:
    """Items of similar length, with their keys of each walk in order."""

    words: int
    edits: int
    keys: list[np.ndarray]
    items: list[np.ndarray]


def walk_keys(words: np.ndarray, begin: np.ndarray, length: int, walk: int) -> np.ndarray:
    """Keys of the sequences that start at ``begin``: words met at sampled steps of one random walk."""
    rng = np.random.default_rng([length, walk])
    steps = np.sort(rng.choice(np.arange(length * 3 // 2), PLACES, replace=False))
    at, keys, last = begin.copy(), np.zeros(len(begin), np.uint64), len(words) - 1
    for step in range(steps[-1] + 1):
        if step in steps:
            keys = mix(keys + words[at])
        coin = (words[at] * np.uint64(2 * int(rng.integers(1 << 62)) + 1)) >> np.uint64(63)
        at = np.minimum(at + coin.astype(np.int64), last)
    return keys


def edit_match(item: list[int], text: list[int]) -> tuple[int, int]:
    """Fewest word edits that turn the item into some stretch of the text, and where it ends.

    One bit per item word (Myers); an earlier end wins a tie.
    """
    masks: dict[int, int] = {}
    for i, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score, best = full, 0, len(item), (len(item), 0)
    for j, word in enumerate(text):
        equal = masks.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~(diagonal | rise)), rise & diagonal
        best = min(best, (score, j + 1))
    return best


class ItemIndex:
    """Keys and words of up to ``ITEMS_PER_PASS`` items; sent to every task."""

    def __init__(self, names: list, texts: list[str]):
        block = split_words(texts, punctuation=True)
        bounds = list(zip(block.first, block.first[1:]))
        self.names, self.hashes = names, [block.hash[a:b] for a, b in bounds]
        self.vocabulary, self.runs = HashSet(block.hash), HashSet(windows(block, 3)[1])
        sizes = np.diff(block.first)
        self.short: dict[int, dict[int, list[int]]] = {}
        for size in range(1, MIN_WORDS):
            own = np.flatnonzero(sizes == size)
            if len(own):
                place, keys = windows(block, size)
                for item, key in zip(own.tolist(), keys[np.searchsorted(place, block.first[own])].tolist()):
                    self.short.setdefault(size, {}).setdefault(key, []).append(item)
        self.classes, low = [], MIN_WORDS
        while len(sizes) and low <= sizes.max():
            high = max(low + 1, low * 5 // 4)
            own = np.flatnonzero((sizes >= low) & (sizes < high))
            if len(own):
                group = SizeClass(low, int(EDITS * (high - 1)), [], [])
                for walk in range(WALKS):
                    keys = np.array([walk_keys(self.hashes[i], np.zeros(1, np.int64), low, walk)[0] for i in own])
                    order = np.argsort(keys)
                    group.keys.append(keys[order])
                    group.items.append(own[order])
                self.classes.append(group)
            low = high

    def candidates(self, block: WordBlock) -> set[tuple[int, int]]:
        """(Item, word position) pairs that share a key in some walk.

        Two filters that lose nothing come first.  A match has few foreign
        words; and as at most a fifth of its words are edited, somewhere three
        neighbours are untouched.
        """
        words, found = block.hash, set()
        place, runs = windows(block, 3)
        near = np.zeros(len(words) + 1, np.int64)
        near[place[self.runs.holds(runs)] + 1] = 1
        if not near.any():
            return found
        near, known = np.cumsum(near), np.concatenate([[0], np.cumsum(self.vocabulary.holds(words))])
        every = np.arange(len(words))
        for group in self.classes:
            reach = group.words * 5 // 4 + group.edits
            begin = np.flatnonzero(near[np.minimum(every + reach, len(words))] > near[:-1])
            ends = np.minimum(begin + group.words, len(words))
            begin = begin[known[ends] - known[begin] >= group.words - group.edits]
            for walk in range(WALKS if len(begin) else 0):
                keys = walk_keys(words, begin, group.words, walk)
                low = np.searchsorted(group.keys[walk], keys)
                high = np.searchsorted(group.keys[walk], keys, "right")
                for i in np.flatnonzero(high > low):
                    found.update((int(x), int(begin[i])) for x in group.items[walk][low[i]:high[i]])
        return found

    def exact(self, block: WordBlock) -> Iterator[tuple[int, int, int, int]]:
        """(Text, item, first word, end) of unedited short items."""
        for size, items in self.short.items():
            place, keys = windows(block, size)
            for i in np.flatnonzero(HashSet(np.array(list(items), np.uint64)).holds(keys)).tolist():
                text = int(block.text[place[i]])
                begin = int(place[i] - block.first[text])
                if size >= MIN_PASSAGE or block.first[text + 1] - block.first[text] == size:
                    yield from ((text, item, begin, begin + size) for item in items[int(keys[i])])

    def matches(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """(Text, item, first word, end, edits) of the best verified passage per text and item."""
        block = split_words(texts, punctuation=True)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        reach: dict[tuple[int, int], int] = {}
        for item, at in sorted(self.candidates(block)) if len(block.hash) else []:
            text, words = int(block.text[at]), self.hashes[item].tolist()
            if at < reach.get((text, item), 0):
                continue
            allowed = int(EDITS * len(words))
            first, last = int(block.first[text]), int(block.first[text + 1])
            low, high = max(first, at - allowed), min(last, at + len(words) + 2 * allowed)
            stretch = block.hash[low:high].tolist()
            edits, end = edit_match(words, stretch)
            if edits <= allowed:
                reach[text, item] = at + allowed
                begin = end - edit_match(words[::-1], stretch[:end][::-1])[1]
                row = (edits, low + begin - first, low + end - first)
                best[text, item] = min(best.get((text, item), row), row)
        for text, item, begin, end in self.exact(block):
            best[text, item] = min(best.get((text, item), (0, begin, end)), (0, begin, end))
        return [(t, i, begin, end, edits) for (t, i), (edits, begin, end) in sorted(best.items())]


def item_passes(items: DataFrame, id_column: str, text_column: str) -> Iterator[ItemIndex]:
    """Indexes over all items, each of bounded size."""
    rows = items.select(exact_id(F.col(id_column)), F.coalesce(text_column, F.lit("")).alias("text"))
    passes = -(-rows.count() // ITEMS_PER_PASS)
    for number in range(passes):
        part = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number).toPandas() \
            if passes > 1 else rows.toPandas()
        yield ItemIndex(part["id"].tolist(), part["text"].tolist())


def benchmark_passages(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id",
                       item_text: str = "text") -> DataFrame:
    """One row per document and item that it holds: word span and number of edited words.

    Whole texts are searched where they are read.  Items of fewer than eight
    words are found where no word was edited, and those of fewer than four only
    where they are the whole text.  Null and empty texts and items match
    nothing; repeated rows and items are reported each; without items or
    documents there are no rows.
    """
    schema = "id string, item string, first_word long, end_word long, edits long"
    pairs = docs.select(exact_id(docs[id_column]), docs[text_column].alias("text"))
    found = None
    for index in item_passes(items, item_column, item_text):
        def run(frames: Iterator[pd.DataFrame], index: ItemIndex = index) -> Iterator[pd.DataFrame]:
            for part in blocks(frames):
                rows = [(part["id"][t], index.names[i], a, b, e)
                        for t, i, a, b, e in index.matches(part["text"].tolist())]
                yield pd.DataFrame(rows, columns=["id", "item", "first_word", "end_word", "edits"])
        part = pairs.mapInPandas(run, schema)
        found = part if found is None else found.unionByName(part)
    found = docs.sparkSession.createDataFrame([], schema) if found is None else found
    item_kind = items.schema[item_column].dataType
    return restored_id(found, docs, id_column).withColumn("item", F.col("item").cast(item_kind)) \
        .withColumnRenamed("item", item_column)


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text",
                      item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no passage of any item, with all their columns unchanged."""
    for index in item_passes(items, item_column, item_text):
        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean: list[bool] = []
                for part in blocks([batch.column(place).to_pandas().to_frame("text")]):
                    held = {t for t, *_ in index.matches(part["text"].tolist())}
                    clean += [i not in held for i in range(len(part))]
                yield batch.filter(pa.array(clean, pa.bool_()))
        place = docs.columns.index(text_column)
        docs = docs.mapInArrow(run, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document under ``root``."""
    return benchmark_passages(spark.read.parquet(f"{root}/documents.parquet"),
                              spark.read.parquet(f"{root}/benchmark.parquet"))

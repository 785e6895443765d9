"""Score texts with a class-based bigram language model.

Exchange clustering puts words into classes so that a word's class tells as
much as possible about the next word's.  The most frequent words are exchanged
one after another; then every other word moves, in parallel, to the class that
its neighbours' classes make most likely.  A text's probability is the product
of class transitions and of each word's share of its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.words import HashPlaces, WordBlock, blocks, exact_id, restored_id, split_words
from riskframe.session import run_folder

CLASSES = 48
#: Words that are exchanged one by one; all others start in the class of their last two bytes.
OWN_UNITS = 1536
ENDINGS = 511
UNITS = OWN_UNITS + ENDINGS + 1
END = UNITS - 1  # what closes a text
#: Most frequent words whose counts and classes every task holds; those of the rest are joined.
HELD_COUNTS = 1_000_000
#: Parallel moves of all words that are not exchanged.
SWEEPS = 2
#: Stands for the class of a word that a task does not hold.
OPEN = 127
#: Characters of text that a task splits into words at once; its arrays take many times as much memory.
TEXT_BLOCK = 1 << 18
#: Different words that a task counts before it sends them.
COUNTED_WORDS = 150_000
#: Words of a task whose neighbours are summed before they are sent.
SUMMED_WORDS = 150_000
#: Different pairs of units that a task sums before it sends them.
SUMMED_PAIRS = 250_000


def ending(block: WordBlock) -> np.ndarray:
    """Group of each word by its last two bytes."""
    data = np.frombuffer(block.raw, np.uint8).astype(np.int64)
    last = data[block.end - 1]
    before = np.where(block.end - block.start > 1, data[block.end - 2], 0)
    return (last * 263 + before * 31) % ENDINGS


def _counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Word counts of a task's texts, merged over blocks before they are sent."""
    held, rows = [], 0
    for part in blocks(frames, size=TEXT_BLOCK):
        block = split_words(part["text"].tolist())
        hashes, first, counts = np.unique(block.hash, return_index=True, return_counts=True)
        held.append(pd.DataFrame({"word": hashes.view(np.int64), "ending": ending(block)[first], "n": counts}))
        rows += len(hashes)
        if rows > 2 * COUNTED_WORDS:
            held = [pd.concat(held).groupby("word", as_index=False).agg({"ending": "first", "n": "sum"})]
            rows = len(held[0])
            if rows > COUNTED_WORDS:
                yield held.pop()
                rows = 0
    if held:
        yield pd.concat(held).groupby("word", as_index=False).agg({"ending": "first", "n": "sum"})


def closed(block: WordBlock, values: np.ndarray, end: int) -> np.ndarray:
    """One value per word with ``end`` before the first text and after every text."""
    return np.concatenate([[end], np.insert(values, block.first[1:], end)])


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 6) -> np.ndarray:
    """Class of each unit: move one unit at a time to where the class bigrams' likelihood is highest.

    ``pairs[i, j]`` counts unit j after unit i.  The last unit, the end of a
    text, keeps a class of its own, the last one.
    """
    n, inner = len(pairs), classes - 1
    order = np.argsort(-pairs.sum(0)[:-1], kind="stable")
    group = np.full(n, inner)
    group[order] = np.arange(n - 1) % inner
    member = np.eye(classes)[group]
    table = member.T @ pairs @ member
    gain = lambda base, more: _xlogx(base + more) - _xlogx(base)
    own = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for unit in order:
            itself, old = pairs[unit, unit], group[unit]
            after = np.bincount(group, pairs[unit], classes)
            before = np.bincount(group, pairs[:, unit], classes)
            after[old] -= itself
            before[old] -= itself
            if not after.any() and not before.any():
                continue
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= itself
            rows, columns = gain(table, after), gain(table.T, before)
            both = gain(table[own, own], after + before + itself)
            value = (rows.sum(1) - rows[own, own] + columns.sum(1) - columns[own, own] + both
                     - gain(table.sum(1), after.sum() + itself) - gain(table.sum(0), before.sum() + itself))
            new = int(value[:inner].argmax())
            table[new] += after
            table[:, new] += before
            table[new, new] += itself
            group[unit] = new
            moved += new != old
        if not moved:
            break
    return group


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


@dataclass
class Classes:
    """Class of every word: at hand for the most frequent ones, in a table for all."""

    start: np.ndarray  # class in which words of each ending start and unseen words stay
    held: HashPlaces  # the most frequent words
    group: np.ndarray  # their classes, and that of a text's end
    table: DataFrame  # word, n, class

    def of(self, codes: np.ndarray) -> np.ndarray:
        """Class of each code, or ``OPEN`` where only the table has it."""
        return np.where(codes < 0, OPEN, self.group[np.maximum(codes, 0)].astype(np.int64))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"table": None}  # tasks cannot use tables


def word_codes(block: WordBlock, held: HashPlaces) -> np.ndarray:
    """Place of each word among those at hand, or -1 less the number of its ending; texts are closed by the next place."""
    codes = held.of(block.hash.view(np.int64))
    rest = codes < 0
    if rest.any():
        codes[rest] = -1 - ending(block)[rest]
    return closed(block, codes, len(held.known))


def coded(column: DataFrame, held: HashPlaces) -> DataFrame:
    """All texts as codes, written once for all later passes; ``rest`` has the hashes of words not at hand."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(frames, size=TEXT_BLOCK):
            block = split_words(part["text"].tolist())
            codes = word_codes(block, held)
            rest = block.hash[np.delete(codes, block.first + np.arange(len(block.first))) < 0]
            yield pd.DataFrame({"codes": [codes.astype(np.int32).tobytes()], "rest": [rest.tobytes()]})

    folder = run_folder(column.sparkSession, "coded-texts")
    column.mapInPandas(run, "codes binary, rest binary").write.parquet(folder)
    return column.sparkSession.read.parquet(folder)


def code_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes of each block, and the hashes of words not at hand."""
    for batch in batches:
        for codes, rest in zip(batch.column("codes"), batch.column("rest")):
            yield np.frombuffer(codes.as_buffer(), np.int32).astype(np.int64), np.frombuffer(rest.as_buffer(), np.int64)


@dataclass
class ClassModel:
    """Everything a task needs, of bounded size, and the table of all words."""

    classes: Classes
    move: np.ndarray  # log10 probability of a class after another
    share: np.ndarray  # log10 of what a word's count + 1 is divided by, per class
    held_counts: np.ndarray
    tokens: int
    types: int
    texts: int


def collected(table: DataFrame) -> np.ndarray:
    """All rows of a bounded table of whole numbers, sent to the driver as packed bytes."""
    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"data": [frame.to_numpy(np.int64).tobytes()]})

    parts = [np.frombuffer(r["data"], np.int64) for r in table.mapInPandas(packed, "data binary").collect()]
    return np.concatenate([np.zeros(0, np.int64), *parts]).reshape(-1, len(table.columns))


def most_frequent(counts: DataFrame, most: int = HELD_COUNTS) -> pd.DataFrame:
    """Words from the lowest count at which no more than ``most`` words remain."""
    sizes = pd.DataFrame(collected(counts.groupBy("n").count()), columns=["n", "count"])
    sizes = sizes.sort_values("n", ascending=False)
    fits = sizes["n"][sizes["count"].cumsum() <= most]
    words = counts.where(F.col("n") >= int(fits.min())) if len(fits) else counts.limit(0)
    return pd.DataFrame(collected(words), columns=counts.columns)


def open_words(codes: np.ndarray, around: np.ndarray, start: np.ndarray) -> np.ndarray:
    """What is known about each word that a task does not hold.

    One number packs its place, the classes before and after, and the class in
    which the word starts.
    """
    at = np.flatnonzero(codes < 0)
    return ((at * 128 + around[at - 1]) * 128 + around[at + 1]) * 128 + start[-1 - codes[at]]


def settled(rows: DataFrame, table: DataFrame, *keep: str) -> DataFrame:
    """Look up the ``rest`` words of each row: their packed places with their classes, in order, and their counts."""
    known = table.select("word", "n", "class")
    spread = rows.select("row", *keep, F.explode_outer(F.arrays_zip("rest", "spots")).alias("x"))
    return (spread.select("row", *keep, F.col("x.rest").alias("word"), F.col("x.spots").alias("spot"))
            .join(known, "word", "left").groupBy("row")
            .agg(*(F.first(c).alias(c) for c in keep), F.count("n").alias("n_rare"),
                 F.coalesce(F.sum(F.log10(F.col("n") + 1)), F.lit(0.0)).alias("rare_logs"),
                 F.array_sort(F.collect_list(F.col("spot") * 128 + F.coalesce("class", F.col("spot") % 128)))
                 .alias("spots")))


def open_steps(spots: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row and class of each looked-up word, the class before it, and the class after it unless that follows."""
    sizes = spots.str.len().to_numpy(np.int64)
    flat = np.concatenate([np.zeros(0, np.int64), *spots]).astype(np.int64)
    group, after, before = flat % 128, flat >> 14 & 127, flat >> 21 & 127
    before = np.where(before == OPEN, np.roll(group, 1), before)
    return np.repeat(np.arange(len(spots)), sizes), group, before, after


def class_pairs(texts: DataFrame, classes: Classes) -> np.ndarray:
    """How often each class follows another in all coded texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, names = np.zeros(128 * 128, np.int64), ["rest", "spots", "total"]
        for codes, rest in code_blocks(batches):
            around = classes.of(codes)
            total += np.bincount(around[:-1] * 128 + around[1:], minlength=128 * 128)
            if len(rest):
                spots = open_words(codes, around, classes.start)
                yield pa.RecordBatch.from_arrays([pa.array([rest]), pa.array([spots]), pa.array([None], pa.binary())], names)
        none = pa.array([[]], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([none, none, pa.array([total.tobytes()])], names)

    def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(128 * 128, np.int64)
        for frame in frames:
            _, group, before, after = open_steps(frame["spots"])
            total += np.bincount(before * 128 + group, minlength=128 * 128)
            total += np.bincount(group * 128 + after, minlength=128 * 128)
            for held in frame["total"].dropna():
                total += np.frombuffer(held, np.int64)
        inner = total.reshape(128, 128)[:CLASSES, :CLASSES].ravel()
        yield pd.DataFrame({"cell": np.flatnonzero(inner), "n": inner[inner > 0]})

    rows = (texts.mapInArrow(run, "rest array<long>, spots array<long>, total binary")
            .withColumn("row", F.monotonically_increasing_id()))
    found = settled(rows, classes.table, "total").select("spots", "total").mapInPandas(summed, "cell long, n long")
    pairs = np.zeros(CLASSES * CLASSES)
    places, sums = collected(found.groupBy("cell").agg(F.sum("n").alias("n"))).T
    pairs[places] = sums
    return pairs.reshape(CLASSES, CLASSES)


def neighbours(texts: DataFrame, classes: Classes, exchanged: np.ndarray, complete: bool) -> DataFrame:
    """For every word that is not exchanged, how often each class stands before and after it.

    An entry of ``cells`` is a count times 128 plus the class, or plus
    ``CLASSES`` and the class for what comes after.  Neighbours whose class no
    task holds are few; only these are joined with the table of all words.
    """
    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        word, look, cell = np.concatenate(held, axis=1)
        order = np.argsort((word + 31 * look) & -128 | cell)  # equal triples meet; all else is compared
        word, look, cell = word[order], look[order], cell[order]
        row = np.append(True, (word[1:] != word[:-1]) | (look[1:] != look[:-1]))
        first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]) | row)
        entries = np.diff(np.append(first, len(cell))) * 128 + cell[first]
        heads = np.flatnonzero(row)
        lists = pa.ListArray.from_arrays(np.append(np.searchsorted(first, heads), len(first)).astype(np.int32),
                                         entries.astype(np.int32))
        return pa.RecordBatch.from_arrays([pa.array(word[heads]), pa.array(look[heads]), lists],
                                          ["word", "look", "cells"])

    def run(batches: Iterator[pa.RecordBatch], looked_up: bool) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for codes, rest in code_blocks(batches):
            groups = classes.of(codes)
            around = np.zeros(len(codes), np.int64)
            held_here = (codes >= 0) & (codes < len(classes.held.known))
            around[held_here] = classes.held.known[codes[held_here]]
            around[codes < 0] = rest
            at = np.flatnonzero((codes < 0) | ~exchanged[np.maximum(codes, 0)])
            for side, step in ((0, -1), (CLASSES, 1)):
                here = at[(groups[at + step] == OPEN) == looked_up]
                other = here + step
                held.append(np.stack([around[here], around[other], np.full(len(here), side)] if looked_up else
                                     [around[here], np.zeros(len(here), np.int64), side + groups[other]]))
                size += len(here)
            if size > SUMMED_WORDS:
                yield summed(held)
                held, size = [], 0
        if size:
            yield summed(held)

    schema = "word long, look long, cells array<int>"
    rows = texts.mapInArrow(partial(run, looked_up=False), schema).select("word", "cells")
    if not complete:
        known = classes.table.select(F.col("word").alias("look"), F.col("class").cast("int"))
        looked = texts.mapInArrow(partial(run, looked_up=True), schema).join(known, "look")
        rows = rows.union(looked.select("word", F.transform("cells", lambda x: x + F.col("class"))))
    return rows.groupBy("word").agg(F.flatten(F.collect_list("cells")).alias("cells"))


def moved(texts: DataFrame, classes: Classes, pairs: np.ndarray, own: DataFrame, exchanged: np.ndarray,
          least: int) -> Classes:
    """Put every word that is not exchanged into the class that is most likely between its neighbours."""
    table = pairs + 0.1
    inner = CLASSES - 1
    size = np.log(table.sum(0)) + np.log(table.sum(1))
    gain = np.concatenate([np.log(table) - size, np.log(table.T)])[:, :inner]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("cells")
            flat = cells.flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(batch)), np.diff(cells.offsets.to_numpy()))
            counts = np.bincount(row * 2 * CLASSES + flat % 128, flat >> 7, len(batch) * 2 * CLASSES)
            counts = counts.reshape(-1, 2 * CLASSES)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.array(counts[:, :CLASSES].sum(1).astype(np.int64)),
                 pa.array((counts @ gain).argmax(1))], ["word", "n", "class"])

    folder = run_folder(texts.sparkSession, "word-classes")
    # Where every word occurs often enough to be held, none needs to be looked up.
    (neighbours(texts, classes, exchanged, least <= 1).mapInArrow(best, "word long, n long, class long")
     .union(own).write.parquet(folder))
    table = texts.sparkSession.read.parquet(folder)
    held = collected(table.where(F.col("n") >= least).select("word", "class"))
    group = np.append(held[held[:, 0].argsort(), 1], CLASSES - 1).astype(np.int8)
    return Classes(classes.start, classes.held, group, table)


def train(texts: DataFrame, text_column: str = "text", most: int = HELD_COUNTS) -> ClassModel:
    """Count words over all of ``texts`` and put each into a class; tasks hold ``most`` words at once."""
    spark = texts.sparkSession
    column = texts.select(texts[text_column].alias("text"))
    folder = run_folder(spark, "word-counts")
    (column.mapInPandas(_counted, "word long, ending long, n long")
     .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")).write.parquet(folder))
    counts = spark.read.parquet(folder)
    frequent = most_frequent(counts, max(most, OWN_UNITS)).sort_values("word", ignore_index=True)
    held = HashPlaces(frequent["word"].to_numpy(np.int64))
    top = np.sort(frequent.sort_values(["n", "word"], ascending=[False, True]).index[:OWN_UNITS])
    units = np.append(OWN_UNITS + frequent["ending"].to_numpy(np.int64), END)
    units[top] = np.arange(len(top))
    coded_texts = coded(column, held)

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for codes, _ in code_blocks(batches):
            unit = np.where(codes < 0, OWN_UNITS - 1 - codes, units[np.maximum(codes, 0)])
            new, counts = np.unique(unit[:-1] * UNITS + unit[1:], return_counts=True)
            cells, place = np.unique(np.append(cells, new), return_inverse=True)
            sums = np.bincount(place, np.append(sums, counts)).astype(np.int64)
            if len(cells) > SUMMED_PAIRS:
                yield pa.RecordBatch.from_arrays([cells, sums], ["cell", "n"])
                cells, sums = cells[:0], sums[:0]
        yield pa.RecordBatch.from_arrays([cells, sums], ["cell", "n"])

    cells = coded_texts.mapInArrow(paired, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    pairs = np.zeros(UNITS * UNITS)
    places, sums = collected(cells).T
    pairs[places] = sums
    del places, sums
    pairs = pairs.reshape(UNITS, UNITS)
    group = exchange(pairs)
    member = np.eye(CLASSES)[group]
    table = member.T @ pairs @ member
    del pairs, member

    def started(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            code = held.of(frame["word"].to_numpy(np.int64))
            unit = np.where(code < 0, OWN_UNITS + frame["ending"], units[np.maximum(code, 0)])
            yield pd.DataFrame({"word": frame["word"], "n": frame["n"], "class": group[unit]})

    least = int(frequent["n"].min()) if len(frequent) else 1 << 62
    classes = Classes(group[OWN_UNITS:END], held, group[units].astype(np.int8),
                      counts.mapInPandas(started, "word long, n long, class long"))
    own = spark.createDataFrame(
        pd.DataFrame({"word": held.known[top], "n": frequent["n"].to_numpy(np.int64)[top], "class": group[:len(top)]}),
        "word long, n long, class long")
    for _ in range(SWEEPS if counts.count() > len(top) else 0):
        classes = moved(coded_texts, classes, table, own, (units < OWN_UNITS) | (units == END), least)
        table = class_pairs(coded_texts, classes)

    sizes, types = table.sum(0), np.zeros(CLASSES)
    for row in classes.table.groupBy("class").count().collect():
        types[row["class"]] = row["count"]
    ends = int(sizes[-1])
    smooth = table + 0.1
    return ClassModel(classes, np.log10(smooth / smooth.sum(1, keepdims=True)), np.log10(sizes + types + 1),
                      frequent["n"].to_numpy(np.int64), int(sizes.sum()), int(types.sum()) + (ends > 0), ends)


def score(docs: DataFrame, model: ClassModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """log10 probabilities of every row of ``docs`` under the class model and under single-word counts.

    A word that training did not see counts as one more word of its ending's
    class.  Counts and classes of frequent words are at hand in each task; the
    few other words are joined with the table of all words.  Null and empty
    texts consist of their end; null ids and repeated rows are scored each.
    """
    classes, move, share = model.classes, np.pad(model.move, (0, 128 - CLASSES)), np.pad(model.share, (0, 128 - CLASSES))
    held_counts, texts = np.log10(model.held_counts + 1), model.texts

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(frames, size=TEXT_BLOCK):
            block = split_words(part["text"].tolist())
            first = block.first
            codes = word_codes(block, classes.held)
            around = classes.of(codes)
            begin = first + np.arange(len(first))
            spots, codes, groups = open_words(codes, around, classes.start), np.delete(codes, begin), np.delete(around, begin)
            known = codes >= 0
            steps = np.concatenate([[0], np.cumsum(move[around[:-1], around[1:]])])
            logs = np.zeros(len(codes))
            logs[known] = held_counts[codes[known]]
            logs = np.concatenate([[0], np.cumsum(logs)])
            under = np.concatenate([[0], np.cumsum(share[groups])])
            seen = np.concatenate([[0], np.cumsum(known)])
            rest = np.flatnonzero(~known)
            cuts = np.searchsorted(rest, first[1:-1])
            yield pd.DataFrame({
                "id": part["id"], "held_out": part["held_out"], "n_tokens": np.diff(first) + 1,
                "n_held": np.diff(seen[first]) + (texts > 0), "logs": np.diff(logs[first]),
                "steps": np.diff(steps[begin]) - np.diff(under[first]),
                "rest": np.split(block.hash.view(np.int64)[rest], cuts), "spots": np.split(spots, cuts)})

    def finished(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            row, group, before, after = open_steps(frame["spots"])
            more = np.bincount(row, move[before, group] + move[group, after] - share[group], len(frame))
            yield frame.drop(columns="spots").assign(steps=frame["steps"] + more)

    columns = docs.select(exact_id(docs[id_column]), docs[text_column].alias("text"),
                          held_out(docs[id_column]).alias("held_out"))
    schema = "id string, held_out boolean, n_tokens long, n_held long, logs double, steps double"
    rows = (columns.mapInPandas(run, f"{schema}, rest array<long>, spots array<long>")
            .withColumn("row", F.monotonically_increasing_id()))
    found = (settled(rows, model.classes.table, "id", "held_out", "n_tokens", "n_held", "logs", "steps").drop("row")
             .select("id", "held_out", "n_tokens", "n_held", "logs", "steps", "n_rare", "rare_logs", "spots")
             .mapInPandas(finished, f"{schema}, n_rare long, rare_logs double"))
    logs = F.col("logs") + F.col("rare_logs")
    end = float(np.log10(texts + 1))
    return restored_id(found, docs, id_column).select(
        id_column, "held_out", "n_tokens", (F.col("n_held") + F.col("n_rare")).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (logs + end - F.col("n_tokens") * float(np.log10(model.tokens + model.types + 1))).alias("base_score"),
        (logs + F.col("steps")).alias("score"))


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: one in seven, by its id; null ids are not."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every document under ``root`` by a model of the six sevenths that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score(docs, train(docs.where(~held_out(F.col("doc_id")))))

"""Ranked full-text search that looks at groups of documents holding the same query terms.

Documents become blocks of term counts, for the terms of the queries only.  In
a block, one bitmap per term tells which documents hold it.  The bitmaps of a
query's terms, read across, give each document's mask of matched terms.  All
documents with one mask share an upper bound on their score, so masks are taken
in the order of that bound until no further one can reach the best ten.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.words import HashSet, split_words, text_blocks
from riskframe.session import run_folder

#: Query text that one pass over the documents answers; more queries take more passes.
PASS_BYTES = 4 << 20
#: Documents whose masks are compared at once.
BLOCK_DOCUMENTS = 4096
IMPACT = 10 ** 9


@dataclass
class Queries:
    """Each query's row of terms (places in ``hashes``) and how often it repeats them."""
    ids: list
    hashes: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def read_queries(ids: list, texts: list[str]) -> Queries:
    block = split_words(texts, punctuation=True)
    hashes, place = np.unique(block.hash, return_inverse=True)
    rows = [np.unique(place[a:b], return_counts=True) for a, b in zip(block.first, block.first[1:])]
    return Queries(ids, hashes, [r[0] for r in rows], [r[1] for r in rows])


@dataclass
class Block:
    """Documents with their lengths, and each (document, term, count) in them, by document."""
    ids: np.ndarray
    length: np.ndarray
    document: np.ndarray
    term: np.ndarray
    count: np.ndarray


def impacts(block: Block, documents: int, words: int) -> np.ndarray:
    """What each occurrence adds per unit of its term's weight; below ten to the sixth."""
    size = 25 + 75 * block.length * documents // max(words, 1)
    return IMPACT * block.count // (1000 * block.count + 8 * size[block.document])


def mask_groups(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For bitmaps ``[term, document]``: one document of each distinct mask, and every document's mask number."""
    packed = np.packbits(present, axis=0)
    wide = np.zeros((present.shape[1], -(-len(packed) // 8) * 8), np.uint8)
    wide[:, :len(packed)] = packed.T
    words = wide.view(np.uint64)
    if words.shape[1] == 1:
        return np.unique(words[:, 0], return_index=True, return_inverse=True)[1:]
    _, first, group = np.unique(words, axis=0, return_index=True, return_inverse=True)
    return first, group.ravel()


def best_documents(ids: np.ndarray, weighted: np.ndarray, k: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best documents scoring at least ``limit``, from what each of a query's terms adds to each document."""
    first, group = mask_groups(weighted > 0)
    bound = weighted.max(1, initial=0) @ (weighted[:, first] > 0)
    order = np.argsort(-bound, kind="stable")
    by_group = np.argsort(group, kind="stable")
    start = np.searchsorted(group[by_group], np.arange(len(first) + 1))
    found, done, step = np.zeros(0, np.int64), 0, 8
    total = np.zeros(0, np.int64)
    while done < len(order) and bound[order[done]] >= limit:
        masks = order[done:done + step]
        masks = masks[bound[masks] >= limit]
        places = np.concatenate([by_group[start[m]:start[m + 1]] for m in masks])
        found = np.append(found, places)
        total = np.append(total, weighted[:, places].sum(0))
        keep = np.lexsort((ids[found], -total))[:k]
        found, total = found[keep], total[keep]
        keep = total >= limit
        found, total = found[keep], total[keep]
        if len(found) == k:
            limit = max(limit, int(total[-1]))
        done, step = done + step, 2 * step
    return found, total


def _counted(docs: DataFrame, queries: Queries, table: str) -> DataFrame:
    """Blocks of documents with the query terms they hold, written to ``table``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = HashSet(queries.hashes)
        for ids, texts in text_blocks(batches):
            words = split_words(texts, punctuation=True)
            held = np.flatnonzero(known.holds(words.hash))
            term = np.searchsorted(queries.hashes, words.hash[held])
            pair, count = np.unique(words.text[held] * len(queries.hashes) + term, return_counts=True)
            columns = [np.diff(words.first), pair // len(queries.hashes), pair % len(queries.hashes), count]
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids.to_pylist()], pa.list_(pa.int64())),
                 *(pa.array([np.asarray(c, t).tobytes()]) for c, t in zip(columns, ("i8", "i4", "i4", "i4")))],
                ["ids", "length", "document", "term", "count"])

    docs.mapInArrow(run, "ids array<long>, length binary, document binary, term binary, count binary") \
        .write.parquet(table)
    return docs.sparkSession.read.parquet(table)


def _blocks(batches: Iterator[pa.RecordBatch], least: int = BLOCK_DOCUMENTS) -> Iterator[Block]:
    """Stored blocks, joined to at least ``least`` documents; null ids become -1 with length 0."""
    def joined(rows: list[Block]) -> Block:
        base = np.cumsum([0, *(len(r.ids) for r in rows)])
        return Block(*(np.concatenate([getattr(r, c) + (b if c == "document" else 0) for r, b in zip(rows, base)])
                       for c in ("ids", "length", "document", "term", "count")))

    rows, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.array([-1 if i is None else i for i in row["ids"]], np.int64)
            named = np.array([i is not None for i in row["ids"]], bool)
            document, term, count = (np.frombuffer(row[c], "i4").astype(np.int64) for c in ("document", "term", "count"))
            kept = named[document]
            rows.append(Block(ids, np.frombuffer(row["length"], "i8"), document[kept], term[kept], count[kept]))
            size += len(ids)
            if size >= least:
                yield joined(rows)
                rows, size = [], 0
    if rows:
        yield joined(rows)


def _answer(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """(query, doc_id, score) of the k best documents of every query."""
    spark = docs.sparkSession
    table = _counted(docs, queries, run_folder(spark, "terms"))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        """Documents holding each term; at the last two places, documents with words and all words."""
        found = np.zeros(len(queries.hashes) + 2, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                found[:-2] += np.bincount(np.frombuffer(row["term"], "i4"), minlength=len(found) - 2)
                length = np.frombuffer(row["length"], "i8")
                found[-2:] += (length > 0).sum(), length.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["term", "n"])

    sums = table.mapInArrow(totals, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(queries.hashes) + 2, np.int64)
    counts[sums["term"].to_numpy()] = sums["n"].to_numpy()
    holding, (documents, words) = counts[:-2], counts[-2:].tolist()
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()],
                      np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """This task's best documents; each query's limit rises from block to block."""
        tops = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.ids)
        for block in _blocks(batches):
            value = impacts(block, documents, words)
            order = np.argsort(block.term, kind="stable")
            start = np.searchsorted(block.term[order], np.arange(len(queries.hashes) + 1))
            for q, (terms, repeats) in enumerate(zip(queries.terms, queries.repeats)):
                weighted = np.zeros((len(terms), len(block.ids)), np.int64)
                for row, (term, times) in enumerate(zip(terms, repeats * weight[terms])):
                    places = order[start[term]:start[term + 1]]
                    weighted[row, block.document[places]] = times * value[places]
                ids, scores = tops[q]
                limit = int(scores[-1]) if len(scores) == k else 1
                places, total = best_documents(block.ids, weighted, k, limit)
                ids, scores = np.append(ids, block.ids[places]), np.append(scores, total)
                keep = np.lexsort((ids, -scores))[:k]
                tops[q] = ids[keep], scores[keep]
        for q, (ids, scores) in enumerate(tops):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), q)), pa.array(ids), pa.array(scores)],
                                             ["query", "doc_id", "score"])

    return table.mapInArrow(rank, "query long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, item_id: str = "item_id",
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): for each item, the k documents whose words match its text best.

    A term is a run of letters and digits; every character beyond ASCII counts
    as a letter, and only A-Z are lower-cased.  Rare terms weigh more, and long
    documents count less (a whole-number variant of BM25 with k1 = 1.6 and
    b = 0.75).  Only scores above 0 are returned; equal scores are ranked by
    ascending id.  Null texts have no terms.  Documents with a null id count in
    the statistics but are not ranked.  A repeated document or item counts each
    time.  Very long texts are read whole.  Other columns are ignored whatever
    their names; without items or documents there is no result.  Terms are
    compared by 64-bit hashes.  Items are read in passes of a few megabytes.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    asked = items.select(items[item_id].alias("id"), items["text"].alias("text")).where("text is not null")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes, kind = 1 + size // PASS_BYTES, items.schema[item_id].dataType.simpleString()
    answers = []
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).collect() if passes > 1 else asked.collect()
        queries = read_queries([r["id"] for r in part], [r["text"] for r in part])
        if not len(queries.hashes):
            continue
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = _answer(texts, queries, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"query long, item_id {kind}")
        answers.append(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    if not answers:
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, answers)


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents under ``root`` that match each benchmark item best."""
    return search_documents(spark.read.parquet(f"{root}/documents.parquet"),
                            spark.read.parquet(f"{root}/benchmark.parquet"))

"""Groups of documents with nearly the same text, by MinHash with banding and exact confirmation.

1. Each text's set of word shingles gives a digest, many universal hash minima
   and their bands.  Texts with equal digests are one class from here on.
2. Classes that share a band link to one class of that bucket, if their
   minima agree enough; connected classes form a cluster of possible copies.
3. Inside a cluster, full shingle sets are compared.  A large cluster is cut
   into blocks, and every pair of blocks is a group of bounded size.
4. Confirmed links are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.words import WordBlock, blocks, mix, split_words, windows
from riskframe.session import run_folder

SHINGLE = 5
#: Texts are linked if 100 * common shingles >= 75 * all shingles of both.
SIMILARITY = 75
#: Two texts at the limit share no band with probability (1 - 0.75 ** 6) ** 48, below 0.0001.
ROWS, BANDS = 6, 48
#: Share of equal minima from which classes of one bucket belong to one cluster of possible copies.
RELATED = 0.35
#: Classes per block of a large cluster.
BLOCK = 384


def shingle_sets(block: WordBlock, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, by text.

    A text with fewer words than a shingle is one shingle as a whole.
    """
    place, hashes = windows(block, size)
    text = block.text[place]
    counts = np.diff(block.first)
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        whole = np.zeros(len(short), np.uint64)
        for i in range(n):
            whole = mix(whole + block.hash[block.first[short] + i] + np.uint64(n))
        text, hashes = np.concatenate([text, short]), np.concatenate([hashes, whole])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _digests(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with shingles, the size of each set, and its digest, which ignores order."""
    begin = np.flatnonzero(np.diff(text, prepend=-1))
    sizes = np.diff(np.append(begin, len(text)))
    total = np.add.reduceat(mix(hashes), begin) if len(begin) else np.zeros(0, np.uint64)
    return text[begin], sizes, mix(total + sizes.astype(np.uint64))


def _fingerprints(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 31, (2, ROWS * BANDS), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    for part in blocks(frames):
        text, hashes = shingle_sets(split_words(part["text"].tolist()))
        own, sizes, digests = _digests(text, hashes)
        begin = np.cumsum(sizes) - sizes
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        minima = np.empty((len(own), ROWS * BANDS), np.uint32)
        for i, (a, b) in enumerate(factors.T if len(own) else ()):
            minima[:, i] = np.minimum.reduceat(short * a + b, begin)
        keys = np.arange(BANDS, dtype=np.uint64)[None] * np.ones((len(own), 1), np.uint64)
        for row in range(ROWS):
            keys = mix(keys + minima[:, row::ROWS])
        out = pd.DataFrame({"id": part["id"], "n_shingles": 0, "digest": None, "keys": None, "minima": None})
        out.loc[own, "n_shingles"] = sizes
        for name, values in (("digest", digests.view(np.int64).tolist()), ("keys", list(keys.view(np.int64))),
                             ("minima", [m.tobytes() for m in minima.astype(np.uint8)])):
            column = np.full(len(part), None, object)
            column[own] = pd.Series(values, dtype=object).to_numpy()
            out[name] = column
        yield out


def _related(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs whose minima agree often enough, by their last byte."""
    for part in frames:
        left, right = (np.frombuffer(b"".join(part[c]), np.uint8).reshape(len(part), -1) for c in ("ma", "mb"))
        equal = (left == right).mean(axis=1)
        yield part.loc[(equal - 1 / 256) / (1 - 1 / 256) >= RELATED, ["a", "b"]]


def similar_sets(text: np.ndarray, hashes: np.ndarray, count: int, least: int = SIMILARITY) -> np.ndarray:
    """Which pairs of sets reach the similarity, counted on the full sets."""
    distinct, column = np.unique(hashes, return_inverse=True)
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    common = np.zeros((count, count), np.float32)
    for low in range(0, len(distinct), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        table = np.zeros((count, 4096), np.float32)
        table[text[a:b], column[a:b] - low] = 1
        common += table @ table.T
    sizes = np.bincount(text, minlength=count)
    both = common.round().astype(np.int64)
    return (100 * both >= least * (sizes[:, None] + sizes - both)) & (both > 0)


def _roots(similar: np.ndarray) -> np.ndarray:
    """The first member that each one reaches."""
    root = np.full(len(similar), -1)
    for i in range(len(similar)):
        if root[i] < 0:
            reached = np.zeros(len(similar), bool)
            front = np.zeros(len(similar), bool)
            front[i] = True
            while front.any():
                reached |= front
                front = similar[front].any(axis=0) & ~reached
            root[reached] = i
    return root


def _confirmed(group: pd.DataFrame) -> pd.DataFrame:
    """Links inside each cluster of a group: every class with the first one that it reaches."""
    links = []
    for _, part in group.groupby("cluster"):
        members = part["digest"].to_numpy(np.int64)
        text, hashes = shingle_sets(split_words(part["text"].tolist()))
        own, _, digests = _digests(text, hashes)
        valid = np.zeros(len(part), bool)  # an id that names several texts brings others along
        valid[own] = digests.view(np.int64) == members[own]
        keep = valid[text]
        root = _roots(similar_sets(text[keep], hashes[keep], len(part)))
        linked = valid & (root != np.arange(len(part)))
        links.append(pd.DataFrame({"a": members[linked], "b": members[root[linked]]}))
    return pd.concat(links)


def with_parts(members: DataFrame, most: int = BLOCK) -> DataFrame:
    """``members`` with the number of blocks, of about ``most`` classes, that their ``cluster`` is cut into.

    Only clusters of several blocks are looked up, and every task has all of
    these, at most one for every ``most`` members.  So no task gets a large
    cluster whole.
    """
    large = members.groupBy("cluster").agg(F.ceil(F.count("*") / most).alias("parts")).where("parts > 1")
    return (members.join(F.broadcast(large), "cluster", "left")
            .withColumn("parts", F.coalesce("parts", F.lit(1).cast("long"))))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Component of near-duplicates of every row of ``docs``.

    ``component_id`` is the smallest id that a text reaches over links; only
    that document is ``kept``.  Null and empty texts have no shingles and are
    linked with nothing.  A row with a null id is kept and has no component.
    Repeated rows are reported each.  An id that names several texts is
    reported for each text.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    folder = run_folder(spark, "fingerprints")
    (rows.withColumn("id", F.col("id").cast("string"))
     .mapInPandas(_fingerprints, "id string, n_shingles long, digest long, keys array<long>, minima binary")
     .withColumn("id", F.col("id").cast(kind)).write.parquet(f"{folder}/texts"))
    prints = spark.read.parquet(f"{folder}/texts")
    (prints.where("id is not null and digest is not null").groupBy("digest")
     .agg(F.min("id").alias("id"), F.first("keys").alias("keys"), F.first("minima").alias("minima"))
     .write.parquet(f"{folder}/classes"))
    heads = spark.read.parquet(f"{folder}/classes")
    classes = heads.select("digest", "id")

    # Dealt out once: the heads of the buckets and the classes that join them read the same shuffled rows.
    bands = heads.select("digest", F.explode("keys").alias("key")).repartition("key")
    buckets = (bands.groupBy("key").agg(F.min_by("digest", F.xxhash64("key", "digest")).alias("head"),
                                        F.count("*").alias("n")).where("n > 1"))
    pairs = (bands.join(buckets, "key").where("digest <> head")
             .select(F.least("digest", "head").alias("a"), F.greatest("digest", "head").alias("b")).distinct())
    minima = heads.select("digest", "minima")
    related = (pairs.join(minima.withColumnsRenamed({"digest": "a", "minima": "ma"}), "a")
               .join(minima.withColumnsRenamed({"digest": "b", "minima": "mb"}), "b")
               .select("a", "b", "ma", "mb").mapInPandas(_related, "a long, b long"))
    found = connected_components(related)
    members = (found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())
               .withColumnsRenamed({"node": "digest", "root": "cluster"}).checkpoint())

    small = F.pmod(F.xxhash64("cluster"), F.lit(max(1, members.count() // BLOCK)))
    own = F.pmod(F.xxhash64("digest"), F.col("parts"))
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: (i != own) | (F.col("parts") == 1)))
    placed = (with_parts(members).join(classes, "digest").withColumn("own", own).withColumn("other", other)
              .select("id", "digest", "cluster",
                      F.when(F.col("parts") == 1, small).otherwise(F.col("cluster")).alias("task"),
                      F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    links = (rows.join(placed, "id").groupBy("task", "i", "j")
             .applyInPandas(_confirmed, "a long, b long"))
    components = connected_components(links).withColumnRenamed("node", "digest")

    rooted = classes.join(components, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    least = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    named = rooted.join(least, "root").select("digest", "component_id")
    return (prints.select("id", "n_shingles", "digest").join(named, "digest", "left")
            .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")))
            .select(F.col("id").alias(id_column), "n_shingles", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, with all columns unchanged.

    Repeated rows become one.  Rows with a null id or without words stay.  An
    id that names several texts stays if one of them does.
    """
    groups = near_duplicate_groups(docs, id_column, text_column)
    dropped = groups.groupBy(id_column).agg(F.max("kept").alias("kept")).where("not kept").select(id_column)
    left = docs.join(dropped, id_column, "left_anti").select(*docs.columns)
    copies = Window.partitionBy(id_column, F.xxhash64(text_column)).orderBy(id_column)
    single = F.col(id_column).isNull() | (F.trim(F.coalesce(text_column, F.lit(""))) == "")
    number = "_".join(["copy", *docs.columns])  # longer than any column's name
    return (left.withColumn(number, F.row_number().over(copies)).where(single | (F.col(number) == 1))
            .select(*docs.columns))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of every document under ``root``."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))

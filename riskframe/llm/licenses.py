"""Find license notices in texts by voting on diagonals between text and template positions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.words import HashSet, blocks, exact_id, restored_id, split_words, windows

GRAM = 3
#: Diagonals this close belong to one passage: so many words may be added or left out in between.
GAP = 3
#: Share of a template's word windows that a passage must hold; phrases must be complete.
COVERAGE = 0.6

#: Phrases that name a license by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Sentences of common license notices.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of "
                 "the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
            "published by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial"),
]


def template_grams() -> pd.DataFrame:
    """Every word window of every template with its position: the small side of the join."""
    texts = [(label, text, True) for text, label in PHRASES.items()]
    texts += [(label, text, False) for label, text in NOTICES]
    rows = []
    for number, (label, text, phrase) in enumerate(texts):
        place, grams = windows(split_words([text], punctuation=True), GRAM)
        rows += [(int(g), number, label, phrase, int(p), len(grams))
                 for g, p in zip(grams.view(np.int64), place)]
    return pd.DataFrame(rows, columns=["gram", "template", "label", "phrase", "template_at", "template_grams"])


def shared_grams(docs: DataFrame, templates: pd.DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per row of ``docs`` its words' count and its rolling window hashes that any template has."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(frames):
            block = split_words(part["text"].tolist(), punctuation=True)
            place, grams = windows(block, GRAM)
            hit = known.holds(grams)
            place, grams = place[hit], grams[hit].view(np.int64)
            own = block.text[place]
            cuts = np.searchsorted(own, np.arange(1, len(part)))
            yield pd.DataFrame({"id": part["id"], "n_words": np.diff(block.first),
                                "at": np.split(place - block.first[own], cuts), "gram": np.split(grams, cuts)})

    known = HashSet(templates["gram"].to_numpy().view(np.uint64))
    pairs = docs.select(exact_id(docs[id_column]), docs[text_column].alias("text"))
    return pairs.mapInPandas(run, "id string, n_words long, at array<long>, gram array<long>")


def in_order(hits: Column) -> Column:
    """Most windows of a template that a passage holds in the template's order, each once."""
    def longer(best: Column, hit: Column) -> Column:
        place = hit["template_at"].cast("int")
        before = F.coalesce(F.array_max(F.slice(best, 1, place)), F.lit(0))
        return F.transform(best, lambda most, i: F.when(i == place, F.greatest(most, before + 1)).otherwise(most))

    none = F.array_repeat(F.lit(0), F.col("template_grams").cast("int"))
    return F.aggregate(F.array_sort(hits), none, longer, F.array_max)


def license_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License labels of every row of ``docs``, with the places of the naming phrases.

    Word windows join to template positions; hits on one diagonal (text minus
    template position) are counted, neighbouring diagonals are merged, and a
    passage counts if it holds enough of the template's words in their order.  ``score`` is the best
    share held.  Null and empty texts have no words and no labels; repeated
    rows are reported each; no rows give no rows.
    """
    spark, table = docs.sparkSession, template_grams()
    templates = F.broadcast(spark.createDataFrame(table))  # a fixed list of short texts
    rows = shared_grams(docs, table, id_column, text_column).withColumn("row", F.monotonically_increasing_id())
    hits = (rows.select("row", "id", "n_words", F.explode_outer(F.arrays_zip("at", "gram")).alias("hit"))
            .select("row", "id", "n_words", F.col("hit.at").alias("at"), F.col("hit.gram").alias("gram"))
            .join(templates, "gram", "left")
            .withColumn("diagonal", F.col("at") - F.col("template_at")))
    diagonals = (hits.repartition("row")
                 .groupBy("row", "id", "n_words", "template", "label", "phrase", "template_grams", "diagonal")
                 .agg(F.collect_list(F.struct("at", "template_at")).alias("hits"), F.min("at").alias("first")))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(along) > GAP)
    merged = (diagonals.withColumn("passage", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(along))
              .groupBy("row", "id", "n_words", "template", "label", "phrase", "template_grams", "passage")
              .agg(F.flatten(F.collect_list("hits")).alias("hits"), F.min("first").alias("first")))
    votes = F.size(F.array_distinct(F.transform("hits", lambda hit: hit["template_at"])))
    enough = votes >= COVERAGE * F.col("template_grams")
    found = merged.withColumn("share", F.when(enough, in_order(F.col("hits")) / F.col("template_grams")).otherwise(0.0))
    named = F.col("phrase") & (F.col("share") == 1)
    held = named | (~F.col("phrase") & (F.col("share") >= COVERAGE))
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return restored_id(found.groupBy("row", "id", "n_words")
            .agg(F.count(F.when(named, 1)).alias("n_base"),
                 F.min(F.when(named, F.col("first"))).alias("first_word"),
                 F.max(F.when(named, F.col("first"))).alias("last_word"),
                 labels(named).alias("base_labels"), labels(held).alias("labels"),
                 F.max(F.when(held, F.col("share")).otherwise(0.0)).alias("score"))
            .drop("row"), docs, id_column)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document under ``root``."""
    return license_report(spark.read.parquet(f"{root}/documents.parquet"))

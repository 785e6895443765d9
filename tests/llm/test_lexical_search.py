"""Ranked search against scoring every document; all texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np

from riskframe.llm import lexical_search
from riskframe.llm.lexical_search import mask_groups, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def score_all(docs, items, k):
    counted = [(i, Counter(terms(text))) for i, text, *_ in docs]
    sizes = [sum(c.values()) for _, c in counted]
    total, words = sum(n > 0 for n in sizes), sum(sizes)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scored = []
        for (doc, count), n in zip(counted, sizes):
            score = 0
            for t in terms(text):
                if count[t] and doc is not None:
                    weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
                    score += weight * (10 ** 9 * count[t] // (1000 * count[t] + 8 * (25 + 75 * n * total // words)))
            if score:
                scored.append((-score, doc))
        found += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


def search(spark, docs, items, k=10):
    docs = spark.createDataFrame(docs, "doc_id long, text string, score string")
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted(map(tuple, search_documents(docs, items, k).collect()))


def made_up_texts():
    pick = random.Random(3)
    words = [f"word{i}" for i in range(60)] + ["Größe", "GRÖSSE", "été", "x²", "naïve"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: " ".join(pick.choices(words, weights, k=n)) + pick.choice([".", "!", "\n", "--"])
    docs = [(i + 2 ** 55, text(pick.randint(1, 80)), "x") for i in range(300)]
    docs += [(i, docs[0][1], "copy") for i in range(25)]  # ties
    docs += [(None, "word1 word2 word50", "x"), (900, None, "x"), (901, "", "x"), (902, " .,- ", "x"),
             (903, "word3 " * 30_000, "long"), (904, "WORD4,word4;Word4", "x"), (904, "WORD4,word4;Word4", "x")]
    items = [(i, text(pick.randint(1, 90))) for i in range(20)]
    items += [(50, " ".join(words + words[:20])), (51, None), (52, "?"), (53, "unseen"), (None, "word5 word6")]
    return docs, items


def ordered(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def test_equals_scoring_every_document(spark, monkeypatch):
    docs, items = made_up_texts()
    assert search(spark, docs, items[:-1]) == score_all(docs, items[:-1], 10)
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 2000)  # several passes over the documents
    assert search(spark, docs, items[:-1], 3) == score_all(docs, items[:-1], 3)


def test_items_without_id_and_empty_tables(spark):
    docs, items = made_up_texts()
    assert ordered(search(spark, docs[:50], items[-1:])) == ordered(score_all(docs[:50], items[-1:], 10))
    assert search(spark, [], items[:3]) == []
    assert search(spark, docs[:5], []) == []


def test_masks_of_many_terms():
    present = np.random.default_rng(0).random((130, 500)) < 0.02
    present[:, 100:200] = present[:, :100]
    first, group = mask_groups(present)
    assert (present[:, first][:, group] == present).all()
    assert len(first) == len({column.tobytes() for column in present.T})

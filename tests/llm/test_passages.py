import random

import pytest

from riskframe.llm.decontamination import benchmark_passages, drop_contaminated, edit_match
from riskframe.llm.licenses import PHRASES, license_report

WORDS = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in "rstlnx"]


def plain_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item):
        last, row[0] = row[0], i + 1
        for j, b in enumerate(text):
            last, row[j + 1] = row[j + 1], min(last + (a != b), row[j] + 1, row[j + 1] + 1)
    return min((n, j) for j, n in enumerate(row))


def test_edit_match_equals_dynamic_programming():
    rng = random.Random(4)
    for _ in range(2000):
        item, text = ([rng.randrange(4) for _ in range(rng.randint(1, n))] for n in (9, 20))
        assert edit_match(item, text)[0] == plain_edits(item, text)[0]


def test_edited_passages_are_found_and_other_texts_are_not(spark, odd_docs, no_docs):
    rng = random.Random(5)
    noise = lambda n: [rng.choice(WORDS) for _ in range(n)]
    items, docs = [noise(rng.randint(12, 60)) for _ in range(60)], []
    for number, item in enumerate(items):
        edited = list(item)
        for _ in range(len(item) // 10):
            place = rng.randrange(len(edited))
            edited[place:place + 1] = rng.choice([[], noise(1), noise(1) + edited[place:place + 1]])
        docs.append((number, " ".join(noise(80) + edited + noise(80))))
    docs += [(1000 + i, " ".join(noise(200))) for i in range(100)]
    items = spark.createDataFrame([(i, " ".join(w).upper()) for i, w in enumerate(items)] + [(None, None)], "item_id long, text string")
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = benchmark_passages(docs, items).toPandas()
    assert (found["doc_id"] == found["item_id"]).all() and len(found) >= 57
    assert drop_contaminated(docs, items).count() == 160 - len(found)
    assert benchmark_passages(odd_docs, items).count() == benchmark_passages(no_docs, items).count() == 0
    assert drop_contaminated(odd_docs, items.where("false")).count() == 8


def test_license_phrases_and_notices(spark, odd_docs, no_docs):
    texts = ["Released Under the MIT-License. under the mit license", "Apache License, Version 2.0 and CC BY-NC 4.0",
             "you can redistribute it and or modify it under the terms of the new GNU General Public License as "
             "published by the Free Software Foundation", "the mit license", ""]
    out = license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).toPandas()
    out = out.sort_values("doc_id")
    assert out["base_labels"].tolist() == ["mit", "apache-2,cc-by-nc", "", "", ""]
    assert out["labels"].tolist() == ["mit", "apache-2,cc-by-nc", "gpl", "", ""]
    assert out["n_base"].tolist() == [2, 2, 0, 0, 0]
    assert out["first_word"].tolist()[:2] == [1, 0] and out["last_word"].tolist()[:2] == [5, 6]
    assert license_report(odd_docs).where("labels = '' and score = 0").count() == 8
    assert license_report(no_docs).count() == 0


def test_short_items_are_found_unedited(spark):
    items = spark.createDataFrame([(1, "Who was the first king"), (2, "the end"), (3, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "so who was the first king, then"), (2, "who was the king"), (3, "in the end"),
                                  (4, "The end."), (5, "x who was the first king who was the first king")],
                                 "doc_id long, text string")
    found = {tuple(r) for r in benchmark_passages(docs, items).collect()}
    assert found == {(1, 1, 1, 6, 0), (4, 2, 0, 2, 0), (5, 1, 1, 6, 0)}
    assert sorted(r["doc_id"] for r in drop_contaminated(docs, items).collect()) == [2, 3]


def test_repeated_words_of_a_notice_are_no_notice(spark):
    texts = ["general public license " * 6, "under the terms " * 8, "license public general gnu the of terms the under " * 3,
             "you agree to use it under the terms of the GNU Lesser General Public License today"]
    out = license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["labels"] for r in out.orderBy("doc_id").collect()] == ["", "", "", "lgpl"]


def test_license_phrases_equal_a_plain_search(spark):
    """Texts of words that the phrases are made of; all are invented."""
    rng, phrases = random.Random(9), {k: v for k, v in PHRASES.items()}
    words = sorted({w for p in phrases for w in p.split()})
    texts = [" ".join(rng.choice([rng.choice(words), *phrases]) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    out = license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in out:
        split = texts[row["doc_id"]].split()
        places = [(i, phrases[p]) for p in phrases for i in range(len(split))
                  if split[i:i + len(p.split())] == p.split()]
        assert row["n_base"] == len(places) and row["n_words"] == len(split)
        assert (row["first_word"], row["last_word"]) == (
            (min(places)[0], max(places)[0]) if places else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))

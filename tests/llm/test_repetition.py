import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.repetition import (
    document_repetition, drop_repetitive, longest_repeats, measure, repetition_report,
)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=40))
def test_longest_repeat_equals_search_of_all_pairs(symbols):
    def common(a, b):
        n = 0
        while max(a, b) + n < len(symbols) and symbols[a + n] == symbols[b + n]:
            n += 1
        return n
    want = [max([common(a, b) for b in range(len(symbols)) if b != a], default=0) for a in range(len(symbols))]
    assert longest_repeats(np.array(symbols)).tolist() == want


def test_counts_equal_a_plain_count():
    rng = random.Random(1)
    texts = ["".join(rng.choice(["a ", "b ", "é\n", "A\t", "#x ", "\n"]) for _ in range(rng.randrange(60)))
             for _ in range(200)]
    out = measure(texts)
    for text, row in zip(texts, out.itertuples()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert row[1:6] == (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(inside))


def test_a_long_repeated_passage_is_rejected_and_its_share_measured(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [(1, " ".join(words)), (2, " ".join(words + ["stop"] + words[20:80]))]
    rows = {r["doc_id"]: r for r in repetition_report(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert rows[1]["kept"] and not rows[2]["kept"]
    assert not rows[2]["base_failed"] or rows[2]["n_repeat_words"] == 120
    assert rows[2]["longest_repeat"] == 60 and rows[2]["covered_words"] == 120


def test_odd_rows(odd_docs, no_docs):
    out = repetition_report(odd_docs).toPandas()
    assert len(out) == 8 and out["doc_id"].isna().sum() == 1
    assert not out["kept"].any()  # all are short or repeat themselves
    assert repetition_report(no_docs).count() == drop_repetitive(no_docs).count() == 0
    assert drop_repetitive(odd_docs).columns == odd_docs.columns


def test_query_covers_every_document(spark, root_tiny):
    out = document_repetition(spark, root_tiny)
    assert out.count() == spark.read.parquet(f"{root_tiny}/documents.parquet").count()

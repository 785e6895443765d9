import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np

from riskframe.llm import words
from riskframe.llm.class_model import CLASSES, OWN_UNITS, TEXT_BLOCK, exchange, held_out, score, train
from riskframe.llm.words import split_words


def plain_tokens(text):
    return [*(text or "").encode().lower().split(), None]  # bytes: only A-Z change


def test_exchange_finds_planted_classes():
    rng = np.random.default_rng(3)
    kind = np.arange(41) % 4
    kind[-1] = 4
    pairs = np.zeros((41, 41))
    for a in range(40):
        for b in range(40):
            pairs[a, b] = rng.poisson(30 if kind[b] == (kind[a] + 1) % 4 else 1)
    group = exchange(pairs, classes=5)
    assert len({(k, g) for k, g in zip(kind, group)}) == 5


def test_scores_equal_plain_counts_and_beat_them_on_held_out_texts(spark, root_small):
    docs = spark.read.parquet(f"{root_small}/documents.parquet")
    model = train(docs.where(~held_out(docs["doc_id"])))
    out = score(docs, model).toPandas().set_index("doc_id")
    rows, counts = docs.select("doc_id", "text").collect(), Counter()
    for i, text in rows:
        if zlib.crc32(str(i).encode()) % 7 != 2:
            counts.update(plain_tokens(text))
    total, types = sum(counts.values()), len(counts)
    assert set(out["train_tokens"]) == {total}
    for i, text in rows:
        words, got = plain_tokens(text), out.loc[i]
        assert (got["n_tokens"], got["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        want = sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words)
        assert math.isclose(got["base_score"], want, rel_tol=1e-9)
    held = out[out["held_out"]]
    assert held["score"].sum() > 0.97 * held["base_score"].sum()
    assert (out["score"] <= 0).all()


def test_every_word_gets_the_class_of_its_neighbours(spark):
    """Made-up words of two kinds take turns; the rare ones all end alike, and tasks hold few of them."""
    rng = np.random.default_rng(5)
    often = [[f"{kind}{i}" for i in range(OWN_UNITS // 2)] for kind in "ab"]
    rare = [[f"{kind}{i}zz" for i in range(300)] for kind in "pq"]
    texts = []
    for _ in range(1500):
        words = [rng.choice(rare[i % 2] if rng.random() < 0.08 else often[i % 2]) for i in range(60)]
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = train(docs, most=OWN_UNITS)
    group = {r["word"]: r["class"] for r in model.classes.table.collect()}
    of = lambda words: {w: group[int(h)] for w, h in zip(words, split_words([" ".join(words)]).hash.view(np.int64))}
    seen = set(" ".join(texts).split())
    kinds = [set(of([w for w in words if w in seen]).values()) for words in rare]
    assert not kinds[0] & kinds[1]

    # Class pairs and scores equal those of a plain loop over all words.
    every, pairs = of(sorted(seen)), np.zeros((CLASSES, CLASSES))
    steps = [[CLASSES - 1, *(every[w] for w in text.split()), CLASSES - 1] for text in texts]
    for path in steps:
        np.add.at(pairs, (path[:-1], path[1:]), 1)
    smooth, counts = pairs + 0.1, Counter(" ".join(texts).split())
    move = np.log10(smooth / smooth.sum(1, keepdims=True))
    share = np.log10(pairs.sum(0) + np.bincount(list(every.values()), minlength=CLASSES) + 1)
    for row in score(docs.limit(50), model).collect():
        path = steps[row["doc_id"]]
        want = move[path[:-1], path[1:]].sum() - share[path[1:-1]].sum()
        want += sum(math.log10(counts[w] + 1) for w in texts[row["doc_id"]].split())
        assert math.isclose(row["score"], want, rel_tol=1e-9)


def test_odd_and_empty_tables(odd_docs, no_docs):
    model = train(odd_docs)
    assert score(odd_docs, model).count() == 8 and score(no_docs, model).count() == 0
    untrained = train(no_docs)
    assert score(odd_docs, untrained).where("n_known = 0 and train_tokens = 0").count() == 8


def test_short_blocks_need_little_memory():
    words._powers.cache_clear()
    text = "seven words of text for each line\n" * (TEXT_BLOCK // 34)
    tracemalloc.start()
    try:
        block = split_words([text])
        assert tracemalloc.get_traced_memory()[1] < 30e6
    finally:
        tracemalloc.stop()
    longer = split_words([text, "x" * (1 << 20)])
    assert (longer.hash[:-1] == block.hash).all()

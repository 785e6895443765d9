import html
import re

import numpy as np

import corpus_pipeline
from riskframe.llm.page_text import main_text, page_texts, parse, trained_model


def test_articles_of_all_pages_are_taken_whole(spark, root_small):
    sources = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{root_small}/pages.parquet").collect()}
    for row in page_texts(spark, root_small).collect():
        inner = sources[row["page_id"]].split("<article>")[1].split("</article>")[0]
        spaced = re.sub(r"</?(p|h1|br)>", " ", inner)
        assert row["text"] == " ".join(html.unescape(re.sub("<[^>]*>", "", spaced)).split())
        assert row["n_chars"] == len(row["text"])


def test_marginals_equal_a_sum_over_all_states():
    model, source = trained_model(), "<body><nav><a>x</a></nav><article><p>a b</article>"
    page = parse(source)
    from itertools import product
    from riskframe.llm.page_text import evidence
    own, want = [model.potential(x) for x in evidence(page)], np.zeros((len(page.tags), 3))
    for states in product(range(3), repeat=len(page.tags)):
        if states[0] == 0:
            weight = np.exp(sum(own[i][s] for i, s in enumerate(states))
                            + sum(model.move[states[page.parents[i]], s] for i, s in enumerate(states) if i))
            for i, s in enumerate(states):
                want[i, s] += weight
    assert np.allclose(model.marginals([page])[0], want / want.sum(1, keepdims=True), atol=1e-6)


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (None, "u", "<article><p>A &amp; b<p>c <b>d</b>e"), (3, "u", "< <a <!-- <script>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert sorted(r["text"] for r in main_text(pages).collect()) == ["", "", "", "A & b c de"]
    assert main_text(pages.where("false")).count() == 0


def test_long_broken_pages_take_little_time(spark):
    """Half a megabyte each of open tags, deep nesting and unmatched ends; quadratic work would take hours."""
    pages = ["<a " * 170_000, "<div>" * 50_000 + "</p>" * 50_000 + "text", "<p>one</p>" * 50_000]
    pages = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages * 2)], "page_id long, url string, html string")
    texts = [r["text"] for r in main_text(pages).orderBy("page_id").collect()]
    assert texts[:3] == texts[3:]


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, root_odd, odd_docs):
    docs = spark.read.parquet(f"{root_odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root_odd).cache()
        assert docs.columns == columns and 0 < docs.count() <= before, name
        assert stage(spark, docs.where("false"), root_odd).count() == 0
        before = docs.count()
    packed = corpus_pipeline.run(spark, root_odd)
    assert packed.where("start = 0").count() == before

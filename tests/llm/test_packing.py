import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.packing import assign, pack_documents
from riskframe.llm.token_rollup import commit_batch, signed_changes, token_deltas, token_totals
from riskframe.llm.tokens import tokenizer_file, word_tokenizer
from riskframe.session import run_folder


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=40))
def test_every_token_has_one_place_and_no_sequence_is_wasted(lengths):
    pieces = assign(np.array(lengths), capacity=16)
    for doc, length in enumerate(lengths):
        own = sorted((start, size) for d, start, size, _, _ in pieces if d == doc)
        assert [s for s, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) == length
    for sequence in {p[3] for p in pieces}:
        own = sorted((offset, size) for *_, size, s, offset in pieces if s == sequence)
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and own[0][0] == 0 and sum(own[-1]) <= 16
    assert len({p[3] for p in pieces}) == -(-sum(lengths) // 16)


def test_word_ids_equal_whole_text_ids(spark, root_tiny):
    """Special tokens, final sigma, accents apart from their letters, and white space of Unicode."""
    encoder = word_tokenizer(tokenizer_file())
    texts = ["<|endoftext|> a", "It's 12 o'clock", "İstanbul ΣΑΣ ſ áb ﬁ", "", "  ", "a\x1cb\x85c", "é ́x"]
    texts += [r["text"] for r in spark.read.parquet(f"{root_tiny}/documents.parquet").collect() if r["text"]]
    for text in texts:
        assert encoder.encode([text])[0].tolist() == encoder.encode_whole(text)


def test_pieces_rebuild_the_documents(spark, odd_docs, no_docs):
    encoder, out = word_tokenizer(tokenizer_file()), pack_documents(odd_docs).toPandas()
    texts = [r["text"] or "" for r in odd_docs.collect()]
    assert sum(out["length"]) == sum(len(encoder.encode_whole(t)) + 1 for t in texts)
    five = out[out["doc_id"] == 5].sort_values("start")
    assert np.concatenate(five["ids"].tolist()).tolist() == [*encoder.encode_whole(texts[6]), 2]
    for row in out.itertuples():
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
    assert pack_documents(no_docs).count() == 0


def test_rollup_follows_inserts_revisions_and_deletes_once(spark):
    docs = lambda *rows: spark.createDataFrame(rows, "text string, source string, lang string")
    folder, first = run_folder(spark, "test-rollup"), docs(("one two", "a", "en"), ("one", None, "en"), (None, "a", "en"))
    total = lambda: {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in token_totals(spark, folder).collect()}
    assert total() == {}
    assert commit_batch(spark, folder, "1", token_deltas(signed_changes(None, first)))
    assert not commit_batch(spark, folder, "1", token_deltas(signed_changes(None, first)))
    assert total() == {("a", "en"): (2, 2), (None, "en"): (1, 1)}
    change = signed_changes(docs(("one two", "a", "en"), ("one", None, "en")), docs(("one two two two", "a", "en")))
    commit_batch(spark, folder, "2", token_deltas(change))
    assert total() == {("a", "en"): (2, 4)}

"""Alignment of two tokenizers against one that looks at whole texts; all texts are made up."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskframe.llm.token_alignment import Rows, align_tokenizers, row_products
from riskframe.llm.tokens import byte_letters


@pytest.fixture(scope="module")
def encoders():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def whole_text_groups(text, encoders):
    first, second = encoders
    letters = {chr(byte_letters().get(b, b)): b for b in range(256)}
    a = first.encode(" " + text, add_special_tokens=False)
    tokens_a = [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
    tokens_b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        byte = re.fullmatch("<0x(..)>", piece)
        tokens_b.append((i, bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()))
    want = (" " + text).encode()
    if not text or any(b"".join(t for _, t in side) != want for side in (tokens_a, tokens_b)):
        return []
    ends = []
    for side in (tokens_a, tokens_b):
        place, found = 0, []
        for i, token in side:
            place += len(token)
            found.append((place, i))
        ends.append(found)
    groups, low = [], 0
    for end in sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]}):
        groups.append([[i for e, i in side if low < e <= end] for side in ends])
        low = end
    return groups


def want(rows, encoders):
    groups = [whole_text_groups(text or "", encoders) for _, text, *_ in rows]
    links = [Counter((a, b) for g in found for a in g[0] for b in g[1]) for found in groups]
    holders = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (a, _), n in holders.items():
        best[a] = max(best[a], n)
    out = []
    for (doc, *_), found, linked in zip(rows, groups, links):
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in found)
        out.append((doc, sum(len(g[0]) for g in found), sum(len(g[1]) for g in found), len(found), linked.total(),
                    sum(n for (a, b), n in linked.items() if holders[a, b] == best[a]),
                    sum(n * holders[pair] for pair, n in linked.items()),
                    hashlib.sha256(text.encode()).hexdigest() if found else ""))
    return sorted(out, key=str)


def made_up_rows():
    pick = random.Random(1)
    parts = ["the", "claim", "Größe", "don't", "x²", "1234567", "naïve", "é", "—", "...", "<s>", "<|endoftext|>",
             "http://a.b/c?d=1", "日本語", "😀😀", "'ll", "a b", "qzxvkjw", "AKIA", "　", "​", "0x1F"]
    gaps = [" "] * 12 + ["  ", "\n", "\t", " \n ", "\r\n", " ", "  ", ""]
    text = lambda: "".join(pick.choice(parts) + pick.choice(gaps) for _ in range(pick.randint(1, 40)))
    rows = [(i + 2 ** 60, text(), "x") for i in range(150)]
    rows += [(1, rows[0][1], "copy"), (1, rows[0][1], "copy"), (None, "some text", "x"), (2, None, "x"), (3, "", "x"),
             (4, " ", "x"), (5, "  leading", "x"), (6, "trailing \n", "x"), (7, "\x00 nul\x00", "x"),
             (8, "a▁b c", "x"), (9, "fine words", "x"), (10, "x" * 3000 + " end", "x"), (11, "\n", "x")]
    return rows


def test_equals_whole_text_alignment(spark, encoders):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string")
    got = sorted(map(tuple, align_tokenizers(docs).collect()), key=str)
    assert got == want(rows, encoders)


def test_no_rows(no_docs):
    assert align_tokenizers(no_docs).collect() == []


def test_row_products_equal_dense_ones():
    rng = np.random.default_rng(0)
    a, b = (rng.integers(0, 3, shape) * (rng.random(shape) < 0.3) for shape in ((20, 15), (15, 9)))
    rows = lambda m: Rows(np.concatenate([[0], np.cumsum((m > 0).sum(1))]), np.nonzero(m)[1], m[m > 0])
    product = row_products(rows(a), rows(b), 9)
    dense = np.zeros((20, 9), int)
    dense[np.repeat(np.arange(20), np.diff(product.start)), product.columns] = product.values
    assert (dense == a @ b).all()

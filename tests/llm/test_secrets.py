"""All passwords and keys here are made up."""

import hashlib
import random
import re

import pytest

from riskframe.llm.secrets import ASSIGN, KINDS, labelled_samples, log_ratio, secret_report, train_ratios


@pytest.fixture(scope="module")
def ratios(spark):
    return train_ratios(labelled_samples(spark).where("crc32(string) % 5 > 0"))


def test_models_tell_held_out_samples_apart(spark, ratios):
    held = labelled_samples(spark).where("crc32(string) % 5 = 0")
    table = held.select("random", (log_ratio(held["string"], ratios) > 0).cast("int").alias("said")).toPandas()
    assert (table["random"] == table["said"]).mean() > 0.98


def test_pattern_spans_equal_plain_regular_expressions(spark, ratios):
    rng = random.Random(2)
    parts = ["token", "=", ": ", "'", "abc", "API_key", "deadbeef" * 4, "AKIA", "ABCDEF123456", " ", "é", "0f", "😀"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for i, digest in secret_report(docs, ratios).select("doc_id", "base_sha256").collect():
        found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, texts[i]) if len(m[2]) >= 8]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", texts[i]) if len(m[0]) >= 16]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", texts[i]) if len(m[0]) >= 32]
        want = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))
        assert digest == hashlib.sha256(want.encode()).hexdigest(), texts[i]


def test_random_strings_are_added_and_names_are_not(spark, ratios, odd_docs, no_docs):
    text = "use wJ7rXUtn9EMIqK7M3ENGabPxRf2CYzK1 for user_profile_settings_2024 and q"
    row = secret_report(spark.createDataFrame([(1, text)], "doc_id long, text string"), ratios).first()
    assert row["spans"] == "random:4:36"
    assert secret_report(odd_docs, ratios).where("spans = ''").count() == 8
    assert secret_report(no_docs, ratios).count() == 0


def test_long_texts_take_little_time(spark, ratios):
    """An embedded picture of 300 kB and 20,000 made-up tokens; quadratic work would take many minutes."""
    rng = random.Random(8)
    picture = "".join(rng.choices("ABCDEFghijkl0123456789+/", k=300_000))
    many = "token=abcdefgh1 " * 20_000
    docs = spark.createDataFrame([(1, "see " + picture), (2, many)], "doc_id long, text string")
    first, second = secret_report(docs, ratios).orderBy("doc_id").collect()
    assert first["spans"] == "random:4:300004" and second["n_assign"] == 20_000
    assert second["spans"].endswith(f"assign:{16 * 19_999}:{16 * 19_999 + 15}")

import numpy as np
import pytest
from riskframe.plans.cars import reconstruction_error, standardized_cars
from riskframe.plans.text import clean_text, vocabulary
from riskframe.plans.vectors import pool_embeddings


def check_slopes(loss, theta, *rest):
    got = loss(theta, *rest)[1]
    assert len(got) == len(theta)
    for i in range(0, len(theta), max(1, len(theta) // 60)):
        up, down = theta.copy(), theta.copy()
        up[i], down[i] = up[i] + 1e-6, down[i] - 1e-6
        assert np.isclose(got[i], (loss(up, *rest)[0] - loss(down, *rest)[0]) / 2e-6, rtol=1e-4, atol=1e-4)


@pytest.fixture(scope="module")
def vectors(spark, root_small):
    return pool_embeddings(spark, root_small).toPandas()


def test_every_frequent_word_has_a_vector_and_narratives_follow(spark, root_small, vectors):
    words = vectors[vectors.kind == "token"].set_index("token").vector
    due = vocabulary(spark, root_small).filter("count >= 5").toPandas().token
    assert set(words.index) == set(due) and words.index.is_unique and set(words.str.len()) == {100}
    texts = clean_text(spark, root_small).toPandas().set_index("SCASEID").clean_en
    for row in vectors[vectors.kind == "document"].itertuples():
        known = [words[t] for t in (texts[row.SCASEID] or "").split() if t in words.index]
        mean = np.mean(known, axis=0)
        assert np.allclose(row.vector, mean / np.linalg.norm(mean), atol=1e-5)

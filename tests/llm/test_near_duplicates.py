import random
from collections import defaultdict

from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups, with_parts


def plain_components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def shingles(text):
    words = (text or "").lower().split()
    return set(zip(*(words[i:] for i in range(5)))) or ({tuple(words)} if words else set())


def test_components_of_chains_and_stars(spark):
    rng = random.Random(6)
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    rng.shuffle(edges)
    out = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = plain_components({n for e in edges for n in e}, edges)
    assert {(r["node"], r["root"]) for r in out} == {(n, r) for n, r in want.items() if n != r}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    """A family of gradually edited copies, larger than one block is not needed to chain."""
    rng = random.Random(7)
    noise = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts, base = [], noise(120)
    for _ in range(150):
        if rng.random() < 0.3:
            base = noise(rng.randint(3, 200))
        else:
            base = list(base)
            for _ in range(rng.randint(0, 3)):
                base[rng.randrange(len(base))] = noise(1)[0]
        texts.append(" ".join(base))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = list(map(shingles, texts))
    linked = [(a, b) for a in range(150) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = plain_components(range(150), linked)
    out = near_duplicate_groups(docs).toPandas()
    assert dict(zip(out["doc_id"], out["component_id"])) == want
    assert out["n_shingles"].tolist() == [len(sets[i]) for i in out["doc_id"]]
    assert drop_near_duplicates(docs).count() == len(set(want.values())) == out["kept"].sum()


def test_odd_rows(odd_docs, no_docs):
    rows = defaultdict(list)
    for r in near_duplicate_groups(odd_docs).collect():
        rows[r["doc_id"]].append((r["n_shingles"], r["component_id"], r["kept"]))
    assert rows[2] == [(0, 2, True)] and rows[3] == [(0, 3, True)] and rows[None][0][1:] == (None, True)
    assert rows[1] == [(10, 1, True)] * 2 and rows[6] == [(11, 1, False)]
    left = drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == 6
    assert near_duplicate_groups(no_docs).count() == drop_near_duplicates(no_docs).count() == 0


def test_members_of_a_large_cluster_stay_spread(spark):
    members = spark.range(0, 1000, 1, 4).selectExpr("id digest", "if(id < 900, 0, id) cluster")
    got = with_parts(members, 100).withColumn("task", F.spark_partition_id())
    assert {(r.cluster == 0, r.parts) for r in got.collect()} == {(True, 9), (False, 1)}
    assert got.where("cluster = 0").select("task").distinct().count() == 4

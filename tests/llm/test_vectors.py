"""Vector operators against brute force on rows made up for these tests."""

import numpy as np
from pyspark.sql import functions as F

from coverwise.llm import embedding_dedup
from coverwise.llm.embedding_dedup import code_shape, near_duplicate_vectors
from coverwise.llm.exact_top_k import top_inner_products
from coverwise.llm.vectors import usable_vectors

NAN, INF = float("nan"), float("inf")


def clustered(rows, size, spread, seed=5):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, size))
    return centres[rng.integers(0, 12, rows)] + rng.normal(size=(rows, size)) * spread


def brute_groups(rows, threshold):
    good = {i: (label, np.array(v)) for i, label, v in rows
            if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: set() for i, _, _ in rows}
    for i, (label, a) in good.items():
        for j, (other, b) in good.items():
            if i != j and label == other and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= threshold:
                links[i].add(j)
    root = {i: i for i in links}
    changed = True
    while changed:
        best = {i: min([root[i], *(root[j] for j in near)]) for i, near in links.items()}
        changed, root = best != root, best
    return {i: (len(links[i]), root[i]) for i in links}


def test_near_duplicates(spark):
    vectors = clustered(300, 20, 0.12)
    rows = [(i, i % 2, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000 + i, 1, rows[1][2]) for i in range(5)]
    rows += [(2000, None, rows[1][2]), (2001, 1, None), (2002, 1, [0.0] * 20), (2003, 1, [NAN] + [1.0] * 19),
             (2004, 1, [INF] + [1.0] * 19), (2005, 1, [None] + [1.0] * 19), (2006, 1, [])]
    rows += [(3000 + i, 1, v) for i, v in enumerate([[1.0, 2.0], [2.0, 4.0], [1.0, 2.0], [5.0], [7.0], [-1.0], [1.0, 2.0, 0.0]])]
    table = spark.createDataFrame(rows, "id long, label int, items array<double>")
    got = {r.id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    expected = brute_groups(rows, 0.98)
    assert sum(n for n, _ in expected.values()) > 500
    assert got == expected
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_longer_codes_find_the_same_links(spark, monkeypatch):
    assert code_shape(50_000) == (4, 16)
    assert code_shape(10 ** 9)[1] == 30
    rows = [(i, 0, v.tolist()) for i, v in enumerate(clustered(300, 20, 0.12, seed=6))]
    monkeypatch.setattr(embedding_dedup, "LEAST_KEY", 24)
    table = spark.createDataFrame(rows, "id long, label int, items array<double>")
    got = {r.id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    assert got == brute_groups(rows, 0.98)


def test_top_products(spark):
    items = np.floor(clustered(260, 9, 0.5) * 16).astype(int)
    items[100:110] = items[0]  # ties
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "id long, items array<long>")
    for k, frame, rows in ((5, table, items), (4, table.where("id < 3"), items[:3])):
        got = {}
        for r in top_inner_products(frame, F.col("id") % 10 == 0, k).collect():
            got.setdefault(r.query_id, {})[r.rank] = (r.id, r.score)
        for query in range(0, len(rows), 10):
            best = sorted((-int(rows[query] @ v), i) for i, v in enumerate(rows) if i != query)[:k]
            assert got[query] == {at + 1: (i, -score) for at, (score, i) in enumerate(best)}
    plain = sorted(map(tuple, top_inner_products(table, F.col("id") % 10 == 0, 5).collect()))
    repeated = table.unionByName(table.where("id < 30")).unionByName(table.limit(3).withColumn("id", F.lit(None).cast("long")))
    assert sorted(map(tuple, top_inner_products(repeated, F.col("id") % 10 == 0, 5).collect())) == plain
    short = spark.createDataFrame([(1000 + i, [i]) for i in range(3)], "id long, items array<long>")
    mixed = sorted(map(tuple, top_inner_products(table.unionByName(short), F.col("id") % 10 == 0, 5).collect()))
    assert mixed == sorted([*plain, (1000, 1, 1001, 0), (1000, 2, 1002, 0)])
    assert top_inner_products(table.limit(0), F.col("id") % 10 == 0, 5).count() == 0


def test_usable(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, []), (3, [1.0, None]), (4, [NAN, 1.0]), (5, [1.0, -INF]), (6, [1.0]), (7, [0.0, 0.0])]
    table = spark.createDataFrame(rows, "id long, items array<double>")
    assert sorted(r.id for r in usable_vectors(table, F.col("items")).collect()) == [0, 6, 7]

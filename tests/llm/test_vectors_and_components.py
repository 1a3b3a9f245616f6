"""Connected components and near-duplicate vectors against brute force."""

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm import vector_dedup
from ledgerloom.llm.components import connected_components


def test_components_of_a_long_path_a_cycle_and_a_star(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(1, 2), (2, 3), (3, 1)] + [(900 - k, 900) for k in range(1, 40)]
    got = {r.id: r.component_id for r in connected_components(
        spark.createDataFrame(edges + [(5, 5)], "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys((1, 2, 3), 1),
                   **dict.fromkeys(range(861, 901), 861)}


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TILE", 64)  # several pivots and tiles for few rows
    random = np.random.default_rng(3)
    centres = random.normal(size=(30, 8))
    vectors = [*(centres[k % 30] * random.uniform(0.1, 9) + random.normal(size=8) * 0.22 for k in range(400)),
               *[centres[0]] * 20]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 8), (1003, [float("nan")] * 8), (1004, [1.0] * 7 + [None]),
           (1005, [float("inf")] * 8), (1006, [1.0, 2.0]), (None, rows[0][1]), rows[1]]
    table = spark.createDataFrame(rows + odd, "v long, e array<double>").withColumn("id", F.lit("clash"))
    got = vector_dedup.near_duplicates(table, "v", "e").collect()
    assert len(got) == len(rows) + len(odd)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    close = unit @ unit.T >= 0.95
    reach = close.copy()
    for _ in range(9):
        reach = reach @ reach
    expected = {k: (int(close[k].sum()) - 1, int(np.flatnonzero(reach[k])[0])) for k in range(len(vectors))}
    for r in got:
        links, component = expected.get(r.v, (0, r.v))
        if r.v is not None:
            assert (r.n_links, r.component_id, r.kept) == (links, component, r.v == component), r
        else:
            assert r.component_id is None and r.kept


def test_no_vectors(spark):
    assert vector_dedup.near_duplicates(spark.createDataFrame([], "v long, e array<float>"), "v", "e").count() == 0

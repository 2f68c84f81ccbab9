import numpy as np
import pytest

from martlet.llm import vectors
from martlet.llm.vectors import near_duplicate_vectors


def brute_force(rows):
    unit = {}
    for i, v in rows:
        good = v and all(x is not None and np.isfinite(x) for x in v) and any(v)
        unit[i] = np.array(v) / np.linalg.norm(v) if good else np.zeros(8)
    ids = sorted(unit)
    near = {a: [b for b in ids if b != a and unit[a] @ unit[b] >= 0.9] for a in ids}
    least = {i: i for i in ids}
    for _ in ids:
        least = {i: min([least[i], *(least[j] for j in near[i])]) for i in ids}
    return {i: (len(near[i]), least[i], least[i] == i) for i in ids}


@pytest.mark.parametrize(("rows_per_pivot", "block"), [(8192, 2048), (20, 7)])
def test_equals_brute_force(spark, monkeypatch, rows_per_pivot, block):
    monkeypatch.setattr(vectors, "ROWS_PER_PIVOT", rows_per_pivot)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * 0.28).tolist()) for i in range(180)]
    rows += [(200 + i, rows[5][1]) for i in range(5)] + [(210, [x * 3 for x in rows[5][1]])]
    rows += [(220, None), (221, []), (222, [0.0] * 8), (223, [float("nan")] * 8), (224, [1.0, None] * 4), (225, [1e200] * 8)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, copies string")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(df.repartition(3)).collect()}
    assert found == brute_force(rows)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []

"""Links and components against a comparison of all pairs."""

import numpy as np

from cinesift.llm.vector_dedup import near_equal_vectors, table_plan

SCHEMA = "vec_id long, embedding array<float>, label string, links long, id string"


def expected(rows, cosine):
    """Number of links and smallest id reached for each id, from all pairs."""
    ids = [r[0] for r in rows]
    x = np.array([r[1] for r in rows], np.float32).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (x @ x.T >= cosine) & (label[:, None] == label) & ~np.eye(len(rows), dtype=bool)
    low = np.array(ids)
    while True:
        new = np.minimum(low, np.where(linked, low, low.max()).min(1))
        if np.array_equal(new, low):
            return {i: (n, c) for i, n, c in zip(ids, linked.sum(1).tolist(), low.tolist())}
        low = new


def test_matches_all_pairs(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(400, 24))
    # Groups of one to six near-equal vectors, a crowd of them in several blocks, and copies.
    groups = np.repeat(base, rng.integers(1, 7, 400), axis=0)
    groups = groups + rng.normal(size=groups.shape) * 0.12
    crowd = rng.normal(size=24) + rng.normal(size=(1100, 24)) * 0.08
    vectors = np.concatenate([groups, crowd, crowd[:1].repeat(300, 0), groups[:50] * 3])
    rows = [(7 * i, v.tolist(), f"l{i % 2}", 1, "x") for i, v in enumerate(vectors)]
    found = near_equal_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    model = expected(rows, 0.93)
    assert len(found) == len(rows)
    differing = [r for r in found if (r["n_links"], r["component_id"]) != model[r["vec_id"]]]
    # A pair right at the bound may be missed once in 2,000.
    assert len(differing) <= 4
    assert all(r["kept"] == (r["component_id"] == r["vec_id"]) for r in found)


def test_odd_vectors_have_no_links(spark):
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0]]
    rows = [(i, v, "a") for i, v in enumerate(odd)] + [(10 + i, v, "a") for i, v in enumerate(odd)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], "a"), (23, [1.0, 1.0, 1.0], "a"), (None, [1.0, 1.0], "a")]
    # Equal but for the sign of zero, and one row twice.
    rows += [(31, [0.0, 2.0], "b"), (30, [-0.0, 2.0], "b"), (30, [-0.0, 2.0], "b")]
    found = near_equal_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    assert len(found) == len(rows)
    linked = {(r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in found if r["n_links"]}
    assert linked == {(30, 1, 30, True), (31, 1, 30, False)}
    assert all(r["kept"] and r["component_id"] == r["vec_id"] for r in found if not r["n_links"])


def test_empty_table(spark):
    assert near_equal_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).collect() == []


def test_more_tables_for_more_vectors():
    assert table_plan(1, 0.93, 0.9995)[1] == 8
    tables, planes = table_plan(1_000_000, 0.93, 0.9995)
    assert planes == 22 and 1 - (1 - (1 - np.arccos(0.93) / np.pi) ** planes) ** tables >= 0.9995

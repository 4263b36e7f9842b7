"""Vector links against all pairs, on vectors made up for the test."""

import numpy as np

from ledgerline.llm.components import components
from ledgerline.llm.vector_links import link_vectors


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 16))
    rows = np.concatenate([base + rng.standard_normal(base.shape) * s for s in (0, 0.02, 0.02, 0.1, 0.3)] + [base[:5], 2 * base[:5]])
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 15 + [float("inf")], [1.0, 2.0], [1.0, 2.0]]
    df = spark.createDataFrame(vectors + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    for block_rows in (4096, 50):
        got = {r["vec_id"]: r for r in link_vectors(df, block_rows=block_rows).collect()}
        found = np.array([got[i]["n_links"] for i in range(len(rows))])
        assert len(got) == len(vectors) + len(odd)
        assert (found <= links.sum(axis=1)).all() and found.sum() >= 0.95 * links.sum()
        assert all(got[i]["component_id"] <= i for i in got)
        assert [got[1000 + i]["n_links"] for i in range(8)] == [0] * 6 + [1, 1]
    assert link_vectors(df.limit(0)).count() == 0


def test_loose_pairs_are_found_beside_a_tight_group(spark):
    rng = np.random.default_rng(3)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    tight = unit(unit(rng.standard_normal((1, 64))) + 0.07 / 8 * rng.standard_normal((300, 64)))
    one, other = unit(rng.standard_normal((300, 64))), rng.standard_normal((300, 64))
    other = unit(other - (other * one).sum(axis=1, keepdims=True) * one)
    cosines = np.linspace(0.901, 0.93, 300)[:, None]
    rows = np.concatenate([tight, one, cosines * one + np.sqrt(1 - cosines**2) * other])
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    links = (rows @ rows.T >= 0.9).sum(axis=1) - 1
    for block_rows in (4096, 200):
        got = {r["vec_id"]: r for r in link_vectors(df, block_rows=block_rows).collect()}
        assert [got[i]["n_links"] for i in range(900)] == links.tolist()
        assert [got[i]["component_id"] for i in range(900)] == [0] * 300 + 2 * list(range(300, 600))


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 60), (60, 55), (7, 7)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {50: 50, 55: 50, 60: 50}

"""Whitening and near-duplicate search of made-up embeddings, against plain numpy versions."""

from __future__ import annotations

import numpy as np
import pytest

from funnelkit.llm import near_vectors
from funnelkit.llm.near_vectors import near_duplicate_vectors
from funnelkit.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, component string, links int"
#: Made-up rows that take no part: missing and non-finite entries, another length, nothing at all.
ODD = [None, [], [1.0, None, 0.0], [1.0, float("nan"), 0.0], [float("inf"), 0.0, 1.0], [1.0, 2.0]]


def table(spark, vectors, labels=None, ids=None):
    labels = [1] * len(vectors) if labels is None else labels
    ids = range(len(vectors)) if ids is None else ids
    rows = [(int(i), None if v is None else [x if x is None else float(x) for x in v], None if c is None else int(c), "x", 0)
            for i, v, c in zip(ids, vectors, labels, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


def families(units, labels, cosine):
    """Links and smallest reachable position of each vector, from all pairs."""
    hits = (units @ units.T >= cosine) & (labels[:, None] == labels[None]) & ~np.eye(len(units), dtype=bool)
    least = np.arange(len(units))
    for _ in range(len(units)):
        after = np.minimum(least, np.where(hits, least[None], len(units)).min(1))
        if (after == least).all():
            break
        least = after
    return hits.sum(1), least


def spread_out(seed: int, hot: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Families whose similarities lie around the limit, and ``hot`` copies of one vector with a fringe."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(150, 16))
    rows = np.repeat(base, rng.integers(1, 7, len(base)), axis=0)
    rows = rows + rng.normal(size=rows.shape) * 0.27
    near = base[0] + rng.normal(size=(hot, 16)) * 0.05
    fringe = base[0] + rng.normal(size=(hot // 4, 16)) * 0.3
    rows = rng.permutation(np.concatenate([rows, near, fringe])).astype(np.float32)
    return rows, rng.integers(0, 2, len(rows))


@pytest.mark.parametrize(
    ("hot", "recall", "block_rows", "dense"),
    [(0, 1.0, 8192, 24), (0, 0.999, 8192, 24), (900, 1.0, 8192, 24), (900, 1.0, 50, 24), (300, 1.0, 50, 10**9)],
)
def test_vector_families_match_brute_force(spark, monkeypatch, hot, recall, block_rows, dense):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(near_vectors, "DENSE", dense)
    vectors, labels = spread_out(4, hot)
    got = near_duplicate_vectors(table(spark, vectors, labels), recall=recall, cell_rows=32).toPandas()
    got = got.sort_values("vec_id")
    links, least = families(near_vectors.unit(vectors), labels, 0.93)
    assert links.sum() > 0
    if recall == 1:
        assert got["n_links"].tolist() == links.tolist()
        assert got["component_id"].tolist() == least.tolist()
    else:
        assert links.sum() >= got["n_links"].sum() >= 0.99 * links.sum()
        assert (got["n_links"] <= links).all()
    assert (got["kept"] == (got["vec_id"] == got["component_id"])).all()


def test_vectors_without_links(spark):
    vectors = [[1, 0, 0], [1, 0.1, 0], *ODD, [0, 0, 0], [1, 0, 0], [1, 0, 0], [0, 1, 0], [0, 1, 0]]
    labels = [1] * 9 + [None, 2, 3, 3]
    ids = [*range(12), 11]
    got = near_duplicate_vectors(table(spark, vectors, labels, ids)).collect()
    assert len(got) == 13
    assert {tuple(r) for r in got if r.n_links} == {(0, 1, 0, True), (1, 1, 0, False)}
    assert all(r.component_id == r.vec_id and r.kept for r in got if not r.n_links)
    assert near_duplicate_vectors(table(spark, [])).collect() == []
    assert near_duplicate_vectors(table(spark, ODD[:1])).collect() == [(0, 0, 0, True)]


def test_whitening_matches_plain_covariance(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 3)) * [3, 1, 0.3]).astype(np.float32)
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 200, axis=0)])
    got = whiten(table(spark, [*vectors, *ODD], ids=range(506))).toPandas()
    assert len(got) == 500 * 3 and set(got["vec_id"]) == set(range(500))

    x = np.floor(256 * vectors.astype(float)).astype(np.int64)
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(0)
    values, axes = np.linalg.eigh(np.cov(once.T, bias=True))
    assert set(got["n"]) == {n}
    assert got["identity_error"].max() < 1e-9 and got["identity_error"].nunique() == 1
    for k in range(3):
        part = got[got["component"] == k + 1].sort_values("vec_id")
        assert part["deviation"].tolist() == np.square(n * x - sums).sum(1).tolist()
        assert np.allclose(part["explained"], values[2 - k] / values.sum(), rtol=1e-9)
        plain = (x - sums / n) @ axes[:, 2 - k] / np.sqrt(values[2 - k])
        assert min(np.abs(part["whitened"] - plain).max(), np.abs(part["whitened"] + plain).max()) < 1e-9


def test_whitening_without_spread(spark):
    flat = whiten(table(spark, [[1, 2], [1, 2], [2, 2]])).toPandas()
    assert flat[flat["component"] == 2]["whitened"].isna().all() and flat["identity_error"].isna().all()
    assert flat[flat["component"] == 1]["whitened"].abs().tolist() == pytest.approx([1, 1, 1])
    assert whiten(table(spark, [])).collect() == [] == whiten(table(spark, ODD[:5])).collect()
    assert whiten(table(spark, [[3e38, 1], [-3e38, 1]])).filter("deviation is not null").count() == 0

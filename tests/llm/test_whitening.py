"""Whitened coordinates against a dense eigendecomposition of the same vectors."""

import math
from collections import defaultdict

import numpy as np
import pytest

from martsmith.llm import jobs, whitening
from tests.conftest import tables_dir


def plain_axes(vectors):
    """(grid vectors by row, distinct ones, their mean, eigenvalues, eigenvectors), largest first."""
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors], dtype=np.int64)
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    return x, distinct, values[::-1], axes[:, ::-1]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_coordinates_equal_a_dense_decomposition(spark, scale):
    folder = tables_dir(scale)
    rows = [r for r in jobs.table(spark, folder, "embeddings").collect()
            if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding)]
    x, distinct, values, axes = plain_axes([r.embedding for r in rows])
    n, sums = len(distinct), distinct.sum(axis=0)
    expected = defaultdict(list)
    for r, v in zip(rows, x):
        expected[r.vec_id].append((sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)),
                                   (v - sums / n) @ axes[:, :16] / np.sqrt(values[:16])))
    got = jobs.run_whiten_embeddings(spark, folder).collect()
    assert len(got) == 16 * len(rows)
    seen = defaultdict(list)
    for r in got:
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        seen[r.vec_id, r.component].append((r.deviation, abs(r.whitened)))
    for (vec_id, component), found in seen.items():
        wanted = sorted((d, abs(z[component - 1])) for d, z in expected[vec_id])
        assert [d for d, _ in sorted(found)] == [d for d, _ in wanted]
        assert [z for _, z in sorted(found)] == pytest.approx([z for _, z in wanted], abs=1e-7)


def test_rows_left_out_flat_directions_and_clashing_columns(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [float(i % 5), float(i % 3), 7.0]) for i in range(30)]
    odd = [(90, None), (91, []), (92, [1.0, None, 2.0]), (93, [nan, 1.0, 2.0]), (94, [inf, 1.0, 2.0]), (95, [1.0]), (96, [1e300, 0.0, 0.0])]
    df = spark.createDataFrame(rows + odd, "id int, deviation array<double>")
    found, learned = whitening.whiten(df.withColumnRenamed("deviation", "v").selectExpr("*", "'x' as whitened"), "v")
    assert learned.n == 15 and learned.axes.shape == (3, 2)
    assert sorted(r.id for r in found.collect()) == list(range(30))
    assert all(len(r.whitened) == 2 for r in found.collect())


def test_empty_table_and_single_vector(spark):
    empty = spark.createDataFrame([], "id int, v array<float>")
    assert whitening.whiten(empty, "v")[0].collect() == []
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id int, v array<float>")
    assert [(r.id, r.deviation, r.whitened) for r in whitening.whiten(one, "v")[0].orderBy("id").collect()] == [(1, 0, []), (2, 0, [])]


def test_deviations_beyond_64_bits_are_null():
    x, sums = np.array([[2**40, 0], [1, 0]]), np.array([2**40 + 1, 0])
    assert whitening.deviations(x, 2, sums) == [None, None]
    assert whitening.deviations(np.array([[3, 1]]), 2, np.array([4, 2])) == [4]


def test_few_vectors_are_summed_in_few_tasks(spark, monkeypatch):
    partitions, added_up = [], whitening.added_up

    def counted(blocks, *args):
        partitions.append(blocks.rdd.getNumPartitions())
        return added_up(blocks, *args)

    monkeypatch.setattr(whitening, "added_up", counted)
    df = spark.createDataFrame([(i, [float(i % 5), float(i % 3)]) for i in range(100)], "id int, v array<double>")
    whitening.whiten(df.repartition(20, "id"), "v")
    assert set(partitions) == {1}

"""The communication matrix: the law of its counts, and tables of any size."""

from collections import Counter
from math import comb

import numpy as np

from martsmith.llm import sharding


def test_counts_follow_the_hypergeometric_law():
    random = np.random.default_rng(3)
    draws = Counter(sharding.draw_count(7, 9, 6, random) for _ in range(20_000))
    for k in range(7):
        expected = comb(7, k) * comb(9, 6 - k) / comb(16, 6)
        assert abs(draws[k] / 20_000 - expected) < 5 * (expected / 20_000) ** 0.5 + 1e-3


def test_a_uniform_shuffle_of_small_tables():
    # Two blocks of two rows to two shards: a uniform shuffle sends (1, 1) in 4 of 6 cases.
    rows = [tuple(sharding.communication_matrix([2, 2], [2, 2], seed)[0]) for seed in range(3_000)]
    assert abs(Counter(rows)[1, 1] / 3_000 - 2 / 3) < 0.04


def test_fifty_billion_rows():
    blocks = [100_000_000] * 500
    sizes = sharding.shard_sizes(sum(blocks), 40)
    matrix = np.array(sharding.communication_matrix(blocks, sizes, 0))
    assert matrix.sum(axis=0).tolist() == sizes and matrix.sum(axis=1).tolist() == blocks
    spread = matrix.std() / (100_000_000 / 40 * (1 - 1 / 40)) ** 0.5
    assert 0.95 < spread < 1.05

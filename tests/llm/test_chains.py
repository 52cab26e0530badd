"""Probabilities along chains against the sum over all sequences of labels."""

from itertools import product

import numpy as np
import pytest

from journey.llm.chains import marginals


def every_sequence(evidence, step):
    sums = np.zeros(evidence.shape)
    for labels in product(range(len(step)), repeat=len(evidence)):
        weight = np.prod([evidence[i, y] for i, y in enumerate(labels)]) * np.prod([step[a, b] for a, b in zip(labels, labels[1:])])
        sums[np.arange(len(labels)), labels] += weight
    return sums / sums.sum(1, keepdims=True)


@pytest.mark.parametrize("parts", [[[7]], [[1], [4], [2]], [[3, 3, 1], [2], [1, 1]], [[5], [1, 5]]])
def test_marginals_equal_the_sum_over_all_sequences(parts):
    """``parts``: the chains, each in the parts that it is computed in."""
    rng = np.random.default_rng(len(parts))
    step, sizes = rng.random((3, 3)) + 0.05, [sum(p) for p in parts]
    evidence = rng.random((sum(sizes), 3)) ** 4
    want = np.concatenate([every_sequence(e, step) for e in np.split(evidence, np.cumsum(sizes)[:-1])])
    follows = np.array([i > 0 for p in parts for i in range(len(p))])
    got = marginals(evidence, np.array([n for p in parts for n in p]), step, follows)
    assert np.allclose(got, want)

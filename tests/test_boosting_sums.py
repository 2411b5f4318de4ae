"""Tests for the gradient and Hessian histograms used to find splits in boosted trees."""

from unittest.mock import Mock

import numpy as np

from tallyweir.models import boosting
from tallyweir.models.trees import BinnedBlock


def test_gradient_and_hessian_histograms_are_exact_with_one_pass_per_feature(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    bin_counts = np.array([2, 5, 3])
    bin_indices = rng.integers(bin_counts, size=(500, 3)).T.astype(np.uint8, order="C")
    block = BinnedBlock(0, bin_indices, rng.random(500), rng.random(500))
    tree = boosting._Tree(
        0,
        np.array([1, 2]),
        np.zeros(4, int),
        np.zeros(4),
        np.tile(np.arange(5) > 0, (4, 1)),
        1,
    )
    expected = np.zeros((2, 2, 8))
    for (node, feature1_bin, feature2_bin), label, weight in zip(
        bin_indices.T, block.labels, block.weights
    ):
        for histogram_index in (feature1_bin, 5 + feature2_bin):
            expected[:, node, histogram_index] += label * weight, weight
    numpy_spy = Mock(wraps=np, intp=np.intp)
    monkeypatch.setattr(boosting, "np", numpy_spy)
    (histograms,) = boosting._compute_histograms(
        [tree], bin_counts, 1.0, False, (block, np.zeros(500))
    )
    assert np.array_equal(histograms, expected)
    assert numpy_spy.bincount.call_count + numpy_spy.add.at.call_count == len(
        tree.offered
    )

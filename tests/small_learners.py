"""Lightweight learner configurations for tests of job logic rather than model quality."""

from dataclasses import replace

from tallyweir.models.learners import (
    GradientBoostingLearner,
    RandomForestLearner,
    LogisticLearner,
)

SMALL_HYPERPARAMS = {
    LogisticLearner: {"iterations": 30},
    RandomForestLearner: {"trees": 16, "depth": 7},
    GradientBoostingLearner: {"trees": 10, "rate": 0.3},
}


def shrink_learners(learners: dict) -> dict:
    """Return copies of the learners, keyed by name, with ``SMALL_HYPERPARAMS`` applied."""
    return {
        name: replace(learner, **SMALL_HYPERPARAMS.get(type(learner), {}))
        for name, learner in learners.items()
    }

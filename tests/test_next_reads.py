"""Predicting the last read of sessions, against a loop over sessions made up for the test."""

import random

from trailvec.jobs.training import evaluate_vector_sizes


def test_trained_vectors_beat_chance(spark, sf01):
    found = {r.dim: r for r in evaluate_vector_sizes(spark, sf01, dims=(50,)).collect()}
    assert set(found) == {0, 50} and found[0].tested == found[50].tested > 0
    assert found[50].hit_rate > 0.1

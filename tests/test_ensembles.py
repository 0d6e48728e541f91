"""Tests for stacking ensembles, their search procedure and related experiments."""

import inspect
import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from galeworks.operators import stacking
from galeworks.operators.learners import Learner
from galeworks.operators.stacking import (
    architecture_name,
)
from galeworks.plans.training.split import split_history


@pytest.fixture(scope="module")
def split(spark, mixed_data):
    return split_history(spark, mixed_data)


@pytest.fixture
def cached_at_once(monkeypatch):
    """Record the estimated total bytes cached by concurrent fits at the start of each fit."""
    active_sizes = []
    totals = []
    original_fit = Learner.fit

    def tracked_fit(learner, vectors, label):
        cached_bytes = vectors.count() * (
            140 + 4 * learner.trees if learner.kind == "forest" else 260
        )
        active_sizes.append(cached_bytes)
        totals.append(sum(active_sizes))
        model = original_fit(learner, vectors, label)
        active_sizes.remove(cached_bytes)
        return model

    monkeypatch.setattr(Learner, "fit", tracked_fit)
    return totals


def assert_nnls_optimal(predictions, target, weights):
    gradient = predictions.T @ (predictions @ weights - target)
    assert (
        min(weights) >= 0 and gradient.min() > -1e-8 and abs(gradient @ weights) < 1e-8
    )


def test_fits_are_batched_by_memory_budget():
    memory_by_fit = {"a": 1, "b": 30, "c": 6, "d": 4, "e": 3}
    assert stacking.batch_fits_by_memory(memory_by_fit, room=10) == [
        ["b"],
        ["c", "d"],
        ["e", "a"],
    ]
    assert stacking.batch_fits_by_memory(memory_by_fit, room=44) == [
        ["b", "c", "d", "e", "a"]
    ]


@pytest.mark.parametrize(
    "kinds",
    [
        ["squared"],
        ["squared", "squared"],
        ["squared", "linear"],
        ["absolute", "forest"],
    ],
)
def test_invalid_architectures_are_rejected(kinds):
    with pytest.raises(ValueError):
        architecture_name(kinds)

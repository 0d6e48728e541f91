"""Tests for ridge models and blends against reference implementations."""

import numpy as np
import pandas as pd
import pytest
from galeworks.plans.registry.evaluation import stack_weights
from galeworks.plans.training.split import temporal_folds, treatment_name
from tests import by_hand


@pytest.fixture(scope="module")
def rows(mixed_data):
    return by_hand.read_labelled_rows(mixed_data)


@pytest.fixture(scope="module")
def train_by_state(rows):
    return list(rows[rows["dataset_role"] == "train"].groupby("state"))


@pytest.mark.parametrize("months", [0, -3, 1.5, True, "12"])
def test_window_months_must_be_a_positive_integer(months):
    with pytest.raises(ValueError, match="positive whole number"):
        treatment_name(months)

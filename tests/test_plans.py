"""Tests for the physical plan properties that keep jobs efficient on large, skewed tables."""

import re

import pytest
from galeworks.plans.exploration.profiles import hour_profile
from galeworks.plans.gold.audit import gold_audit
from galeworks.plans.gold.features import history_features
from galeworks.sources.landed import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffle_keys(plan):
    """Return the partitioning column names of each hash shuffle in the plan."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*)\)", plan)
    ]


def test_features_deduplicate_map_side_and_never_partition_by_state_alone(
    spark, small_data, plan_of
):
    plan = plan_of(history_features(spark, small_data))
    assert shuffle_keys(plan) == [["state", "date"], ["state", "_block"]]
    assert "partial_min_by" in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("query", [gold_audit, hour_profile])
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, small_data, plan_of, query
):
    plan = plan_of(query(spark, small_data))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan)

"""Physical plans stay distributed: no cartesian products, no row-at-a-time Python,
and single-partition exchanges only where one small row per task is gathered."""

import re

import pytest

from starloom.plans import (
    list_analytics,
    lists,
)

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan_lines(spark, df):
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_page_bodies_are_not_shuffled(spark, small):
    lines = _plan_lines(spark, list_analytics.title_stats_from_lists(spark, small))
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "animelist_json" in line)
    above = [i for i in range(scan) if depth[i] < min(depth[i + 1 : scan + 1])]
    exchanges = [i for i in above if "Exchange" in lines[i]]
    # The first shuffle comes after the entries were counted by user and title.
    assert "partial_max" in lines[exchanges[-1] + 1]

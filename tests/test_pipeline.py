"""Gated publishing: checks, reruns and a rejected refresh."""

import tempfile

import pytest

from starloom.plans import quality, refresh


def test_prepublish_edges(spark):
    cases = [(0, 0, False), (5, 0, True), (99, 100, True), (98, 100, False), (200, 100, True), (7, None, True)]
    ledger = spark.createDataFrame([(f"t{i}", s) for i, (s, _, _) in enumerate(cases)], quality.LEDGER_DDL)
    live = spark.createDataFrame([(f"t{i}", l) for i, (_, l, _) in enumerate(cases) if l is not None], quality.LIVE_DDL)
    got = {r["table_name"]: r["passed"] for r in quality.prepublish_report(ledger, live).collect()}
    assert got == {f"t{i}": ok for i, (_, _, ok) in enumerate(cases)}


def test_reconciliation_edges(spark):
    cases = [(10, 10, True), (10, 9, False), (10, 11, False), (10, 0, False)]
    staged = spark.createDataFrame([(f"t{i}", s) for i, (s, _, _) in enumerate(cases)], "table_name string, staged_rows bigint")
    loaded = spark.createDataFrame([(f"t{i}", l) for i, (_, l, _) in enumerate(cases)], "table_name string, loaded_rows bigint")
    got = {r["table_name"]: r["passed"] for r in quality.reconciliation_report(staged, loaded).collect()}
    assert got == {f"t{i}": ok for i, (_, _, ok) in enumerate(cases)}

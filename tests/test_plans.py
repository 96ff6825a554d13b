"""Physical plan checks: no pair-producing joins, Python only where files are decoded, pushdown and pruning."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from landed import data_dir
from grantflow.plans import feeds, insights, loads, quality, reports

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "PythonUDF")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
DECODERS = {"unpack_archives_at", "read_org_workbooks_at", "read_project_workbooks_at", "load_archive_orgs_at"}
WRITERS = {"write_snapshot_at", "save_curated_tables_at", "write_report_bundle_at"}


def _jobs():
    out = []
    for module in (reports, feeds, quality, insights, loads):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if (name.endswith("_at") and fn.__module__ == module.__name__ and name not in WRITERS
                    and name not in ("topics_at", "ordered_calls_at")):
                out.append((name, fn))
    return out


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name,job", _jobs(), ids=[n for n, _ in _jobs()])
def test_no_pair_joins_and_python_only_in_decoders(spark, name, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert not [k for k in PAIR_JOINS if k in plan]
    python = [k for k in PYTHON_NODES if k in plan]
    assert bool(python) == (name in DECODERS), python


def test_country_selection_reaches_the_scan(spark):
    plan = plan_of(reports.country_summary_at(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "country" in line]
    assert scan and "In(country, [FJ,FM,KI,MH,NR,NZ,PG,PW,SB,TO,TV,UK,VU,WS])" in scan[0]
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "ecContribution" in line]
    assert schemas and all("netEcContribution" not in s and "role" not in s for s in schemas)


def test_feed_pages_are_parsed_once_and_pruned(spark):
    plan = plan_of(feeds.calls_table_at(spark, data_dir("sf0.001")))
    assert plan.count("from_json(") == 1
    assert "ReadSchema: struct<page_id:bigint,body:string>" in plan


def test_first_per_key_limits_before_the_shuffle(spark):
    plan = plan_of(feeds.calls_table_at(spark, data_dir("sf0.001")))
    tree = plan.split("\n\n")[0]
    exchange = tree.index("Exchange")
    # A group limit sits below the shuffle, so a hot key sends one row per task.
    assert "WindowGroupLimit" in tree[exchange:]


def test_summaries_do_not_expand_rows(spark):
    for job in (reports.org_summary_at, reports.country_summary_at, reports.all_orgs_summary_at):
        assert "Expand" not in plan_of(job(spark, data_dir("sf0.001")))

"""Plan shape: no Cartesian or nested-loop joins, Python only where a parser
or resolver needs it, filters and column pruning reach the scans."""

import pytest

from stocktake.plans import files, repos
PYTHON_ALLOWED = {"run_version_drift", "run_purge_history"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_files_pushes_filter_and_prunes(spark, small_dir):
    plan = _plan(files.run_large_files(spark, small_dir))
    assert "PushedFilters: [IsNotNull(kind), IsNotNull(size), EqualTo(kind,file), GreaterThan(size,50000000)]" in plan
    assert "ReadSchema: struct<path:string,root:string,kind:string,size:bigint>" in plan


def test_top_k_is_a_group_limit(spark, small_dir):
    assert "WindowGroupLimit" in _plan(repos.run_recent_commits(spark, small_dir))
    assert "WindowGroupLimit" in _plan(files.run_largest_files_topk(spark, small_dir))

"""Session setup: Python steps inside tasks work from any working directory."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from stocktake.session import build_session
from stocktake.plans import drift

spark = build_session("local[2]", "stocktake-cwd", **{"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": sys.argv[3]})
spark.sparkContext.setLogLevel("ERROR")
print("rows", drift.run_load_watchlists(spark, sys.argv[2]).count())
"""


def test_python_steps_run_outside_the_package_folder():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    elsewhere = tempfile.mkdtemp(prefix="stocktake-cwd-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, root, tables, os.path.join(elsewhere, "work")],
        cwd=elsewhere, env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "rows " in done.stdout


def test_command_line_lists_and_runs_a_job(spark, capsys):
    from stocktake.__main__ import jobs, main
    from stocktake.plans import drift

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "version_drift" in listed and "stale_environments" in listed and listed == list(jobs())
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="stocktake-cli-"), "drift")
    assert main(["version_drift", tables, out]) == 0
    written = spark.read.parquet(out)
    expected = drift.run_version_drift(spark, tables)
    assert written.columns == expected.columns
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0

"""The command line: listing, running a query, and refusing to overwrite an output."""

import os
import subprocess
import sys


def _run(*args):
    return subprocess.run(
        [sys.executable, "-m", "plushlake", *args],
        capture_output=True,
        text=True,
        timeout=600,
        cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
    )


def test_list_names_every_query():
    out = _run("list")
    assert out.returncode == 0
    names = out.stdout.split()
    assert "mart_daily_orders" in names and "page_transitions" in names and len(names) > 80


def test_query_writes_once_and_never_overwrites(spark, sf001, scratch):
    target = os.path.join(scratch, "exit_pages")
    first = _run("query", "exit_pages", "--source", sf001, "--out", target)
    assert first.returncode == 0, first.stderr[-2000:]
    assert spark.read.parquet(target).count() > 0
    second = _run("query", "exit_pages", "--source", sf001, "--out", target)
    assert second.returncode != 0


def test_refresh_reports_failed_checks(sf001, scratch):
    out = _run("refresh", "--source", sf001, "--archive", f"{scratch}/a", "--warehouse", f"{scratch}/w", "--run-time", "2015-03-20T08:00")
    assert out.returncode == 1, out.stderr[-2000:]
    assert "mart_daily_orders" in out.stdout

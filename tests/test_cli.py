"""The command line runs a job and writes its result."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow.parquet as pq

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_cli_writes_a_job_result(data_root, scratch_dir):
    out = os.path.join(scratch_dir, "dim")
    subprocess.run([sys.executable, "-m", "cinelake", "dim_languages", os.path.join(data_root, "sf0.001"),
                    "--master", "local[2]", "--out", out], cwd=ROOT, check=True, timeout=600,
                   capture_output=True)
    assert pq.read_table(out).num_rows > 0


def test_cli_loads_silver(data_root, scratch_dir):
    out = os.path.join(scratch_dir, "silver")
    done = subprocess.run([sys.executable, "-m", "cinelake", "load_silver", os.path.join(data_root, "sf0.001"),
                           "--master", "local[2]", "--param", "entity=movies", "--param", f"path={out}"],
                          cwd=ROOT, check=True, timeout=600, capture_output=True, text=True)
    rows = pq.read_table(out).num_rows
    assert rows > 0 and f"load_silver: {rows}" in done.stdout


def test_cli_lists_jobs():
    done = subprocess.run([sys.executable, "-m", "cinelake", "--list"], cwd=ROOT, check=True,
                          timeout=120, capture_output=True, text=True)
    assert "fct_top_content" in done.stdout.split()

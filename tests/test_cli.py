"""The command-line runner lists the jobs and writes a job's result."""

import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def test_runner_writes_a_result(spark, data_root, tmp_path):
    out = tmp_path / "out"
    subprocess.run([sys.executable, "-m", "tickerpulse", "bucket_totals", str(data_root / "sf0.001"), str(out),
                    "--master", "local[2]"], cwd=ROOT, check=True, capture_output=True, timeout=600)
    assert spark.read.parquet(str(out)).count() > 0

"""Executors need not have the package: Python functions reach them with their code."""

from __future__ import annotations

import os
import subprocess
import sys

JOB = """
import sys
sys.path.append(sys.argv[1])
from quarry.session import build_session
from quarry.operators import sequences
sys.path.pop()
spark = build_session("local[2]", 2)

def importable(_):
    import importlib.util
    return [importlib.util.find_spec("quarry") is not None]

assert spark.sparkContext.parallelize([1], 1).mapPartitions(importable).collect() == [False]
series = spark.createDataFrame([(1, i, v) for i, v in enumerate([0, 0, 6, 0, 4, 4])], "s int, pos int, v int")
print("runs", sequences.run_lengths(series, "s", "pos", "v").count())
print("largest", sequences.max_after_marker(series, "s", "pos", "v").first()["v"])
"""


def test_series_on_workers_without_the_package(tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and os.path.abspath(p) != repo]
    done = subprocess.run([sys.executable, "-c", JOB, repo], cwd=tmp_path, capture_output=True, text=True, timeout=300,
                          env={**os.environ, "PYTHONPATH": os.pathsep.join(paths)})
    assert "runs 4" in done.stdout and "largest 6" in done.stdout, done.stderr[-2000:]

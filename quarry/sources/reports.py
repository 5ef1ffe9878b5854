"""Writing a set of named reports, each to its own folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import write_report


def export_named(spark: SparkSession, reports: Mapping[str, DataFrame], out: str,
                 names: Sequence[str] | None = None, fmt: str = "csv",
                 parallel: int = 4) -> DataFrame:
    """Write each named report (all by default) to ``out/<name>`` as ``csv`` (with a
    header line), ``json`` or ``xml``, replacing earlier output; return
    ``report, row_count``. Rows are counted as they are written.

    The reports are independent, so up to ``parallel`` of them run as concurrent
    Spark jobs sharing the cluster.
    """
    chosen = list(names or reports)
    unknown = [n for n in chosen if n not in reports]
    if unknown:
        raise ValueError(f"unknown report(s): {', '.join(unknown)}")

    def export(name: str) -> tuple[str, int]:
        written = Observation()
        write_report(reports[name].observe(written, F.count(F.lit(1)).alias("rows")), f"{out.rstrip('/')}/{name}", fmt)
        return name, written.get["rows"]

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(chosen)))) as pool:
        counts = list(pool.map(export, chosen))
    return spark.createDataFrame(counts, "report string, row_count bigint")

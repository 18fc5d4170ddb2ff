"""The report build: stored matchup results in, display cells out, split by scope.

Reads the matchup table written by the aggregation, computes difference and
volume cells for every scope in one job each, and writes them partitioned by
scope (the all-time scope lands in the null partition), plus the era list
used for navigation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivalry.operators import report as R
from rivalry.operators.dims import list_eras
from rivalry.sources import store

BUILD_COLUMNS = [
    "significant_version",
    "version_name",
    "release_date",
    "chara_name",
    "chara_name_opp",
    "matchup_diff",
    "n_games",
    "label",
    "color",
]


@dataclass(frozen=True)
class ReportOutputs:
    diff_cells: str
    volume_cells: str
    eras: str


def outputs_under(folder: str) -> ReportOutputs:
    folder = folder.rstrip("/")
    return ReportOutputs(f"{folder}/diff_cells", f"{folder}/volume_cells", f"{folder}/eras")


def report_cells(diffs: DataFrame, releases: DataFrame) -> DataFrame:
    """Difference cells of every scope with the release that opens the scope."""
    cells = R.heatmap_diff_cells(diffs)
    return R.attach_release(cells, releases).select(*BUILD_COLUMNS, "summary")


def build_report(diffs: DataFrame, releases: DataFrame, out_folder: str) -> DataFrame:
    """Write the report tables and return the difference cells, read back.

    ``diffs`` is the stored matchup table; the match store isn't read.
    """
    spark = diffs.sparkSession
    out = outputs_under(out_folder)
    store.write_table(report_cells(diffs, releases), out.diff_cells, ["significant_version"])
    store.write_table(R.heatmap_volume_cells(diffs), out.volume_cells, ["significant_version"])
    store.write_table(list_eras(releases), out.eras)
    back = spark.read.parquet(out.diff_cells)
    return back.select(
        F.col("significant_version").cast("string").alias("significant_version"),
        *[c for c in BUILD_COLUMNS if c != "significant_version"],
    )

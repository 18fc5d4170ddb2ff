"""Release-dimension, report and entry-point jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivalry.operators import dims
from rivalry.operators import matchups as M
from rivalry.operators import report as R
from rivalry.plans import aggregate as A
from rivalry.plans import publish
from rivalry.plans import report as P
from rivalry.schemas import MATCHUP_SCHEMA
from rivalry.session import fixed_folder, materialize, run_folder
from rivalry.sources.tables import Tables
from rivalry.sources.versions import TableSet

# The character dimension bounds the pivot's column count.


def _diffs(t: Tables) -> DataFrame:
    return M.matchup_diffs(t.replays(), t.releases(), t.fighters())


def load_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The release dimension with fixed types and empty notes as null."""
    return Tables(spark, tables_dir).releases()


def assign_eras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every release with the balance era it belongs to."""
    return dims.assign_eras(Tables(spark, tables_dir).releases())


def list_eras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Era-opening releases for navigation."""
    return dims.list_eras(Tables(spark, tables_dir).releases())


def report_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names, rounded difference and count per scope."""
    return R.report_table(_diffs(Tables(spark, tables_dir)))


def scope_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour-scale bounds per scope."""
    return R.scope_extremes(_diffs(Tables(spark, tables_dir)))


def matrix_axis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted matrix labels per scope."""
    return R.matrix_axis(_diffs(Tables(spark, tables_dir)))


def dense_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full square per scope with each cell's state."""
    # The axis (twice) and the cells all read the scores: stage them
    # (scopes x characters^2 rows) so the store is scanned once.
    return R.dense_grid(materialize(_diffs(Tables(spark, tables_dir))))


def volume_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The game-count chart of each scope, ready to draw."""
    return R.volume_grid(materialize(_diffs(Tables(spark, tables_dir))))


def _fighter_names(t: Tables) -> list[str]:
    """Sorted character names: the pivot's column axis, a small bounded dimension."""
    fighters = t.fighters().select("chara_name").distinct()
    return [r.chara_name for r in fighters.orderBy("chara_name").collect()]


def pivot_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide matrix of matchup scores, one column per character name."""
    t = Tables(spark, tables_dir)
    return R.pivot_matrix(_diffs(t), _fighter_names(t))


def volume_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide matrix of game counts, one column per character name (the volume heat map's data)."""
    t = Tables(spark, tables_dir)
    return R.pivot_matrix(_diffs(t), _fighter_names(t), value="n_games")


def heatmap_diff_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Difference cells with label, colour and summary."""
    return R.heatmap_diff_cells(_diffs(Tables(spark, tables_dir)))


def heatmap_volume_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game-count cells with label and colour."""
    return R.heatmap_volume_cells(_diffs(Tables(spark, tables_dir)))


def select_scope(spark: SparkSession, tables_dir: str, era: str | None = None) -> DataFrame:
    """Matchup rows of one scope; all time by default."""
    return R.select_scope(_diffs(Tables(spark, tables_dir)), era)


def aggregate_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly aggregation into a fresh run folder; returns the stored matchup table."""
    t = Tables(spark, tables_dir)
    out = run_folder(spark, "aggregate")
    return A.aggregate_run(spark, t.path("replays"), t.path("releases"), t.path("fighters"), out)


def results_set(spark: SparkSession, place: str | None = None) -> TableSet:
    """The published result tables; by default in the shared folder, where every run finds them."""
    return TableSet(spark, place or fixed_folder(spark, "results"))


def publish_results(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Publish the nightly aggregates, and count what each published table holds."""
    t = Tables(spark, tables_dir)
    results = results_set(spark, place)
    publish.publish_results(results, t.replays(), t.releases(), t.fighters())
    return publish.published_facts(results)


def build_report(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Build the report from published results.

    With ``place`` the set published there is used as it is, without reading
    the match store; otherwise the aggregates are made first, in a new set.
    """
    t = Tables(spark, tables_dir)
    results = TableSet(spark, place or run_folder(spark, "aggregate"))
    if not place:
        publish.publish_results(results, t.replays(), t.releases(), t.fighters())
    diffs = results.read("matchup_diffs", MATCHUP_SCHEMA)
    return P.build_report(diffs, t.releases(), run_folder(spark, "report"))

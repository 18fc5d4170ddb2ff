"""The nightly aggregation: store and dimensions in, three result tables out.

One run reads the whole match store once with the fixed widened schema:
grouping sets over that single scan give the partial counts of all three
results, and the weekly volume, era volume and matchup tables are replaced
from that small summary.  Rerunning on the same
input rewrites the same three tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from rivalry.functions.time import year_week
from rivalry.operators import matchups as M
from rivalry.operators.qualify import attach_versions, is_decisive, is_qualified
from rivalry.schemas import MATCHUP_SCHEMA
from rivalry.session import use_utc
from rivalry.sources import store
from rivalry.sources.tables import read_fighters, read_releases, scan_matches


@dataclass(frozen=True)
class AggregateOutputs:
    weekly_volume: str
    era_volume: str
    matchup_diffs: str


def outputs_under(folder: str) -> AggregateOutputs:
    folder = folder.rstrip("/")
    return AggregateOutputs(
        f"{folder}/weekly_volume", f"{folder}/era_volume", f"{folder}/matchup_diffs"
    )


def nightly_summary(matches: DataFrame, releases: DataFrame) -> DataFrame:
    """One pass over the store producing the partial counts of all three tables.

    Grouping sets over a single scan give (year, week) counts of every row,
    (era) counts of qualified rows, and (era, p1 character, p2 character,
    winner) counts of decisive qualified rows; ``part`` tells them apart.
    Each task aggregates before the shuffle, so the output is small.
    """
    tagged = attach_versions(matches, releases, "left").select(
        *year_week("battle_at"),
        M.ERA,
        is_qualified().alias("qualified"),
        (is_qualified() & F.coalesce(is_decisive(), F.lit(False))).alias("decided"),
        "p1_chara_id",
        "p2_chara_id",
        "winner",
    )
    keys = ["year", "week", "qualified", "decided", M.ERA, "p1_chara_id", "p2_chara_id", "winner"]
    sets = [["year", "week"], ["qualified", M.ERA], ["decided", M.ERA, "p1_chara_id", "p2_chara_id", "winner"]]
    g = tagged.groupingSets(sets, *keys).agg(
        F.count(F.lit(1)).alias("n"),
        (F.grouping("year") == 0).alias("_weekly"),
        (F.grouping("qualified") == 0).alias("_era"),
    )
    part = F.when(F.col("_weekly"), F.lit("weekly")).when(F.col("_era"), F.lit("era")).otherwise(F.lit("pairs"))
    keep = (
        (part == "weekly")
        | ((part == "era") & F.col("qualified"))
        | ((part == "pairs") & F.col("decided"))
    )
    return g.withColumn("part", part).where(keep).drop("_weekly", "_era", "qualified", "decided")


def aggregate_run(
    spark: SparkSession, store_path: str, releases_path: str, fighters_path: str, out_folder: str
) -> DataFrame:
    """Run the aggregation and return the stored matchup table, read back.

    The store is scanned once: the grouping-set summary is written to the
    output folder and the three result tables are derived from it.
    """
    use_utc(spark)
    matches = scan_matches(spark, store_path)
    releases = read_releases(spark, releases_path)
    fighters = read_fighters(spark, fighters_path)
    out = outputs_under(out_folder)

    summary_path = f"{out_folder.rstrip('/')}/summary"
    store.write_table(nightly_summary(matches, releases), summary_path)
    for name, table in result_tables(spark.read.parquet(summary_path), fighters).items():
        store.write_table(table, getattr(out, name))
    return store.read_table(spark, out.matchup_diffs, MATCHUP_SCHEMA)


def result_tables(summary: DataFrame, fighters: DataFrame) -> dict[str, DataFrame]:
    """The three result tables by name, derived from a stored ``nightly_summary``."""
    weekly = summary.where(F.col("part") == "weekly").select("year", "week", F.col("n").alias("n_games"))
    era = summary.where(F.col("part") == "era").select(M.ERA, F.col("n").alias("n_games_for_version"))
    counts = summary.where(F.col("part") == "pairs").select(M.ERA, "p1_chara_id", "p2_chara_id", "winner", "n")
    return {
        "weekly_volume": weekly.orderBy("year", "week"),
        "era_volume": era,
        "matchup_diffs": M.matchups_checked(counts, fighters),
    }

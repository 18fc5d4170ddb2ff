"""Publishing the nightly aggregates: one place, switched to a new set of tables in one step."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivalry.plans.aggregate import nightly_summary, result_tables
from rivalry.schemas import RESULT_SCHEMAS
from rivalry.session import materialize
from rivalry.sources.versions import TableSet


def publish_results(results: TableSet, matches: DataFrame, releases: DataFrame, fighters: DataFrame) -> None:
    """Aggregate the match store in one scan and publish ``weekly_volume``, ``era_volume`` and ``matchup_diffs``.

    The three tables change together once all are written; a run that fails
    before that leaves readers with the old ones.
    """
    tables = result_tables(materialize(nightly_summary(matches, releases)), fighters)
    results.commit(replace={name: results.write(table, name) for name, table in tables.items()})


def published_facts(results: TableSet) -> DataFrame:
    """One row per published table: its rows and the sum of its game counts, read back from its place."""
    games = {"weekly_volume": "n_games", "era_volume": "n_games_for_version", "matchup_diffs": "n_games"}
    facts = [
        results.read(name, RESULT_SCHEMAS[name]).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(F.sum(column), F.lit(0)).cast("long").alias("n_games"),
        )
        for name, column in games.items()
    ]
    return reduce(DataFrame.unionByName, facts)

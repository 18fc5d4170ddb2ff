"""Structured Streaming jobs over the feed, read as its files arrive.

Every job here reads the fetch table as a file stream, keeps its progress in a
checkpoint folder, runs until it has caught up with the feed and then stops.
Running it again reads the files added since, each once, so a page that is
fetched again later arrives too, however old its cursor.

* :func:`ingest_feed_stream` appends decoded records to a Parquet folder of
  its own (the file sink's log makes each micro-batch land exactly once) and
  writes bad pages to a quarantine folder without stopping the stream.
* The aggregate streams keep their counts in Spark's checkpointed state
  store and rewrite a small result table after each micro-batch, so late
  records update the week or pair they belong to and a restart neither loses
  nor double-counts a fetch.  Their state is bounded by the number of weeks,
  pairs or hours, not by the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.functions.time import hour_start, year_week
from rivalry.operators import matchups as M
from rivalry.operators.qualify import is_decisive, qualify_matches
from rivalry.schemas import STORE_SCHEMA
from rivalry.sources import feed
from rivalry.sources.feed_source import FEED_SCHEMA_DDL


def feed_stream(spark: SparkSession, feed_path: str, **options) -> DataFrame:
    """The fetches of a Parquet file or folder as a stream of its files."""
    path = feed_path.rstrip("/")
    # Written as a pattern, since a stream's plain path cannot name a single file.
    return spark.readStream.schema(FEED_SCHEMA_DDL).options(**options).parquet(f"{path[:-1]}[{path[-1]}]")


def _run_until_caught_up(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def ingest_feed_stream(
    spark: SparkSession, feed_path: str, out_path: str, quarantine_path: str, checkpoint: str, **options
) -> DataFrame:
    """Catch the store folder ``out_path`` up with the feed; returns its rows."""
    pages = feed_stream(spark, feed_path, **options)
    records = feed.tag_page(feed.page_records(pages, carry=("cursor",)))
    q_rows = (
        records.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", f"{checkpoint}/records")
        .option("compression", "zstd")
        .trigger(availableNow=True)
        .start()
    )
    q_bad = (
        feed.quarantine_bad_pages(pages)
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    _run_until_caught_up([q_rows, q_bad])
    return spark.read.schema(STORE_SCHEMA).parquet(out_path)


def _replace_table(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _complete_to_table(agg: DataFrame, table_path: str, checkpoint: str):
    return (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_replace_table(table_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def weekly_counts(records: DataFrame) -> DataFrame:
    """Records per calendar year and ISO week; records without a time are left out."""
    return (
        records.where(F.col("battle_at").isNotNull())
        .groupBy(*year_week("battle_at"))
        .agg(F.count(F.lit(1)).alias("n_games"))
    )


def streaming_weekly_volume(
    spark: SparkSession, feed_path: str, table_path: str, checkpoint: str, **options
) -> DataFrame:
    """Keep weekly record counts of the feed current; returns the result table."""
    records = feed.page_records(feed_stream(spark, feed_path, **options), carry=("cursor",))
    _run_until_caught_up([_complete_to_table(weekly_counts(records), table_path, checkpoint)])
    return spark.read.parquet(table_path)


def pair_counts(records: DataFrame, releases: DataFrame) -> DataFrame:
    """Per era and ordered pair: wins and losses of decisive qualified records."""
    q = qualify_matches(records, releases).where(is_decisive())
    counts = q.select(M.ERA, "p1_chara_id", "p2_chara_id", "winner", F.lit(1).cast("long").alias("n"))
    return (
        M.orient_counts(counts)
        .groupBy(M.ERA, "chara_id", "chara_id_opp")
        .agg(F.sum("w").alias("n_wins"), F.sum("l").alias("n_losses"))
    )


def streaming_matchup_counts(
    spark: SparkSession, feed_path: str, releases: DataFrame, table_path: str, checkpoint: str, **options
) -> DataFrame:
    """Keep per-era pair win and loss counts of the feed current; returns the result table."""
    records = feed.page_records(feed_stream(spark, feed_path, **options), carry=("cursor",))
    _run_until_caught_up([_complete_to_table(pair_counts(records, releases), table_path, checkpoint)])
    return spark.read.parquet(table_path)


def health_counts(pages: DataFrame) -> DataFrame:
    """Per UTC hour of cursor time: fetches, failed fetches and records."""
    c = feed.classify_pages(pages)
    objects = F.size(
        F.filter(F.col("_page_array"), lambda e: F.startswith(F.schema_of_variant(e), F.lit("OBJECT")))
    )
    n_records = F.when(F.col("reason").isNull(), objects).otherwise(F.lit(0))
    return c.groupBy(hour_start("cursor").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(F.col("reason").isNotNull()).alias("n_failed"),
        F.sum(n_records.cast("long")).alias("n_records"),
    )


def feed_health_stream(
    spark: SparkSession, feed_path: str, table_path: str, checkpoint: str, **options
) -> DataFrame:
    """Keep hourly feed health counts current; returns the result table."""
    pages = feed_stream(spark, feed_path, **options)
    _run_until_caught_up([_complete_to_table(health_counts(pages), table_path, checkpoint)])
    return spark.read.parquet(table_path)

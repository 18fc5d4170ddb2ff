"""Readers for the match store and the dimension tables.

Every reader applies a fixed schema; nothing is inferred from data, so a
scan over thousands of store files never samples them and integer widths
that differ between files are widened to one type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.schemas import (
    FEED_PAGES_SCHEMA,
    FIGHTERS_SCHEMA,
    RELEASES_SCHEMA,
    STORE_SCHEMA,
    TIERS_SCHEMA,
)


def scan_matches(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet match store (a file or a folder of files) as one table.

    The explicit widest schema makes files whose integer columns were written
    as int32 and files written as int64 read together; inference and
    ``mergeSchema`` both reject that mix.
    """
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def scan_widened(spark: SparkSession, path: str, schema=STORE_SCHEMA) -> DataFrame:
    """Scan Parquet files under ``path`` with ``schema``, widening integers."""
    return spark.read.schema(schema).parquet(path)


def _typed(field) -> F.Column:
    """A CSV value as the field's type; an unreadable one fails the read, whatever the session's cast mode."""
    text, kind = F.col(field.name), field.dataType.simpleString()
    if kind == "string":
        return text
    value, given = F.trim(text).try_cast(kind), F.trim(text) != ""
    wrong = F.raise_error(F.concat(F.lit(f"{field.name} is not a {kind}: "), text))
    return F.when(given & value.isNull(), wrong.cast(kind)).otherwise(value)


def _read_dimension(spark: SparkSession, path: str, schema) -> DataFrame:
    if path.endswith(".csv"):
        # Read as text, so that names keep their blanks; only values of other types are trimmed.
        text = ", ".join(f"{f.name} string" for f in schema.fields)
        rows = spark.read.schema(text).option("header", True).option("mode", "FAILFAST").csv(path)
        return rows.select([_typed(f).alias(f.name) for f in schema.fields])
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def blank_to_null(column: str):
    """An empty string becomes null; anything else is kept as is."""
    return F.nullif(F.col(column), F.lit(""))


def read_releases(spark: SparkSession, path: str) -> DataFrame:
    """Read the release dimension with fixed types.

    Accepts Parquet or CSV.  In CSV, numbers padded with blanks read as their
    value (not null) and any unreadable value fails the read.  Empty
    ``patch_notes`` become null; ``version_name`` is kept as written.
    """
    df = _read_dimension(spark, path, RELEASES_SCHEMA)
    return df.withColumn("patch_notes", blank_to_null("patch_notes"))


def read_fighters(spark: SparkSession, path: str) -> DataFrame:
    """Read the character lookup ``(chara_id, chara_name)``."""
    return _read_dimension(spark, path, FIGHTERS_SCHEMA)


def read_tiers(spark: SparkSession, path: str) -> DataFrame:
    """Read the rank tier lookup ``(rank_id, rank_name)``."""
    return _read_dimension(spark, path, TIERS_SCHEMA)


def read_feed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read stored feed fetches ``(fetch_id, cursor, fetched_at, status, body)``."""
    return spark.read.schema(FEED_PAGES_SCHEMA).parquet(path)


class Tables:
    """The project's tables, found as ``<name>.parquet`` in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def replays(self) -> DataFrame:
        return scan_matches(self.spark, self.path("replays"))

    def releases(self) -> DataFrame:
        return read_releases(self.spark, self.path("releases"))

    def fighters(self) -> DataFrame:
        return read_fighters(self.spark, self.path("fighters"))

    def tiers(self) -> DataFrame:
        return read_tiers(self.spark, self.path("tiers"))

    def feed_pages(self) -> DataFrame:
        return read_feed_pages(self.spark, self.path("feed_pages"))

"""Writers for the match store and result tables.

The store is an append-only folder of zstd Parquet files; result tables are
replaced whole on each run.  Readers of either use the fixed schemas in
:mod:`rivalry.schemas`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivalry.schemas import STORE_COLUMNS

DEFAULT_ROWS_PER_FILE = 1_000_000
# Level 22 writes ~75x slower than level 3 for a few percent smaller files.
ZSTD_LEVEL = 3


def write_matches(
    df: DataFrame,
    path: str,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    level: int = ZSTD_LEVEL,
    mode: str = "append",
) -> None:
    """Append match rows to the store as zstd Parquet, at most ``rows_per_file`` per file."""
    (
        df.select(*STORE_COLUMNS)
        .write.mode(mode)
        .option("compression", "zstd")
        .option("parquet.compression.codec.zstd.level", str(level))
        .option("maxRecordsPerFile", rows_per_file)
        .parquet(path)
    )


def append_batches(*batches: DataFrame) -> DataFrame:
    """Union same-schema batches by column name, keeping every row (duplicates too)."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a result table (optionally split into one folder per key value)."""
    w = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read back a stored result table."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)

"""Release dimension: balance eras and thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def mark_eras(releases: DataFrame) -> DataFrame:
    """Add ``era_marker``: the version as a string on releases that open an era."""
    return releases.withColumn(
        "era_marker",
        F.when(F.col("significant_balance_update"), F.col("game_version").cast("string")),
    )


def assign_eras(releases: DataFrame) -> DataFrame:
    """Give every release the era it belongs to.

    The era is the version string of the latest era-opening release dated on
    or before it, whatever their order in the file or by id; of several
    openers on one day, the largest version.  Null when no such release
    precedes it, and for a release without a date.  Returns ``game_version,
    release_date, significant_version, significant_rank``.

    The window has no partition key, which is right here: the release
    dimension is a few dozen rows and never grows with the match data.
    """
    by_date = Window.orderBy(F.col("release_date").asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    opens = F.col("era_marker").isNotNull() & F.col("release_date").isNotNull()
    opener = F.max(F.when(opens, F.struct("release_date", "game_version", "era_marker"))).over(by_date)
    return mark_eras(releases).select(
        "game_version",
        "release_date",
        opener["era_marker"].alias("significant_version"),
        "significant_rank",
    )


def list_eras(releases: DataFrame) -> DataFrame:
    """Releases that open an era, for navigation, sorted by era string."""
    return (
        releases.where(F.col("significant_balance_update") & F.col("game_version").isNotNull())
        .select(
            F.col("game_version").cast("string").alias("significant_version"),
            "version_name",
            "release_date",
        )
        .dropDuplicates(["significant_version", "version_name"])
        .orderBy("significant_version")
    )


def era_openers(releases: DataFrame) -> DataFrame:
    """Each era with the release date and name of the release that opens it."""
    return releases.where(F.col("significant_balance_update")).select(
        F.col("game_version").cast("string").alias("significant_version"),
        F.col("release_date").alias("era_start"),
        "version_name",
    )

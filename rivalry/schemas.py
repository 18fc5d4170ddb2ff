"""Fixed schemas of the match store, the feed and the dimensions.

Every read of the store uses the widest integer type per column, so files
written by older ingests (narrower integers) and newer ones scan as one table.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()

# Per-player columns, in stored order; the store repeats them for p1_ and p2_.
PLAYER_FIELDS: list[tuple[str, T.DataType]] = [
    ("area_id", _INT),
    ("chara_id", _INT),
    ("lang", _STR),
    ("name", _STR),
    ("polaris_id", _STR),
    ("power", _LONG),
    ("rank", _LONG),
    ("rating_before", _LONG),
    ("rating_change", _LONG),
    ("region_id", _INT),
    ("rounds", _INT),
    ("user_id", _LONG),
]

# Match-level columns, in stored order.
MATCH_HEAD_FIELDS: list[tuple[str, T.DataType]] = [
    ("battle_at", _LONG),
    ("battle_id", _STR),
    ("battle_type", _INT),
    ("game_version", _LONG),
    ("stage_id", _LONG),
    ("winner", _INT),
]

RECORD_FIELDS: list[tuple[str, T.DataType]] = (
    MATCH_HEAD_FIELDS
    + [(f"p1_{n}", t) for n, t in PLAYER_FIELDS]
    + [(f"p2_{n}", t) for n, t in PLAYER_FIELDS]
)
"""The 30 columns a feed record carries."""

RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS])

STORE_SCHEMA = T.StructType(list(RECORD_SCHEMA.fields) + [T.StructField("page", _LONG, True)])
"""The 31 stored columns: the record plus the page cursor it was fetched from."""

STORE_COLUMNS: list[str] = [f.name for f in STORE_SCHEMA.fields]
RECORD_COLUMNS: list[str] = [f.name for f in RECORD_SCHEMA.fields]

RELEASES_SCHEMA = T.StructType(
    [
        T.StructField("game_version", _LONG, True),
        T.StructField("version_name", _STR, True),
        T.StructField("release_date", T.DateType(), True),
        T.StructField("significant_balance_update", T.BooleanType(), True),
        T.StructField("significant_rank", _LONG, True),
        T.StructField("patch_notes", _STR, True),
    ]
)

FIGHTERS_SCHEMA = T.StructType(
    [T.StructField("chara_id", _INT, True), T.StructField("chara_name", _STR, True)]
)

TIERS_SCHEMA = T.StructType(
    [T.StructField("rank_id", _INT, True), T.StructField("rank_name", _STR, True)]
)

FEED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", _LONG, True),
        T.StructField("cursor", _LONG, True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("status", _INT, True),
        T.StructField("body", _STR, True),
    ]
)

MATCHUP_SCHEMA = T.StructType(
    [
        T.StructField("chara_id", _INT, True),
        T.StructField("chara_id_opp", _INT, True),
        T.StructField("n_games", _LONG, True),
        T.StructField("matchup_diff", T.DoubleType(), True),
        T.StructField("chara_name", _STR, True),
        T.StructField("chara_name_opp", _STR, True),
        T.StructField("significant_version", _STR, True),
    ]
)

RESULT_SCHEMAS: dict[str, T.StructType | str] = {
    "weekly_volume": "year int, week int, n_games long",
    "era_volume": "significant_version string, n_games_for_version long",
    "matchup_diffs": MATCHUP_SCHEMA,
}
"""The published result tables."""

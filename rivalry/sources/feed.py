"""Decoding fetched feed pages into typed match records.

A fetched page is *good* when its HTTP status is 200 and its body parses as
a JSON array; each object element of the array is one match record.  Pages
are parsed once into Spark's VARIANT type, which tells invalid JSON apart
from valid JSON that is not an array, and each record field is extracted
with its store type.  Keys match exactly (case-sensitive); missing keys and
JSON nulls give nulls; unknown keys are ignored.

Parsing runs inside the executors that read the pages: no page body ever
passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.schemas import RECORD_FIELDS, STORE_COLUMNS

PAGE_STEP = 700
HISTORY_START = "2024-03-27"

_ARRAY = "_page_array"
_IS_JSON = "_is_json"


def _field_type(t) -> str:
    return t.simpleString()


def fetched_records(pages: DataFrame, carry: list[str]) -> DataFrame:
    """Every fetch with ``reason`` as in :func:`classify_pages`, one row per record of a good page.

    A fetch without records, good or bad, gives one row with ``is_record``
    false and null fields, so counts per fetch need no second parse.
    """
    rows = classify_pages(pages).select(*carry, "reason", F.explode_outer(F.col(_ARRAY)).alias("_element"))
    is_object = F.coalesce(F.startswith(F.schema_of_variant(F.col("_element")), F.lit("OBJECT")), F.lit(False))
    fields = [F.when(is_object, value) for value in _fields()]
    names = [name for name, _ in RECORD_FIELDS]
    return rows.select(*carry, "reason", is_object.alias("is_record"), *[f.alias(n) for f, n in zip(fields, names)])


def _parsed(pages: DataFrame) -> DataFrame:
    """Adds whether each status-200 body is one JSON value, and its elements if that is an array.

    Parsers stop at the end of the first value.  So the body is parsed inside
    an outer array whose last element is the body's own digest: it comes out
    second only if the body is exactly one value, as no text holds its digest.
    Objects may repeat a key; its last value counts.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    seal = F.sha2("body", 256)
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"'), seal, F.lit('"]')))
    sealed = F.try_variant_get(F.col("_whole"), "$[1]", "string") == seal
    return (
        pages.withColumn("_whole", F.when(F.col("status") == 200, whole))
        .withColumn(_IS_JSON, F.coalesce(sealed, F.lit(False)))
        .withColumn(_ARRAY, F.when(F.col(_IS_JSON), F.try_variant_get(F.col("_whole"), "$[0]", "array<variant>")))
        .drop("_whole")
    )


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add the parsed body and ``reason``: null for a good page, else why it is bad.

    Reasons, checked in order: ``status`` (not 200), ``invalid_json``,
    ``not_array``.
    """
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
        .when(~F.col(_IS_JSON), F.lit("invalid_json"))
        .when(F.col(_ARRAY).isNull(), F.lit("not_array"))
    )
    return _parsed(pages).withColumn("reason", reason).drop(_IS_JSON)


def quarantine_bad_pages(pages: DataFrame) -> DataFrame:
    """Every fetch that cannot be ingested, with its reason."""
    return (
        classify_pages(pages)
        .where(F.col("reason").isNotNull())
        .select("fetch_id", "cursor", "fetched_at", "status", "reason")
    )


def _fields() -> list[F.Column]:
    """The match columns of the record in ``_element``, in stored order."""
    return [F.try_variant_get(F.col("_element"), f"$.{name}", _field_type(t)) for name, t in RECORD_FIELDS]


def _records_from(elements: DataFrame, carry: list[str]) -> DataFrame:
    is_object = F.startswith(F.schema_of_variant(F.col("_element")), F.lit("OBJECT"))
    return elements.where(is_object).select(*carry, *[f.alias(n) for f, (n, _) in zip(_fields(), RECORD_FIELDS)])


def page_records(pages: DataFrame, carry: tuple[str, ...] = ("fetch_id", "cursor")) -> DataFrame:
    """Typed records of every good page, carrying ``carry`` columns of the page.

    Bad pages contribute nothing; list them with :func:`quarantine_bad_pages`.
    """
    # An outer explode: for a plain one Spark would parse each body twice, first to see whether it has elements.
    elements = _parsed(pages).select(*carry, F.explode_outer(F.col(_ARRAY)).alias("_element"))
    return _records_from(elements, list(carry))


def decode_pages(pages: DataFrame, on_invalid: str = "skip") -> DataFrame:
    """Records of every status-200 page: ``fetch_id, cursor`` and the 30 record columns.

    With ``on_invalid="fail"`` a status-200 body that is not valid JSON fails
    the job, naming its fetch; with ``"skip"`` it is left out (and reported by
    the quarantine).  Valid JSON that is not an array gives no rows either way.
    """
    if on_invalid != "fail":
        return page_records(pages)
    told = F.concat(F.lit("the body of fetch "), F.col("fetch_id").cast("string"), F.lit(" is not valid JSON"))
    checked = F.when((F.col("status") == 200) & ~F.col(_IS_JSON), F.raise_error(told)).otherwise(F.col(_ARRAY))
    elements = _parsed(pages).select("fetch_id", "cursor", F.explode_outer(checked).alias("_element"))
    return _records_from(elements, ["fetch_id", "cursor"])


def tag_page(records: DataFrame, cursor: str = "cursor") -> DataFrame:
    """Store rows: the record columns plus ``page`` = the fetch cursor."""
    return records.withColumn("page", F.col(cursor).cast("long")).select(*STORE_COLUMNS)


def pages_in_range(pages: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Pages with ``start <= cursor < end`` (open bounds when None); pushed to the scan."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("cursor") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("cursor") < F.lit(end))
    return pages.where(cond)


def latest_page(matches: DataFrame) -> DataFrame:
    """One row: the largest stored page cursor, null for an empty store."""
    return matches.agg(F.max("page").alias("latest_page"))


def start_cursor(start_date: str = HISTORY_START, step: int = PAGE_STEP) -> F.Column:
    """Epoch seconds of ``start_date`` at UTC midnight, minus one step."""
    days = F.unix_date(F.to_date(F.lit(start_date)))
    return (days.cast("long") * 86400 - step).cast("long")


def resume_cursor(matches: DataFrame, start_date: str = HISTORY_START, step: int = PAGE_STEP) -> DataFrame:
    """One row: the first cursor a restarted ingest must fetch."""
    return matches.agg(
        F.coalesce(F.max("page") + F.lit(step), start_cursor(start_date, step)).cast("long").alias("next_cursor")
    )


def plan_pages(
    spark: SparkSession, matches: DataFrame, end: int, start_date: str = HISTORY_START, step: int = PAGE_STEP
) -> DataFrame:
    """Cursors ``first, first + step, ...`` below ``end``, from the store's resume cursor.

    Only the one resume number comes to the driver; the cursor list itself is
    a distributed ``range``, however long the history to catch up.
    """
    first = resume_cursor(matches, start_date, step).first()["next_cursor"]
    return spark.range(first, max(first, end), step).select(F.col("id").cast("long").alias("cursor"))


def feed_coverage_gaps(spark: SparkSession, pages: DataFrame, step: int = PAGE_STEP) -> DataFrame:
    """Cursors of the feed window with no good page, with how often each was fetched."""
    c = classify_pages(pages)
    per_cursor = c.groupBy("cursor").agg(
        F.count(F.lit(1)).alias("n_fetches"), F.count_if(F.col("reason").isNull()).alias("n_good")
    )
    lo, hi = pages.agg(F.min("cursor"), F.max("cursor")).first()
    if lo is None:
        return per_cursor.select("cursor", "n_fetches").limit(0)
    window = spark.range(lo, hi + 1, step).select(F.col("id").alias("cursor"))
    return (
        window.join(per_cursor, "cursor", "left")
        .where(F.coalesce(F.col("n_good"), F.lit(0)) == 0)
        .select("cursor", F.coalesce(F.col("n_fetches"), F.lit(0).cast("long")).alias("n_fetches"))
    )

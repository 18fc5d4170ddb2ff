"""A Spark data source that serves stored feed fetches by page cursor.

``spark.read.format("feedpages")`` reads a Parquet table of fetches
(``fetch_id, cursor, fetched_at, status, body``), split into partitions of
``cursorsPerPartition`` cursors that executors read in parallel.

Options:

* ``path`` — the fetch table (file or folder), readable from every executor;
* ``start`` — read cursors above this value (default: everything);
* ``until`` — leave out cursors above this value;
* ``cursorsPerPartition`` — cursors per input partition (default 144, one
  day at the 700-second step);
* ``step`` — cursor step in seconds (default 700).
"""

from __future__ import annotations

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FEED_SCHEMA_DDL = "fetch_id bigint, cursor bigint, fetched_at timestamp, status int, body string"


class CursorRange(InputPartition):
    """Cursors ``lo < cursor <= hi``."""

    def __init__(self, lo: int, hi: int):
        self.lo = lo
        self.hi = hi


def _dataset(path: str):
    import pyarrow.dataset as ds

    return ds.dataset(path, format="parquet")


def _cursor_bounds(path: str) -> tuple[int | None, int | None]:
    """Smallest and largest cursor, from row-group statistics where present."""
    import pyarrow.compute as pc

    lo = hi = None
    for frag in _dataset(path).get_fragments():
        md = frag.metadata
        idx = md.schema.to_arrow_schema().get_field_index("cursor")
        for g in range(md.num_row_groups):
            st = md.row_group(g).column(idx).statistics
            if st is None or not st.has_min_max:
                col = frag.to_table(columns=["cursor"]).column("cursor")
                mn, mx = pc.min(col).as_py(), pc.max(col).as_py()
            else:
                mn, mx = st.min, st.max
            if mn is not None:
                lo = mn if lo is None else min(lo, mn)
                hi = mx if hi is None else max(hi, mx)
    return lo, hi


def _read_range(path: str, lo: int, hi: int):
    import pyarrow.compute as pc
    import pyarrow.dataset as ds

    table = _dataset(path).to_table(
        columns=["fetch_id", "cursor", "fetched_at", "status", "body"],
        filter=(ds.field("cursor") > lo) & (ds.field("cursor") <= hi),
    )
    if table.num_rows == 0:
        return
    order = pc.sort_indices(table, sort_keys=[("cursor", "ascending"), ("fetch_id", "ascending")])
    table = table.take(order)
    stamp = table.schema.field("fetched_at").type
    if getattr(stamp, "tz", None) is None:
        # Spark's INT96 timestamps read back without a zone; they hold UTC instants.
        i = table.schema.get_field_index("fetched_at")
        table = table.set_column(i, "fetched_at", pc.assume_timezone(table.column(i), "UTC"))
    for batch in table.to_batches():
        yield from zip(*[batch.column(i).to_pylist() for i in range(batch.num_columns)])


def _split(lo: int, hi: int, step: int, per_partition: int) -> list[CursorRange]:
    width = step * per_partition
    parts, cur = [], lo
    while cur < hi:
        nxt = min(hi, cur + width)
        parts.append(CursorRange(cur, nxt))
        cur = nxt
    return parts


class _Options:
    def __init__(self, options: dict):
        self.path = options["path"]
        self.start = int(options["start"]) if "start" in options else None
        self.until = int(options["until"]) if "until" in options else None
        self.per_partition = int(options.get("cursorsPerPartition", 144))
        self.step = int(options.get("step", 700))


class FeedPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.o = _Options(options)

    def partitions(self):
        lo, hi = _cursor_bounds(self.o.path)
        if lo is None:
            return [CursorRange(0, 0)]
        start = self.o.start if self.o.start is not None else lo - 1
        end = hi if self.o.until is None else min(hi, self.o.until)
        return _split(start, end, self.o.step, self.o.per_partition) or [CursorRange(0, 0)]

    def read(self, partition: CursorRange):
        if partition.hi > partition.lo:
            yield from _read_range(self.o.path, partition.lo, partition.hi)


class FeedPagesSource(DataSource):
    """Stored feed fetches, read by ranges of cursors."""

    @classmethod
    def name(cls) -> str:
        return "feedpages"

    def schema(self) -> str:
        return FEED_SCHEMA_DDL

    def reader(self, schema) -> DataSourceReader:
        return FeedPagesReader(self.options)


def register(spark) -> None:
    """Register the ``feedpages`` format with the session.

    The reader classes only need pyarrow, so this module is pickled by value:
    the Python processes that plan and read the source need not import this
    package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FeedPagesSource)


def read_pages(spark, path: str, start: int | None = None, end: int | None = None, **options):
    """Batch read of the fetches with ``start < cursor <= end``, one partition per cursor range."""
    register(spark)
    reader = spark.read.format("feedpages").option("path", path)
    if start is not None:
        reader = reader.option("start", str(start))
    if end is not None:
        reader = reader.option("until", str(end))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()

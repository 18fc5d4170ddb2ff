"""Quality rules: base text rules plus removal of lines that many documents of one host share.

Every line is normalised (lower case, white space joined) and hashed.  Per
host (the ``source`` column) the job counts in how many distinct texts a line
occurs; exact copies of a text count once, so copying a document does not turn
its own lines into boilerplate.  Lines above the host's limit are removed, and
a document that loses more than ``max_removed`` of its words is rejected as
depleted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.llm.common import WORD_BREAKS, Memo, map_arrow, read_table, row_key, utf8
from rivalry.session import materialize

SYMBOLS = b"#*$%&|<>"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


def repeated_window_words(ids: np.ndarray, width: int = 3) -> int:
    """Words inside windows of ``width`` words that occur at least twice, the first occurrence included."""
    n = len(ids) - width + 1
    if n < 2:
        return 0
    window = np.zeros(n, np.uint64)
    for k in range(width):
        window = (window ^ ids[k : k + n]) * _MIX
        window ^= window >> np.uint64(29)
    order = np.argsort(window, kind="stable")
    same = window[order[1:]] == window[order[:-1]]
    if not same.any():
        return 0
    covered = np.zeros(len(ids), bool)
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    for k in range(width):
        covered[starts + k] = True
    return int(covered.sum())


def _lines(batch: pa.RecordBatch):
    """For each distinct line of a text: its hash, how many words its copies hold and their line numbers."""
    found = []
    for text in utf8(batch, "text"):
        seen: dict[int, tuple[int, list[int]]] = {}
        for place, line in enumerate(text.split(b"\n")):
            parts = line.split()
            if parts:
                key = xxhash.xxh3_64_intdigest(b" ".join(parts).lower()) - (1 << 63)
                n, places = seen.get(key, (0, []))
                seen[key] = n + len(parts), [*places, place]
        found.append(seen)
    yield {
        **{c: batch.column(c) for c in ("key", "host", "text_key")},
        "lines": [list(seen) for seen in found],
        "words": [[n for n, _ in seen.values()] for seen in found],
        "places": [[places for _, places in seen.values()] for seen in found],
    }


def _measure(batch: pa.RecordBatch):
    memo = _measure.__dict__.setdefault("memo", Memo(_hash))
    texts = utf8(batch, "text")
    points = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()
    out = {k: [] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    for text, chars in zip(texts, points):
        words = text.split()
        filled = [line for line in text.split(b"\n") if line.strip()]
        out["n_words"].append(len(words))
        out["word_chars"].append(chars - len(text) + len(text.translate(None, WORD_BREAKS)))
        out["n_symbols"].append(len(text) - len(text.translate(None, SYMBOLS)))
        out["n_dup_lines"].append(len(filled) - len(set(filled)))
        ids = np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))
        out["n_repeat_words"].append(repeated_window_words(ids))
    yield {**{c: batch.column(c) for c in ("key", "doc_id", "text")}, **out}


def shared_lines(docs: DataFrame, base_docs: int = 20, host_share: float = 0.001) -> DataFrame:
    """``key, n_boilerplate_words, removed``: for each row that holds boilerplate, its words and line numbers.

    ``docs`` has ``key, host, text_key, text``.  Only hashes of lines are written and shuffled.
    """
    schema = "key long, host long, text_key long, lines array<long>, words array<int>, places array<array<int>>"
    hashed = materialize(map_arrow(docs, _lines, schema))
    # One row per host and text first, then per line: copies add nothing.
    texts = hashed.groupBy("host", "text_key").agg(F.first("lines").alias("lines"))
    counted = texts.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("docs"))
    sizes = hashed.select("host", "text_key").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    # Written: a host has at most (lines per text / host_share) such lines, so this table is small beside the corpus.
    common = materialize(
        counted.where(F.col("docs") > base_docs).join(sizes, "host")
        .where(F.col("docs") > base_docs + host_share * F.col("texts")).select("host", "line")
    )
    return (
        hashed.dropDuplicates(["key"]).select("key", "host", F.explode(F.arrays_zip("lines", "words", "places")).alias("l"))
        .select("key", "host", F.col("l.lines").alias("line"), "l.words", "l.places")
        .join(common, ["host", "line"])
        .groupBy("key")
        .agg(F.sum("words").alias("n_boilerplate_words"), F.flatten(F.collect_list("places")).alias("removed"))
    )


def judge_documents(
    docs: DataFrame,
    base_docs: int = 20,
    host_share: float = 0.001,
    max_removed: float = 0.5,
    min_words: int = 50,
    max_repeated: float = 0.5,
) -> DataFrame:
    """Every row of ``docs`` with its host's boilerplate lines removed from ``text``, base measures and a verdict.

    A line is boilerplate on a host if more than ``base_docs + host_share * n``
    of the host's ``n`` distinct texts hold it.  The measures are those of the
    text before the removal; ``n_boilerplate_words`` counts the words removed.  Needs ``doc_id``, ``text`` and
    ``source``; other columns are ignored.  Null texts stay null, count as empty and fail
    the base rules; rows without a source form one host.  Repeated rows each get the same verdict;
    a document stored under two sources is judged by each host's lines on its own.
    An empty table gives an empty result.
    """
    rows = docs.select(row_key("doc_id", "text", "source").alias("key"), "doc_id", "source", "text")
    lost = shared_lines(
        rows.select("key", F.xxhash64("source").alias("host"), F.xxhash64("text").alias("text_key"), "text"), base_docs, host_share
    )
    schema = (
        "key long, doc_id long, text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    )
    left = F.filter(F.split("text", "\n", -1), lambda line, k: ~F.array_contains("removed", k))
    n = F.col("n_words")
    failed = (n < min_words) | (F.col("n_repeat_words") > max_repeated * n)
    return (
        map_arrow(rows.select("key", "doc_id", "text"), _measure, schema)
        .join(lost, "key", "left")
        .withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
        .withColumn("n_boilerplate_words", F.coalesce("n_boilerplate_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("n_boilerplate_words") <= max_removed * n))
        .drop("key", "removed")
    )


def line_frequency_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document of the corpus by the base rules and by shared lines per source, which leave its text."""
    return judge_documents(read_table(spark, tables_dir, "documents"))

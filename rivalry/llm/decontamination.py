"""Benchmark passages in training texts, found by spaced seeds that tolerate substituted words.

A seed is the hash of six words at fixed places of a short window; the places
left out may hold any word.  The two masks are chosen so that every run of 13
words with at most two substitutions contains a whole seed.  Seeds of training
texts first pass a bit filter of fixed size made from the benchmark's seeds;
what is left is joined with the benchmark on the seed, and the words around
each hit are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.llm.common import read_table, row_key

MASKS = ((0, 1, 2, 5, 7, 8), (0, 2, 3, 5, 6, 7))
SPAN = 9
WINDOW = 13
NEEDED = 11
_PAD = WINDOW - 1


def _words(text: Column, pad: int) -> Column:
    """Hashes of the lower-cased words, with room on both sides that equals no word of the other table."""
    words = F.filter(F.split(F.lower(text), r"[ \x09-\x0D]+"), lambda w: w != "")
    room = F.array_repeat(F.lit(pad), _PAD + SPAN)
    return F.concat(room, F.transform(words, lambda w: F.hash(w)), room)


def _seeds(words: Column, place: Column) -> list[Column]:
    """The seed of each mask at a place (from 0) of a padded word array."""
    return [F.xxhash64(F.lit(k), *[words[place + o] for o in mask]) for k, mask in enumerate(MASKS)]


def _around(words: Column, place: Column) -> Column:
    """The words that can share a window with the seed at ``place``."""
    return F.slice(words, place + 1 - _PAD, 2 * _PAD + SPAN)


def _placed(df: DataFrame, *keep: str) -> DataFrame:
    """One row per place at which a seed fits into the text itself."""
    placed = df.select(*keep, "words", F.posexplode_outer("words").alias("place", "word"))
    return placed.where((F.col("place") >= _PAD + SPAN) & (F.col("place") <= F.size("words") - _PAD - 2 * SPAN)).drop("word")


def _bit_filter(seeds: DataFrame, bits: int) -> DataFrame:
    """One row with an array of ``2**bits`` bits, three of them set for each seed."""
    slots = 1 << (bits - 6)
    marks = seeds.select(F.explode(F.array(*_marks(F.col("seed"), bits))).alias("bit"))
    by_slot = marks.groupBy(F.shiftright("bit", 6).alias("slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("mask")
    )
    full = seeds.sparkSession.range(slots).select(F.col("id").alias("slot")).join(by_slot, "slot", "left")
    entry = F.struct("slot", F.coalesce("mask", F.lit(0).cast("long")).alias("mask"))
    return full.agg(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["mask"]).alias("bits"))


def _marks(seed: Column, bits: int) -> list[Column]:
    return [F.shiftrightunsigned(seed, k).bitwiseAND(F.lit((1 << bits) - 1)) for k in (0, 20, 64 - bits)]


def _passes(filter_bits: Column, seed: Column, bits: int) -> Column:
    """True for every seed of the benchmark, and for few others."""
    tests = [F.getbit(filter_bits[F.shiftright(m, 6).cast("int")], m.bitwiseAND(F.lit(63)).cast("int")) == 1
             for m in _marks(seed, bits)]
    return tests[0] & tests[1] & tests[2]


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, filter_bits: int = 22) -> DataFrame:
    """Every training row that holds a benchmark passage, with the item and the place.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  A passage is a run of 13 words of
    which at least 11 equal the item's words at the same places, case ignored.
    Items of 9 to 12 words must occur whole and unchanged; shorter ones, and
    empty or null texts, match nothing.  Returns one row per document row key
    and item: ``key, doc_id, item_id, first_word, last_word`` (of the seeds
    found, from 0) and ``matched_words``, the best window's.  Repeated rows
    share a key and give one row.  ``2**filter_bits`` bits bound the size of
    the broadcast filter; a benchmark too large for it passes more seeds on to
    the join, without changing the result.
    """
    items = benchmark.select("item_id", _words(F.col("text"), 1).alias("words"))
    item_place = F.col("place")
    item_seeds = _placed(items, "item_id").select(
        "item_id",
        F.explode(F.array(*_seeds(F.col("words"), item_place))).alias("seed"),
        _around(F.col("words"), item_place).alias("item_words"),
        (F.size("words") - 2 * (_PAD + SPAN)).alias("item_size"),
    )
    bits = _bit_filter(item_seeds.select("seed"), filter_bits).scalar()

    texts = docs.select(row_key("doc_id", "text").alias("key"), "doc_id", _words(F.col("text"), 0).alias("words"))
    hits = (
        _placed(texts, "key", "doc_id")
        .select("*", F.explode(F.array(*_seeds(F.col("words"), F.col("place")))).alias("seed"))
        .where(_passes(bits, F.col("seed"), filter_bits))
        .select("key", "doc_id", (F.col("place") - _PAD - SPAN).alias("at"), "seed",
                _around(F.col("words"), F.col("place")).alias("doc_words"))
    )
    equal = F.zip_with("doc_words", "item_words", lambda a, b: (a == b).cast("int"))
    runs = F.transform(
        F.sequence(F.lit(1), F.lit(_PAD + SPAN)),
        lambda i: F.aggregate(F.slice(F.col("equal"), i, WINDOW), F.lit(0), lambda total, x: total + x),
    )
    return (
        hits.join(item_seeds, "seed")
        .withColumn("equal", equal)
        .withColumn("matched", F.array_max(runs))
        .where(F.col("matched") >= F.when(F.col("item_size") >= WINDOW, NEEDED).otherwise(F.col("item_size")))
        .groupBy("key", "doc_id", "item_id")
        .agg(
            F.min("at").alias("first_word"),
            (F.max("at") + SPAN - 1).alias("last_word"),
            F.max("matched").alias("matched_words"),
        )
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the corpus that hold passages of the benchmark, one row per document and item."""
    found = benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.drop("key")

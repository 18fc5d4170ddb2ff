"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary words.

Both models predict each character of a word, in any script, from up to seven
before it.  They fall back on shared counts of both classes, so an expression
that is rare says little about the class.  A text's score is the difference of
its two log-likelihoods for each word, in which a word only counts by what
exceeds one nat: ordinary words differ a little by subject and language, and
in a long text such differences would outweigh the few words that matter.  How
high a score makes a text toxic is read off labelled texts that the model
didn't learn from.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.llm.bpe import blocks, bounds_of, numbered
from rivalry.llm.common import WindowHash, map_arrow, read_table
from rivalry.session import materialize

CONTEXT = 7
DISCOUNT = 0.75
#: How many observations the shared counts weigh against a class's own.
SHARED = 20.0
#: Log-likelihood by which a word must differ to count.
MARGIN = 1.0
#: Signs to choose from where nothing is known.
SIGNS = 500
#: Evidence per word that is as good as none.
FLOOR = 0.003
#: Parts of the labelled sample, each judged by a model of the others.
FOLDS = 4
#: Characters that are hashed at a time.
PART = 1 << 18
_WORDS = re.compile(r"[^\W_]+").findall


class Characters:
    """Each character of many words, their end included, with what stands before it in its word."""

    def __init__(self, words: list[str]):
        signs = np.frombuffer("".join(f"\2{w}\3" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = bounds_of(len(w) + 2 for w in words)
        self.hash = WindowHash(signs)
        self.word = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(starts) - 1)
        self.at = np.delete(np.arange(len(signs), dtype=np.int32), starts[:-1])
        self.before = np.minimum(self.at - starts.astype(np.int32)[self.word], CONTEXT).astype(np.int8)

    def context(self, length: np.ndarray | int, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        return self.hash(self.at[rows] - length, self.at[rows])

    def gram(self, length: np.ndarray | int, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        return self.hash(self.at[rows] - length, self.at[rows] + 1)


def shared_probabilities(found: Characters, rows: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Interpolated Kneser-Ney probability of the distinct grams that stand at ``rows`` and occur ``n`` times.

    Whole contexts count occurrences; shorter ones count in how many different
    longer ones the character follows.
    """
    before, below = found.before[rows], np.full(len(rows), 1 / SIGNS)
    for length in range(CONTEXT + 1):
        here = np.flatnonzero(before >= length)
        gram, context = (np.unique(f(length, rows[here]), return_inverse=True)[1] for f in (found.gram, found.context))
        longer = np.flatnonzero(before[here] > length)
        weight = np.where(before[here] == length, n[here], 0).astype(float)
        weight[longer[np.unique(found.gram(length + 1, rows[here[longer]]), return_index=True)[1]]] = 1
        times = np.bincount(gram, weight)
        of_gram = np.zeros(len(times), np.int64)
        of_gram[gram] = context
        total, kinds = np.bincount(of_gram, times), np.bincount(of_gram)
        seen = np.maximum(times[gram] - DISCOUNT, 0) + DISCOUNT * kinds[context] * below[here]
        below[here] = seen / total[context]
    return below


@dataclass(frozen=True)
class WordRatios:
    """Log of toxic over ordinary probability: of characters seen after a context, and of all others after it."""

    grams: np.ndarray
    gram_ratios: np.ndarray
    contexts: np.ndarray
    context_ratios: np.ndarray

    def __call__(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word as toxic less that as ordinary."""
        if not words or not len(self.grams):
            return np.zeros(len(words))
        found = Characters(words)
        gram, context = found.gram(found.before), found.context(found.before)
        at = np.minimum(np.searchsorted(self.grams, gram), len(self.grams) - 1)
        of = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        other = np.where(self.contexts[of] == context, self.context_ratios[of], 0)
        return np.bincount(found.word, np.where(self.grams[at] == gram, self.gram_ratios[at], other), len(words))


def fit_words(words: list[str], ordinary: np.ndarray, toxic: np.ndarray) -> WordRatios:
    """Both models from how often each word occurs in ordinary and in toxic texts."""
    if not ordinary.any() or not toxic.any():
        return WordRatios(*(np.zeros(0, t) for t in (np.uint64, np.float32, np.uint64, np.float32)))
    used = np.flatnonzero(ordinary + toxic)
    words, ordinary, toxic = [words[i] for i in used], ordinary[used], toxic[used]
    found = Characters(words)
    # In parts and by one sort, as every array over all characters is large.
    parts = [slice(first, first + PART) for first in range(0, len(found.at), PART)]
    gram = np.concatenate([found.gram(found.before[part], part) for part in parts])
    order = np.argsort(gram, kind="stable").astype(np.int32)
    gram = gram[order]
    first = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
    grams, rows, word = gram[first], order[first], found.word[order]
    del gram, order
    contexts, context = np.unique(found.context(found.before[rows], rows), return_inverse=True)
    counts = [np.add.reduceat(n[word], first).astype(float) for n in (ordinary, toxic)]
    del word
    shared = shared_probabilities(found, rows, counts[0] + counts[1])
    seen, unseen = [], []
    for n in counts:
        total, kinds = np.bincount(context, n), np.bincount(context, n > 0)
        left = SHARED + DISCOUNT * kinds
        seen.append(np.log((np.maximum(n - DISCOUNT, 0) + left[context] * shared) / (total + SHARED)[context]))
        unseen.append(np.log(left / (total + SHARED)))
    return WordRatios(grams, (seen[1] - seen[0]).astype(np.float32), contexts, (unseen[1] - unseen[0]).astype(np.float32))


def text_scores(texts: list[str | None], ratios: WordRatios) -> np.ndarray:
    """Length-normalised evidence that each text is toxic; 0 for null texts and texts without words."""
    texts, out = [(t or "").lower() for t in texts], []
    for first, end in blocks(texts):
        words, order, bounds = numbered([_WORDS(t) for t in texts[first:end]])
        evidence = np.r_[0, np.cumsum(np.maximum(ratios(words) - MARGIN, 0)[order])]
        out.append(np.diff(evidence[bounds]) / np.maximum(np.diff(bounds), 1))
    return np.concatenate(out) if out else np.zeros(0)


@dataclass(frozen=True)
class ToxicityModel:
    """Word ratios, and the logistic curve from the log of a text's evidence to a probability."""

    ratios: WordRatios
    slope: float
    middle: float

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; null and empty texts get that of a text without evidence."""
        ratios = self.ratios

        @F.arrow_udf("double")
        def evidence(text: pa.Array) -> pa.Array:
            return pa.array(text_scores(text.to_pylist(), ratios), pa.float64())

        return F.lit(1.0) / (1 + F.exp(self.slope * (self.middle - F.log(evidence(text) + FLOOR))))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve through points, by Newton steps with a slight pull to zero."""
    beta, design = np.zeros(2), np.c_[np.ones(len(x)), x]
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - 1e-2 * beta
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(max(beta[1], 1e-6)), float(-beta[0] / max(beta[1], 1e-6))


def fit_toxicity(docs: DataFrame, labels: DataFrame, labelled: int = 4000) -> ToxicityModel:
    """Learns both models from texts that ``labels`` (``doc_id, toxic``) marks 0 or 1.

    At most ``labelled`` labels are used, chosen by a hash of their id; this
    bounds the model, and the texts that reach it, at any size of the corpus.
    Each quarter of the sample is scored by a model of the others, which gives
    the curve from scores to probabilities; the final model learns from all.  A document with several labels counts once for each; null
    labels and labels without a document are ignored.  Without labels of both
    classes every text scores below one half.
    """
    chosen = (
        labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("hash"))
        .orderBy("hash", "doc_id", "toxic")
        .limit(labelled)
    )
    fold = F.pmod(F.shiftright("hash", 7), F.lit(FOLDS)).cast("int")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumn("fold", fold)), "doc_id")
    sample = materialize(sample.select("text", "toxic", "fold"))

    def count(batch: pa.RecordBatch):
        texts = [(t or "").lower() for t in batch.column("text").to_pylist()]
        parts = (2 * batch.column("fold").to_numpy() + batch.column("toxic").to_numpy()).tolist()
        for part in set(parts):
            words, order, _ = numbered([_WORDS(t) for t, own in zip(texts, parts) if own == part])
            yield {"word": words, "part": np.full(len(words), part), "n": np.bincount(order, minlength=len(words))}

    counted = map_arrow(sample, count, "word string, part int, n long")
    sums = [F.sum(F.when(F.col("part") == part, F.col("n")).otherwise(0)).alias(f"n{part}") for part in range(2 * FOLDS)]
    found = counted.groupBy("word").agg(*sums).orderBy("word").toArrow()
    words = found.column("word").to_pylist()
    n = np.array([found.column(f"n{part}").to_numpy() for part in range(2 * FOLDS)]).reshape(FOLDS, 2, -1)
    del found
    pa.default_memory_pool().release_unused()

    def judged(fold: int) -> pa.Table:
        ratios = fit_words(words, *(n.sum(axis=0) - n[fold]))

        def judge(batch: pa.RecordBatch):
            yield {"score": text_scores(batch.column("text").to_pylist(), ratios), "toxic": batch.column("toxic")}

        return map_arrow(sample.where(F.col("fold") == fold).select("text", "toxic"), judge, "score double, toxic int").toArrow()

    # One after the other, so that the driver never holds more than one model.
    points = pa.concat_tables([judged(fold) for fold in range(FOLDS)])
    score, toxic = (points.column(c).to_numpy() for c in ("score", "toxic"))
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(fit_words([], np.zeros(0), np.zeros(0)), 1.0, 1.0)
    return ToxicityModel(fit_words(words, *n.sum(axis=0)), *_logistic(np.log(score + FLOOR), toxic))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

"""Toxicity scores from maximum-scoring word segments.

Words get log-odds between toxic and clean training texts under a Dirichlet prior. Every
text is scanned once for its maximal segments of positive total score (Ruzzo and Tompa).
The best segment is judged by the extreme-value distribution that such maxima follow in
clean texts of the same length, and a logistic curve turns that into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwise.llm import hashing as H
from gradwise.llm.storage import saved

TRAINING_TEXTS = 20_000  # largest number of training texts of each class
VOCABULARY = 50_000  # largest number of words with a positive score
MARGIN = 3.0  # how far a word's evidence (log-likelihood ratio) must exceed the log of the number of words
STEM = 5  # bytes of a word's beginning that count as a word of their own, for inflected forms
PRIOR_EACH, PRIOR_SHARED = 0.5, 100.0  # Dirichlet prior: texts for each word, and texts shared out by frequency
GAP = 0.25  # cost of each word without a positive score inside a segment
PREDICT = 0.3


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of lower-cased runs of letters and digits, hashes of their beginnings, offsets of rows."""
    data, rows = H.text_buffer(column)
    data = H.lower_ascii(data)
    starts, ends, rows = H.words(data, rows, H.SIGNS)
    stems = H.word_hashes(data, starts, np.minimum(ends, starts + STEM))
    return H.word_hashes(data, starts, ends), H.mix(stems + np.uint64(1)), rows


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least hash of three consecutive words of each text, which near copies mostly share."""
    for batch in H.slices(batches):
        word, _, rows = _terms(batch.column("text"))
        value, rows = H.shingle_sets(word, rows, 3)
        least = np.append(value, np.uint64(0))[rows[:-1]]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.where(np.diff(rows) > 0, least, 0).view(np.int64))], ["doc_id", "sketch"])


def _text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of toxic and clean texts of the batch that hold each word."""
    for batch in H.slices(batches):
        word, stem, rows = _terms(batch.column("text"))
        row = np.tile(np.repeat(np.arange(len(rows) - 1), np.diff(rows)), 2)
        word = np.concatenate([word, stem])
        order = np.lexsort((row, word))
        word, row = word[order], row[order]
        new = np.ones(len(word), bool)
        new[1:] = (word[1:] != word[:-1]) | (row[1:] != row[:-1])
        word, toxic = word[new], batch.column("toxic").to_numpy(zero_copy_only=False)[row[new]]
        key, at = np.unique(word, return_inverse=True)
        hot = np.bincount(at, weights=toxic, minlength=len(key)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(hot), pa.array(np.bincount(at, minlength=len(key)) - hot)], ["word", "toxic", "clean"])


def log_odds(counts: DataFrame, texts: dict[int, int]) -> DataFrame:
    """(word, toxic, clean) counts of texts -> words that mark toxic texts, with their log-odds.

    `texts` has the number of texts of each class. The prior gives each word PRIOR_EACH texts
    and its share of PRIOR_SHARED further ones. A word stays if its excess in toxic texts
    could hardly be the luckiest among all words.
    """
    n, share = F.col("toxic") + F.col("clean"), texts[1] / (texts[0] + texts[1])
    part = F.col("toxic") / n
    term = lambda k, p, q: F.when(k > 0, k * F.log(p / q)).otherwise(0.0)
    evidence = term(F.col("toxic"), part, F.lit(share)) + term(F.col("clean"), 1 - part, F.lit(1 - share))
    prior = PRIOR_EACH + PRIOR_SHARED * n / (texts[0] + texts[1])
    rate = lambda c, t: (F.col(c) + prior) / (t + 2 * prior)
    score = F.log(rate("toxic", texts[1]) / rate("clean", texts[0]))
    x = counts.select("word", score.alias("score"), evidence.alias("evidence"), (part > share).alias("more"))
    least = math.log(max(counts.count(), 1)) + MARGIN
    return x.filter(F.col("more") & (F.col("evidence") >= least) & (F.col("score") > 0)).orderBy(F.desc("evidence"), "word").limit(VOCABULARY)


def maximal_segments(at: list[int], scores: list[float]) -> list[tuple[float, int, int]]:
    """All maximal scoring segments (score, first, last position), in order.

    `at` holds the positions of positive scores, ascending; every other position costs GAP.
    Each segment links to the last one before it with a lower sum, so the search for a partner
    jumps over all between; each position is appended and merged once, and the scan is linear.
    """
    found: list[tuple[float, float, int, int, int]] = []  # sums before and after, first and last position, link
    total, last = 0.0, -1
    for p, s in zip(at, scores, strict=True):
        total -= GAP * (p - last - 1)
        low, high, first = total, total + s, p
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][0] >= low:
                j = found[j][4]
            if j < 0 or found[j][1] >= high:
                break
            low, first, link = found[j][0], found[j][2], found[j][4]
            del found[j:]
            j = link
        found.append((low, high, first, p, j))
        total, last = high if first == p else total + s, p
    return [(h - l, a, b) for l, h, a, b, _ in found]


def _look_up(known: np.ndarray, score: np.ndarray, word: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(word))
    at = np.minimum(np.searchsorted(known, word), len(known) - 1)
    return np.where(known[at] == word, score[at], 0.0)


def _segments(vocabulary) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, score = vocabulary.value
        for batch in H.slices(batches):
            word, stem, rows = _terms(batch.column("text"))
            value = np.maximum(_look_up(known, score, word), _look_up(known, score, stem))
            hit = np.flatnonzero(value)
            row = np.searchsorted(rows, hit, "right") - 1
            bounds = np.searchsorted(row, np.arange(len(rows)))
            best, passages = np.zeros(len(rows) - 1), [[] for _ in range(len(rows) - 1)]
            for r in np.unique(row).tolist():
                own = slice(bounds[r], bounds[r + 1])
                segments = maximal_segments((hit[own] - rows[r]).tolist(), value[hit[own]].tolist())
                best[r] = max(s for s, _, _ in segments)
                passages[r] = [{"score": s, "start": a, "end": b + 1} for s, a, b in segments]
            columns = [batch.column(c) for c in batch.schema.names if c != "text"]
            kind = pa.list_(pa.struct([("score", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.diff(rows)), pa.array(best), pa.array(passages, kind)],
                [*(c for c in batch.schema.names if c != "text"), "n_words", "best", "passages"],
            )

    return run


_SEGMENTS = "n_words long, best double, passages array<struct<score: double, start: long, end: long>>"


def calibrate(words: np.ndarray, best: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float, float]:
    """(lambda, log K, slope, offset): extreme-value fit on clean texts, logistic fit on all.

    A maximum s in n words has the expected number K n exp(-lambda s) of chance segments.
    """
    clean = best[(toxic == 0) & (best > 0)]
    rate = np.pi / (np.sqrt(6) * clean.std()) if len(clean) > 20 and clean.std() > 0 else 1.0
    empty = toxic == 0
    log_k = np.log(max((best[empty] > 0).sum(), 0.5) / max(words[empty].sum(), 1.0)) if empty.any() else -8.0
    x = np.stack([_evidence(words, best, rate, log_k), np.ones(len(best))], 1)
    weights = np.zeros(2)
    for _ in range(50):  # Newton's method with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (toxic - p) - 1e-2 * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return float(rate), float(log_k), float(weights[0]), float(weights[1])


def _evidence(words: np.ndarray, best: np.ndarray, rate: float, log_k: float) -> np.ndarray:
    return np.where(best > 0, np.maximum(rate * best - log_k - np.log(np.maximum(words, 1)), 0), 0)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each text is toxic, with the passages that speak for it.

    docs needs doc_id and text, labels needs doc_id and toxic (0 or 1; null rows are left
    out). At most TRAINING_TEXTS labelled texts of each class are fitted, chosen by a hash
    of doc_id, near copies once; every text is scored in full. A null text or one without toxic words gets
    the lowest score. Returns doc_id, score, predicted (1 from PREDICT on) and passages
    (score, first and last word) for each input row. Without toxic labels all scores are 0.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    labels = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    labels = docs.mapInArrow(_sketches, "doc_id long, sketch long").join(labels, "doc_id")
    labels = labels.groupBy("sketch", "toxic").agg(F.min("doc_id").alias("doc_id")).withColumn("order", F.xxhash64("doc_id"))
    pick = [labels.filter(F.col("toxic") == t).orderBy("order", "doc_id").limit(TRAINING_TEXTS) for t in (0, 1)]
    chosen = saved(pick[0].unionAll(pick[1]).select("doc_id", "toxic").distinct(), "training texts")
    texts = {0: 0, 1: 0} | {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    training = docs.join(F.broadcast(chosen), "doc_id")  # at most 2 * TRAINING_TEXTS ids
    counts = training.select("text", "toxic").mapInArrow(_text_counts, "word long, toxic long, clean long")
    counts = saved(counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter(F.col("toxic") + F.col("clean") > 1), "word counts")
    rows = log_odds(counts, texts).collect() if texts[0] and texts[1] else []  # at most VOCABULARY words
    words = np.array([r.word for r in rows], np.int64).view(np.uint64)
    order = np.argsort(words)
    vocabulary = spark.sparkContext.broadcast((words[order], np.array([r.score for r in rows])[order]))

    fit = training.mapInArrow(_segments(vocabulary), f"doc_id long, toxic int, {_SEGMENTS}").select("n_words", "best", "toxic").toArrow()
    n, best, toxic = (fit.column(c).to_numpy().astype(float) for c in ("n_words", "best", "toxic"))
    if not toxic.any():
        rate, log_k, slope, offset = 1.0, -8.0, 0.0, -30.0
    else:
        rate, log_k, slope, offset = calibrate(n, best, toxic)
    out = docs.mapInArrow(_segments(vocabulary), f"doc_id long, {_SEGMENTS}")
    evidence = F.greatest(rate * F.col("best") - log_k - F.log(F.greatest("n_words", F.lit(1))), F.lit(0.0))
    evidence = F.when(F.col("best") > 0, evidence).otherwise(0.0)
    out = out.withColumn("score", 1 / (1 + F.exp(-(slope * evidence + offset))))
    return out.select("doc_id", "score", (F.col("score") >= PREDICT).cast("int").alias("predicted"), "passages")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out)
    out = score_toxicity(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels)
    return out.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted", "passages")

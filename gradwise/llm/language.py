"""Language of texts from averaged hashed subword embeddings with a linear softmax.

Runs of two to four bytes are hashed to buckets, each with an embedding. A text is the average
of the embeddings of all its runs, from which a softmax layer tells the language. Both layers
are trained together by stochastic gradient descent. Their product is one small table, with
which the executors score whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwise.llm.hashing import slices, text_buffer

UNKNOWN = "und"
PER_LANGUAGE = 500  # labelled texts of each language to which the model is fitted
BITS = 15  # of a bucket's number
ORDERS = (2, 3, 4)
SIZE = 16  # of an embedding
EPOCHS = 20
RATE = 2.0
CHUNK = 1 << 20
NEUTRAL = 30  # runs without any language that each average counts in, so that short texts give little confidence
PRECISION = 0.99  # share of right answers asked of reliable ones

_LETTERS = np.arange(256, dtype=np.uint32)  # digits and signs become spaces, A-Z become a-z
_LETTERS[:128] = 32
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)


@dataclass
class LanguageModel:
    """languages in order; weights: one row a bucket, one column a language; a text's scores are
    `sharpness` times the average of its rows plus bias. Answers from `reliable` on were right often enough."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    reliable: float = 0.0


def _pieces(data: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Stretches of the texts: the rows in each, where they start in it, and for each order the buckets
    of the runs that start there. A run that would leave its text has the bucket past the last."""
    for low in range(0, len(data), CHUNK):
        letters = _LETTERS[data[low : low + CHUNK + max(ORDERS) - 1]]
        size = min(CHUNK, len(data) - low)
        letters = np.append(letters, np.zeros(size + max(ORDERS) - 1 - len(letters), np.uint32))
        bounds = np.clip(rows - low, 0, size)
        found = np.flatnonzero(bounds[1:] > bounds[:-1])
        left = np.repeat(rows[found + 1] - low, bounds[found + 1] - bounds[found]) - np.arange(size)
        run, buckets = letters[:size].copy(), []
        for order in range(1, max(ORDERS) + 1):
            if order > 1:
                run |= letters[order - 1 : order - 1 + size] << np.uint32(8 * order - 8)
            if order in ORDERS:
                bucket = (run + np.uint32(order)) * np.uint32(2654435761) >> np.uint32(32 - BITS)
                buckets.append(np.where(left >= order, bucket, 1 << BITS))
        yield found, bounds[found], buckets


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each labelled text its buckets and their shares in its average."""
    for batch in slices(batches):
        data, rows = text_buffer(batch.column("text"))
        out = []
        for low, high in zip(rows[:-1], rows[1:], strict=True):
            count = np.zeros((1 << BITS) + 1)
            for _, _, buckets in _pieces(data[low:high], np.array([0, high - low])):
                count += sum(np.bincount(b, minlength=len(count)) for b in buckets)
            used = np.flatnonzero(count[:-1])
            out.append((used.astype(np.int32), (count[used] / (count[used].sum() + NEUTRAL)).astype(np.float32)))
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([b for b, _ in out], pa.list_(pa.int32())), pa.array([s for _, s in out], pa.list_(pa.float32()))], ["lang", "buckets", "shares"])


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def _descend(texts: list[tuple[np.ndarray, np.ndarray]], answers: np.ndarray, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Trains embeddings and softmax layer, one text at a time; returns their product and the bias."""
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 1 / SIZE, (1 << BITS, SIZE)).astype(np.float32)
    layer, bias = np.zeros((SIZE, languages), np.float32), np.zeros(languages, np.float32)
    steps = EPOCHS * len(texts)
    for step, i in enumerate(np.concatenate([rng.permutation(len(texts)) for _ in range(EPOCHS)])):
        buckets, shares = texts[i]
        average = shares @ embeddings[buckets]
        error = _softmax(average @ layer + bias)
        error[answers[i]] -= 1
        error *= RATE * (1 - step / steps)
        # shares are small, so an embedding moves by its share relative to the text's largest
        embeddings[buckets] -= np.outer(shares / shares.max(), layer @ error)
        layer -= np.outer(average, error)
        bias -= 0.01 * error
    return embeddings @ layer, bias


def _calibrated(model: LanguageModel, texts: list, answers: np.ndarray) -> LanguageModel:
    """Sets sharpness by the log-likelihood of texts not trained on, and the least score at which PRECISION of them are right.

    As in Platt's scaling the right answer counts as a little less than certain; else texts that
    are all told apart would ask for boundless sharpness.
    """
    scores = np.array([s @ model.weights[b] for b, s in texts], np.float64) + model.bias
    sure = (len(texts) + 1) / (len(texts) + 2)

    def likelihood(sharpness: float) -> float:
        right = np.clip(_softmax(scores * sharpness)[np.arange(len(answers)), answers], 1e-12, 1 - 1e-12)
        return float((sure * np.log(right) + (1 - sure) * np.log(1 - right)).mean())

    model.sharpness = max(np.geomspace(0.01, 100, 81).tolist(), key=likelihood)
    chance = _softmax(scores * model.sharpness)
    order = np.argsort(-chance.max(1), kind="stable")
    right = np.cumsum(chance.argmax(1)[order] == answers[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(right >= PRECISION)
    model.reliable = float(chance.max(1)[order][enough[-1]]) if len(enough) else 1.0
    return model


def fit_language_model(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fits the model to about `per_language` texts (text, lang) of each language, chosen by a hash of the text; of copies one is taken.

    Rows without language or without a letter teach nothing; without any labelled text the model
    knows no language. The driver receives only the bucket shares of the chosen texts.
    """
    labelled = labelled.select("text", F.col("lang").cast("string").alias("lang")).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.zeros(((1 << BITS) + 1, 0), np.float32), np.zeros(0))
    languages = sorted(counts)
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / counts[lang]))))
    chosen = labelled.filter(draw < share[F.col("lang")]).dropDuplicates(["lang", "text"]).mapInArrow(_shares, "lang string, buckets array<int>, shares array<float>").toArrow()
    texts, answers = [], []
    for lang, buckets, shares in zip(chosen["lang"].to_pylist(), (b for c in chosen["buckets"].chunks for b in c), (s for c in chosen["shares"].chunks for s in c), strict=True):
        if len(buckets.values):
            texts.append((buckets.values.to_numpy(), shares.values.to_numpy()))
            answers.append(languages.index(lang))
    answers = np.array(answers, np.int64)
    held_out = np.random.default_rng(1).random(len(texts)) < 0.2
    train = [t for t, h in zip(texts, held_out, strict=True) if not h]
    weights, bias = _descend(train, answers[~held_out], len(languages))
    model = LanguageModel(languages, np.vstack([weights, np.zeros((1, len(languages)), np.float32)]), bias)
    return _calibrated(model, [t for t, h in zip(texts, held_out, strict=True) if h], answers[held_out]) if held_out.any() else model


def _identify(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, bias, sharpness = shared.value
        columns = [np.ascontiguousarray(c) for c in weights.T]
        for batch in slices(batches):
            data, rows = text_buffer(batch.column("text"))
            total = np.zeros((len(batch), len(columns)))
            for found, starts, buckets in _pieces(data, rows):
                for k, column in enumerate(columns):
                    total[found, k] += np.add.reduceat(sum(column[b] for b in buckets), starts, dtype=np.float64)
            runs = sum(np.maximum(rows[1:] - rows[:-1] - order + 1, 0) for order in ORDERS)
            chance = _softmax(sharpness * (total / (runs + NEUTRAL)[:, None] + bias))
            best = chance.argmax(1)
            names = pa.array(languages).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), names, pa.array(chance[np.arange(len(best)), best])], ["doc_id", "language", "confidence"])

    return run


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of each whole text: doc_id, language, confidence (0 to 1) and reliable.

    reliable says that the confidence reaches the level at which PRECISION of the texts held out
    in training were right; what lies below may be another language or none. A null text and one
    without a letter are `und` with confidence 0, and so is every text if the model knows no language.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    rest = documents.filter(~lettered).select("doc_id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("confidence"))
    if model.languages:
        shared = documents.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.bias, model.sharpness))
        kind = documents.schema["doc_id"].dataType.simpleString()
        texts = documents.filter(lettered).select("doc_id", "text")
        rest = texts.mapInArrow(_identify(shared), f"doc_id {kind}, language string, confidence double").unionAll(rest)
    return rest.withColumn("reliable", (F.col("confidence") >= model.reliable) & (F.col("language") != UNKNOWN))


def text_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents, learnt from four fifths of those that name one."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(documents.filter(~held_out))
    return identify_language(documents, model).select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("confidence").alias("score"), "reliable")

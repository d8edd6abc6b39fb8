"""Secret scanner: known credential patterns, and strings that look random.

Two character Markov models, one of random strings and one of ordinary words, are fitted
from labelled samples. A long run of key characters is reported when its log-likelihood
ratio favours the random model. Everything runs as Spark SQL functions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known credentials: pattern, the group whose length counts, and the least length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ORDINARY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{4,19}(?![A-Za-z0-9+/_=-])"  # too short to be a candidate
RATIO = 1.0  # nats a character by which the random model must lead
SMOOTHING = 5.0  # weight of a character's overall frequency, in pairs
SAMPLE = 2000  # documents whose words and digests train the two models
MASK = "[secret]"
_FIRST, _SIZE = 32, 95  # printable ASCII
_SPAN = "array<struct<kind: string, start: int, end: int>>"


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches as (kind, start, end) in code points, end exclusive.

    The lengths of the parts between matches and of the matches add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    counted = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(between.alias("gap"), F.transform(found, F.length).alias("size"), F.transform(counted, F.length).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {_SPAN})").alias("spans"))

    def step(done: Column, part: Column) -> Column:
        low = done["at"] + part["gap"]
        high = low + part["size"]
        span = F.array(F.struct(F.lit(kind).alias("kind"), low.alias("start"), high.alias("end")))
        return F.struct(F.coalesce(high, low).alias("at"), F.when(part["value"] >= least, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    spans = F.aggregate(parts, start, step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.expr(f"cast(array() as {_SPAN})"))


def labelled_samples(docs: DataFrame) -> DataFrame:
    """(value, secret): words of SAMPLE documents as ordinary strings, digests of them as random ones.

    Documents that hold a known credential give no words.
    """
    known = "|".join(f"(?:{p})" for p, _, _ in PATTERNS.values())
    docs = docs.filter("text is not null").select("text", F.xxhash64("text").alias("order"))
    last = docs.select("order").distinct().orderBy("order").limit(SAMPLE).agg(F.max("order")).first()[0]
    picked = docs.filter(F.col("order") <= F.lit(last)).dropDuplicates(["order"]).filter(~F.col("text").rlike(known))
    words = picked.select(F.explode(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))).alias("value"), F.lit(False).alias("secret"))
    salts = F.explode(F.sequence(F.lit(1), F.lit(5))).alias("salt")
    digest = F.sha2(F.concat_ws(":", "salt", "text"), 256)
    random = picked.select("text", salts).select(F.explode(F.array(F.base64(F.unhex(digest)), digest, F.upper(digest))).alias("value"), F.lit(True).alias("secret"))
    return words.unionAll(random)


def _code(char: Column) -> Column:
    return F.least(F.greatest(F.ascii(char) - _FIRST, F.lit(0)), F.lit(_SIZE - 1))


def fit_ratio(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each pair of characters (_SIZE**2 values)."""
    chars = samples.select("secret", F.split("value", "").alias("c")).filter(F.size("c") > 1)
    pairs = chars.select("secret", F.explode(F.zip_with(F.slice("c", F.lit(1), F.size("c") - 1), F.slice("c", F.lit(2), F.size("c") - 1), lambda a, b: _code(a) * _SIZE + _code(b))).alias("pair"))
    counts = {(r.secret, r.pair): r["count"] for r in pairs.groupBy("secret", "pair").count().collect()}
    first = {s: [0] * _SIZE for s in (False, True)}
    second = {s: [0.5] * _SIZE for s in (False, True)}
    for (s, pair), n in counts.items():
        first[s][pair // _SIZE] += n
        second[s][pair % _SIZE] += n

    def rate(s: bool, pair: int) -> float:
        """Logarithm of a character's probability after another, smoothed by its frequency."""
        before, char = divmod(pair, _SIZE)
        usual = second[s][char] / whole[s]
        return math.log((counts.get((s, pair), 0) + SMOOTHING * usual) / (first[s][before] + SMOOTHING))

    whole = {s: sum(v) for s, v in second.items()}
    return [round(rate(True, p) - rate(False, p), 3) for p in range(_SIZE**2)]


def find_secrets(docs: DataFrame, ratio: list[float]) -> DataFrame:
    """docs with a column `secrets` of (kind, start, end), by start, then in the order of PATTERNS.

    docs needs text; a null text has no secrets. Positions are code points. Spans of known
    kinds are all kept, also where two kinds overlap; random strings are added only where no
    known credential lies.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    table = F.from_json(F.lit(json.dumps(ratio)), "array<double>")
    known = F.concat(*(_spans(text, kind, *rule) for kind, rule in PATTERNS.items()))
    found = docs.withColumn("_known", known).withColumn("_runs", _spans(text, RANDOM, CANDIDATE, 0, 20))

    def leads(span: Column) -> Column:
        chars = F.split(F.substring(text, span["start"] + 1, span["end"] - span["start"]), "")
        pairs = F.zip_with(F.slice(chars, F.lit(1), F.size(chars) - 1), F.slice(chars, F.lit(2), F.size(chars) - 1), lambda a, b: F.get(table, _code(a) * _SIZE + _code(b)))
        return F.aggregate(pairs, F.lit(0.0), lambda done, x: done + x) >= RATIO * (span["end"] - span["start"] - 1)

    free = lambda span: ~F.exists("_known", lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
    random = F.filter("_runs", lambda span: free(span) & leads(span))
    order = F.create_map(*(F.lit(x) for i, k in enumerate([*PATTERNS, RANDOM]) for x in (k, i)))
    keyed = F.transform(F.concat("_known", random), lambda x: F.struct(x["start"].alias("start"), order[x["kind"]].alias("order"), x["end"].alias("end"), x["kind"].alias("kind")))
    secrets = F.transform(F.array_sort(keyed), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return found.withColumn("secrets", secrets).drop("_known", "_runs")


def masked(text: Column, secrets: Column) -> Column:
    """The text with every secret replaced by MASK; overlapping spans become one."""
    before = lambda i: F.coalesce(F.array_max(F.transform(F.slice(secrets, F.lit(1), i), lambda x: x["end"])), F.lit(0))
    part = lambda x, i: F.when(x["start"] < before(i), "").otherwise(F.concat(F.substring(text, before(i) + 1, x["start"] - before(i)), F.lit(MASK)))
    rest = F.substring(text, before(F.size(secrets)) + 1, F.length(text))
    return F.when(F.size(secrets) > 0, F.concat(F.array_join(F.transform(secrets, part), ""), rest)).otherwise(text)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by known kind, a digest of those spans, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, fit_ratio(labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = listed(F.filter("secrets", lambda x: x["kind"] != RANDOM))
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(base, 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))

"""The pieces of one second-order boosting step, each as its own job: gradients
at the base prediction, the gradient histogram, split gains, leaf weights, the
learned direction of missing values and ordered category subsets.

The per-row work is a projection and one aggregation; every window below runs
over a histogram (features x bins rows) or over categories, never over rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradwise.functions.columns import dlit, with_single_row
from gradwise.operators import binning
from gradwise.plans.common import CREDIT_ROWS_SQL, CURRENT_APPLICATIONS_SQL, applications, credit_rows
from gradwise.sources.tables import APPLICATION_CATEGORIES, normalize_categories, read_table

HIST_FEATURES = ["income", "debt_ratio", "months_on_book", "paid_installments", "utilization"]
MISSING_FEATURES = ["income", "debt_ratio"]


def _mean(df: DataFrame, c: str) -> float:
    return float(df.agg(F.avg(F.col(c).cast("double"))).collect()[0][0])


def logistic_pair(p0: float, y: str):
    """g = p0 - y, h = p0 (1 - p0) at the base margin logit(p0)."""
    return F.lit(p0) - F.col(y).cast("double"), F.lit(p0 * (1.0 - p0))


def gradient_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Logistic (default) and squared-error (utilization) g and h at the base prediction."""
    internal = read_table(spark, root, "credit_internal")
    p0 = _mean(internal, "default_flag")
    u0 = _mean(internal, "utilization")
    g, h = logistic_pair(p0, "default_flag")
    return internal.select("customer_id", g.alias("g_logistic"), h.alias("h_logistic"),
                           (F.lit(u0) - F.col("utilization")).alias("g_squared"), F.lit(1.0).alias("h_squared"))


def asymmetric_gradients(spark: SparkSession, root: str, penalty: float = 10.0) -> DataFrame:
    """g and h of a loss that weighs under-prediction ``penalty`` times, at the mean."""
    internal = read_table(spark, root, "credit_internal")
    pred = F.lit(_mean(internal, "utilization"))
    y = F.col("utilization")
    under = y > pred
    return internal.select(
        "customer_id", F.when(under, F.lit(penalty) * (pred - y)).otherwise(pred - y).alias("g"),
        F.when(under, F.lit(penalty)).otherwise(F.lit(1.0)).alias("h"))


def histogram(rows: DataFrame, features, edges, g, h) -> DataFrame:
    """(feature, bin, upper, n, g, h) per non-empty bin; bin -1 holds missing values."""
    items = [F.struct(F.lit(i).alias("fidx"), F.lit(c).alias("feature"),
                      F.coalesce(binning.bin_of(c, edges[c]), F.lit(-1)).alias("bin"))
             for i, c in enumerate(features)]
    agg = rows.select(g.alias("__g"), h.alias("__h"), F.explode(F.array(*items)).alias("s")).groupBy(
        "s.fidx", "s.feature", "s.bin").agg(F.count(F.lit(1)).alias("n"), F.sum("__g").alias("g"),
                                            F.sum("__h").alias("h"))
    upper = F.lit(None).cast("double")
    for c in features:
        arr = F.array(*[F.lit(float(v)) for v in edges[c]])
        upper = F.when((F.col("feature") == c) & (F.col("bin") >= 0), F.try_element_at(arr, F.col("bin") + 2)).otherwise(upper)
    return agg.withColumn("upper", upper)


def _credit_histogram(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = credit_rows(spark, root)
    edges = binning.quantile_edges(rows, HIST_FEATURES, 256)
    g, h = logistic_pair(_mean(rows, "default_flag"), "default_flag")
    return histogram(rows, HIST_FEATURES, edges, g, h)


def gradient_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per feature and 256-quantile bin: upper edge, rows and sums of logistic g and h."""
    return _credit_histogram(spark, root).select(
        "feature", F.col("bin").cast("int"), "upper", "n", "g", "h")


def _score(G, H, lam):
    return G * G / (H + F.lit(lam))


def split_candidates(hist: DataFrame, lam: float = 1.0, gamma: float = 0.0, min_child_weight: float = 1.0,
                     missing_left: bool | None = None) -> DataFrame:
    """Per (feature, bin): the gain of putting bins <= bin left. Missing rows (bin -1)
    go right, or are tried on both sides when ``missing_left`` is None."""
    w = Window.partitionBy("fidx").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    wf = Window.partitionBy("fidx")
    present = hist.where(F.col("bin") >= 0)
    miss = hist.where(F.col("bin") < 0).select("fidx", F.col("n").alias("mn"), F.col("g").alias("mg"),
                                               F.col("h").alias("mh"))
    # the histogram is features x bins rows: windows per feature hold at most max_bin rows
    c = present.select("*", F.sum("g").over(w).alias("gl0"), F.sum("h").over(w).alias("hl0"),
                       F.sum("n").over(w).alias("nl0"), F.sum("g").over(wf).alias("gp"),
                       F.sum("h").over(wf).alias("hp"), F.sum("n").over(wf).alias("np"))
    c = c.join(miss, "fidx", "left").fillna(0, ["mn", "mg", "mh"])
    sides = [True, False] if missing_left is None else [missing_left]
    out = None
    for left in sides:
        gl = F.col("gl0") + (F.col("mg") if left else F.lit(0.0))
        hl = F.col("hl0") + (F.col("mh") if left else F.lit(0.0))
        nl = F.col("nl0") + (F.col("mn") if left else F.lit(0))
        G, H, N = F.col("gp") + F.col("mg"), F.col("hp") + F.col("mh"), F.col("np") + F.col("mn")
        gr, hr, nr = G - gl, H - hl, N - nl
        gain = F.lit(0.5) * (_score(gl, hl, lam) + _score(gr, hr, lam) - _score(G, H, lam)) - F.lit(gamma)
        valid = (hl >= min_child_weight) & (hr >= min_child_weight) & (nl > 0) & (nr > 0)
        part = c.select("fidx", "feature", "bin", F.col("upper").alias("threshold"), gain.alias("gain"),
                        F.lit(left).alias("default_left"), nl.alias("nl"), gl.alias("gl"), hl.alias("hl"),
                        nr.alias("nr"), gr.alias("gr"), hr.alias("hr"), F.col("mn").alias("missing_rows")).where(
            valid & (gain > 0))
        out = part if out is None else out.unionByName(part)
    return out


def _best_per_feature(cand: DataFrame) -> DataFrame:
    """Highest gain per feature; ties to the lower bin, then missing-left."""
    return cand.groupBy("fidx", "feature").agg(
        F.max_by(F.struct(*[c for c in cand.columns if c not in ("fidx", "feature")]),
                 F.struct(F.col("gain"), -F.col("bin"), F.col("default_left"))).alias("b")).select(
        "fidx", "feature", "b.*")


def _split_table(spark: SparkSession, root: str) -> DataFrame:
    best = _best_per_feature(split_candidates(_credit_histogram(spark, root), missing_left=False))
    top = best.agg(F.max_by("fidx", F.struct(F.col("gain"), -F.col("fidx"))).alias("top"))
    return with_single_row(best, top).withColumn("chosen", F.col("fidx") == F.col("top"))


def split_gain(spark: SparkSession, root: str) -> DataFrame:
    """Best root split gain per feature from the gradient histogram; chosen marks the best."""
    return _split_table(spark, root).select("feature", F.col("bin").cast("int"), "threshold", "gain", "chosen")


def leaf_weights(spark: SparkSession, root: str, lam: float = 1.0, alpha: float = 0.0,
                 max_delta_step: float = 0.0) -> DataFrame:
    """Left and right leaf weights of the chosen root split under L2, L1 and a maximum step."""
    best = _split_table(spark, root).where("chosen")
    sides = F.array(
        F.struct(F.lit("left").alias("leaf"), F.col("nl").cast("bigint").alias("n"), F.col("gl").alias("g"),
                 F.col("hl").alias("h")),
        F.struct(F.lit("right").alias("leaf"), F.col("nr").cast("bigint").alias("n"), F.col("gr").alias("g"),
                 F.col("hr").alias("h")))
    leaves = best.select(F.explode(sides).alias("s")).select("s.*")
    wgt = -F.signum("g") * F.greatest(F.abs("g") - F.lit(alpha), F.lit(0.0)) / (F.col("h") + F.lit(lam))
    if max_delta_step > 0:
        wgt = F.least(F.greatest(wgt, F.lit(-max_delta_step)), F.lit(max_delta_step))
    return leaves.withColumn("weight", wgt)


def missing_direction(spark: SparkSession, root: str) -> DataFrame:
    """For the nullable credit features, the better side for missing rows at each
    feature's best root split."""
    rows = read_table(spark, root, "credit_internal").select(
        "default_flag", *[F.col(c).cast("double").alias(c) for c in MISSING_FEATURES])
    edges = binning.quantile_edges(rows, MISSING_FEATURES, 256)
    g, h = logistic_pair(_mean(rows, "default_flag"), "default_flag")
    hist = histogram(rows, MISSING_FEATURES, edges, g, h)
    best = _best_per_feature(split_candidates(hist, missing_left=None))
    return best.select("feature", F.col("bin").cast("int"), "threshold", "gain", "default_left",
                       F.col("missing_rows").cast("bigint"))


def categorical_split(spark: SparkSession, root: str, lam: float = 1.0, min_child_weight: float = 1.0) -> DataFrame:
    """Best left set of categories per application category column, ordered by G / H."""
    cur = normalize_categories(applications(spark, root))
    g, h = logistic_pair(_mean(cur, "fraud_bool"), "fraud_bool")
    items = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("cat")) for c in APPLICATION_CATEGORIES]
    per = cur.select(g.alias("g"), h.alias("h"), F.explode(F.array(*items)).alias("s")).groupBy(
        "s.feature", "s.cat").agg(F.sum("g").alias("g"), F.sum("h").alias("h"))
    tot = per.groupBy("feature").agg(F.sum("g").alias("G"), F.sum("h").alias("H"))
    cats = per.where(F.col("cat").isNotNull())
    # one window per column over its categories
    order = Window.partitionBy("feature").orderBy(F.col("g") / F.col("h"), F.col("cat"))
    w = order.rowsBetween(Window.unboundedPreceding, 0)
    pre = cats.select("feature", F.collect_list("cat").over(w).alias("left"), F.sum("g").over(w).alias("gl"),
                      F.sum("h").over(w).alias("hl"), F.row_number().over(order).alias("k")).join(tot, "feature")
    gr, hr = F.col("G") - F.col("gl"), F.col("H") - F.col("hl")
    gain = F.lit(0.5) * (_score(F.col("gl"), F.col("hl"), lam) + _score(gr, hr, lam) - _score(F.col("G"), F.col("H"), lam))
    cand = pre.select("feature", "left", "k", gain.alias("gain"), (F.col("hl") >= min_child_weight).alias("okl"),
                      (hr >= min_child_weight).alias("okr")).where(F.col("okl") & F.col("okr") & (F.col("gain") > 0))
    best = cand.groupBy("feature").agg(F.max_by(F.struct("left", "gain"), F.struct(F.col("gain"), -F.col("k"))).alias("b"))
    return best.select("feature", F.array_sort("b.left").alias("left_categories"), F.col("b.gain").alias("gain"))


GRADIENT_PAIRS_SQL = """
WITH m AS (SELECT avg(default_flag::DOUBLE) AS p0, avg(utilization) AS u0 FROM credit_internal)
SELECT customer_id, p0 - default_flag AS g_logistic, p0 * (1 - p0) AS h_logistic,
       u0 - utilization AS g_squared, 1.0::DOUBLE AS h_squared
FROM credit_internal, m"""

ASYMMETRIC_GRADIENTS_SQL = """
WITH m AS (SELECT avg(utilization) AS u0 FROM credit_internal)
SELECT customer_id, CASE WHEN utilization > u0 THEN 10 * (u0 - utilization) ELSE u0 - utilization END AS g,
       CASE WHEN utilization > u0 THEN 10.0 ELSE 1.0 END::DOUBLE AS h
FROM credit_internal, m"""

_PROBS_256 = "[" + ", ".join(f"{k}/256" for k in range(257)) + "]"

_HIST_SQL = CREDIT_ROWS_SQL + """,
m AS (SELECT avg(default_flag::DOUBLE) AS p0 FROM credit_rows),
long AS (UNPIVOT credit_rows ON income, debt_ratio, months_on_book, paid_installments, utilization
         INTO NAME feature VALUE x),
e AS (SELECT feature, list_sort(list_distinct(quantile_cont(x, """ + _PROBS_256 + """))) AS e FROM long GROUP BY feature),
b AS (SELECT l.feature, l.default_flag,
             len(list_filter(list_slice(e.e, 2, len(e.e) - 1), lambda v: v < l.x))::INTEGER AS bin, e.e
      FROM long l JOIN e USING (feature)),
hist AS (SELECT feature, bin, any_value(e)[bin + 2] AS upper, count(*) AS n, sum(p0 - default_flag) AS g,
                sum(p0 * (1 - p0)) AS h
         FROM b, m GROUP BY feature, bin)"""

GRADIENT_HISTOGRAM_SQL = "WITH " + _HIST_SQL + """
SELECT feature, bin, upper, n, g, h FROM hist"""

_SPLITS_SQL = _HIST_SQL + """,
c AS (SELECT *, sum(g) OVER w AS gl, sum(h) OVER w AS hl, sum(n) OVER w AS nl,
             sum(g) OVER (PARTITION BY feature) AS gp, sum(h) OVER (PARTITION BY feature) AS hp,
             sum(n) OVER (PARTITION BY feature) AS np,
             CASE feature WHEN 'income' THEN 0 WHEN 'debt_ratio' THEN 1 WHEN 'months_on_book' THEN 2
                          WHEN 'paid_installments' THEN 3 ELSE 4 END AS fidx
      FROM hist WINDOW w AS (PARTITION BY feature ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s AS (SELECT feature, fidx, bin, upper AS threshold, nl, gl, hl, np - nl AS nr, gp - gl AS gr, hp - hl AS hr,
             0.5 * (gl * gl / (hl + 1) + (gp - gl) * (gp - gl) / (hp - hl + 1) - gp * gp / (hp + 1)) AS gain
      FROM c WHERE hl >= 1 AND hp - hl >= 1 AND np - nl > 0),
best AS (SELECT feature, fidx, arg_max(s, (gain, -bin)) AS r FROM s WHERE gain > 0 GROUP BY feature, fidx),
ranked AS (SELECT feature, fidx, r.*, fidx = (SELECT arg_max(fidx, (r.gain, -fidx)) FROM best) AS chosen FROM best)"""

SPLIT_GAIN_SQL = "WITH " + _SPLITS_SQL + """
SELECT feature, bin, threshold, gain, chosen FROM ranked"""

LEAF_WEIGHTS_SQL = "WITH " + _SPLITS_SQL + """
SELECT 'left' AS leaf, nl AS n, gl AS g, hl AS h, -sign(gl) * greatest(abs(gl), 0) / (hl + 1) AS weight
FROM ranked WHERE chosen
UNION ALL
SELECT 'right', nr, gr, hr, -sign(gr) * greatest(abs(gr), 0) / (hr + 1) FROM ranked WHERE chosen"""

MISSING_DIRECTION_SQL = """
WITH m AS (SELECT avg(default_flag::DOUBLE) AS p0 FROM credit_internal),
long AS (SELECT default_flag, 'income' AS feature, income AS x FROM credit_internal
         UNION ALL SELECT default_flag, 'debt_ratio', debt_ratio FROM credit_internal),
e AS (SELECT feature, list_sort(list_distinct(quantile_cont(x, """ + _PROBS_256 + """))) AS e
      FROM long WHERE x IS NOT NULL GROUP BY feature),
b AS (SELECT l.feature, l.default_flag,
             CASE WHEN l.x IS NULL THEN -1
                  ELSE len(list_filter(list_slice(e.e, 2, len(e.e) - 1), lambda v: v < l.x)) END::INTEGER AS bin, e.e
      FROM long l JOIN e USING (feature)),
hist AS (SELECT feature, bin, any_value(e)[bin + 2] AS upper, count(*) AS n, sum(p0 - default_flag) AS g,
                sum(p0 * (1 - p0)) AS h FROM b, m GROUP BY feature, bin),
ms AS (SELECT f.feature, coalesce(sum(n) FILTER (WHERE bin = -1), 0) AS mn,
              coalesce(sum(g) FILTER (WHERE bin = -1), 0) AS mg, coalesce(sum(h) FILTER (WHERE bin = -1), 0) AS mh,
              sum(n) AS tn, sum(g) AS tg, sum(h) AS th
       FROM hist f GROUP BY f.feature),
c AS (SELECT h.feature, h.bin, h.upper, sum(h.g) OVER w AS gl0, sum(h.h) OVER w AS hl0, sum(h.n) OVER w AS nl0
      FROM hist h WHERE h.bin >= 0 WINDOW w AS (PARTITION BY h.feature ORDER BY h.bin)),
s AS (SELECT c.feature, c.bin, c.upper, d.left AS default_left, ms.mn,
             c.gl0 + CASE WHEN d.left THEN ms.mg ELSE 0 END AS gl, c.hl0 + CASE WHEN d.left THEN ms.mh ELSE 0 END AS hl,
             c.nl0 + CASE WHEN d.left THEN ms.mn ELSE 0 END AS nl, ms.tg, ms.th, ms.tn
      FROM c JOIN ms USING (feature), (SELECT true AS left UNION ALL SELECT false) d),
sc AS (SELECT *, 0.5 * (gl * gl / (hl + 1) + (tg - gl) * (tg - gl) / (th - hl + 1) - tg * tg / (th + 1)) AS gain
       FROM s WHERE hl >= 1 AND th - hl >= 1 AND nl > 0 AND tn - nl > 0)
SELECT feature, r.bin, r.upper AS threshold, r.gain, r.default_left, r.mn AS missing_rows
FROM (SELECT feature, arg_max(sc, (gain, -bin, default_left)) AS r FROM sc WHERE gain > 0 GROUP BY feature)"""

CATEGORICAL_SPLIT_SQL = "WITH " + CURRENT_APPLICATIONS_SQL + """,
m AS (SELECT avg(fraud_bool::DOUBLE) AS p0 FROM current_apps),
long AS (SELECT 'payment_type' AS feature, upper(trim(payment_type)) AS cat, fraud_bool FROM current_apps
  UNION ALL SELECT 'employment_status', upper(trim(employment_status)), fraud_bool FROM current_apps
  UNION ALL SELECT 'housing_status', upper(trim(housing_status)), fraud_bool FROM current_apps
  UNION ALL SELECT 'source', upper(trim(source)), fraud_bool FROM current_apps
  UNION ALL SELECT 'device_os', lower(trim(device_os)), fraud_bool FROM current_apps),
per AS (SELECT feature, cat, sum(p0 - fraud_bool) AS g, sum(p0 * (1 - p0)) AS h FROM long, m GROUP BY feature, cat),
tot AS (SELECT feature, sum(g) AS tg, sum(h) AS th FROM per GROUP BY feature),
pre AS (SELECT feature, list(cat) OVER w AS lft, sum(g) OVER w AS gl, sum(h) OVER w AS hl,
               row_number() OVER w AS k
        FROM per WHERE cat IS NOT NULL
        WINDOW w AS (PARTITION BY feature ORDER BY g / h, cat ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
sc AS (SELECT p.feature, p.lft, p.k,
              0.5 * (gl * gl / (hl + 1) + (tg - gl) * (tg - gl) / (th - hl + 1) - tg * tg / (th + 1)) AS gain
       FROM pre p JOIN tot USING (feature) WHERE hl >= 1 AND th - hl >= 1)
SELECT feature, list_sort(arg_max(lft, (gain, -k))) AS left_categories, max(gain) AS gain
FROM sc WHERE gain > 0 GROUP BY feature"""

"""Credit book jobs: preparation, binning and weight of evidence of the internal
book and bureau feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwise.functions.columns import unit_hash
from gradwise.operators import binning, joins, prepare, splits
from gradwise.plans.common import CREDIT_ROWS_SQL, credit_rows
from gradwise.sources.tables import CREDIT_FEATURES, credit_with_bureau, read_table

# Feature order of the binned credit views.
BINNED_FEATURES = ["income", "debt_ratio", "utilization", "months_on_book", "paid_installments"]


def quantile_bins(spark: SparkSession, root: str) -> DataFrame:
    """Right-closed decile bin of every credit feature value, one row per (customer, feature)."""
    rows, _ = credit_rows(spark, root)
    return binning.quantile_bins(rows, "customer_id", BINNED_FEATURES, 10)


def woe_table(spark: SparkSession, root: str) -> DataFrame:
    """Weight-of-evidence table of the credit features against default per decile bin."""
    rows, _ = credit_rows(spark, root)
    return binning.woe_table(rows, BINNED_FEATURES, "default_flag", 10)


def information_value(spark: SparkSession, root: str) -> DataFrame:
    """Credit features ranked by information value, with strength band and keep decision."""
    rows, _ = credit_rows(spark, root)
    return binning.information_value(binning.woe_table(rows, BINNED_FEATURES, "default_flag", 10))


def woe_transform(spark: SparkSession, root: str) -> DataFrame:
    """Each credit feature value replaced by the WoE of its bin (long form)."""
    rows, _ = credit_rows(spark, root)
    edges = binning.quantile_edges(rows, BINNED_FEATURES, 10)
    woe = binning.woe_maps(binning.woe_table(rows, BINNED_FEATURES, "default_flag", edges=edges))
    items = [F.struct(F.lit(c).alias("feature"), binning.woe_value(c, edges[c], woe[c]).alias("woe"))
             for c in BINNED_FEATURES]
    return rows.select("customer_id", F.explode(F.array(*items)).alias("s")).select("customer_id", "s.*")


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """income and debt_ratio nulls filled with the exact median of each column."""
    internal = read_table(spark, root, "credit_internal")
    filled, _ = prepare.impute_median(internal, ["income", "debt_ratio"])
    return filled.select("customer_id", "income", "debt_ratio")


def winsorize_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Credit values clipped to their 1st and 99th percentiles, taken after imputation."""
    internal = read_table(spark, root, "credit_internal")
    filled, _ = prepare.impute_median(internal, ["income", "debt_ratio"])
    clipped, _ = prepare.winsorize(filled, ["income", "debt_ratio", "utilization"], 0.01, 0.99)
    return clipped.select("customer_id", "income", "debt_ratio", "utilization")


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Customers with complete internal values and a complete latest bureau pull."""
    joined = credit_with_bureau(read_table(spark, root, "credit_internal"), read_table(spark, root, "credit_bureau"))
    kept = prepare.drop_incomplete(joined, ["income", "debt_ratio", "utilization", "cibil_score"])
    return kept.select("customer_id", "income", "debt_ratio", "cibil_score")


def risk_flag_rules(spark: SparkSession, root: str) -> DataFrame:
    """Ordered masked assignments to the default flag, the later rule winning."""
    joined = credit_with_bureau(read_table(spark, root, "credit_internal"), read_table(spark, root, "credit_bureau"))
    rules = [
        (F.col("cibil_score") < 600, (unit_hash("r1", "customer_id") < 0.4).cast("int")),
        (F.col("income") < 20000, (unit_hash("r2", "customer_id") < 0.3).cast("int")),
    ]
    out = prepare.overwrite_where(joined.withColumn("flag", F.col("default_flag").cast("int")), "flag", rules)
    return out.select("customer_id", "flag")


def fuse_credit_tables(spark: SparkSession, root: str) -> DataFrame:
    """Inner join of the internal book with the distinct bureau pulls on customer_id."""
    internal = read_table(spark, root, "credit_internal")
    bureau = read_table(spark, root, "credit_bureau").distinct()
    fused = joins.fuse_on_key(internal, bureau, "customer_id")
    return fused.select("customer_id", "pulled_at", "income", "default_flag", "cibil_score", "enquiries_6m")


def fuse_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Internal book and bureau pulls pasted side by side by row position."""
    left = read_table(spark, root, "credit_internal").select(
        F.col("customer_id").alias("left_customer_id"), "income")
    right = read_table(spark, root, "credit_bureau").distinct().select(
        F.col("customer_id").alias("right_customer_id"), "cibil_score", "pulled_at",
        F.when(F.col("cibil_score").isNull(), 0).otherwise(1).alias("__nn"))
    fused = joins.fuse_by_position(
        left, right,
        [("left_customer_id", True)],
        [("pulled_at", True), ("right_customer_id", True), ("__nn", True), ("cibil_score", True)],
    )
    return fused.select("position", "left_customer_id", "income", "right_customer_id", "cibil_score")


def infer_credit_roles(spark: SparkSession, root: str, substring: bool = False) -> DataFrame:
    """Target, dropped and feature roles of the joined credit table's columns by name."""
    internal = read_table(spark, root, "credit_internal")
    bureau = read_table(spark, root, "credit_bureau")
    columns = internal.columns + [c for c in bureau.columns if c != "customer_id"]
    roles = prepare.infer_roles(columns, substring)
    # the column list comes from the two tables' schemas
    return prepare.schema_table(spark, roles, ["column_name", "role"], ["string", "string"])


def stratified_split(spark: SparkSession, root: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Train-test split of credit customers keeping each class's share exactly."""
    internal = read_table(spark, root, "credit_internal").select("customer_id", "default_flag")
    return splits.stratified_split(internal, "customer_id", "default_flag", test, seed)


QUANTILE_BINS_SQL = "WITH " + CREDIT_ROWS_SQL + """,
long AS (UNPIVOT credit_rows ON income, debt_ratio, utilization, months_on_book, paid_installments
         INTO NAME feature VALUE value),
edges AS (SELECT feature, list_sort(list_distinct(quantile_cont(value, [0,0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9,1.0]))) AS e
          FROM long GROUP BY feature)
SELECT customer_id, feature, value,
       len(list_filter(list_slice(e, 2, len(e) - 1), lambda x: x < value))::INTEGER AS bin
FROM long JOIN edges USING (feature)"""

WOE_TABLE_SQL = "WITH " + CREDIT_ROWS_SQL + """,
long AS (UNPIVOT credit_rows ON income, debt_ratio, utilization, months_on_book, paid_installments
         INTO NAME feature VALUE value),
edges AS (SELECT feature, list_sort(list_distinct(quantile_cont(value, [0,0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9,1.0]))) AS e
          FROM long GROUP BY feature),
binned AS (SELECT feature, default_flag, e,
                  len(list_filter(list_slice(e, 2, len(e) - 1), lambda x: x < value))::INTEGER AS bin
           FROM long JOIN edges USING (feature)),
per_bin AS (SELECT feature, bin, any_value(e) AS e, count(*) AS total,
                   sum(CASE WHEN default_flag = 1 THEN 1 ELSE 0 END) AS events
            FROM binned GROUP BY feature, bin),
shares AS (SELECT *, total - events AS non_events,
                  (events + 0.5) / sum(events) OVER (PARTITION BY feature) AS es,
                  (total - events + 0.5) / sum(total - events) OVER (PARTITION BY feature) AS nes
           FROM per_bin)
SELECT feature, bin, e[bin + 1] AS lo, e[least(bin + 2, len(e))] AS hi, total, events, non_events,
       ln(es / nes) AS woe, (es - nes) * ln(es / nes) AS iv_part
FROM shares"""

INFORMATION_VALUE_SQL = "WITH w AS (" + WOE_TABLE_SQL + """),
iv AS (SELECT feature, sum(iv_part) AS iv FROM w GROUP BY feature)
SELECT feature, iv,
       CASE WHEN iv < 0.02 THEN 'useless' WHEN iv < 0.1 THEN 'weak' WHEN iv < 0.3 THEN 'medium' ELSE 'strong' END AS band,
       iv > 0.02 AS kept, row_number() OVER (ORDER BY iv DESC, feature)::INTEGER AS rank
FROM iv"""

WOE_TRANSFORM_SQL = "WITH " + CREDIT_ROWS_SQL + """,
long AS (UNPIVOT credit_rows ON income, debt_ratio, utilization, months_on_book, paid_installments
         INTO NAME feature VALUE value),
edges AS (SELECT feature, list_sort(list_distinct(quantile_cont(value, [0,0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9,1.0]))) AS e
          FROM long GROUP BY feature),
binned AS (SELECT customer_id, feature, default_flag,
                  len(list_filter(list_slice(e, 2, len(e) - 1), lambda x: x < value))::INTEGER AS bin
           FROM long JOIN edges USING (feature)),
per_bin AS (SELECT feature, bin, count(*) AS total, sum(CASE WHEN default_flag = 1 THEN 1 ELSE 0 END) AS events
            FROM binned GROUP BY feature, bin),
w AS (SELECT feature, bin,
             ln(((events + 0.5) / sum(events) OVER (PARTITION BY feature)) /
                ((total - events + 0.5) / sum(total - events) OVER (PARTITION BY feature))) AS woe
      FROM per_bin)
SELECT customer_id, feature, woe FROM binned JOIN w USING (feature, bin)"""

IMPUTE_MEDIAN_SQL = """
SELECT customer_id,
       coalesce(income, (SELECT quantile_cont(income, 0.5) FROM credit_internal)) AS income,
       coalesce(debt_ratio, (SELECT quantile_cont(debt_ratio, 0.5) FROM credit_internal)) AS debt_ratio
FROM credit_internal"""

WINSORIZE_QUANTILES_SQL = """
WITH f AS (
  SELECT customer_id,
         coalesce(income, (SELECT quantile_cont(income, 0.5) FROM credit_internal)) AS income,
         coalesce(debt_ratio, (SELECT quantile_cont(debt_ratio, 0.5) FROM credit_internal)) AS debt_ratio,
         utilization
  FROM credit_internal),
b AS (SELECT quantile_cont(income, 0.01) il, quantile_cont(income, 0.99) ih,
             quantile_cont(debt_ratio, 0.01) dl, quantile_cont(debt_ratio, 0.99) dh,
             quantile_cont(utilization, 0.01) ul, quantile_cont(utilization, 0.99) uh FROM f)
SELECT customer_id, least(greatest(income, il), ih) AS income, least(greatest(debt_ratio, dl), dh) AS debt_ratio,
       least(greatest(utilization, ul), uh) AS utilization
FROM f, b"""

LATEST_BUREAU_SQL = """
latest_bureau AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY pulled_at DESC) AS rn FROM credit_bureau)
  WHERE rn = 1)"""

DROP_INCOMPLETE_ROWS_SQL = "WITH " + LATEST_BUREAU_SQL + """
SELECT i.customer_id, i.income, i.debt_ratio, b.cibil_score
FROM credit_internal i LEFT JOIN latest_bureau b USING (customer_id)
WHERE i.income IS NOT NULL AND NOT isnan(i.income) AND i.debt_ratio IS NOT NULL AND NOT isnan(i.debt_ratio)
  AND i.utilization IS NOT NULL AND NOT isnan(i.utilization)
  AND b.cibil_score IS NOT NULL AND NOT isnan(b.cibil_score)"""

RISK_FLAG_RULES_SQL = "WITH " + LATEST_BUREAU_SQL + """
SELECT i.customer_id,
       CASE WHEN i.income < 20000
              THEN (concat('0x', substr(md5(concat('r2:', i.customer_id::VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.3)::INTEGER
            WHEN b.cibil_score < 600
              THEN (concat('0x', substr(md5(concat('r1:', i.customer_id::VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.4)::INTEGER
            ELSE i.default_flag END AS flag
FROM credit_internal i LEFT JOIN latest_bureau b USING (customer_id)"""

FUSE_CREDIT_TABLES_SQL = """
SELECT i.customer_id, b.pulled_at, i.income, i.default_flag, b.cibil_score, b.enquiries_6m
FROM credit_internal i JOIN (SELECT DISTINCT * FROM credit_bureau) b USING (customer_id)"""

FUSE_BY_POSITION_SQL = """
WITH l AS (SELECT row_number() OVER (ORDER BY customer_id) - 1 AS position, customer_id AS left_customer_id, income
           FROM credit_internal),
r AS (SELECT row_number() OVER (ORDER BY pulled_at, customer_id, cibil_score NULLS FIRST) - 1 AS position,
             customer_id AS right_customer_id, cibil_score
      FROM (SELECT DISTINCT * FROM credit_bureau))
SELECT coalesce(l.position, r.position) AS position, left_customer_id, income, right_customer_id, cibil_score
FROM l FULL JOIN r USING (position)"""


def champion_challenger(spark: SparkSession, root: str) -> DataFrame:
    """ROC-AUC of -cibil_score (champion) and debt_ratio (challenger) for default
    on the same customers, with the challenger's lift in AUC points."""
    from gradwise.operators import metrics

    joined = credit_with_bureau(read_table(spark, root, "credit_internal"), read_table(spark, root, "credit_bureau"))
    both = joined.where(F.col("cibil_score").isNotNull() & F.col("debt_ratio").isNotNull())
    items = F.array(F.struct(F.lit("champion").alias("model"), (-F.col("cibil_score")).alias("score")),
                    F.struct(F.lit("challenger").alias("model"), F.col("debt_ratio").cast("double").alias("score")))
    long = both.select("default_flag", F.explode(items).alias("s")).select("default_flag", "s.*")
    auc = metrics.roc_auc(long, "default_flag", "score", None, ["model"])
    rows = long.groupBy("model").agg(F.count(F.lit(1)).alias("rows"))
    champ = auc.where(F.col("model") == "champion").select(F.col("roc_auc").alias("__c"))
    return (rows.join(auc, "model").join(F.broadcast(champ), how="left")
            .select("model", "rows", "roc_auc", (F.lit(100.0) * (F.col("roc_auc") - F.col("__c"))).alias("lift_points")))


def scorecard_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Class-weighted L2 (C = 1) logistic regression on the WoE values of the kept features."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    rows, _ = credit_rows(spark, root)
    edges = binning.quantile_edges(rows, BINNED_FEATURES, 10)
    table = binning.woe_table(rows, BINNED_FEATURES, "default_flag", edges=edges).persist()
    kept = [r["feature"] for r in binning.information_value(table).where("kept").orderBy("rank").collect()]
    woe = binning.woe_maps(table)
    table.unpersist(blocking=False)
    counts = {r["default_flag"]: r["count"] for r in rows.groupBy("default_flag").count().collect()}
    n = sum(counts.values())
    wcol = F.lit(0.0)
    for c, k in counts.items():
        wcol = F.when(F.col("default_flag") == c, F.lit(n / (2.0 * k))).otherwise(wcol)
    data = rows.select(F.col("default_flag").cast("double").alias("label"), wcol.alias("w"),
                       *[binning.woe_value(c, edges[c], woe[c]).alias(c) for c in kept])
    data = VectorAssembler(inputCols=kept, outputCol="features").transform(data)
    # sum(w) = n, so regParam 1/n turns the mean weighted loss into C = 1 on the summed loss
    lr = LogisticRegression(weightCol="w", regParam=1.0 / n, elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=200, tol=1e-10).fit(data)
    terms = [(c, float(v)) for c, v in zip(kept, lr.coefficients.toArray())] + [("intercept", float(lr.intercept))]
    # one row per kept feature and the intercept
    return spark.createDataFrame(terms, "term string, coefficient double")


CHAMPION_CHALLENGER_SQL = "WITH " + LATEST_BUREAU_SQL + """,
j AS (SELECT i.default_flag AS y, -b.cibil_score AS champion, i.debt_ratio AS challenger
      FROM credit_internal i JOIN latest_bureau b USING (customer_id)
      WHERE b.cibil_score IS NOT NULL AND i.debt_ratio IS NOT NULL),
long AS (SELECT 'champion' AS model, champion AS score, y FROM j UNION ALL SELECT 'challenger', challenger, y FROM j),
g AS (SELECT model, score, count(*) FILTER (WHERE y = 1)::DOUBLE AS pos, count(*) FILTER (WHERE y <> 1)::DOUBLE AS neg
      FROM long GROUP BY model, score),
c AS (SELECT *, sum(pos) OVER (PARTITION BY model ORDER BY score DESC) - pos AS above FROM g),
a AS (SELECT model, sum(pos + neg)::BIGINT AS rows, sum(neg * (above + pos / 2)) / (sum(pos) * sum(neg)) AS roc_auc
      FROM c GROUP BY model)
SELECT model, rows, roc_auc, 100 * (roc_auc - (SELECT roc_auc FROM a WHERE model = 'champion')) AS lift_points FROM a"""


def credit_scorecard_training(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Weight-of-evidence scorecard against a monotone boosted challenger on the
    same stratified test customers; preparation is fitted on training rows only
    and both models are saved to shared storage."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    from gradwise.operators import boosting, metrics
    from gradwise.operators.boosting import BoostParams
    from gradwise.session import shared_dir

    internal = read_table(spark, root, "credit_internal")
    joined = credit_with_bureau(internal, read_table(spark, root, "credit_bureau"), how="inner")
    roles = dict(prepare.infer_roles(joined.columns))
    numeric = {n for n, _, _ in prepare.select_by_type(joined, "numeric")}
    features = [c for c in joined.columns if roles.get(c) == "feature" and c in numeric]
    rows = joined.select("customer_id", "default_flag", *[F.col(c).cast("double").alias(c) for c in features])
    split = splits.stratified_split(rows, "customer_id", "default_flag", 0.2, seed).persist()
    train, test = split.where("role = 'train'"), split.where("role = 'test'")
    try:
        train, medians = prepare.impute_median(train, features)
        test, _ = prepare.impute_median(test, features, medians)
        train, caps = prepare.winsorize(train, features, 0.01, 0.99)
        test, _ = prepare.winsorize(test, features, bounds=caps)
        edges = binning.quantile_edges(train, features, 10)
        table = binning.woe_table(train, features, "default_flag", edges=edges).persist()
        kept = [r["feature"] for r in binning.information_value(table).where("kept").orderBy("rank").collect()]
        woe = binning.woe_maps(table)
        table.unpersist(blocking=False)
        counts = {r["default_flag"]: r["count"] for r in train.groupBy("default_flag").count().collect()}
        n = sum(counts.values())
        weight = F.lit(0.0)
        for c, k in counts.items():
            weight = F.when(F.col("default_flag") == c, F.lit(n / (2.0 * k))).otherwise(weight)

        def woe_frame(df):
            return VectorAssembler(inputCols=kept, outputCol="features", handleInvalid="keep").transform(
                df.select("customer_id", F.col("default_flag").cast("double").alias("label"), weight.alias("w"),
                          *[F.coalesce(binning.woe_value(c, edges[c], woe[c]), F.lit(0.0)).alias(c) for c in kept]))

        scorecard = LogisticRegression(weightCol="w", regParam=1.0 / n, standardization=False,
                                       maxIter=200).fit(woe_frame(train))
        from pyspark.ml.functions import vector_to_array

        card = scorecard.transform(woe_frame(test)).select(
            "customer_id", vector_to_array("probability")[1].alias("score"))
        mono = boosting.monotone_by_name(features)
        challenger = boosting.fit(train, features, "default_flag",
                                  BoostParams(objective="logistic", rounds=50, max_depth=3, eta=0.1, monotone=mono))
        chal = test.select("customer_id", challenger.margin().alias("score"))
        out = shared_dir(spark, "credit_models")
        scorecard.write().save(f"{out}/scorecard")
        challenger.save(spark, f"{out}/challenger")
        labels = test.select("customer_id", "default_flag")
        long = (card.withColumn("model", F.lit("scorecard"))
                .unionByName(chal.withColumn("model", F.lit("challenger"))).join(labels, "customer_id"))
        auc = metrics.roc_auc(long, "default_flag", "score", None, ["model"]).persist()
        sizes = long.groupBy("model").agg(F.count(F.lit(1)).alias("test_rows"),
                                          F.count_if(F.col("default_flag") == 1).alias("test_positives"))
        base = auc.where("model = 'scorecard'").collect()[0]["roc_auc"]
        return sizes.join(auc, "model").select(
            "model", "test_rows", "test_positives", "roc_auc",
            (F.lit(100.0) * (F.col("roc_auc") - F.lit(base))).alias("lift_points"))
    finally:
        split.unpersist(blocking=False)

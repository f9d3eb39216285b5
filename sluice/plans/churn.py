"""Churn study jobs over ``subscribers``: profiling, hypothesis tests and a tuned forest.

Every query reads the subscribers through :func:`null_token_scan`, which turns empty,
blank and placeholder text into NULL and types the total charge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.numbers import DECIMAL_TEXT, round_half_even
from sluice.functions.text import MISSING_TOKENS_WITH_BLANK, null_tokens
from sluice.operators import gates, ml, stats
from sluice.session import new_run_dir
from sluice.sources.tables import read_table
from sluice.sources.stored import store

CHURN_COLUMNS = ["customer_id", "churn", "senior", "tenure_months", "monthly_charges",
                 "total_charges", "num_services", "gender", "contract", "payment_method"]
SCAN_COLUMNS = ["customer_id", "gender", "senior", "tenure_months", "monthly_charges",
                "total_charges", "contract", "payment_method", "num_services", "churn"]
TOKEN_COLUMNS = ("gender", "total_charges", "contract", "payment_method")


def null_token_scan_rows(raw: DataFrame) -> DataFrame:
    """Placeholder text to NULL in the text columns, and ``total_charges`` as a double."""
    out = raw
    for c in TOKEN_COLUMNS:
        out = out.withColumn(c, null_tokens(F.col(c), MISSING_TOKENS_WITH_BLANK))
    out = out.withColumn("total_charges", F.when(F.col("total_charges").rlike(DECIMAL_TEXT),
                                                 F.col("total_charges").try_cast("double")))
    return out.select(*SCAN_COLUMNS)


def subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "subscribers")
    gates.require_columns(raw, CHURN_COLUMNS, "churn_study")
    return null_token_scan_rows(raw)


def labelled(spark, tables_dir) -> DataFrame:
    return subscribers(spark, tables_dir).where(F.col("churn").isNotNull())


def churn_labels(df: DataFrame) -> DataFrame:
    return df.withColumn("churn_label", F.when(F.col("churn") == 0, F.lit("Retained"))
                         .when(F.col("churn") == 1, F.lit("Churned")))


# ---- profiling -----------------------------------------------------------------------

def null_token_scan(spark, tables_dir):
    return subscribers(spark, tables_dir)


def first_rows(spark, tables_dir, n: int = 5):
    return subscribers(spark, tables_dir).orderBy("customer_id").limit(n)


def class_distribution(spark, tables_dir):
    counts = subscribers(spark, tables_dir).groupBy("churn").agg(
        F.count(F.lit(1)).alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy())
    return (counts.withColumn("ratio_pct", round_half_even(F.col("cnt") * 100.0 / total, 2))
            .orderBy(F.col("churn").asc_nulls_first()))


def class_profile(spark, tables_dir):
    rows = subscribers(spark, tables_dir)
    return (rows.groupBy("churn")
            .agg(round_half_even(F.avg("monthly_charges"), 2).alias("avg_monthly_charges"),
                 round_half_even(F.avg("tenure_months"), 2).alias("avg_tenure_months"),
                 F.count(F.lit(1)).alias("customers"))
            .orderBy(F.col("churn").asc_nulls_first()))


def map_labels(spark, tables_dir):
    return churn_labels(subscribers(spark, tables_dir)).select("customer_id", "churn",
                                                               "churn_label")


def rate_by_group(spark, tables_dir):
    rows = subscribers(spark, tables_dir).where(F.col("contract").isNotNull())
    return rows.groupBy("contract").agg((F.avg("churn") * 100.0).alias("churn_rate"))


def box_stats(spark, tables_dir):
    rows = churn_labels(subscribers(spark, tables_dir))
    return stats.five_numbers(rows, "monthly_charges", ["churn_label"])


def welch_t_test(spark, tables_dir):
    return stats.welch_t_test(subscribers(spark, tables_dir), "monthly_charges", "churn")


def contingency_table(spark, tables_dir):
    return stats.contingency_cells(subscribers(spark, tables_dir), "contract", "churn")


def chi_square_test(spark, tables_dir):
    return stats.chi_square_test(contingency_table(spark, tables_dir), "contract", "churn")


def roc_auc(spark, tables_dir):
    return stats.roc_auc(labelled(spark, tables_dir), "monthly_charges", "churn")


# ---- features ------------------------------------------------------------------------

def fitted_stats(spark, tables_dir) -> dict:
    return ml.fit_feature_stats(labelled(spark, tables_dir), ml.NUMERIC_FEATURES,
                                ml.CATEGORICAL_FEATURES)


def fit_median_imputer(spark, tables_dir):
    st = fitted_stats(spark, tables_dir)
    rows = [(c, st["medians"].get(c)) for c in st["numeric"]]
    return spark.createDataFrame(rows, "feature string, median double")


def fit_standard_scaler(spark, tables_dir):
    st = fitted_stats(spark, tables_dir)
    rows = [(c, st["means"][c], st["scales"][c]) for c in st["numeric"]]
    return spark.createDataFrame(rows, "feature string, mean double, scale double")


def fit_mode_imputer(spark, tables_dir):
    st = fitted_stats(spark, tables_dir)
    rows = [(c, st["modes"].get(c), st["mode_counts"].get(c)) for c in st["categorical"]]
    return spark.createDataFrame(rows, "feature string, mode string, cnt bigint")


def one_hot_encode(spark, tables_dir):
    st = fitted_stats(spark, tables_dir)
    return labelled(spark, tables_dir).select("customer_id",
                                              ml.one_hot_array(st).alias("encoded"))


def feature_vectors(spark, tables_dir):
    st = fitted_stats(spark, tables_dir)
    return labelled(spark, tables_dir).select("customer_id", "churn",
                                              ml.feature_array(st).alias("features"))


# ---- split, folds and models ---------------------------------------------------------

def split_rows(spark, tables_dir) -> DataFrame:
    return store(ml.stratified_split(subscribers(spark, tables_dir)), "split")


def stratified_split(spark, tables_dir):
    return split_rows(spark, tables_dir).select("customer_id", "churn", "split")


def training_folds(split: DataFrame) -> DataFrame:
    train = split.where(F.col("split") == "train").drop("split")
    return store(ml.stratified_folds(train), "folds")


def stratified_folds(spark, tables_dir):
    return training_folds(split_rows(spark, tables_dir)).select("customer_id", "churn", "fold")


def random_forest(spark, tables_dir):
    split = split_rows(spark, tables_dir)
    train = ml.with_label(split.where(F.col("split") == "train"))
    test = split.where(F.col("split") == "test")
    model = ml.churn_pipeline().fit(train)
    scored = ml.churn_probability(model, test)
    return scored.select("customer_id", "churn", F.col("probability_churn").alias("probability"))


def tuned(spark: SparkSession, tables_dir: str) -> dict:
    """Split, folds, grid search and refit on the subscribers as they are now."""
    split = split_rows(spark, tables_dir)
    rows, best = ml.grid_search(ml.with_label(training_folds(split)))
    test = split.where(F.col("split") == "test")
    scored = ml.churn_probability(best, test).select(
        "customer_id", "churn", F.col("probability_churn").alias("probability"))
    scored = scored.withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("bigint"))
    return {"split": split, "grid": rows, "model": best, "scored": store(scored, "scored"), "test": test}


GRID_SCHEMA = T.StructType([T.StructField("max_depth", T.IntegerType()),
                            T.StructField("min_leaf", T.IntegerType()),
                            T.StructField("mean_cv_auc", T.DoubleType()),
                            T.StructField("best", T.BooleanType())])


def grid_search(spark, tables_dir):
    return spark.createDataFrame(tuned(spark, tables_dir)["grid"], GRID_SCHEMA)


def score_rows(spark, tables_dir):
    return tuned(spark, tables_dir)["scored"]


def report_table(scored: DataFrame) -> DataFrame:
    return scored.sparkSession.createDataFrame(
        ml.confusion_report(scored), "label string, precision double, recall double, f1 double, support bigint")


def classification_report(spark, tables_dir):
    return report_table(score_rows(spark, tables_dir))


def saved(spark, model) -> str:
    """Save a model with its preprocessing; returns its folder."""
    path = f"{new_run_dir(spark, 'churn_model')}/model"
    model.write().save(path)
    return path


def saved_model(spark, tables_dir) -> str:
    """Tune a model on the labelled subscribers and save it; returns its folder."""
    return saved(spark, tuned(spark, tables_dir)["model"])


def score_unknown(rows: DataFrame, model_dir: str) -> DataFrame:
    """Churn probability and prediction of each subscriber without a label, by a saved model.

    Nothing is fitted, so a score doesn't depend on the other rows. Missing and unknown values are
    treated as in training; repeated rows of a subscriber give one.
    """
    from pyspark.ml import PipelineModel
    unknown = rows.where(F.col("churn").isNull()).dropDuplicates(["customer_id"])
    scored = ml.churn_probability(PipelineModel.load(model_dir), unknown)
    return scored.select("customer_id", F.col("probability_churn").alias("probability"),
                         (F.col("probability_churn") > 0.5).cast("bigint").alias("prediction"))


def score_unlabelled(spark, tables_dir):
    return score_unknown(subscribers(spark, tables_dir), saved_model(spark, tables_dir))


def feature_reliance(test: DataFrame, model_dir: str, features=ml.NUMERIC_FEATURES + ml.CATEGORICAL_FEATURES,
                     repeats: int = 5, seed: int = 42, rows_per_group: int = 100_000) -> DataFrame:
    """How much a saved model's ROC AUC over ``test`` falls when one feature's values are exchanged.

    Rows are dealt at random into groups of about ``rows_per_group`` and each takes the value of the
    next one in a random order, so no task orders all rows. All repeats of all features are scored
    together. Returns ``feature``, ``auc`` and ``auc_drop``, the mean over ``repeats``.
    """
    from pyspark.ml import PipelineModel
    test = store(test.withColumn("row", F.monotonically_increasing_id()), "test_rows")
    groups = max(1, round(test.count() / rows_per_group))
    runs = F.array(*[F.struct(F.lit(feature).alias("exchanged"), F.lit(i).alias("repeat"))
                     for feature, i in [("", 0), *[(feature, i) for feature in features for i in range(repeats)]]])
    draw = F.xxhash64("row", F.concat_ws("-", F.lit(str(seed)), "exchanged", F.col("repeat").cast("string")))
    order = Window.partitionBy("exchanged", "repeat", F.pmod("draw", F.lit(groups))).orderBy(F.xxhash64("draw"), "row")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values = F.struct(*features)
    rows = (test.select("*", F.inline(runs)).withColumn("draw", draw)
            .withColumn("next", F.coalesce(F.lead(values).over(order), F.first(values).over(whole)))
            .withColumns({c: F.when(F.col("exchanged") == c, F.col(f"next.{c}")).otherwise(F.col(c)) for c in features}))
    scored = ml.churn_probability(PipelineModel.load(model_dir), store(rows.drop("row", "draw", "next"), "exchanged_rows"))
    found = {(r["exchanged"], r["repeat"]): r["auc"] for r in
             stats.roc_auc(scored, "probability_churn", "churn", ["exchanged", "repeat"]).collect()}
    auc = found.get(("", 0))
    result = [(feature, auc, None if auc is None else auc - sum(found[feature, i] for i in range(repeats)) / repeats)
              for feature in features]
    return test.sparkSession.createDataFrame(result, "feature string, auc double, auc_drop double")


def churn_drivers(spark, tables_dir):
    t = tuned(spark, tables_dir)
    return feature_reliance(t["test"], saved(spark, t["model"]))


def save_and_reload(spark, model, test: DataFrame, out_dir: str) -> DataFrame:
    """Save preprocessing and forest as one unit (overwriting), load it, and score the test
    rows with both models in one pass, so each row carries both probabilities."""
    from pyspark.ml import PipelineModel
    path = f"{out_dir}/model"
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    inputs = test.columns
    fitted = ml.churn_probability(model, test).select(
        *inputs, F.col("probability_churn").alias("probability_fitted"))
    both = ml.churn_probability(reloaded, fitted).select(
        "customer_id", "probability_fitted",
        F.col("probability_churn").alias("probability_reloaded"))
    return both


def save_model(spark, tables_dir):
    t = tuned(spark, tables_dir)
    return save_and_reload(spark, t["model"], t["test"], new_run_dir(spark, "churn_model"))


def churn_study_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None):
    """The whole study; profiles and reports are written under ``out_dir``."""
    out_dir = out_dir or new_run_dir(spark, "churn_study")
    from sluice.operators import profile
    rows = store(subscribers(spark, tables_dir), "subscribers")
    fields = rows.schema.fields
    # Row count, labelled rows and missing counts of every column in one aggregate.
    wide = store(rows.agg(F.count(F.lit(1)).alias("__rows"), F.count("churn").alias("__labelled"),
                          *profile.missing_count_columns(fields, ())), "subscriber-profile")
    head = wide.first()
    reports = {
        "shape": profile.shape_of(spark, rows.schema, head["__rows"]),
        "first_rows": rows.orderBy("customer_id").limit(5),
        "describe": profile.describe_numeric(rows, ml.NUMERIC_FEATURES),
        "null_counts": profile.null_counts_from(wide, fields),
        "class_distribution": class_distribution(spark, tables_dir),
        "class_profile": class_profile(spark, tables_dir),
        "rate_by_group": rate_by_group(spark, tables_dir),
        "box_stats": box_stats(spark, tables_dir),
    }
    t_row = stats.welch_t_test(rows, "monthly_charges", "churn").first()
    cells = stats.contingency_cells(rows, "contract", "churn")
    c_row = stats.chi_square_test(cells, "contract", "churn").first()
    t = tuned(spark, tables_dir)
    auc = stats.roc_auc(t["scored"], "probability", "churn").first()["auc"]
    reports["classification_report"] = report_table(t["scored"])
    for name, table in reports.items():
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    save_and_reload(spark, t["model"], t["test"], out_dir).write.mode("overwrite").parquet(
        f"{out_dir}/reload_check")
    best = next(r for r in t["grid"] if r[3])
    split_counts = {r["split"]: r["n"] for r in
                    t["split"].groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = {"rows": head["__rows"], "labelled": head["__labelled"]}
    tp, cp = t_row["p_value"], c_row["p_value"]
    significant = tp is not None and cp is not None and tp < 0.05 and cp < 0.05
    values = (counts["rows"], counts["labelled"], tp, cp, significant,
              split_counts.get("train", 0), split_counts.get("test", 0), best[0], best[1],
              best[2], auc)
    schema = ("rows bigint, labelled bigint, t_pvalue double, chi2_pvalue double, "
              "significant boolean, train_rows bigint, test_rows bigint, best_max_depth int, "
              "best_min_leaf int, cv_auc double, test_auc double")
    return spark.createDataFrame([values], schema)


def churn_study(spark, tables_dir):
    return churn_study_job(spark, tables_dir)


# ---- reference SQL (DuckDB dialect) over the same tables, for checking the jobs above --

def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ('', ' ', 'NA', 'N/A', 'null') THEN NULL ELSE {c} END"


SCANNED_CTE = f"""scanned AS (
  SELECT customer_id, {_tok('gender')} AS gender, senior, tenure_months, monthly_charges,
    CASE WHEN regexp_matches({_tok('total_charges')}, '^[+-]?[0-9]+(\\.[0-9]+)?$')
         THEN CAST(total_charges AS DOUBLE) END AS total_charges,
    {_tok('contract')} AS contract, {_tok('payment_method')} AS payment_method,
    num_services, churn
  FROM subscribers)"""

NULL_TOKEN_SCAN_REFERENCE_SQL = f"WITH {SCANNED_CTE} SELECT * FROM scanned"

FIRST_ROWS_REFERENCE_SQL = (f"WITH {SCANNED_CTE} SELECT * FROM scanned "
                            "ORDER BY customer_id LIMIT 5")

CLASS_DISTRIBUTION_REFERENCE_SQL = f"""
WITH {SCANNED_CTE}
SELECT churn, CAST(count(*) AS BIGINT) AS cnt,
       round_even(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS ratio_pct
FROM scanned GROUP BY churn ORDER BY churn NULLS FIRST
"""

CLASS_PROFILE_REFERENCE_SQL = f"""
WITH {SCANNED_CTE}
SELECT churn, round_even(avg(monthly_charges), 2) AS avg_monthly_charges,
       round_even(avg(tenure_months), 2) AS avg_tenure_months,
       CAST(count(*) AS BIGINT) AS customers
FROM scanned GROUP BY churn ORDER BY churn NULLS FIRST
"""

MAP_LABELS_REFERENCE_SQL = f"""
WITH {SCANNED_CTE}
SELECT customer_id, churn, CASE churn WHEN 0 THEN 'Retained' WHEN 1 THEN 'Churned' END
  AS churn_label
FROM scanned
"""

RATE_BY_GROUP_REFERENCE_SQL = f"""
WITH {SCANNED_CTE}
SELECT contract, 100.0 * avg(churn) AS churn_rate FROM scanned
WHERE contract IS NOT NULL GROUP BY contract
"""

CONTINGENCY_TABLE_REFERENCE_SQL = f"""
WITH {SCANNED_CTE},
s AS (SELECT * FROM scanned WHERE contract IS NOT NULL AND churn IS NOT NULL),
a AS (SELECT DISTINCT contract FROM s), b AS (SELECT DISTINCT churn FROM s)
SELECT a.contract, b.churn, CAST(count(s.customer_id) AS BIGINT) AS cnt
FROM a CROSS JOIN b LEFT JOIN s ON s.contract = a.contract AND s.churn = b.churn
GROUP BY a.contract, b.churn
"""

BOX_STATS_REFERENCE_SQL = f"""
WITH {SCANNED_CTE},
l AS (SELECT CASE churn WHEN 0 THEN 'Retained' WHEN 1 THEN 'Churned' END AS churn_label,
             monthly_charges FROM scanned)
SELECT churn_label, min(monthly_charges) AS min,
       quantile_cont(monthly_charges, 0.25) AS q1, median(monthly_charges) AS median,
       quantile_cont(monthly_charges, 0.75) AS q3, max(monthly_charges) AS max
FROM l WHERE churn_label IS NOT NULL AND monthly_charges IS NOT NULL GROUP BY churn_label
"""

ROC_AUC_REFERENCE_SQL = f"""
WITH {SCANNED_CTE},
r AS (SELECT monthly_charges AS s, churn FROM scanned
      WHERE churn IS NOT NULL AND monthly_charges IS NOT NULL),
per AS (SELECT s, count(*) FILTER (WHERE churn = 1) AS pos,
               count(*) FILTER (WHERE churn = 0) AS neg FROM r GROUP BY s),
cum AS (SELECT s, pos, neg, sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING) AS below FROM per),
tot AS (SELECT count(*) FILTER (WHERE churn = 1) AS np,
               count(*) FILTER (WHERE churn = 0) AS nn FROM r)
SELECT CASE WHEN np > 0 AND nn > 0 THEN
         (SELECT sum(pos * (coalesce(below, 0) + 0.5 * neg)) FROM cum) / (np * nn) END AS auc,
       CAST(np AS BIGINT) AS n_pos, CAST(nn AS BIGINT) AS n_neg
FROM tot
"""

FIT_MEDIAN_IMPUTER_REFERENCE_SQL = f"""
WITH {SCANNED_CTE}, f AS (SELECT * FROM scanned WHERE churn IS NOT NULL)
SELECT 'senior' AS feature, median(senior) AS median FROM f
UNION ALL SELECT 'tenure_months', median(tenure_months) FROM f
UNION ALL SELECT 'monthly_charges', median(monthly_charges) FROM f
UNION ALL SELECT 'total_charges', median(total_charges) FROM f
UNION ALL SELECT 'num_services', median(num_services) FROM f
"""

FIT_MODE_IMPUTER_REFERENCE_SQL = f"""
WITH {SCANNED_CTE}, f AS (SELECT * FROM scanned WHERE churn IS NOT NULL),
l AS (SELECT 'gender' AS feature, gender AS v FROM f
      UNION ALL SELECT 'contract', contract FROM f
      UNION ALL SELECT 'payment_method', payment_method FROM f),
c AS (SELECT feature, v, count(*) AS cnt FROM l WHERE v IS NOT NULL GROUP BY feature, v)
SELECT feature, v AS mode, CAST(cnt AS BIGINT) AS cnt FROM c
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY cnt DESC, v) = 1
"""

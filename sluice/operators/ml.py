"""Churn modelling: exact stratified splits, leak-free preprocessing, a forest.

* Splits and folds rank rows inside each class by a seeded hash of the id. Ranking runs in
  hash-range buckets with per-bucket offsets, so a large class is spread over many tasks
  and the result does not depend on partitioning or on the number of buckets.
* :class:`ChurnFeatures` is an Estimator: fitting computes exact medians, means and
  population standard deviations, modes and category lists from the rows it is given
  only, so inside cross-validation each fold is prepared from its own training part.
  Its model is a plain-expression transformer that can be saved with the forest.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.quantiles import exact_quantiles, long_values
from sluice.operators import forest, stats
from sluice.sources.stored import store

NUMERIC_FEATURES = ["senior", "tenure_months", "monthly_charges", "total_charges",
                    "num_services"]
CATEGORICAL_FEATURES = ["gender", "contract", "payment_method"]
UNLIMITED_DEPTH = 30  # standing in for "no depth limit"


# ---- exact stratified ranking ---------------------------------------------------------

BUCKET_BITS = 12  # 4,096 hash ranges a class, each ranked on its own


def rank_within_class(df: DataFrame, label_col: str, id_col: str, seed: int,
                      weight_col: str) -> DataFrame:
    """Add ``__before``: how many rows of the row's class rank ahead of it.

    Rows are distinct rows carrying ``weight_col`` copies; order is a seeded hash of
    ``id_col``. The hash's top bits name a bucket, so bucket order agrees with hash order:
    ranks are bucket offsets (from a small table of class-by-bucket weights) plus a running
    sum inside the bucket, and the outcome is the same for any bucket count.
    """
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    with_hash = df.withColumn("__h", h).withColumn("__bucket", F.shiftright("__h", 64 - BUCKET_BITS))
    counts = with_hash.groupBy(label_col, "__bucket").agg(F.sum(weight_col).alias("__bn"))
    before = Window.partitionBy(label_col).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = F.broadcast(counts.withColumn(
        "__off", F.coalesce(F.sum("__bn").over(before), F.lit(0))).drop("__bn"))
    inside = Window.partitionBy(label_col, "__bucket").orderBy("__h", id_col).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = with_hash.withColumn("__in", F.coalesce(F.sum(weight_col).over(inside), F.lit(0)))
    return (ranked.join(offsets, [label_col, "__bucket"])
            .withColumn("__before", F.col("__off") + F.col("__in"))
            .drop("__h", "__bucket", "__in", "__off"))


COPY_CHUNK = 100_000


def collapse_copies(df: DataFrame, copies_col: str = "__copies") -> DataFrame:
    """Identical rows as one row with a copy count (map-side combined)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies_col))


def expand_copies(df: DataFrame, copies_col: str, chunk: int = COPY_CHUNK) -> DataFrame:
    """Repeat each row ``copies_col`` times, in chunks of at most ``chunk`` rows per task.

    A row standing for many copies is first cut into chunk descriptors, which are hash
    partitioned, so no single task emits a hot group of copies on its own.
    """
    n_chunks = F.ceil(F.col(copies_col) / F.lit(chunk)).cast("int")
    chunks = (df.where(F.col(copies_col) > 0)
              .withColumn("__chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1))))
    sizes = chunks.withColumn("__size", F.least(F.lit(chunk),
                                                F.col(copies_col) - F.col("__chunk") * chunk))
    spread = sizes.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("__chunk")))
    out = spread.withColumn("__i", F.explode(F.sequence(F.lit(1), F.col("__size").cast("int"))))
    return out.drop("__chunk", "__size", "__i", copies_col)


def class_quotas(df: DataFrame, label_col: str, fraction: float,
                 weight_col: str | None = None) -> DataFrame:
    """Per class ``quota``: floor or ceil of ``ceil(fraction * n) * n_c / n``, summing to
    ``ceil(fraction * n)``; leftover units go to the largest remainders."""
    size = F.sum(weight_col) if weight_col else F.count(F.lit(1))
    counts = df.groupBy(label_col).agg(size.alias("n_c"))
    whole = Window.partitionBy()
    n = F.sum("n_c").over(whole)
    q = counts.withColumn("__n", n).withColumn(
        "__total", F.ceil(F.lit(fraction) * F.col("__n")).cast("bigint"))
    q = (q.withColumn("__base", F.floor(F.col("__total") * F.col("n_c") / F.col("__n")))
         .withColumn("__rem", F.col("__total") * F.col("n_c") - F.col("__base") * F.col("__n")))
    q = q.withColumn("__left", F.col("__total") - F.sum("__base").over(whole))
    order = Window.orderBy(F.col("__rem").desc(), F.col(label_col).asc())
    q = q.withColumn("__pos", F.row_number().over(order))
    return q.select(label_col, (F.col("__base") + F.when(F.col("__pos") <= F.col("__left"), 1)
                                .otherwise(0)).cast("bigint").alias("quota"))


def stratified_split(df: DataFrame, label_col: str = "churn", id_col: str = "customer_id",
                     test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Labelled rows with ``split`` 'train' or 'test'; the test side keeps class shares.

    Identical rows are collapsed first and ranked once with their copy count; the first
    ``quota`` ranks of each class go to test, so copies straddling the cut are divided
    exactly, and the copies are expanded back at the end.
    """
    labelled = df.where(F.col(label_col).isNotNull())
    distinct = store(collapse_copies(labelled), "distinct_rows")
    quotas = F.broadcast(class_quotas(distinct, label_col, test_fraction, "__copies"))
    ranked = rank_within_class(distinct, label_col, id_col, seed, "__copies").join(
        quotas, label_col)
    to_test = F.least(F.col("__copies"),
                      F.greatest(F.lit(0), F.col("quota") - F.col("__before")))
    sides = ranked.select(*df.columns, F.explode(F.array(
        F.struct(F.lit("test").alias("split"), to_test.alias("n")),
        F.struct(F.lit("train").alias("split"), (F.col("__copies") - to_test).alias("n"))
    )).alias("__side")).select(*df.columns, "__side.split", F.col("__side.n").alias("__copies"))
    return expand_copies(sides, "__copies").select(*df.columns, "split")


def stratified_folds(df: DataFrame, label_col: str = "churn", id_col: str = "customer_id",
                     k: int = 3, seed: int = 42) -> DataFrame:
    """``fold`` 0..k-1 per row; inside each class fold sizes differ by at most one.

    Rank ``r`` (0-based, seeded hash order within the class) goes to fold ``r mod k``; a row
    with ``c`` copies starting at rank ``r0`` sends to fold ``f`` the copies whose ranks are
    congruent to ``f``.
    """
    distinct = store(collapse_copies(df), "distinct_rows")
    ranked = rank_within_class(distinct, label_col, id_col, seed + 1_000_003, "__copies")
    per_fold = []
    for f in range(k):
        first = F.pmod(F.lit(f) - F.col("__before"), F.lit(k))
        n = F.greatest(F.lit(0), F.floor((F.col("__copies") - first + (k - 1)) / k))
        per_fold.append(F.struct(F.lit(f).alias("fold"), n.cast("bigint").alias("n")))
    folds = ranked.select(*df.columns, F.explode(F.array(*per_fold)).alias("__f")).select(
        *df.columns, F.col("__f.fold").cast("int").alias("fold"),
        F.col("__f.n").alias("__copies"))
    return expand_copies(folds, "__copies").select(*df.columns, "fold")


# ---- preprocessing estimator ----------------------------------------------------------

class _FeatureParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric inputs, in order",
                        typeConverter=TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical inputs",
                            typeConverter=TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "feature vector column",
                      typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=NUMERIC_FEATURES, categoricalCols=CATEGORICAL_FEATURES,
                         outputCol="features")


def fit_feature_stats(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> dict:
    """Medians, means, scales, modes and category lists from ``df`` (the fitting set)."""
    numeric, categorical = list(numeric), list(categorical)
    med_rows = exact_quantiles(long_values(df, numeric), "value", {"median": 0.5},
                               ["column_name"]).collect()
    medians = {r["column_name"]: r["median"] for r in med_rows}
    filled = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c))).alias(c)
                         for c in numeric])
    mom = filled.agg(*[F.avg(c).alias(f"m_{c}") for c in numeric],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in numeric]).first()
    means = {c: mom[f"m_{c}"] for c in numeric}
    scales = {c: (mom[f"s_{c}"] if mom[f"s_{c}"] not in (None, 0.0) else 1.0) for c in numeric}
    cat_long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
        for c in categorical])).alias("e")).select("e.*").where(F.col("value").isNotNull())
    freq = (cat_long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("cnt"))
            .collect())
    modes, mode_counts, cats = {}, {}, {c: [] for c in categorical}
    for r in sorted(freq, key=lambda r: (r["feature"], -r["cnt"], r["value"])):
        if r["feature"] not in modes:
            modes[r["feature"]] = r["value"]
            mode_counts[r["feature"]] = r["cnt"]
        cats[r["feature"]].append(r["value"])
    cats = {c: sorted(v) for c, v in cats.items()}
    return {"numeric": numeric, "categorical": categorical, "medians": medians,
            "means": means, "scales": scales, "modes": modes, "mode_counts": mode_counts,
            "categories": cats}


def feature_array(stats: dict):
    """Column expression: scaled numeric features followed by one-hot indicators."""
    parts = []
    for c in stats["numeric"]:
        filled = F.coalesce(F.col(c).cast("double"), F.lit(stats["medians"].get(c)))
        parts.append((filled - F.lit(stats["means"][c])) / F.lit(stats["scales"][c]))
    for c in stats["categorical"]:
        filled = F.coalesce(F.col(c).cast("string"), F.lit(stats["modes"].get(c)))
        for v in stats["categories"][c]:
            parts.append(F.when(filled == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)))
    return F.array(*parts)


def one_hot_array(stats: dict):
    parts = []
    for c in stats["categorical"]:
        filled = F.coalesce(F.col(c).cast("string"), F.lit(stats["modes"].get(c)))
        for v in stats["categories"][c]:
            parts.append(F.when(filled == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)))
    return F.array(*parts)


class ChurnFeaturesModel(Model, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies fitted statistics with column expressions; saved as plain parameters."""

    stats = Param(Params._dummy(), "stats", "fitted statistics as JSON",
                  typeConverter=TypeConverters.toString)

    def __init__(self, stats: str | None = None):
        super().__init__()
        if stats is not None:
            self._set(stats=stats)

    def get_stats(self) -> dict:
        return json.loads(self.getOrDefault(self.stats))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        arr = feature_array(self.get_stats())
        return dataset.withColumn(self.getOrDefault(self.outputCol), array_to_vector(arr))


class ChurnFeatures(Estimator, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fit median filling, standard scaling, mode filling and one-hot encoding."""

    @keyword_only
    def __init__(self, numericCols=None, categoricalCols=None, outputCol=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> ChurnFeaturesModel:
        stats = fit_feature_stats(dataset, self.getOrDefault(self.numericCols),
                                  self.getOrDefault(self.categoricalCols))
        model = ChurnFeaturesModel(json.dumps(stats))
        model._set(numericCols=self.getOrDefault(self.numericCols),
                   categoricalCols=self.getOrDefault(self.categoricalCols),
                   outputCol=self.getOrDefault(self.outputCol))
        return model


# ---- forest, tuning, scoring ----------------------------------------------------------

def churn_pipeline(max_depth: int | None = None, min_leaf: int = 1, num_trees: int = 200,
                   seed: int = 42) -> Pipeline:
    return Pipeline(stages=[ChurnFeatures(), forest.Forest(
        UNLIMITED_DEPTH if max_depth is None else max_depth, min_leaf, num_trees, seed)])


def with_label(df: DataFrame, label_col: str = "churn") -> DataFrame:
    return df.withColumn("label", F.col(label_col).cast("double"))


def churn_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn("probability_churn", vector_to_array("probability")[1])


GRID_DEPTHS = (5, 8, None)
GRID_LEAVES = (2, 5, 10)


def grid_search(train: DataFrame, folds_col: str = "fold", depths=GRID_DEPTHS,
                leaves=GRID_LEAVES, num_trees: int = 200, seed: int = 42):
    """Cross-validated ROC AUC per (depth, leaf) setting; refits the best on all rows.

    Returns ``(rows, best_model)`` where rows are ``(max_depth, min_leaf, mean_cv_auc,
    best)`` in listed order; ties go to the first setting listed. Per fold and leaf size the
    deepest forest is grown once; cut at a smaller depth, it is the forest of that setting.
    """
    settings = [(d, leaf) for d in depths for leaf in leaves]
    limits = [(UNLIMITED_DEPTH if d is None else d, leaf) for d, leaf in settings]
    names = [f"p{i}" for i in range(len(settings))]

    def fold_metrics(fold: int) -> list[float]:
        prepared = ChurnFeatures().fit(train.where(F.col(folds_col) != fold)).transform(train)
        vectors = store(prepared.select(folds_col, "features", "label"), "fold_vectors")
        fitting = vectors.where(F.col(folds_col) != fold)
        bins = forest.fit_bins(fitting)
        trees = forest.grow_forest(forest.counted(forest.binned(fitting, bins)), len(bins), leaves,
                                   max(d for d, _ in limits), num_trees, seed)
        held_out = store(forest.counted(forest.binned(vectors.where(F.col(folds_col) == fold), bins)), "held_out")
        scores = held_out.join(forest.votes(held_out, trees, limits, num_trees), "code").select(
            "copies", "ones", F.posexplode(F.array(*names)).alias("setting", "score"))
        counts = scores.groupBy("setting", "score").agg(F.sum("ones").alias("pos"), F.sum(F.col("copies") - F.col("ones")).alias("neg"))
        found = {r["setting"]: float(r["n_pos"] > 0) if r["auc"] is None else r["auc"]
                 for r in stats.auc_of_counts(counts, ["setting"]).collect()}
        return [found[i] for i in range(len(settings))]

    folds = sorted(r[0] for r in train.select(folds_col).distinct().collect())
    with ThreadPoolExecutor(3) as pool:
        by_fold = list(pool.map(fold_metrics, folds))
    metrics = [sum(scores[i] / len(folds) for scores in by_fold) for i in range(len(settings))]
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = [(d, leaf, float(m), i == best) for i, ((d, leaf), m) in
            enumerate(zip(settings, metrics))]
    return rows, churn_pipeline(*settings[best], num_trees, seed).fit(train)


def confusion_report(scored: DataFrame, label_col: str = "churn",
                     pred_col: str = "prediction") -> list[tuple]:
    """Per-class precision/recall/F1/support, accuracy, macro and weighted means."""
    y, p = F.col(label_col), F.col(pred_col)
    row = scored.agg(*[F.count_if((y == a) & (p == b)).alias(f"c{a}{b}")
                       for a in (0, 1) for b in (0, 1)]).first()
    c = {(a, b): row[f"c{a}{b}"] for a in (0, 1) for b in (0, 1)}
    total = sum(c.values())

    def div(a, b):
        return a / b if b else 0.0

    out, per = [], {}
    for k in (0, 1):
        tp = c[(k, k)]
        predicted = c[(0, k)] + c[(1, k)]
        support = c[(k, 0)] + c[(k, 1)]
        prec, rec = div(tp, predicted), div(tp, support)
        f1 = div(2 * prec * rec, prec + rec)
        per[k] = (prec, rec, f1, support)
        out.append((str(k), prec, rec, f1, support))
    acc = div(c[(0, 0)] + c[(1, 1)], total)
    out.append(("accuracy", None, None, acc, total))
    macro = [sum(per[k][i] for k in (0, 1)) / 2 for i in range(3)]
    out.append(("macro avg", *macro, total))
    weighted = [div(sum(per[k][i] * per[k][3] for k in (0, 1)), total) for i in range(3)]
    out.append(("weighted avg", *weighted, total))
    return out

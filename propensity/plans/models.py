"""Model fitting and scoring on the feature matrix.

Trees (random forest, boosted trees) regress the 0/1 label on raw features to
get a rankable score.  Linear models (logistic regression, linear SVM and the
gradient-descent logistic regression) see ``ln(1 + x)`` of every feature; all
features are non-negative, so the transform is always defined.  Every model
is a ``pyspark.ml`` pipeline except the gradient-descent logistic regression,
which only the RDD-based ``pyspark.mllib`` API offers; its weights are kept as
a small table and applied as a column expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import KEY
from . import penalised, store
from .matrix import FEATURE_COLUMNS

MODEL_SEED = 42
# Rows that one task of a fit holds, about.  Each task of a forest sends the statistics of
# all trees' nodes, however few rows it has, so a fit of many rows gets larger tasks.
ROWS_PER_PARTITION = 20_000
ROWS_PER_LARGE_PARTITION = 100_000
SMALL_PARTITIONS = 24

# Forest: 400 depth-5 regression trees, 32 bins, a third of the features
# tried per split, bootstrap rows.
FOREST_PARAMS = dict(numTrees=400, maxDepth=5, maxBins=32, impurity="variance",
                     featureSubsetStrategy="onethird", subsamplingRate=1.0, bootstrap=True)
# Boosting: 40 rounds of depth-5 regression trees on squared error.
BOOSTING_PARAMS = dict(maxIter=40, maxDepth=5, lossType="squared")
# Gradient descent: 100 full-batch steps from size 1.0 with L2 weight 0.01; without a
# tolerance none of them is left out.
SGD_PARAMS = dict(iterations=100, step=1.0, miniBatchFraction=1.0, regParam=0.01,
                  regType="l2", intercept=False, convergenceTol=0.0)

LOG_COLUMNS = [f"log_{c}" for c in FEATURE_COLUMNS]

TREE_MODELS = ("random_forest", "gbt")
PIPELINE_MODELS = ("random_forest", "gbt", "logistic_lbfgs", "linear_svm")


def log_features() -> SQLTransformer:
    """``ln(1 + x)`` of every feature as ``log_<name>`` columns."""
    logs = ", ".join(f"log1p({c}) AS log_{c}" for c in FEATURE_COLUMNS)
    return SQLTransformer(statement=f"SELECT *, {logs} FROM __THIS__")


def _assembler(columns: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="error")


def pipeline(model: str) -> Pipeline:
    if model == "random_forest":
        stages = [_assembler(FEATURE_COLUMNS),
                  RandomForestRegressor(labelCol="label", seed=MODEL_SEED, **FOREST_PARAMS)]
    elif model == "gbt":
        stages = [_assembler(FEATURE_COLUMNS),
                  GBTRegressor(labelCol="label", seed=MODEL_SEED, **BOOSTING_PARAMS)]
    elif model == "logistic_lbfgs":
        stages = [log_features(), _assembler(LOG_COLUMNS),
                  LogisticRegression(labelCol="label", family="binomial", regParam=0.0,
                                     elasticNetParam=0.0, fitIntercept=False, maxIter=100)]
    elif model == "linear_svm":
        stages = [log_features(), _assembler(LOG_COLUMNS),
                  LinearSVC(labelCol="label", regParam=0.01, fitIntercept=False,
                            standardization=False, maxIter=100)]
    else:
        raise ValueError(f"unknown model {model}")
    return Pipeline(stages=stages)


def fit_l2_choices(training: DataFrame, choices: list[float]) -> dict[float, dict[str, float]]:
    """The feature weights of a logistic regression for each L2 weight, fitted on the same
    cached rows."""
    rows = fit_input(training, _require_both_classes(training))
    try:
        return penalised.fit_l2_choices(rows, FEATURE_COLUMNS, choices)
    finally:
        rows.unpersist()


def _require_both_classes(training: DataFrame) -> int:
    """The number of training rows; both labels have to occur."""
    counts = {r["label"]: r["n"] for r in training.groupBy("label").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    if not counts.get(1.0) or not counts.get(0.0):
        raise ValueError(
            f"the training set needs both classes to fit a model; label counts: {counts}")
    return sum(counts.values())


def fit_input(training: DataFrame, rows: int) -> DataFrame:
    """The training rows, kept in memory for the iterative fit and always dealt
    and ordered by key, so that a fit does not depend on the number of cores.
    A training set is bounded by the sampling rate times the positives, so
    caching it is safe."""
    parts = max(8, min(SMALL_PARTITIONS, -(-rows // ROWS_PER_PARTITION)), -(-rows // ROWS_PER_LARGE_PARTITION))
    return training.repartition(parts, *KEY).sortWithinPartitions(*KEY).persist()


def fit_pipeline(training: DataFrame, model: str) -> PipelineModel:
    rows = fit_input(training, _require_both_classes(training))
    try:
        return pipeline(model).fit(rows)
    finally:
        rows.unpersist()


def fit_sgd_weights(spark: SparkSession, training: DataFrame) -> DataFrame:
    """Gradient-descent logistic regression; returns ``(feature, weight)``.

    The one RDD conversion of the library: ``pyspark.mllib`` is the only
    Spark API that fits this optimiser.  Each step aggregates gradients over
    all partitions; only the weight vector returns to the driver.
    """
    from pyspark.mllib.classification import LogisticRegressionWithSGD
    from pyspark.mllib.regression import LabeledPoint

    _require_both_classes(training)
    logged = log_features().transform(training).select("label", *LOG_COLUMNS)
    points = logged.rdd.map(lambda r: LabeledPoint(r[0], list(r[1:])))
    fitted = LogisticRegressionWithSGD.train(points, **SGD_PARAMS)
    return weights_table(spark, dict(zip(FEATURE_COLUMNS, map(float, fitted.weights.toArray()))))


def weights_table(spark: SparkSession, weights: dict[str, float]) -> DataFrame:
    """``(feature, weight)`` rows."""
    return spark.createDataFrame(list(weights.items()), "feature string, weight double")


def linear_weights(spark: SparkSession, fitted: PipelineModel) -> DataFrame:
    """``(feature, weight)`` rows of a fitted linear pipeline."""
    return weights_table(spark, dict(zip(FEATURE_COLUMNS, map(float, fitted.stages[-1].coefficients.toArray()))))


def linear_score(weights: dict[str, float]) -> Column:
    """``w . ln(1 + x)`` as a column expression."""
    terms = [F.log1p(F.col(c)) * F.lit(weights[c]) for c in FEATURE_COLUMNS]
    return reduce(lambda a, b: a + b, terms)


def score(model: str, fitted, rows: DataFrame) -> DataFrame:
    """``rows`` with a ``score`` column from a fitted model.

    ``fitted`` is a ``PipelineModel``, or for ``logistic_sgd`` the weights
    table.
    """
    if model == "logistic_sgd":
        weights = {r["feature"]: r["weight"] for r in fitted.collect()}
        return rows.withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_score(weights))))
    out = fitted.transform(rows)
    if model in TREE_MODELS:
        value = F.col("prediction")
    elif model == "logistic_lbfgs":
        # A probability that rounds to 0 or 1 takes the nearest value between them.
        value = F.greatest(F.least(vector_to_array(F.col("probability"))[1], F.lit(1 - 2.0 ** -53)), F.lit(2.0 ** -1022))
    else:
        value = vector_to_array(F.col("rawPrediction"))[1]
    return out.withColumn("score", value.cast("double")).select(*rows.columns, "score")


def fit_or_load(spark: SparkSession, model: str, training: DataFrame, path: str):
    """The fitted model saved at ``path``, fitting and saving it first if no
    earlier run finished it.  A saved model is never refitted."""
    if model == "logistic_sgd":
        return store.parquet_step(spark, path, lambda: fit_sgd_weights(spark, training))
    done = path.rstrip("/") + "_saved"
    if not store.finished(spark, done):
        fit_pipeline(training, model).write().overwrite().save(path)
        store.mark_finished(spark, done)
    return PipelineModel.load(path)

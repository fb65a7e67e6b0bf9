"""End-to-end jobs: fit on the train period, evaluate in-sample and one day
later, and deliver the live period's recommendations.

A ``Run`` keeps its persisted state (training set, fitted models, metrics,
recommendation lines) in one work folder.  Each step is skipped when an
earlier run finished it, so a restarted job resumes after its last finished
step and never refits a saved model.  Writing the training set also cuts the
long feature lineage before the iterative fits read it many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import KEY
from ..operators import ranking
from ..session import work_dir
from ..sources import sinks
from ..sources.tables import Inputs, load_inputs
from . import matrix, models, store
from .context import PeriodData

COMPARED_MODELS = ["logistic_lbfgs", "linear_svm", "gbt", "random_forest"]
PRODUCTION_MODEL = "random_forest"


class Run:
    """Jobs over one input folder, sharing one work folder."""

    def __init__(self, spark: SparkSession, data_dir: str, work: str | None = None,
                 inputs: Inputs | None = None):
        self.spark = spark
        self.inputs = inputs or load_inputs(spark, data_dir)
        self.work = work or work_dir(spark, data_dir, "run")
        self._periods: dict[str, PeriodData] = {}
        self._matrices: dict[str, DataFrame] = {}
        self._models: dict[str, object] = {}
        # Intermediate tables of this run; removed by ``close``.
        self.scratch = store.new_scratch(spark)

    def period(self, name: str) -> PeriodData:
        """A period's data, with its candidate summary stored once."""
        if name not in self._periods:
            self._periods[name] = PeriodData(self.inputs, name, materialize=True, scratch=self.scratch)
        return self._periods[name]

    def model(self, name: str):
        if name not in self._models:
            self._models[name] = models.fit_or_load(self.spark, name, self.training_set(),
                                                    f"{self.work}/models/{name}")
        return self._models[name]

    def training_set(self) -> DataFrame:
        """The train period's labelled, down-sampled feature rows, written once."""
        return store.parquet_step(self.spark, f"{self.work}/training_set",
                                  lambda: matrix.training_set(self.period("train")))

    def scoring_rows(self, period: str) -> DataFrame:
        """The period's catalog candidates with features and labels.  Several
        models may score the train period's, so these are stored once."""
        if period not in self._matrices:
            rows = matrix.catalog_rows(self.period(period))
            if period == "train":
                rows = store.materialize(rows, "train_catalog_rows", self.scratch)
            self._matrices[period] = rows
        return self._matrices[period]

    def ranked(self, name: str, period: str, k: int | None = None) -> DataFrame:
        """Top-k catalog candidates of ``period`` by model ``name``."""
        data = self.period(period)
        scored = models.score(name, self.model(name), self.scoring_rows(period))
        return ranking.top_k(scored.select(*KEY, "score", "label"),
                             data.period.top_k if k is None else k)

    def metrics(self, name: str, period: str, k: int | None = None,
                label: str = "period", label_value: str | None = None) -> DataFrame:
        data = self.period(period)
        k = data.period.top_k if k is None else k
        return ranking.period_metrics(self.ranked(name, period, k), data.catalog_purchases,
                                      label_value or period, k, label)

    def evaluation(self, period: str) -> DataFrame:
        """Metrics of the production model on ``period``, written once."""
        return store.parquet_step(self.spark, f"{self.work}/metrics/{period}",
                                  lambda: self.metrics(PRODUCTION_MODEL, period))

    def recommendations(self, period: str = "live") -> DataFrame:
        """Ranked live candidates with their delivery line; the lines are
        also written, in rank order, as a text folder."""
        ranked_path = f"{self.work}/recommendations/{period}_ranked"
        lines_path = f"{self.work}/recommendations/{period}_lines"

        def build() -> DataFrame:
            return self.ranked(PRODUCTION_MODEL, period).select(
                "rank", *KEY, "score", ranking.delivery_line().alias("line"))

        out = store.parquet_step(self.spark, ranked_path, build)
        if not store.finished(self.spark, lines_path):
            write_lines(out, lines_path)
        return out.orderBy("rank")

    def close(self) -> None:
        """Remove this run's intermediate tables.  Only results written to
        the work folder (training set, models, metrics, lines) stay, so call
        it once nothing reads the intermediates any more."""
        if store.exists(self.spark, self.scratch):
            store.remove(self.spark, self.scratch)
        self._periods.clear()
        self._matrices.clear()


def write_lines(ranked: DataFrame, path: str) -> None:
    """Write the ``line`` column in rank order as one text file.

    The ranked list is bounded by k, so a single ordered file is cheap and
    keeps the delivery order on read-back.
    """
    sinks.write_text_lines(ranked, path, "line", order_by="rank")


def in_sample_evaluation(run: Run) -> DataFrame:
    return run.evaluation("train")


def out_of_time_backtest(run: Run) -> DataFrame:
    return run.evaluation("test")


def recommend_next_day(run: Run) -> DataFrame:
    return run.recommendations("live")


def compare_models(run: Run, k: int | None = None) -> DataFrame:
    """In-sample metrics of each model fitted on the same training set."""
    out = None
    for name in COMPARED_MODELS:
        m = run.metrics(name, "train", k, label="model", label_value=name)
        out = m if out is None else out.unionByName(m)
    return out


L2_CHOICES = [0.0, 0.01, 0.1, 1.0]


def tune_logistic(run: Run, choices: list[float] = L2_CHOICES, period: str = "test") -> DataFrame:
    """Next-day metrics of a logistic regression for each L2 weight, the best F1 (then
    the greatest weight) marked ``chosen``.

    The chosen model's weights are saved as ``models/logistic_tuned`` and the metrics beside it; a
    later run reads both.  All weights' scores are computed in one pass over the
    candidates, and their metrics read the stored scores.
    """
    spark, data = run.spark, run.period(period)

    def build() -> DataFrame:
        fitted = models.fit_l2_choices(run.training_set(), choices)
        scores = [models.linear_score(w).alias(f"score_{i}") for i, w in enumerate(fitted.values())]
        scored = store.materialize(run.scoring_rows(period).select(*KEY, "label", *scores), "tuning_scores", run.scratch)
        purchases = store.materialize(data.catalog_purchases, "tuning_purchases", run.scratch)
        out = None
        for i, l2 in enumerate(choices):
            ranked = ranking.top_k(scored.select(*KEY, "label", F.col(f"score_{i}").alias("score")), data.period.top_k)
            row = ranking.period_metrics(ranked, purchases, period, data.period.top_k).select(
                F.lit(l2).alias("l2"), "k", "predicted", "hits", "purchases", "precision", "recall", "f1")
            out = row if out is None else out.unionByName(row)
        rows = out.collect()  # one for each weight
        # All lists are equally long, so the most hits are the greatest F1.
        best = max(rows, key=lambda r: (r.hits, r.l2)).l2
        models.weights_table(spark, fitted[best]).write.mode("overwrite").parquet(f"{run.work}/models/logistic_tuned")
        return spark.createDataFrame(rows, out.schema).withColumn("chosen", F.col("l2") == best)

    return store.parquet_step(spark, f"{run.work}/metrics/logistic_tuning", build)


def daily_run(run: Run) -> DataFrame:
    """Training set, forest, in-sample and next-day metrics, live lines.

    Every step's result is written to the work folder, so the run's
    intermediate tables are removed at the end."""
    try:
        run.training_set()
        run.model(PRODUCTION_MODEL)
        train = run.evaluation("train")
        test = run.evaluation("test")
        run.recommendations("live")
    finally:
        run.close()
    return train.unionByName(test).orderBy(F.col("period").desc())

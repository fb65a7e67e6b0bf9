"""Named queries over a folder of input tables.

Each function takes a session and a folder holding ``actions``, ``catalog``
and ``periods`` (and ``raw_lines`` for ingestion) as Parquet, and returns a
lazy DataFrame.  Period-scoped queries take the period name as an optional
third argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.columns import KEY, on_day, ts_literal
from .operators import (approx, baskets, categories, distance, features, geo, journeys, labels, prepare, ranking,
                        sampling)
from .plans import  jobs, matrix, models, store
from .operators.activity import Activity
from .plans.context import PeriodData
from .session import standing_dir, work_dir
from .sources import sinks, text_ingest
from .sources.tables import load_inputs, read_raw_lines


def _period(spark: SparkSession, data_dir: str, period: str,
            materialize: bool = False) -> PeriodData:
    return PeriodData(load_inputs(spark, data_dir), period, materialize)


def _block(df: DataFrame, keys: list[str], prefix_cols: list[str]) -> DataFrame:
    return df.select(*keys, *prefix_cols)


# Preparation ---------------------------------------------------------------

def exclude_days(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    """The behaviour log without the excluded (sale) day."""
    return _period(spark, data_dir, period).log


def hour_index(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    """The log with each action's hour since the log origin."""
    return prepare.hour_index(_period(spark, data_dir, period).log)


def observation_window(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    """A period's window rows with offset and age."""
    return _period(spark, data_dir, period).window


def candidate_pairs(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    """Distinct (user, item, category) keys active in the window."""
    return prepare.candidate_pairs(_period(spark, data_dir, period).window)


# Catalog and labels --------------------------------------------------------

def catalog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.catalog_items(load_inputs(spark, data_dir).catalog)


def purchase_labels(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _period(spark, data_dir, period).purchases


def candidates_in_catalog(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _period(spark, data_dir, period).catalog_candidates


def labels_in_catalog(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _period(spark, data_dir, period).catalog_purchases


def attach_labels(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _period(spark, data_dir, period).labelled


# Candidate features --------------------------------------------------------

def _pair(spark, data_dir, period, cols):
    return _block(_period(spark, data_dir, period).pair_features(), KEY, cols)


def _pair_cols(start: str, count: int) -> list[str]:
    cols = features.columns_of("pair")
    i = cols.index(start)
    return cols[i:i + count]


def pair_totals(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _pair(spark, data_dir, period, _pair_cols("ui_events", 4))


def pair_recency(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _pair(spark, data_dir, period, _pair_cols("ui_first_event", 6))


def pair_trailing_counts(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _pair(spark, data_dir, period, _pair_cols("ui_clicks_6h", 19))


def pair_active_hours(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _pair(spark, data_dir, period, _pair_cols("ui_active_hours_all", 6))


def pair_behavior_shares(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _pair(spark, data_dir, period, _pair_cols("ui_buy_share", 2))


def pair_features(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _period(spark, data_dir, period).pair_features()


# Item features -------------------------------------------------------------

def _item(spark, data_dir, period, start, count):
    cols = features.columns_of("item")
    i = cols.index(start)
    return _block(_period(spark, data_dir, period).item_features(), ["item_id"], cols[i:i + count])


def item_totals(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _item(spark, data_dir, period, "i_events", 4)


def item_recency(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _item(spark, data_dir, period, "i_last_event", 4)


def item_trailing_counts(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _item(spark, data_dir, period, "i_clicks_12h", 11)


def item_distinct_users(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _item(spark, data_dir, period, "i_users_all", 6)


def item_distinct_buyers(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _item(spark, data_dir, period, "i_buyers_all", 6)


def item_behavior_shares(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _item(spark, data_dir, period, "i_buy_share", 2)


def item_conversion(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _item(spark, data_dir, period, "i_conversion_all", 6)


def item_features(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _period(spark, data_dir, period).item_features()


# User features -------------------------------------------------------------

def _user(spark, data_dir, period, start, count):
    cols = features.columns_of("user")
    i = cols.index(start)
    return _block(_period(spark, data_dir, period).user_features(), ["user_id"], cols[i:i + count])


def user_totals(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _user(spark, data_dir, period, "u_events", 4)


def user_recency(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _user(spark, data_dir, period, "u_last_event", 6)


def user_trailing_counts(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _user(spark, data_dir, period, "u_clicks_6h", 17)


def user_distinct_items(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _user(spark, data_dir, period, "u_items_all", 6)


def user_distinct_purchases(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _user(spark, data_dir, period, "u_items_bought_all", 4)


def user_distinct_categories(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _user(spark, data_dir, period, "u_categories_all", 4)


def user_behavior_shares(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _user(spark, data_dir, period, "u_buy_share", 2)


def user_conversion(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _user(spark, data_dir, period, "u_conversion_all", 4)


def user_category_diversity(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _user(spark, data_dir, period, "u_category_diversity_all", 4)


def user_features(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _period(spark, data_dir, period).user_features()


# Categories and journeys -----------------------------------------------------

def category_features(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    """The category's popularity, the user's interest in it and the item's rank there."""
    data = _period(spark, data_dir, period)
    return categories.category_features(store.materialize(data.summary.select(*KEY, "events", "buys"), "totals"))


def purchase_delays(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    """How long after the last click, favorite or cart people buy."""
    return journeys.purchase_delays(_period(spark, data_dir, period).log)


def visit_sessions(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    """Each user's visits, split at long pauses."""
    return journeys.visit_sessions(_period(spark, data_dir, period).log)


def also_bought(spark: SparkSession, data_dir: str, period: str = "live") -> DataFrame:
    """Per item, the recommendable items most alike in who bought them."""
    data = _period(spark, data_dir, period)
    return baskets.also_bought(data.window, data.catalog)


# Location ------------------------------------------------------------------

def assign_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = load_inputs(spark, data_dir)
    return geo.assign_regions(inputs.actions, inputs.catalog)


def item_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.item_regions(load_inputs(spark, data_dir).catalog)


def item_geohashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.item_geohashes(load_inputs(spark, data_dir).catalog)


def user_latest_region(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    data = _period(spark, data_dir, period)
    return geo.user_latest_region(data.places)


def user_modal_region(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    data = _period(spark, data_dir, period)
    modal = geo.user_modal_region(data.located)
    return data.candidates.select("user_id").distinct().join(modal, "user_id", "left")


def pair_latest_region(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    data = _period(spark, data_dir, period)
    return geo.pair_latest_region(data.places)


def _one_region_affinity(spark, data_dir, period, column, name):
    data = _period(spark, data_dir, period)
    return geo.region_affinities(geo.candidate_regions(data.places, data.located), data.catalog, [(column, name)])


def latest_region_affinity(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _one_region_affinity(spark, data_dir, period, "latest_region", "geo_latest_affinity")


def modal_region_affinity(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _one_region_affinity(spark, data_dir, period, "modal_region", "geo_modal_affinity")


def pair_region_affinity(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _one_region_affinity(spark, data_dir, period, "pair_region", "geo_pair_affinity")


def geo_features(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return _period(spark, data_dir, period).geo_features()


def user_latest_geohash(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    data = _period(spark, data_dir, period)
    return geo.user_latest_geohash(data.places)


def pair_geohash_with_fallback(spark: SparkSession, data_dir: str,
                               period: str = "train") -> DataFrame:
    data = _period(spark, data_dir, period)
    return geo.pair_geohash_with_fallback(data.places)


def geohash_affinity(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    data = _period(spark, data_dir, period)
    return geo.geohash_affinity(data.places, data.catalog)


def nearest_item_distance(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    """The metres from each candidate's user to the item's nearest place."""
    data = _period(spark, data_dir, period)
    users = geo.pair_geohash_with_fallback(data.places)
    return distance.nearest_item_distance(users, data.catalog, data.located)


def imputed_item_regions(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    data = _period(spark, data_dir, period)
    return geo.imputed_item_regions(data.window, data.catalog)


def user_location_trails(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    return geo.user_location_trails(_period(spark, data_dir, period).window)


# Sampling --------------------------------------------------------------------

def class_balance(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    data = _period(spark, data_dir, period)
    return sampling.class_balance(data.labelled, data.period.neg_per_pos)


def downsample_negatives(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    data = _period(spark, data_dir, period)
    return sampling.downsample_negatives(data.labelled, data.period.neg_per_pos)


def downsample_in_catalog(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    data = _period(spark, data_dir, period)
    return sampling.downsample_in_catalog(data.labelled, data.catalog, data.period.neg_per_pos)


# Model-free ranking and metrics ---------------------------------------------

def _scored_catalog_candidates(data: PeriodData) -> DataFrame:
    scored = data.behaviour_scores().join(data.catalog_candidates, KEY, "left_semi")
    return labels.attach_labels(scored, data.purchases)


def _fixed_top_k(data: PeriodData) -> DataFrame:
    return ranking.top_k(_scored_catalog_candidates(data), data.period.top_k)


def top_k(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    """The period's top-k catalog candidates by the recency-weighted score."""
    return _fixed_top_k(_period(spark, data_dir, period))


def precision_recall_f1(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    data = _period(spark, data_dir, period)
    return ranking.precision_recall_f1(_fixed_top_k(data), data.catalog_purchases)


def format_recommendations(spark: SparkSession, data_dir: str, period: str = "live") -> DataFrame:
    """The period's model-free top-k as ``user_id,item_id`` lines, also
    delivered in rank order as a text folder below the work root."""
    lines = ranking.format_recommendations(_fixed_top_k(_period(spark, data_dir, period)))
    path = work_dir(spark, data_dir, "delivery", f"{period}_fixed_score_lines")
    stored = store.materialize(lines, f"{period}_fixed_score_ranked")
    sinks.write_text_lines(stored, path, "line", order_by="rank")
    return stored


def cutoff_curve(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    """Precision, recall and F1 at every length of the recommendation list."""
    data = _period(spark, data_dir, period)
    return ranking.cutoff_curve(_scored_catalog_candidates(data), data.catalog_purchases)


def fixed_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-free backtest of every labelled period."""
    inputs = load_inputs(spark, data_dir)
    labelled = {n: p for n, p in inputs.periods.items() if p.label_day is not None}
    excluded = {p.excluded_days for p in labelled.values()}
    # One hour-grain aggregation serves every period when they exclude the
    # same days; the identical subplans then share one shuffle.
    shared = None
    if len(excluded) == 1:
        log = prepare.exclude_days(inputs.actions, next(iter(excluded)))
        shared = Activity(log, labelled.values())
    out = None
    for name, period in sorted(labelled.items()):
        data = PeriodData(inputs, period, shared=shared)
        m = ranking.period_metrics(_fixed_top_k(data), data.catalog_purchases, name,
                                   period.top_k)
        out = m if out is None else out.unionByName(m)
    return out


# Feature matrix ----------------------------------------------------------------

def feature_matrix(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    """All candidates of a period with their 130 features."""
    return matrix.feature_matrix(_period(spark, data_dir, period, materialize=True))


def training_set(spark: SparkSession, data_dir: str, period: str = "train") -> DataFrame:
    """Labelled, down-sampled feature rows for fitting."""
    return matrix.training_set(_period(spark, data_dir, period, materialize=True))


# Models and end-to-end jobs --------------------------------------------------

def _run(spark: SparkSession, data_dir: str) -> jobs.Run:
    return jobs.Run(spark, data_dir)


def in_sample_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest fitted on the train sample, scored on all train catalog candidates."""
    return jobs.in_sample_evaluation(_run(spark, data_dir))


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train-fitted forest evaluated on the next day."""
    return jobs.out_of_time_backtest(_run(spark, data_dir))


def recommend_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live period's top candidates and their delivery lines."""
    return jobs.recommend_next_day(_run(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.compare_models(_run(spark, data_dir))


def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day results of the logistic regression by L2 weight; the best model is saved."""
    return jobs.tune_logistic(_run(spark, data_dir))


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.daily_run(_run(spark, data_dir))


def _weights(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    run = _run(spark, data_dir)
    return models.linear_weights(spark, run.model(name))


def train_logistic_lbfgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weights(spark, data_dir, "logistic_lbfgs")


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weights(spark, data_dir, "linear_svm")


def train_logistic_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).model("logistic_sgd")


def _fitted_predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    run = _run(spark, data_dir)
    training = run.training_set()
    scored = models.score(name, run.model(name), training)
    return scored.select(*KEY, "label", F.col("score").alias("prediction"))


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fitted_predictions(spark, data_dir, "gbt")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fitted_predictions(spark, data_dir, "random_forest")


def rank_logistic(spark: SparkSession, data_dir: str, period: str = "test") -> DataFrame:
    return _run(spark, data_dir).ranked("logistic_lbfgs", period)


def rank_svm(spark: SparkSession, data_dir: str, period: str = "test") -> DataFrame:
    return _run(spark, data_dir).ranked("linear_svm", period)


def rank_gbt(spark: SparkSession, data_dir: str, period: str = "test") -> DataFrame:
    return _run(spark, data_dir).ranked("gbt", period)


def rank_random_forest(spark: SparkSession, data_dir: str, period: str = "test") -> DataFrame:
    return _run(spark, data_dir).ranked("random_forest", period)


# Ingest of delivered text ------------------------------------------------------

def _ingest(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    lines = read_raw_lines(spark, f"{data_dir.rstrip('/')}/raw_lines.parquet")
    lines = lines.filter(F.col("file").startswith(f"{kind}/"))
    return text_ingest.load_files(spark, lines, kind, standing_dir(spark, data_dir, "ingest", kind))


def ingest_behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behaviour-log rows loaded from the delivered lines; malformed
    lines go to the quarantine table beside them."""
    return _ingest(spark, data_dir, "behavior")


def ingest_item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalog rows loaded from the delivered lines."""
    return _ingest(spark, data_dir, "catalog")


# Histories and approximate counts ---------------------------------------------


def approx_item_distinct_users(spark: SparkSession, data_dir: str,
                               period: str = "train") -> DataFrame:
    return approx.approx_item_distinct_users(_period(spark, data_dir, period).window)


def approx_user_distinct_items(spark: SparkSession, data_dir: str,
                               period: str = "train") -> DataFrame:
    return approx.approx_user_distinct_items(_period(spark, data_dir, period).window)

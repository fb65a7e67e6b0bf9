"""Global top-k ranking, backtest metrics and delivery lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import KEY, key_text, safe_ratio
from ..functions.ordering import number_rows

# Recency weights of the model-free score: actions in the last day weigh 4,
# in the last three days 2, earlier 1.
SCORE_WEIGHTS = [(24, 4), (72, 2)]


def behaviour_score(hourly: DataFrame) -> DataFrame:
    """Per candidate, the sum of behavior * recency weight over its window
    rows, from the period's hour-grain activity (counts per behavior)."""
    weight = F.lit(1)
    for horizon, w in reversed(SCORE_WEIGHTS):
        weight = F.when(F.col("age") <= F.lit(horizon), F.lit(w)).otherwise(weight)
    points = (F.col("n_clicks") * 1 + F.col("n_favorites") * 2 + F.col("n_carts") * 3
              + F.col("n_buys") * 4)
    return hourly.groupBy(*KEY).agg(F.sum(points * weight).cast("bigint").alias("score"))


def top_k(scored: DataFrame, k: int, score: str = "score") -> DataFrame:
    """The k best rows globally: score descending, then the key text
    descending.  Each partition keeps its own k best before one task merges
    them, so at most k rows per partition move; ``rank`` runs over those k."""
    order = [F.col(score).desc(), key_text().desc()]
    best = scored.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    rest = [c for c in scored.columns if c not in KEY and c != "rank"]
    return ranked.select("rank", *KEY, *rest)


def precision_recall_f1(ranked: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row: ranked, hits, purchases, precision, recall and F1.

    ``ranked`` carries a 0/1 ``label``; ``purchases`` is the recall
    denominator, which includes purchases that were never candidates.
    Ratios with a zero denominator are 0.0.
    """
    r = ranked.agg(F.count(F.lit(1)).alias("ranked"),
                   F.count_if(F.col("label") == 1.0).alias("hits"))
    p = purchases.agg(F.count(F.lit(1)).alias("purchases"))
    both = r.crossJoin(p)
    precision = safe_ratio(F.col("hits"), F.col("ranked"))
    recall = safe_ratio(F.col("hits"), F.col("purchases"))
    return both.select(
        "ranked", "hits", "purchases", precision.alias("precision"),
        recall.alias("recall")).withColumn(
        "f1", safe_ratio(2 * F.col("precision") * F.col("recall"),
                         F.col("precision") + F.col("recall")))


def _fraction_digits(numerator: Column, denominator: Column, digits: int = 4) -> list[Column]:
    """A fraction's digits in base 2**20: comparing them compares the fractions exactly,
    as long as the denominator is below 2**40."""
    out = []
    for _ in range(digits):
        out.append(F.call_function("div", numerator, denominator))
        numerator = F.shiftleft(F.pmod(numerator, denominator), 20)
    return out


def cutoff_curve(scored: DataFrame, purchases: DataFrame) -> DataFrame:
    """Precision, recall and F1 of the ranking at every length of the list, with the
    length of the greatest F1 (then the shortest) marked ``best``.

    ``scored`` has the key, ``score`` and a 0/1 ``label``.  Ranks and running hits come
    from range partitions, so no task sorts or sums all candidates.
    """
    hit = (F.col("label") == 1.0).cast("long")
    ranked = number_rows(scored.select(*KEY, "score", "label"), [F.col("score").desc(), key_text().desc()], "k",
                         {"hits": hit})
    curve = ranked.crossJoin(F.broadcast(purchases.agg(F.count(F.lit(1)).alias("purchases"))))
    twice, listed = 2 * F.col("hits"), F.col("k") + F.col("purchases")
    best = curve.agg(F.max(F.struct(*_fraction_digits(twice, listed), -F.col("k"))).alias("b")).select(
        (-F.col("b")["col5"]).alias("best_k"))
    return curve.crossJoin(F.broadcast(best)).select(
        "k", "hits", "purchases", (F.col("hits") / F.col("k")).alias("precision"),
        safe_ratio(F.col("hits"), F.col("purchases")).alias("recall"), (twice / listed).alias("f1"),
        (F.col("k") == F.col("best_k")).alias("best"))


def period_metrics(ranked: DataFrame, purchases: DataFrame, period: str, k: int,
                   label: str = "period") -> DataFrame:
    """Metrics in the report layout: period (or model), k, predicted, hits,
    purchases, precision, recall, f1."""
    m = precision_recall_f1(ranked, purchases)
    return m.select(F.lit(period).alias(label), F.lit(k).cast("int").alias("k"),
                    F.col("ranked").alias("predicted"), "hits", "purchases",
                    "precision", "recall", "f1")


def delivery_line() -> Column:
    """A recommendation as ``user_id,item_id``."""
    return F.concat_ws(",", F.col("user_id").cast("string"), F.col("item_id").cast("string"))


def format_recommendations(ranked: DataFrame) -> DataFrame:
    """Ranked rows as ``user_id,item_id`` lines; order and repeats kept."""
    return ranked.select("rank", delivery_line().alias("line"))

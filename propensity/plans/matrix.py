"""The feature matrix: one row per candidate with all 130 features, and the
labelled, down-sampled training set drawn from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import KEY
from ..operators import features, geo, labels, sampling
from .context import PeriodData

GEO_COLUMNS = [name for _, name in geo.REGION_FEATURES]

# Vector order: candidate, item, geo and user blocks.
FEATURE_COLUMNS = (features.columns_of("pair") + features.columns_of("item")
                   + GEO_COLUMNS + features.columns_of("user"))


def feature_matrix(data: PeriodData, chosen: DataFrame | None = None) -> DataFrame:
    """All candidates of the period with the four feature blocks, or only the
    ``chosen`` rows of its labelled summary, with their ``label``.

    The item and user blocks are star-joined onto the candidates on their ids.
    The joins carry counts and places; what follows from them is computed at the
    end.  Every join keeps the candidates' row set.  Hot items and users (the
    flash-sale item, the crawler) are skewed join keys; adaptive execution splits
    those partitions and broadcasts a block whose runtime size turns out small.
    """
    label = [] if chosen is None else ["label"]
    summary = (data.summary if chosen is None else chosen).where(F.col("category").isNotNull())
    pairs = features.pair_counts(summary, [geo.pair_region().alias("pair_region"), *map(F.col, label)])
    items = features.item_counts(data.summary).join(geo.region_prefixes(data.catalog), "item_id", "left")
    users = features.user_counts(data.summary).join(geo.user_regions(data.places, data.located), "user_id")
    return (pairs.join(items, "item_id", "inner").join(users, "user_id", "inner")
            .select(*KEY, *features.feature_values("pair"), *features.feature_values("item"), *geo.affinities(),
                    *features.feature_values("user"), *label))


def training_set(data: PeriodData, rate: int | None = None) -> DataFrame:
    """Labelled candidates of all items with every positive and a
    reproducible sample of negatives (about ``rate`` per positive).  The
    sample is drawn from the summary, so only kept rows get features."""
    rate = data.period.neg_per_pos if rate is None else rate
    return feature_matrix(data, sampling.downsample_negatives(data.labelled_summary, rate))


def catalog_rows(data: PeriodData) -> DataFrame:
    """The candidates that may be ranked, with features and labels."""
    return feature_matrix(data, labels.in_catalog(data.labelled_summary, data.catalog))

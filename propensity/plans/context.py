"""Per-period view of the inputs: the DataFrames every job of a period shares.

The candidate summary feeds the pair, item, user and geo blocks.  Jobs that
build several blocks set ``materialize``: the summary is then written once as
Parquet below the work root (a shared folder, by default under
``spark.checkpoint.dir``) and every block reads it back, instead of each block
re-aggregating the raw window.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import activity, features, geo, labels, prepare, ranking
from ..periods import Period
from ..sources.tables import Inputs
from . import store


class PeriodData:
    """Lazy DataFrames of one period over one set of inputs; no action runs."""

    def __init__(self, inputs: Inputs, period: Period | str, materialize: bool = False,
                 shared: activity.Activity | None = None, scratch: str | None = None):
        """With ``materialize``, the candidate summary is stored once
        (see ``plans.store.materialize``).  ``shared`` is hour-grain activity
        built over several periods' span; without it the period builds its
        own over its window."""
        self.inputs = inputs
        self.period = inputs.period(period) if isinstance(period, str) else period
        self.materialize = materialize
        self._shared = shared
        self._scratch = scratch

    @property
    def catalog(self) -> DataFrame:
        return self.inputs.catalog

    @cached_property
    def log(self) -> DataFrame:
        """The behaviour log with the excluded days removed."""
        return prepare.exclude_days(self.inputs.actions, self.period.excluded_days)

    @cached_property
    def window(self) -> DataFrame:
        return prepare.observation_window(self.log, self.period)

    @cached_property
    def activity(self) -> activity.Activity:
        return self._shared or activity.Activity(self.log, [self.period])

    @cached_property
    def hourly(self) -> DataFrame:
        """Per (candidate, hour) counts of the window, with offset and age."""
        return activity.for_period(self.activity.hourly, self.period)

    @cached_property
    def located(self) -> DataFrame:
        """The window's rows with a known geohash."""
        return activity.for_period(self.activity.located, self.period)

    @cached_property
    def summary(self) -> DataFrame:
        summary = features.candidate_summary(self.hourly, self.period)
        if not self.materialize:
            return summary
        return store.materialize(labels.label_summary(summary, self.purchases), f"{self.period.name}_summary",
                                 self._scratch)

    @cached_property
    def labelled_summary(self) -> DataFrame:
        """The summary with each candidate's ``label``; a stored summary has it already."""
        return self.summary if self.materialize else labels.label_summary(self.summary, self.purchases)

    @cached_property
    def candidates(self) -> DataFrame:
        if not self.materialize:
            return prepare.candidate_pairs(self.window)
        return self.summary.select(*features.KEY)

    @cached_property
    def places(self) -> DataFrame:
        """The candidates with their latest location."""
        return self.summary.select(*features.KEY, "latest_location")

    @cached_property
    def catalog_candidates(self) -> DataFrame:
        return labels.candidates_in_catalog(self.candidates, self.catalog)

    @cached_property
    def purchases(self) -> DataFrame:
        return labels.purchase_labels(self.log, self.period)

    @cached_property
    def catalog_purchases(self) -> DataFrame:
        return labels.labels_in_catalog(self.purchases, self.catalog)

    @cached_property
    def labelled(self) -> DataFrame:
        if self.materialize:
            return self.summary.select(*features.KEY, "label")
        return labels.attach_labels(self.candidates, self.purchases)

    def pair_features(self) -> DataFrame:
        return features.pair_features(self.summary)

    def item_features(self) -> DataFrame:
        return features.item_features(self.summary)

    def user_features(self) -> DataFrame:
        return features.user_features(self.summary)

    def geo_features(self) -> DataFrame:
        return geo.region_affinities(geo.candidate_regions(self.places, self.located), self.catalog)

    def behaviour_scores(self) -> DataFrame:
        return ranking.behaviour_score(self.hourly)

"""Reference SQL (DuckDB dialect) for the feature matrix and training set,
composed from the block statements: candidate, item, geo and user blocks
joined on their keys, then the sampled labels."""

from ..operators.features_sql import ITEM_FEATURES_SQL, PAIR_FEATURES_SQL, USER_FEATURES_SQL
from ..operators.geo_sql import GEO_FEATURES_SQL
from ..operators.sampling_sql import DOWNSAMPLE_NEGATIVES_SQL
from .matrix import FEATURE_COLUMNS

_KEY = "user_id, item_id, category"

FEATURE_MATRIX_SQL = f"""
SELECT p.user_id, p.item_id, p.category, {', '.join(FEATURE_COLUMNS)}
FROM ({PAIR_FEATURES_SQL}) p
JOIN ({ITEM_FEATURES_SQL}) i ON i.item_id = p.item_id
JOIN ({GEO_FEATURES_SQL}) g
  ON g.user_id = p.user_id AND g.item_id = p.item_id AND g.category = p.category
JOIN ({USER_FEATURES_SQL}) u ON u.user_id = p.user_id
"""

TRAINING_SET_SQL = f"""
SELECT m.*, s.label
FROM ({FEATURE_MATRIX_SQL}) m
JOIN ({DOWNSAMPLE_NEGATIVES_SQL}) s USING ({_KEY})
"""

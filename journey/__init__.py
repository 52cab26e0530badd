"""Customer-journey analytics on Spark.

Builds point-in-time look-back features for orders and for the customers active on a day, profiles
converted against unconverted groups, prepares and selects model features, and trains, stores,
applies and evaluates a conversion model. Every heavy step is a Spark DataFrame job; only bounded
summaries (level lists, p-by-p matrices, metric rows) reach the Spark driver.
"""

from journey.config import RunConfig, ScoringConfig, TrainingConfig
from journey.sources.tables import Sources

__all__ = ["RunConfig", "ScoringConfig", "Sources", "TrainingConfig"]

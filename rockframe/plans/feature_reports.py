"""Reports that compare features, for choosing and correcting the inputs of the classifiers.

Each takes the session and a folder holding the cycle stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rockframe.operators import comparisons
from rockframe.operators.comparisons import COMPARED
from rockframe.operators.cycles import KEY
from rockframe.operators.features import feature_values
from rockframe.sources import storage
from rockframe.sources.tables import read_cycles


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every pair of features, to find those that repeat each other."""
    return comparisons.correlations(feature_values(read_cycles(spark, root), COMPARED))


def feature_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Features in the order in which they separate the fault classes."""
    return comparisons.class_separation(feature_values(read_cycles(spark, root), ["fault_class", *COMPARED]))


def features_against_reference(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Features of data cycles relative to their unit's reference recordings.

    Writes the table to ``out``, replacing an earlier one.
    """
    values = feature_values(read_cycles(spark, root), ["individual", "fault_class", *COMPARED], extra=["kind"])
    # Stored first, so that features are computed once for the baselines and the cycles.
    values = storage.written(values, storage.scratch_path(spark, "feature-values"), by=None)
    return storage.written(comparisons.reference_shifts(values), out or storage.scratch_path(spark, "features-against-reference"))

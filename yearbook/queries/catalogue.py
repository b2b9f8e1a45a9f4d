"""Entity resolution and classification queries for element names, categories and sources."""

from pyspark.sql import DataFrame, SparkSession

from yearbook.analytics import linking
from yearbook.learning.categories import suggest_holdout_categories
from yearbook.learning.matching import match_indicators
from yearbook.queries.common import stored_facts, read_series_points


def element_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """List element names that are grouped in reports but fingerprinted differently, with the most common spelling."""
    return linking.find_spelling_variants(stored_facts(spark, tables))


def cluster_element_names(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster element names transitively linked by typos, as candidates for merging fragmented series."""
    return linking.cluster_names(stored_facts(spark, tables))


def link_related_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Group sources that republish each other's values, to avoid double counting in reports."""
    return linking.link_sources(stored_facts(spark, tables))


def suggest_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Train a classifier on element names, and return the predicted and actual category of each held-out name."""
    return suggest_holdout_categories(stored_facts(spark, tables))


def match_indicators_across_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Build a unified indicator catalogue by matching series that measure the same thing under different names."""
    return match_indicators(read_series_points(spark, tables))

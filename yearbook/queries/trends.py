"""Yearly time series queries over the stored facts: trends, revision history and forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from yearbook.analytics import revisions, series
from yearbook.learning.shapes import cluster_shapes
from yearbook.queries.common import stored_facts, read_series_points


def trend_series(spark: SparkSession, tables: str) -> DataFrame:
    """Return chart-ready series with the most recently loaded value for each indicator and year."""
    return read_series_points(spark, tables).drop("series_key")


def compare_years(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot each series into one column per year from 2020 to 2024."""
    return series.compare_years(read_series_points(spark, tables), range(2020, 2025))


def year_over_year(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the percentage change from the previous reported year for each series."""
    return series.year_over_year(read_series_points(spark, tables))


def top_movers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten indicators with the largest year-over-year change per category and year."""
    return series.top_movers(read_series_points(spark, tables))


def fill_series_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Interpolate missing years within each series so that trend lines are continuous."""
    return series.fill_gaps(read_series_points(spark, tables))


def series_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Find outliers within each series, such as values that are off by a factor of 1,000."""
    return series.find_outliers(read_series_points(spark, tables))


def cross_source_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find the indicators and years for which sources currently report conflicting values."""
    return series.find_conflicts(read_series_points(spark, tables))


def fit_series_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a trend line to each series and forecast the next year."""
    return series.fit_trends(read_series_points(spark, tables))


def cluster_series_shapes(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each series to one of six clusters based on its shape from 2019 to 2023."""
    return cluster_shapes(read_series_points(spark, tables), range(2019, 2024))


def value_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """List every revision that a source made to a previously published value."""
    return revisions.find_value_revisions(stored_facts(spark, tables))


def facts_as_of(
    spark: SparkSession, tables: str, as_of: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of the facts, flagging those revised after ``as_of``."""
    return revisions.facts_as_of(stored_facts(spark, tables), as_of)

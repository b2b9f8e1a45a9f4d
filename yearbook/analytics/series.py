"""Yearly time series analysis: changes, gaps, outliers, conflicts and trend lines.

A series is the set of facts with the same category, element, unit and source, ignoring case and accents. The analysis
functions take the output of ``build_series_points``. A series has at most one point per plausible year, so per-series
windows and arrays stay small regardless of the number of facts.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    floor,
    get,
    inline,
    lag,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from yearbook.functions.numbers import percent_change
from yearbook.functions.text import digest, fold
from yearbook.functions.times import is_plausible_year
from yearbook.operators.skew import top_n_per_group

LABEL_COLUMNS = ("category", "element_name", "unit", "source_ref")


def series_key() -> Column:
    """Return the series key, a hash of the normalized label columns."""
    return digest(*map(fold, LABEL_COLUMNS)).alias("series_key")


def build_series_points(facts: DataFrame, current_year: int) -> DataFrame:
    """Deduplicate to the most recently loaded fact per series and plausible year, with consistent series labels.

    Corrections are stored alongside the original values, so one version is selected and values are never summed.
    ``versions`` is the number of facts for that series and year.
    """
    latest = F.max(struct("updated_at", "hash_key", "data_value"))
    points = (
        facts.filter(is_plausible_year(col("data_year"), current_year))
        .groupBy(series_key(), "data_year")
        .agg(
            *(F.min(label).alias(label) for label in LABEL_COLUMNS),
            latest.alias("latest"),
            F.count("*").alias("versions"),
        )
    )
    labels = (
        F.min(label).over(Window.partitionBy("series_key")).alias(label)
        for label in LABEL_COLUMNS
    )
    return points.select(
        "series_key",
        "latest.hash_key",
        *labels,
        "data_year",
        "latest.data_value",
        "versions",
    )


def filter_non_null_points(points: DataFrame) -> DataFrame:
    """Return points with a non-null ``data_value``."""
    return points.filter(col("data_value").isNotNull())


def compare_years(points: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot ``years`` into ``value_<year>`` columns for each series with a point in any of those years."""
    year_cols = {
        f"value_{year}": F.max(when(col("data_year") == year, col("data_value")))
        for year in years
    }
    pivoted = (
        points.filter(col("data_year").isin(*years))
        .groupBy("series_key", *LABEL_COLUMNS)
        .agg(*(expr.alias(name) for name, expr in year_cols.items()))
    )
    non_null_count = reduce(
        operator.add, (col(name).isNotNull().cast("int") for name in year_cols)
    )
    return pivoted.select(
        *LABEL_COLUMNS, *year_cols, non_null_count.alias("years_with_value")
    )


def year_over_year(points: DataFrame) -> DataFrame:
    """Compute each point's percent change from the previous point in its series, identified by ``prev_year``."""
    series_window = Window.partitionBy("series_key").orderBy("data_year")
    return points.select(
        "hash_key",
        *LABEL_COLUMNS,
        "data_year",
        "data_value",
        lag("data_year").over(series_window).alias("prev_year"),
        lag("data_value").over(series_window).alias("prev_value"),
    ).withColumn("pct_change", percent_change(col("prev_value"), col("data_value")))


def top_movers(points: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top series per category and year, ranked by absolute percent change from the preceding year."""
    changes = year_over_year(points).filter(
        (col("prev_year") == col("data_year") - 1) & col("pct_change").isNotNull()
    )
    # Round so that equal changes tie despite floating-point error.
    scored = changes.withColumns(
        {"category_key": fold("category"), "size": F.round(F.abs("pct_change"), 6)}
    )
    ranked = top_n_per_group(
        scored,
        ["data_year", "category_key"],
        [desc("size"), "hash_key"],
        top_n,
        "list_position",
    )
    return ranked.select(
        "hash_key", *LABEL_COLUMNS, "data_year", "pct_change", "list_position"
    )


def fill_gaps(points: DataFrame) -> DataFrame:
    """Linearly interpolate a value for each missing year between two non-null points."""
    series_window = Window.partitionBy("series_key").orderBy("data_year")
    year = col("data_year")
    prev_year = col("prev_year")
    next_year = col("next_year")
    intervals = filter_non_null_points(points).select(
        *LABEL_COLUMNS,
        lag(year).over(series_window).alias("prev_year"),
        lag("data_value").over(series_window).alias("prev_value"),
        year.alias("next_year"),
        col("data_value").alias("next_value"),
    )
    missing_years = intervals.filter(next_year - prev_year > 1).withColumn(
        "data_year", explode(sequence(prev_year + 1, next_year - 1))
    )
    weighted_sum = col("prev_value") * (next_year - year) + col("next_value") * (
        year - prev_year
    )
    interpolated = weighted_sum.cast("double") / (next_year - prev_year)
    return missing_years.select(
        *LABEL_COLUMNS, year, prev_year, next_year, interpolated.alias("filled_value")
    )


def find_outliers(
    points: DataFrame, min_points: int = 5, max_deviations: int = 10
) -> DataFrame:
    """Return points more than ``max_deviations`` median absolute deviations (MAD) from their series median.

    Medians are computed as exact decimals, unlike Spark's built-in median. A series with zero MAD has no outliers.
    """

    def median(sorted_values: Column) -> Column:
        midpoint = (size(sorted_values) - 1) / 2
        return (
            (
                get(sorted_values, floor(midpoint).cast("int"))
                + get(sorted_values, ceil(midpoint).cast("int"))
            )
            / 2
        ).cast("decimal(22,6)")

    def abs_deviation(value: Column) -> Column:
        return F.abs(value - col("median_value"))

    sorted_points = sort_array(
        collect_list(struct("data_value", "data_year", "hash_key"))
    )
    series_stats = (
        filter_non_null_points(points)
        .groupBy("series_key", *LABEL_COLUMNS)
        .agg(sorted_points.alias("points"))
        .filter(size("points") >= min_points)
        .withColumn("median_value", median(col("points.data_value")))
        .withColumn(
            "distances", sort_array(transform("points.data_value", abs_deviation))
        )
        .withColumn("median_deviation", median(col("distances")))
    )
    threshold = col("median_deviation") * max_deviations
    outliers = F.filter(
        "points",
        lambda point: (threshold > 0)
        & (abs_deviation(point["data_value"]) > threshold),
    )
    return series_stats.select("*", inline(outliers)).select(
        "hash_key",
        *LABEL_COLUMNS,
        "data_year",
        "data_value",
        col("median_value").cast("double"),
        col("median_deviation").cast("double"),
    )


def find_conflicts(points: DataFrame) -> DataFrame:
    """Return the indicators and years for which sources currently report conflicting values."""
    labels = ("category", "element_name", "unit")
    return (
        filter_non_null_points(points)
        .filter(col("source_ref").isNotNull())
        .groupBy(digest(*map(fold, labels)), "data_year")
        .agg(
            *(F.min(label).alias(label) for label in labels),
            F.count("*").alias("data_sources"),
            count_distinct("data_value").alias("distinct_values"),
            F.min("data_value").alias("min_value"),
            F.max("data_value").alias("max_value"),
        )
        .filter(col("distinct_values") > 1)
        .select(
            *labels,
            "data_year",
            "data_sources",
            "distinct_values",
            "min_value",
            "max_value",
        )
    )


def fit_trends(points: DataFrame, min_points: int = 3) -> DataFrame:
    """Fit a least-squares line to each series and forecast the year after its last non-null point.

    Sums use exact decimals so that one very large misparsed value does not cause precision loss in the others.
    """
    count = F.count("*")
    year = col("data_year")
    value = col("data_value")
    slope_numerator = count.cast("int") * F.sum(year.cast("smallint") * value) - F.sum(
        year
    ).cast("int") * F.sum(value)
    slope = try_divide(
        slope_numerator.cast("double"), count * F.sum(year * year) - F.sum(year) ** 2
    )
    forecast_year = F.max(year) + 1
    forecast_value = F.sum(value).cast("double") / count + slope * (
        forecast_year - avg(year)
    )
    return (
        filter_non_null_points(points)
        .groupBy("series_key", *LABEL_COLUMNS)
        .agg(
            count.cast("int").alias("points"),
            slope.alias("slope"),
            forecast_year.alias("forecast_year"),
            forecast_value.alias("forecast_value"),
        )
        .filter(col("points") >= min_points)
        .drop("series_key")
    )

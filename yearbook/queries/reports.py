"""Dashboard queries over the stored facts: counts, approximate aggregates, search and pagination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from yearbook.analytics import explorer, sketches, summaries
from yearbook.queries.common import stored_facts

_LISTING_COLUMNS = (
    "hash_key",
    "category",
    "element_name",
    "data_year",
    "data_value",
    "unit",
)


def warehouse_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Return summary statistics: fact, category and element counts, the year range and the last update time."""
    return summaries.warehouse_statistics(stored_facts(spark, tables))


def facts_per_category(spark: SparkSession, tables: str) -> DataFrame:
    """Count the facts in each category, sorted by descending count."""
    return summaries.facts_per_category(stored_facts(spark, tables))


def category_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Register and return the ``category_stats`` view: facts, distinct elements, years and sources per category."""
    summaries.category_stats(stored_facts(spark, tables)).createOrReplaceTempView(
        summaries.CATEGORY_VIEW
    )
    return spark.table(summaries.CATEGORY_VIEW)


def yearly_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Register and return the ``yearly_trends`` view: fact and distinct element counts per year and category."""
    summaries.yearly_trends(stored_facts(spark, tables)).createOrReplaceTempView(
        summaries.TREND_VIEW
    )
    return spark.table(summaries.TREND_VIEW)


def filter_facets(spark: SparkSession, tables: str) -> DataFrame:
    """Return facet counts for the category and year filters, with subtotals and a grand total."""
    return summaries.filter_facets(stored_facts(spark, tables))


def category_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Return counts, year ranges and value ranges per category, element and unit."""
    return summaries.category_breakdown(stored_facts(spark, tables))


def search_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Search four categories for facts from 2019 to 2024 that match ``cafe`` or ``share of``."""
    matches = explorer.search_facts(
        stored_facts(spark, tables),
        categories=("tourism", "schooling", "farming", "health"),
        years=(2019, 2024),
        texts=("cafe", "share of"),
    )
    return matches.select(*_LISTING_COLUMNS, "source_ref")


def page_facts(spark: SparkSession, tables: str, page: int = 3) -> DataFrame:
    """Return one page of facts, sorted by year and value in descending order."""
    sort_order = (desc_nulls_last("data_year"), desc_nulls_last("data_value"))
    return explorer.paginate_facts(
        stored_facts(spark, tables).select(*_LISTING_COLUMNS), sort_order, page
    )


def format_report(spark: SparkSession, tables: str) -> DataFrame:
    """Format all facts for display, with localized numbers and truncated labels."""
    formatted = explorer.format_report(stored_facts(spark, tables))
    return formatted.select(
        "hash_key", "category", "data_year", "element_label", "value_label"
    )


def approx_distinct_elements(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate distinct counts of elements and sources, per category and overall."""
    return sketches.estimate_distinct(stored_facts(spark, tables))


def approx_value_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate value quantiles per category and unit, for chart axes and plausibility bounds."""
    return sketches.estimate_quantiles(stored_facts(spark, tables))


def approx_frequent_elements(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the most frequent element names in the warehouse, such as totals."""
    return sketches.frequent_elements(stored_facts(spark, tables))

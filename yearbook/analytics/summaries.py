"""Exact aggregations over the fact table.

Text grouping is case- and accent-insensitive, and each group is labelled with its lexicographically smallest
spelling. Taking the minimum of a string column forces a sort aggregate in Spark, so the full table is first
hash-aggregated on exact spellings or folded keys, and labels are chosen from the reduced result.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    lit,
    row_number,
)

from yearbook.functions.text import fold

FACTS_VIEW = "facts"
CATEGORY_VIEW = "category_stats"
TREND_VIEW = "yearly_trends"

# Spark resolves a SQL view's references on every query, so these views pick up new facts without being redefined.
_CATEGORY_STATS_SQL = """
    SELECT min(category) AS category, sum(records) AS total_records, count(DISTINCT element_key) AS unique_elements,
        min(min_year) AS min_year, max(max_year) AS max_year, count(DISTINCT source_key) AS data_sources
    FROM {spellings}
    GROUP BY category_key
"""
_YEARLY_TRENDS_SQL = """
    SELECT data_year, min(category) AS category, sum(records) AS record_count,
        count(DISTINCT element_key) AS unique_elements
    FROM {spellings}
    GROUP BY data_year, category_key
    ORDER BY data_year, category
"""


def register_facts_view(facts: DataFrame) -> None:
    """Register the facts as a temp view, along with the pre-aggregated views that the summary views read."""
    facts.createOrReplaceTempView(FACTS_VIEW)
    _count_spellings_by_source(facts).createOrReplaceTempView(
        f"{CATEGORY_VIEW}_spellings"
    )
    _count_spellings_by_year(facts).createOrReplaceTempView(f"{TREND_VIEW}_spellings")


def define_views(spark: SparkSession) -> None:
    """Create the category and trend views over the facts most recently passed to ``register_facts_view``."""
    for name, query in (
        (CATEGORY_VIEW, _CATEGORY_STATS_SQL),
        (TREND_VIEW, _YEARLY_TRENDS_SQL),
    ):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS "
            + query.format(spellings=f"{name}_spellings")
        )


def warehouse_statistics(facts: DataFrame) -> DataFrame:
    """Return one row with the fact, category and element counts, the year range and the last update time."""
    spelling_stats = facts.groupBy("category", "element_name").agg(
        count("*").alias("record_count"),
        *_year_range(),
        F.max("updated_at").alias("last_update"),
    )
    return spelling_stats.agg(
        coalesce(F.sum("record_count"), lit(0)).alias("total_records"),
        count_distinct(fold("category")).alias("total_categories"),
        count_distinct(fold("element_name")).alias("total_elements"),
        *_year_range("min_year", "max_year"),
        F.max("last_update").alias("last_update"),
    )


def facts_per_category(facts: DataFrame) -> DataFrame:
    """Count the facts in each category and rank the categories by descending count."""
    category_counts = (
        facts.groupBy("category")
        .count()
        .groupBy(_category_key())
        .agg(_min_label("category"), F.sum("count").alias("record_count"))
    )
    position = row_number().over(Window.orderBy(desc("record_count"), "category"))
    return category_counts.select(
        "category", "record_count", position.alias("list_position")
    )


def category_stats(facts: DataFrame) -> DataFrame:
    """Return the fact count, distinct element count, year range and source count for each category."""
    return facts.sparkSession.sql(
        _CATEGORY_STATS_SQL, spellings=_count_spellings_by_source(facts)
    )


def yearly_trends(facts: DataFrame) -> DataFrame:
    """Count facts and distinct elements, grouped and sorted by year and category. Null years are excluded."""
    return facts.sparkSession.sql(
        _YEARLY_TRENDS_SQL, spellings=_count_spellings_by_year(facts)
    )


def filter_facets(facts: DataFrame) -> DataFrame:
    """Return facet counts for the category and year filters: per combination, per category, per year and overall."""
    counts = facts.groupBy("category", "data_year").agg(
        count("*").alias("record_count"), count("data_value").alias("valued_count")
    )
    labelled = counts.withColumn(
        "category", F.min("category").over(Window.partitionBy(fold("category")))
    )
    facet_names = array(*map(lit, ("category_year", "category", "year", "all")))
    return (
        labelled.cube("category", "data_year")
        .agg(
            get(facet_names, grouping_id().cast("int")).alias("facet"),
            F.sum("record_count").alias("record_count"),
            F.sum("valued_count").alias("valued_count"),
        )
        .select("facet", "category", "data_year", "record_count", "valued_count")
    )


def category_breakdown(facts: DataFrame) -> DataFrame:
    """Return record counts, source count, and year and value ranges for each category, element and unit."""
    label_cols = ("category", "element_name", "unit")
    spelling_stats = facts.groupBy(*label_cols, "source_ref").agg(
        count("*").alias("record_count"),
        count("data_value").alias("valued_count"),
        *_year_range(),
        F.min("data_value").alias("min_value"),
        F.max("data_value").alias("max_value"),
    )
    group_keys = {
        f"{name}_key": fold(name) for name in ("element_name", "unit", "category")
    }
    return (
        spelling_stats.withColumns(group_keys)
        .groupBy(*group_keys)
        .agg(
            *map(_min_label, label_cols),
            F.sum("record_count").alias("record_count"),
            F.sum("valued_count").alias("valued_count"),
            count_distinct(fold("source_ref")).alias("data_sources"),
            *_year_range("min_year", "max_year"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
        .drop(*group_keys)
    )


def _category_key() -> Column:
    return fold("category").alias("category_key")


def _min_label(column: str) -> Column:
    return F.min(column).alias(column)


def _count_spellings_by_source(facts: DataFrame) -> DataFrame:
    return _count_spellings(facts, "source_ref", *_year_range()).withColumn(
        "source_key", fold("source_ref")
    )


def _count_spellings_by_year(facts: DataFrame) -> DataFrame:
    return _count_spellings(facts.filter(col("data_year").isNotNull()), "data_year")


def _count_spellings(
    facts: DataFrame, group_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count ``records`` per exact category and element spelling, then compute folded keys on the aggregated rows."""
    counts = facts.groupBy("category", "element_name", group_col).agg(
        count("*").alias("records"), *extra_aggs
    )
    return counts.select(
        "*", _category_key(), fold("element_name").alias("element_key")
    )


def _year_range(
    min_col: str = "data_year", max_col: str = "data_year"
) -> tuple[Column, Column]:
    return F.min(min_col).alias("min_year"), F.max(max_col).alias("max_year")

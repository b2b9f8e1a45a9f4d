"""Filter a load by year or limit the number of facts per source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, nullif

from yearbook.operators.skew import top_n_per_group


def passes_year_filter(since_year: int) -> Column:
    """Match facts from ``since_year`` onward and facts with no year (null or 0). A bound of 0 disables the filter."""
    if not since_year:
        return lit(True)
    return coalesce(nullif("data_year", lit(0)) >= since_year, lit(True))


def limit_facts_per_source(
    facts: DataFrame, source_keys: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` facts of each source in input order, numbered from 1 as ``list_position``."""
    if limit < 1:
        raise ValueError(f"The limit must be positive, got {limit}")
    return top_n_per_group(
        facts, source_keys, ["input_id", "key_pos"], limit, "list_position"
    )

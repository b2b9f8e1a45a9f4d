"""Search, paginate and format facts for a data explorer."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from yearbook.functions.numbers import format_local_number
from yearbook.functions.text import fold, truncate_label
from yearbook.operators.skew import with_row_numbers

# Maximum number of rows to move into a single partition for pagination.
_GATHERED_ROWS = 100_000


def search_facts(
    facts: DataFrame,
    categories: Sequence[str] = (),
    years: tuple[int, int] | None = None,
    texts: Sequence[str] = (),
) -> DataFrame:
    """Return facts in any of ``categories`` and within ``years`` whose element name contains any of ``texts``.

    Matching is case- and accent-insensitive. Omitted filters are not applied.
    """
    if years:
        facts = facts.filter(col("data_year").between(*years))
    if categories:
        facts = facts.filter(
            fold("category").isin(*(fold(lit(category)) for category in categories))
        )
    if texts:
        normalized_name = fold("element_name")
        facts = facts.filter(
            reduce(
                operator.or_,
                (normalized_name.contains(fold(lit(text))) for text in texts),
            )
        )
    return facts


def paginate_facts(
    facts: DataFrame, order_by: Sequence[Column | str], page: int, page_size: int = 100
) -> DataFrame:
    """Return one page (1-based) of the sorted facts, with ``list_position`` and ``total_records`` columns.

    ``hash_key`` breaks ties, so pages never overlap or skip rows. Early pages use a limit to gather only the rows up
    to the end of the page. Deep pages number the whole table using range partitions.
    """
    if page < 1 or page_size < 1:
        raise ValueError(
            f"The page and its size must be positive, got {page} and {page_size}"
        )
    order_by = [*order_by, "hash_key"]
    page_end = page * page_size
    if page_end <= _GATHERED_ROWS:
        row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        numbered = (
            facts.orderBy(*order_by)
            .limit(page_end)
            .withColumn("list_position", row_number)
        )
    else:
        numbered = with_row_numbers(
            facts.withColumn("list", lit(0)), ["list"], order_by, "list_position"
        )
    return (
        numbered.select("list_position", *facts.columns)
        .filter(col("list_position").between(page_end - page_size + 1, page_end))
        .withColumn("total_records", facts.select(count("*")).scalar())
    )


def format_report(
    facts: DataFrame, label_length: int = 40, decimals: int = 2
) -> DataFrame:
    """Add a truncated ``element_label`` and a ``value_label`` in the local number format."""
    return facts.withColumns(
        {
            "element_label": truncate_label(col("element_name"), label_length),
            "value_label": format_local_number(col("data_value"), decimals),
        }
    )

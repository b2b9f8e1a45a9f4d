"""Compute the content hash (fingerprint) that identifies a fact.

The hash includes the value, so a corrected figure is inserted as a new fact instead of updating the old one. It is
case- and accent-sensitive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, sha2

from yearbook.functions.numbers import plain_decimal


def hash_text(value_text: Column) -> Column:
    """Build the hash input ``category|element|year|value|unit|source_ref``, unescaped, with nulls as ``null``."""
    fields = (
        "category",
        "element_name",
        col("data_year").cast("string"),
        value_text,
        "unit",
        "source_ref",
    )
    return concat_ws("|", *(coalesce(field, lit("null")) for field in fields))


def hash_key(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of the hash input.

    The result is made non-nullable so that Spark does not compute it a second time for a null filter before a join.
    """
    return coalesce(sha2(text, 256), lit(""))


def with_fingerprint(facts_df: DataFrame) -> DataFrame:
    """Add ``hash_text`` and ``hash_key`` to incoming facts, whose ``data_value`` is still an unrounded double."""
    return facts_df.withColumn(
        "hash_text", hash_text(plain_decimal(col("data_value")))
    ).withColumn("hash_key", hash_key("hash_text"))

"""Quarantine facts that violate the fact table's storage limits, so the rest of the load can continue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when

from yearbook.schemas import VALUE_TYPE

# Maximum lengths, in characters, of the fact table's string columns.
MAX_LENGTHS = {"category": 64, "element_name": 255, "unit": 64, "source_ref": 255}

_REJECT_KEY = [
    "source_type",
    "source_id",
    "source_ref",
    "input_id",
    "key_pos",
    "hash_key",
]


def with_reject_reason(facts: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the first storage limit that a fact violates, or null if it is valid.

    A null ``element_name`` marks a record that was too large to parse.
    """

    def exceeds_max_length(column: str):
        return length(column) > MAX_LENGTHS[column]

    def overflows(column: str, storage_type: str):
        return col(column).isNotNull() & col(column).try_cast(storage_type).isNull()

    reason = (
        when(col("element_name").isNull(), "record_too_large")
        .when(exceeds_max_length("category"), "category_too_long")
        .when(exceeds_max_length("element_name"), "element_too_long")
        .when(overflows("data_year", "int"), "year_out_of_range")
        .when(overflows("data_value", VALUE_TYPE), "value_out_of_range")
        .when(exceeds_max_length("unit"), "unit_too_long")
        .when(exceeds_max_length("source_ref"), "source_ref_too_long")
    )
    return facts.withColumn("reject_reason", reason)


def accepted_facts(validated_facts: DataFrame) -> DataFrame:
    """Return the facts with no reject reason, cast to the storage types."""
    return cast_to_storage_types(validated_facts.filter(col("reject_reason").isNull()))


def cast_to_storage_types(facts: DataFrame) -> DataFrame:
    """Cast years and values to the fact table's types. Values round to four decimal places, ties away from zero."""
    return facts.withColumns(
        {
            "data_year": col("data_year").try_cast("int"),
            "data_value": col("data_value").try_cast(VALUE_TYPE),
        }
    )


def rejected_facts(validated_facts: DataFrame) -> DataFrame:
    """Return the facts with a reject reason, keeping their original values."""
    return validated_facts.filter(col("reject_reason").isNotNull())


def find_new_rejects(validated_facts: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Return the rejected facts that are not yet quarantined, deduplicating redelivered records."""
    return (
        rejected_facts(validated_facts)
        .dropDuplicates(_REJECT_KEY)
        .join(quarantined, _REJECT_KEY, "left_anti")
    )

"""Recompute stored facts from their raw source records after a mapping change or a manual edit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    max_by,
    min_by,
    struct,
    when,
)

from yearbook.functions.json_values import (
    JSON_OBJECT_TYPE,
    extract_field_texts,
    string_value,
    with_parsed_json,
)
from yearbook.operators.normalize import (
    VALUE_FROM_KEY,
    facts_from_cells,
    facts_from_records,
)
from yearbook.operators.quarantine import cast_to_storage_types, with_reject_reason
from yearbook.operators.skew import lookup_join
from yearbook.schemas import API, FILE
from yearbook.sources.definitions import (
    INVALID,
    ROLES,
    identify_api_sources,
    identify_file_sources,
    with_layout,
)

_ORIGIN_COLUMNS = ["source_type", "source_ref", "category"]
_DERIVED_COLUMNS = ("element_name", "data_year", "data_value", "unit")
_PASSTHROUGH_COLUMNS = (*_ORIGIN_COLUMNS, "raw_json", "ingested_at", "updated_at")
_MAPPING_COLUMNS = [f"{role}_field" for role in ROLES]


def rebuild_facts(
    stored_facts: DataFrame, api_definitions: DataFrame, file_definitions: DataFrame
) -> DataFrame:
    """Recompute each stored fact using the first definition for its source and category, adding ``new_hash_key``.

    The ``outcome`` is ``rekeyed`` if the hash key changes, ``restored`` if only derived columns do, or ``unchanged``.
    A fact is left as is if it has ``no_definition``, its record yields ``no_fact``, or the result is ``rejected``.
    """
    definitions = with_layout(identify_api_sources(api_definitions)).unionByName(
        identify_file_sources(file_definitions), allowMissingColumns=True
    )
    mapping = min_by(
        struct(*_MAPPING_COLUMNS, "year_column_regex", "layout"), "source_id"
    )
    first_mappings = definitions.groupBy(*_ORIGIN_COLUMNS).agg(mapping.alias("mapping"))
    records = lookup_join(stored_facts, first_mappings, _ORIGIN_COLUMNS).select(
        *_ORIGIN_COLUMNS, "raw_json", "mapping.*", col("hash_key").alias("stored_key")
    )
    columns = ("stored_key", "hash_key", "category", "source_ref", *_DERIVED_COLUMNS)
    facts = (
        _from_api_records(records)
        .select(*columns)
        .union(_from_file_records(records).select(*columns))
    )
    fact_struct = struct(col("hash_key").alias("new_hash_key"), *_DERIVED_COLUMNS)
    rebuilt_facts = cast_to_storage_types(with_reject_reason(facts)).select(
        "stored_key", "reject_reason", fact_struct.alias("rebuilt")
    )

    outcome = (
        when(col("mapping").isNull(), "no_definition")
        .when(col("rebuilt").isNull(), "no_fact")
        .when(col("reject_reason").isNotNull(), "rejected")
        .when(col("rebuilt.new_hash_key") != col("hash_key"), "rekeyed")
        .when(col("rebuilt") != fact_struct, "restored")
        .otherwise("unchanged")
    )
    result = coalesce(when(col("reject_reason").isNull(), col("rebuilt")), fact_struct)
    return (
        lookup_join(stored_facts, first_mappings, _ORIGIN_COLUMNS, "left")
        .join(
            rebuilt_facts.withColumnRenamed("stored_key", "hash_key"),
            "hash_key",
            "left",
        )
        .withColumns({"outcome": outcome, "result": result})
        .select("hash_key", "outcome", "result.*", *_PASSTHROUGH_COLUMNS)
    )


def deduplicate_rebuilt_facts(rebuilt_facts: DataFrame) -> DataFrame:
    """Deduplicate ``rebuild_facts`` output by new hash key, preferring an unchanged key, then the latest update."""
    priority = struct(col("new_hash_key") == col("hash_key"), "updated_at", "hash_key")
    deduplicated = rebuilt_facts.groupBy("new_hash_key").agg(
        max_by(struct(*_DERIVED_COLUMNS, *_PASSTHROUGH_COLUMNS), priority).alias("fact")
    )
    return deduplicated.select(col("new_hash_key").alias("hash_key"), "fact.*")


def _from_api_records(records: DataFrame) -> DataFrame:
    valid_records = records.filter(
        (col("source_type") == API) & (col("layout") != INVALID)
    )
    api_records = valid_records.withColumns(
        {"record_json": col("raw_json"), "resource_id": col("source_ref")}
    )
    matches_stored_year_key = col("year_key") == string_value(
        col("fields")[VALUE_FROM_KEY]
    )
    return facts_from_records(api_records, "stored_key").filter(
        col("year_key").isNull() | matches_stored_year_key
    )


def _from_file_records(records: DataFrame) -> DataFrame:
    parsed = with_parsed_json(
        records.filter(col("source_type") == FILE),
        "raw_json",
        "fields",
        JSON_OBJECT_TYPE,
    )
    # The generator blocks pushdown of the blank-element filter, which would otherwise parse each record again.
    mapped = parsed.withColumn(
        "texts",
        explode(array(extract_field_texts(col("fields"), array(*_MAPPING_COLUMNS)))),
    )
    return facts_from_cells(
        mapped.withColumns(
            {f"{role}_text": col("texts")[index] for index, role in enumerate(ROLES)}
        )
    )

"""Strict JSON parsing and field extraction for records whose schema is only known at read time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    create_map,
    get,
    lit,
    octet_length,
    schema_of_variant,
    size,
    split,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from yearbook.functions.numbers import finite_or_null, plain_decimal

JSON_OBJECT_TYPE = "map<string,variant>"
JSON_ARRAY_TYPE = "array<variant>"

# Spark's parser rejects strings over 20 million characters and very large values. Input up to this size is safe.
_MAX_SAFE_JSON_BYTES = 16 << 20


def with_parsed_json(
    df: DataFrame, input_col: str, output_col: str, data_type: str = "variant"
) -> DataFrame:
    """Parse a JSON column into ``output_col``, which is null unless the input is exactly one value of ``data_type``.

    The last value is used for duplicate keys. As a side effect, this enables the session config that allows them.

    Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped in an array
    with its own hash appended as a sentinel. The sentinel is the second element only if there is no trailing content.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = xxhash64(input_col)
    wrapped = try_parse_json(
        concat(lit("["), input_col, lit(","), sentinel.cast("string"), lit("]"))
    )
    is_single_value = try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    return (
        df.withColumn("_sealed", wrapped)
        .withColumn(
            output_col,
            when(is_single_value, try_variant_get("_sealed", "$[0]", data_type)),
        )
        .drop("_sealed")
    )


def may_exceed_parser_limit(text: Column | str) -> Column:
    """Check whether the text is large enough that parsing could fail even if it is valid JSON."""
    return coalesce(octet_length(text) > _MAX_SAFE_JSON_BYTES, lit(False))


def json_kind(value: Column) -> Column:
    """Return a variant's JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    kind_by_prefix = {
        "OBJ": "object",
        "ARR": "array",
        "STR": "string",
        "BIG": "number",
        "DEC": "number",
        "DOU": "number",
        "BOO": "boolean",
        "VOI": "null",
    }
    kind_map = create_map(
        *(lit(text) for pair in kind_by_prefix.items() for text in pair)
    )
    return kind_map[schema_of_variant(value).substr(1, 3)]


def string_value(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def scalar_text(value: Column) -> Column:
    """Convert a JSON scalar to text: an unescaped string, the shortest plain decimal, or ``true`` / ``false``.

    Return null for any other value, including numbers that overflow a double.
    """
    value_type = schema_of_variant(value)
    decimal_text = transform(
        array(finite_or_null(value.try_cast("double"))), plain_decimal
    )[0]
    return when(
        value_type.isin("STRING", "BIGINT", "BOOLEAN"), value.try_cast("string")
    ).when(value_type.startswith("DECIMAL") | (value_type == "DOUBLE"), decimal_text)


def extract_field_texts(fields: Column, names: Column) -> Column:
    """Look up each entry of the ``names`` array in a record's top-level ``fields`` and return its ``scalar_text``.

    A name is tried first as a literal key, then as a dotted path whose numeric segments index into arrays.
    A missing path segment or a null or empty name yields null.
    """
    return transform(
        transform(names, lambda name: _field_value(fields, name)), scalar_text
    )


def _field_value(fields: Column, name: Column) -> Column:
    def get_child(node: Column, segment: Column) -> Column:
        index = when(segment.rlike(r"\A[0-9]+\z"), segment.try_cast("int"))
        return coalesce(
            node.try_cast(JSON_OBJECT_TYPE)[segment],
            get(node.try_cast(JSON_ARRAY_TYPE), index),
        )

    segments = split(name, r"\.")
    nested_value = aggregate(
        F.slice(segments, 2, size(segments)), fields[segments[0]], get_child
    )
    return when(
        name != "", coalesce(fields[name], when(name.contains("."), nested_value))
    )

"""Read a warehouse's source configuration from a JSON file.

``examples/sources.json`` shows the standard layout, whose keys match the definition tables' columns. A file with a
``settings`` section is parsed as the nested layout of ``examples/nested_sources.json``, which uses Indonesian
key names and durations in milliseconds.
"""

import json
from dataclasses import fields
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yearbook.plans.load import ApiSources, FileSources, Sources
from yearbook.schemas import API_SOURCES_SCHEMA, FILE_SOURCES_SCHEMA
from yearbook.sources.drop_folder import DropFolder
from yearbook.sources.portal import HttpTransport, Portal

_SECTIONS = {"portal", "api_sources", "drop_folder", "file_sources", "use_checkpoints"}

# Map nested-layout keys to their standard-layout equivalents.
_NESTED_SOURCE_NAMES = {
    "kategori": "category",
    "elemen_field": "element_field",
    "tahun_field": "year_field",
    "nilai_field": "value_field",
    "satuan_field": "unit_field",
    "delimiter": "csv_delimiter",
    "header": "csv_header",
    "encoding": "csv_encoding",
}
_NESTED_PORTAL_NAMES = {
    "base_url": "base_url",
    "batch_size": "page_size",
    "max_retries": "attempts",
}
_NESTED_DURATIONS = ("retry_delay", "timeout")


class Config(NamedTuple):
    """The configured sources, and whether API sources resume from their checkpoints."""

    sources: list[Sources]
    use_checkpoints: bool


def read_config(spark: SparkSession, path: Path) -> Config:
    """Read a config file in either layout. Sources of each type are numbered, and later loaded, in file order."""
    config = json.loads(path.read_text(encoding="utf-8"))
    if "settings" in config:
        config = _from_nested_layout(config)
    _check_keys(config, _SECTIONS, set(), str(path))
    sources = []
    if config.get("api_sources"):
        definitions = _build_definitions(
            spark, config["api_sources"], API_SOURCES_SCHEMA, "resource_id"
        )
        sources.append(ApiSources(definitions, _build_portal(config.get("portal", {}))))
    if config.get("file_sources"):
        definitions = _build_definitions(
            spark, config["file_sources"], FILE_SOURCES_SCHEMA, "file_path"
        )
        folder = config.get("drop_folder", ".")
        files = DropFolder(
            folder if "://" in folder else str((path.parent / folder).resolve())
        )
        sources.append(FileSources(definitions, files))
    return Config(sources, config.get("use_checkpoints", True))


def _from_nested_layout(config: dict) -> dict:
    settings = config["settings"]
    portal = {
        name: settings[key]
        for key, name in _NESTED_PORTAL_NAMES.items()
        if settings.get(key)
    }
    return {
        "portal": portal
        | {key: settings[key] / 1000 for key in _NESTED_DURATIONS if settings.get(key)},
        "api_sources": list(map(_from_nested_source, config.get("sources", []))),
        "file_sources": list(map(_from_nested_source, config.get("csv_sources", []))),
        "use_checkpoints": settings.get("enable_checkpoints", False),
    }


def _from_nested_source(source: dict) -> dict:
    flattened = source | source.get("mapping", {}) | source.get("csv_options", {})
    # Long-format mappings use satuan_field and wide-format mappings use unit_field; the other key is ignored.
    ignored_unit_key = (
        "unit_field"
        if flattened.get("tahun_field") and flattened.get("nilai_field")
        else "satuan_field"
    )
    ignored_keys = {"type", "mapping", "csv_options", ignored_unit_key}
    return {
        _NESTED_SOURCE_NAMES.get(key, key): value
        for key, value in flattened.items()
        if key not in ignored_keys
    }


def _build_portal(section: dict) -> Portal:
    transport_keys, portal_keys = (
        {field.name for field in fields(cls)} - {"transport"}
        for cls in (HttpTransport, Portal)
    )
    _check_keys(section, transport_keys | portal_keys, {"base_url"}, "portal")
    transport = HttpTransport(
        **{key: section[key] for key in section.keys() & transport_keys}
    )
    return Portal(
        transport, **{key: section[key] for key in section.keys() & portal_keys}
    )


def _build_definitions(
    spark: SparkSession, entries: list[dict], schema: str, location_key: str
) -> DataFrame:
    allowed = set(StructType.fromDDL(schema).names) - {"source_id"}
    rows = []
    for source_id, entry in enumerate(entries, 1):
        _check_keys(
            entry,
            allowed,
            {"category", location_key},
            f"source {entry.get(location_key, source_id)}",
        )
        rows.append(entry | {"source_id": source_id})
    return spark.createDataFrame(rows, schema)


def _check_keys(
    section: dict, allowed: set[str], required: set[str], section_name: str
) -> None:
    if unknown := section.keys() - allowed:
        raise ValueError(
            f"Unknown settings in {section_name}: {', '.join(sorted(unknown))}"
        )
    if missing := {key for key in required if not section.get(key)}:
        raise ValueError(
            f"Missing settings in {section_name}: {', '.join(sorted(missing))}"
        )

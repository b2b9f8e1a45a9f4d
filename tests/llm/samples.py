"""Synthetic documents for the corpus tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "key",
    "ids",
    "word",
    "position",
    "hash",
    "Shard",
    "fingerprint",
    "score",
    "length",
    "a.b",
)


def generate_prose(seed, num_words):
    rng = random.Random(seed)
    syllables = (
        "an",
        "the",
        "ing",
        "er",
        "ou",
        "st",
        "ción",
        "ß",
        "re",
        "tion",
        "é",
        "ly",
        "ble",
        "wh",
        "on",
    )
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )


def generate_random_strings(seed, parts, count, max_parts):
    """Generate strings for fuzz testing by randomly concatenating the given parts."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(parts, k=rng.randint(0, max_parts))) for _ in range(count)
    ]


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "Ünïcödé 🌾 漢字\u00a0 and\u2028 nul\x00 İ e\u0301"),
    (6, generate_prose(6, 80)),
    (6, generate_prose(6, 80)),
    (7, generate_prose(7, 120)),
    (7, generate_prose(8, 90)),
    (None, generate_prose(9, 70)),
    (None, None),
    (-(2**62), generate_prose(6, 80)),
    (2**62 + 1, generate_prose(10, 160_000)),
    (11, "x" * 30_000 + " " * 30_000 + "7" * 3_000),
    (12, "same line here\n" * 40),
]


def create_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` pairs, with extra columns to test for name collisions."""
    df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def write_corpus(output_dir, rows, labels=()):
    """Write the input tables for the built-in jobs. ``labels`` holds ``(doc_id, quality)`` pairs."""

    def write_table(name, records, **column_types):
        table = pa.Table.from_pylist(
            [dict(zip(column_types, record)) for record in records],
            pa.schema(column_types),
        )
        pq.write_table(table, output_dir / f"{name}.parquet")

    str_type, int_type = pa.string(), pa.int64()
    write_table(
        "documents",
        rows,
        doc_id=int_type,
        text=str_type,
        lang=str_type,
        source=str_type,
        n_chars=int_type,
    )
    write_table("pages", rows, page_id=int_type, html=str_type, url=str_type)
    write_table("labels", labels, doc_id=int_type, quality=pa.int32(), toxic=pa.int32())
    return str(output_dir)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

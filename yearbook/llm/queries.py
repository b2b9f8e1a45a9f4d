"""Predefined corpus jobs. Each takes a session and a directory of ``documents``, ``labels`` and ``pages`` tables."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    concat,
    concat_ws,
    crc32,
    format_string,
    octet_length,
    sha2,
    transform,
)

from yearbook.llm import bpe
from yearbook.llm.packing import tokenize_and_split, pack_pieces
from yearbook.llm.pii import PATTERN_KINDS, find_personal_data
from yearbook.llm.pii_examples import generate_training_examples
from yearbook.llm.quality_classifier import fit_quality_classifier
from yearbook.llm.quality_rules import fit_quality_rules
from yearbook.llm.sharding import assign_shards, write_shards
from yearbook.llm.simhash import SimHash
from yearbook.llm.tables import stage_to_disk
from yearbook.llm.tagger import fit_tagger
from yearbook.llm.token_counts import count_tokens, line_sections
from yearbook.llm.tokenizer import TOKEN_ID, resolve_tokenizer_path
from yearbook.llm.training import is_held_out
from yearbook.llm.warc.pages import archive_pages, base32_sha1, read_pages
from yearbook.sources.tables import repartition_if_underutilized, table_path
from yearbook.storage.folders import ScratchDirectory

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

# Small enough for a data loader to hold and shuffle many shards at once.
SHARD_BYTES = 16 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores."""
    return repartition_if_underutilized(
        spark.read.parquet(table_path(data_dir, "documents"))
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, which covers a subset of the documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards of at most ``SHARD_BYTES`` of text and read back the shard assignments."""
    sharded = assign_shards(
        spark.read.parquet(table_path(data_dir, "documents")), SHARD_BYTES
    )
    shards_dir = f"{ScratchDirectory(spark).folder}/shards"
    write_shards(sharded, shards_dir)
    written = spark.read.schema(sharded.schema).parquet(shards_dir)
    return written.select("doc_id", "shard", "bucket", "depth", "page", "n_bytes")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning its token count and SHA-256 digests of the ids and the decoded text."""
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER)
    encoded = bpe.encode(read_documents(spark, data_dir), tokenizer)
    n_tokens = (octet_length("ids") / TOKEN_ID.itemsize).cast("bigint")
    decoded = bpe.decode(
        encoded.withColumns({"n_tokens": n_tokens, "ids_sha256": sha2("ids", 256)}),
        tokenizer,
    )
    return stage_to_disk(
        decoded.select(
            "doc_id",
            "n_tokens",
            "ids_sha256",
            sha2("text", 256).alias("decoded_sha256"),
        )
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, plus all spans serialized as text."""
    detections = find_personal_data(
        read_documents(spark, data_dir), fit_tagger(generate_training_examples(spark))
    )

    def count_matches(kind: str) -> Column:
        return array_size(
            F.filter("pattern_spans", lambda span: span.kind == kind)
        ).cast("bigint")

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans(concat("pattern_spans", "tagged_spans")).alias("spans"),
        array_size("tagged_spans").cast("bigint").alias("n_tagged"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the packing manifest."""
    return packing_manifest(read_documents(spark, data_dir))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each piece's position in sequences of ``SEQUENCE_TOKENS``, with a CRC-32 checksum of its token ids."""
    pieces = tokenize_and_split(
        documents,
        resolve_tokenizer_path(WORD_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the passage classifier on the quality labels and score every document, flagging the holdout set."""
    documents = read_documents(spark, data_dir)
    scores = fit_quality_classifier(documents, read_labels(spark, data_dir)).report(
        documents
    )
    return scores.select("doc_id", is_held_out().alias("held_out"), *scores.columns[1:])


def tokens_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens on each line, tokenizing each document as a whole."""
    return stage_to_disk(
        count_tokens(
            read_documents(spark, data_dir),
            line_sections(),
            resolve_tokenizer_path(BYTE_TOKENIZER),
        )
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted rules on the quality labels and report each document's statistics and filter result."""
    documents = read_documents(spark, data_dir)
    return fit_quality_rules(documents, read_labels(spark, data_dir)).report(documents)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = SimHash().components(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def archive_and_read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return each payload's size and digest."""
    archives_dir = f"{ScratchDirectory(spark).folder}/archives"
    archive_pages(
        spark.read.parquet(table_path(data_dir, "pages")),
        archives_dir,
        datetime.now(UTC),
    )
    size = octet_length("payload").cast("bigint")
    pages = read_pages(
        spark, archives_dir, payload_bytes=size, payload_digest=base32_sha1("payload")
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )

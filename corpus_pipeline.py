"""Turn raw documents into packed training sequences: filter, deduplicate, redact and pack.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. The two quality models
are trained on the labelled documents in that directory, because few negative examples remain in later stages.

Every stage processes the full text, treats null text as empty, and returns an empty DataFrame for empty input. Rows
with null or duplicate IDs are treated as separate documents. All stages except the last preserve extra columns,
regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from yearbook.llm.pii import redact
from yearbook.llm.pii_examples import generate_training_examples
from yearbook.llm.quality_classifier import fit_quality_classifier
from yearbook.llm.quality_rules import fit_quality_rules
from yearbook.llm.queries import packing_manifest, read_documents, read_labels
from yearbook.llm.simhash import SimHash
from yearbook.llm.tables import stage_to_disk
from yearbook.llm.tagger import fit_tagger
from yearbook.sources.tables import repartition_if_underutilized
from yearbook.storage.folders import ScratchDirectory


def drop_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or rejected by a boosted tree model on text statistics."""
    return fit_quality_rules(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    ).keep(docs)


def drop_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the passage classifier rejects. Identical texts get the same prediction."""
    return fit_quality_classifier(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    ).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID (nulls last)."""
    return SimHash().deduplicate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with entity type placeholders and recompute ``n_chars``. Null text stays null."""
    redacted = redact(docs, fit_tagger(generate_training_examples(spark)))
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a training sequence and offset. Empty text becomes a single EOS token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", drop_by_rules),
    ("quality_classifier", drop_by_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet for the next stage to read."""
    docs = read_documents(spark, sf_dir)
    with ScratchDirectory(spark) as staging_dir:
        for _, stage in STAGES[:-1]:
            docs = repartition_if_underutilized(
                stage_to_disk(stage(spark, docs, sf_dir), staging_dir)
            )
        return stage_to_disk(STAGES[-1][1](spark, docs, sf_dir))

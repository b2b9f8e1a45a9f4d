"""Cluster related element names and sources.

Members that share a key are never joined pairwise. Each is linked to one representative of the key, which produces
the same connected components with one edge per member.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    lag,
    length,
    lit,
    overlay,
    sequence,
    struct,
    when,
    xxhash64,
)

from yearbook.functions.text import digest, fold
from yearbook.operators.components import with_component
from yearbook.operators.skew import lookup_join
from yearbook.storage.folders import materialize


def find_spelling_variants(facts: DataFrame) -> DataFrame:
    """Return element names that differ only in case or accents, each mapped to its most frequent spelling."""
    spelling_counts = facts.groupBy("element_name").agg(
        count("*").alias("record_count")
    )
    keyed = spelling_counts.withColumn("element_key", fold("element_name"))
    groups = _describe_groups(keyed, "element_key", "element_name").toDF(
        "element_key", "preferred_name", "spellings"
    )
    return lookup_join(
        keyed, groups.filter(col("spellings") > 1), "element_key"
    ).select("element_name", "preferred_name", "record_count", "spellings")


def link_sources(facts: DataFrame) -> DataFrame:
    """Assign each source to a family: the connected component of sources linked by shared observations.

    An observation is an element, unit, year and value. Zeros are excluded because they are too common to indicate
    that one source copies another.
    """
    sourced_facts = facts.filter(col("source_ref").isNotNull())
    observation_key = digest(
        fold("element_name"), fold("unit"), col("data_year"), col("data_value")
    )
    eligible_facts = sourced_facts.filter(
        col("data_year").isNotNull() & (col("data_value") != 0)
    )
    observations = eligible_facts.select(
        observation_key.alias("figure"), "source_ref"
    ).distinct()
    shared_observations = (
        observations.groupBy("figure")
        .agg(
            F.min("source_ref").alias("first_ref"),
            F.max("source_ref").alias("last_ref"),
        )
        .filter(col("first_ref") != col("last_ref"))
    )
    edges = lookup_join(observations, shared_observations, "figure").select(
        "source_ref", "first_ref"
    )
    members = with_component(
        sourced_facts.select("source_ref").distinct(), "source_ref", edges
    )
    families = members.groupBy("component").agg(
        F.min("source_ref").alias("family_ref"), count("*").alias("family_size")
    )
    return lookup_join(members, families, "component").drop("component")


def cluster_names(facts: DataFrame, min_length: int = 8) -> DataFrame:
    """Cluster normalized element names that are transitively connected by an edit distance of one.

    An edit inserts, deletes or substitutes one character. Names shorter than ``min_length`` are not linked, because a
    typo cannot be distinguished from a different word. Each cluster is labelled with its most frequent key.
    """
    name_counts = materialize(
        facts.groupBy(fold("element_name").alias("element_key")).agg(
            count("*").alias("record_count")
        )
    )
    members = with_component(
        name_counts,
        "element_key",
        build_single_edit_edges(name_counts.select("element_key"), min_length),
    )
    clusters = _describe_groups(members, "component", "element_key").toDF(
        "component", "cluster_key", "cluster_size"
    )
    return lookup_join(members, clusters, "component").drop("component")


def build_single_edit_edges(names: DataFrame, min_length: int) -> DataFrame:
    """Build edges that connect distinct ``element_key`` values if and only if a chain of single edits does.

    Each name is expanded into itself and its single-character deletion variants. Two names differ by a substitution
    if deleting the same position yields the same variant, and by an insertion if one is a variant of the other. Names
    sharing a variant differ from it by one character, so window size is bounded by its length times the alphabet size.
    """
    key = col("element_key")
    position = col("position")
    is_original = position == 0
    variants = (
        names.filter(length(key) >= min_length)
        .select(key, explode(sequence(lit(0), length(key))).alias("position"))
        .withColumn(
            "rest", when(is_original, key).otherwise(overlay(key, lit(""), position, 1))
        )
    )
    # Sort by a hash first to avoid comparing long common prefixes.
    variant_window = Window.partitionBy(xxhash64("rest"), "rest").orderBy(position)
    matched_key = when(first(is_original).over(variant_window), col("rest")).when(
        lag(position).over(variant_window) == position, lag(key).over(variant_window)
    )
    return variants.select(key, matched_key.alias("partner")).filter(
        col("partner") != key
    )


def _describe_groups(members: DataFrame, group_col: str, name_col: str) -> DataFrame:
    """Return each group's most frequent name and member count. Ties go to the name that sorts first."""
    most_frequent_name = F.min(struct(-col("record_count"), name_col))[name_col]
    return members.groupBy(group_col).agg(most_frequent_name, count("*"))

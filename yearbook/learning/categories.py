"""Classify indicators into categories based on their element names.

The model is a table of weights by term and category, so it scales to any number of either. A term is a unigram or
bigram, weighted by how much more frequent the category is among names containing the term than among all names.
Uninformative terms such as "number of" therefore get no weight, while "dairy cattle" gets a high one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_extract_all,
    sha2,
    struct,
)

from yearbook.functions.text import fold, words
from yearbook.operators.skew import lookup_join
from yearbook.storage.folders import materialize

# Pseudo-count that smooths each term toward the category priors, to avoid overfitting terms seen only once.
_SMOOTHING = 1.0
_HOLDOUT_HASH_DIGITS = ("0", "1", "2")


def labelled_names(facts: DataFrame) -> DataFrame:
    """Label each folded element name with its most frequent folded category, as ``actual_category``."""
    counts = facts.groupBy(
        fold("element_name").alias("element_key"), fold("category").alias("category")
    ).count()
    return counts.groupBy("element_key").agg(
        _argmax("category", by=col("count")).alias("actual_category")
    )


def fit_term_weights(examples: DataFrame) -> DataFrame:
    """Compute the weight (``vote``) of each ``term`` and ``category`` pair with positive lift in the examples."""
    labelled = examples.withColumnRenamed("actual_category", "category")
    class_counts = labelled.groupBy("category").count()
    priors = class_counts.select(
        "category", (col("count") / examples.select(count("*")).scalar()).alias("prior")
    )
    term_counts = (
        labelled.select(_explode_terms(), "category")
        .groupBy("term", "category")
        .count()
    )
    # Each window partition has at most one row per category, so frequent terms do not cause skew.
    totals = term_counts.withColumn(
        "total", F.sum("count").over(Window.partitionBy("term"))
    )
    lift = (col("count") - col("total") * col("prior")) / (col("total") + _SMOOTHING)
    return (
        lookup_join(totals, priors, "category")
        .filter(lift > 0)
        .select("term", "category", (lift**2).alias("vote"))
    )


def suggest_categories(names: DataFrame, examples: DataFrame) -> DataFrame:
    """Train on the labelled examples and add a ``suggested_category`` to ``names`` (unique by ``element_key``).

    Names with no informative terms fall back to the most frequent category.
    """
    term_weights = lookup_join(
        names.select("element_key", _explode_terms()),
        fit_term_weights(examples),
        "term",
    )
    scores = term_weights.groupBy("element_key", "category").agg(
        F.sum("vote").alias("votes")
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    predictions = scores.groupBy("element_key").agg(
        _argmax("category", by=F.round("votes", 9)).alias("winner")
    )
    majority_class = (
        examples.groupBy("actual_category")
        .count()
        .select(_argmax("actual_category", by=col("count")))
    )
    suggestion = coalesce("winner", majority_class.scalar()).alias("suggested_category")
    return names.join(predictions, "element_key", "left").select(
        *names.columns, suggestion
    )


def suggest_holdout_categories(facts: DataFrame) -> DataFrame:
    """Hold out 3/16 of the names by hash, train on the rest, and predict categories for the holdout set."""
    examples = materialize(labelled_names(facts))
    is_holdout = sha2("element_key", 256).substr(1, 1).isin(*_HOLDOUT_HASH_DIGITS)
    return suggest_categories(examples.filter(is_holdout), examples.filter(~is_holdout))


def _explode_terms() -> Column:
    unigrams = words("element_key")
    bigrams = regexp_extract_all(array_join(unigrams, " "), lit(r"(?=(\S+ \S+))\S+"), 1)
    return explode(array_union(unigrams, bigrams)).alias("term")


def _argmax(column: str, by: Column) -> Column:
    """Return the value of ``column`` with the highest score, breaking ties by the smallest value."""
    return F.min(struct(-by, column))[column]

"""Entity resolution for series: cluster those that measure the same indicator into a single catalogue.

There is no pairwise comparison. Each series generates match keys, such as its normalized name or a sequence of its
values, and all series that share a reliable key are linked. Key reliability is estimated from the facts, unsupervised:

* Values. True duplicates share values in the same year, while chance matches are just as likely at a one-year
  offset. Comparing the two counts estimates the false discovery rate for each key type and digit count.
  This rate grows with the size of the warehouse, so the digit threshold adapts automatically.
* Names. A name is reliable if the sources that use it mostly agree on its values, which rules out names like "Total".
  When few years overlap, names with the same word count provide a prior. A name whose sources mostly disagree is
  generic, and its series can only be linked by a sequence of values, not by a single value.

A match key links series only if it occurs in more than one source.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    btrim,
    coalesce,
    concat,
    count_distinct,
    inline,
    lag,
    lead,
    least,
    lit,
    lower,
    size,
    sort_array,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from yearbook.analytics.series import LABEL_COLUMNS
from yearbook.functions.text import fold, words
from yearbook.operators.components import with_component
from yearbook.operators.skew import lookup_join
from yearbook.storage.folders import ScratchDirectory, materialize
from yearbook.storage.places import (
    ROW_LOCATION_COL,
    materialize_with_row_location,
    with_membership_flags,
)

_MAX_DIGITS = 20
_MAX_WORDS = 8
# Weight, in comparisons, of the prior agreement rate from names with the same word count.
_PRIOR_COMPARISONS = 2
# Minimum number of comparisons before low agreement marks a name as generic.
_MIN_INFORMATIVE_COMPARISONS = 10
_NAME_MATCH_KEY = ["wording", "measure"]


def match_indicators(
    points: DataFrame, max_chance_rate: float = 0.05, min_agreement: float = 0.5
) -> DataFrame:
    """Return one row per series with its indicator's id, most frequent name, series count and source count."""
    points = materialize(
        points.select(
            "series_key", *LABEL_COLUMNS, "data_year", "data_value"
        ).withColumns(_normalized_name_and_unit())
    )
    series = materialize(
        points.select("series_key", *LABEL_COLUMNS, *_NAME_MATCH_KEY).distinct()
    )
    name_stats = materialize(_agreement_by_name(points))
    edges = _build_value_edges(
        _with_generic_names(points, name_stats, min_agreement), max_chance_rate
    )
    edges = edges.union(_build_name_edges(series, name_stats, min_agreement))
    members = materialize(
        with_component(series.drop(*_NAME_MATCH_KEY), "series_key", edges)
    )

    name_stats = members.groupBy("component", "element_name").count()
    most_common_name = F.min(struct(-F.col("count"), "element_name"))["element_name"]
    sizes = members.groupBy("component").agg(
        lower(F.hex(F.min("series_key"))).alias("indicator_id"),
        F.count("*").alias("series_count"),
        count_distinct("source_ref").alias("source_count"),
    )
    indicators = (
        name_stats.groupBy("component")
        .agg(most_common_name.alias("indicator_name"))
        .join(sizes, "component")
    )
    return lookup_join(members, indicators, "component").select(
        *LABEL_COLUMNS, "indicator_id", "indicator_name", "series_count", "source_count"
    )


def _normalized_name_and_unit() -> dict[str, Column]:
    """Normalize names to ignore word order and punctuation, and units to drop qualifiers such as "a year"."""
    name_tokens = words(fold("element_name"))
    return {
        "wording": array_join(sort_array(name_tokens), " "),
        "word_count": least(size(name_tokens), lit(_MAX_WORDS)),
        "measure": coalesce(substring_index(fold("unit"), " ", 1), lit("")),
        "topic": fold("category"),
    }


def _build_value_match_keys(points: DataFrame) -> DataFrame:
    """Build match keys from each point's value and the value sequences starting at it, with varying context columns."""
    value = F.col("data_value")
    by_year = Window.partitionBy("series_key").orderBy("data_year")
    # Exclude consecutive repeated values: they would match themselves in the next year and count as chance matches.
    is_changing = ~value.eqNullSafe(lag(value).over(by_year)) & ~value.eqNullSafe(
        lead(value).over(by_year)
    )
    informative = (
        points.filter(value != 0).withColumn("moves", is_changing).filter("moves")
    )
    sequences = informative.withColumns(
        {f"figure_{offset}": lead(value, offset).over(by_year) for offset in range(3)}
    )

    def build_match_key(kind: str, length: int, *context_cols: str) -> Column:
        value_cols = [F.col(f"figure_{offset}") for offset in range(length)]
        digits = concat(
            *(
                btrim(translate(col.cast("string"), "-.", ""), lit("0"))
                for col in value_cols
            )
        )
        return struct(
            lit(kind).alias("kind"),
            when(
                value_cols[-1].isNotNull(), least(F.length(digits), lit(_MAX_DIGITS))
            ).alias("digits"),
            xxhash64(*context_cols, *value_cols).alias("clue"),
            (lit(length > 1) | ~F.col("is_generic")).alias("may_link"),
        )

    keys = array(
        build_match_key("name and figure", 1, "wording"),
        build_match_key("unit and figure", 1, "topic", "measure"),
        build_match_key("unit and two figures", 2, "topic", "measure"),
        build_match_key("three figures", 3),
    )
    return sequences.select(
        "series_key", "source_ref", "data_year", inline(keys)
    ).filter(F.col("digits").isNotNull())


def _build_value_edges(points: DataFrame, max_chance_rate: float) -> DataFrame:
    match_keys = materialize_with_row_location(
        _build_value_match_keys(points), ScratchDirectory(points.sparkSession)
    )
    key_cols = ["clue", "kind", "digits"]
    count = F.col("count")
    by_year = Window.partitionBy(*key_cols).orderBy("data_year")
    next_year_count = F.sum(count).over(by_year.rangeBetween(1, 1))
    key_counts = (
        match_keys.groupBy(*key_cols, "data_year")
        .count()
        .withColumn("next_years_holders", next_year_count)
    )
    repeated_keys = materialize(
        key_counts.filter((count > 1) | F.col("next_years_holders").isNotNull())
    )

    # Add-one smoothing, so that a (kind, digits) group needs a reasonable number of matches to count as reliable.
    chance_pairs = (
        coalesce(F.sum(count.cast("double") * F.col("next_years_holders")), lit(0)) + 1
    )
    same_year_pairs = F.sum(count.cast("double") * (count - 1))
    reliability = repeated_keys.groupBy("kind", "digits").agg(
        (chance_pairs <= same_year_pairs * max_chance_rate).alias("trusted")
    )
    # Small enough to broadcast: one row per key type.
    thresholds = broadcast(
        reliability.filter("trusted")
        .groupBy("kind")
        .agg(F.min("digits").alias("min_digits"))
    )
    join_keys = [*key_cols, "data_year"]
    is_shared = (count > 1) & (F.col("digits") >= F.col("min_digits"))
    shared_keys = materialize(
        repeated_keys.join(thresholds, "kind").filter(is_shared).select(*join_keys)
    )
    # Look up the shared keys only once, keeping the series and source columns out of the join.
    row_locations = lookup_join(
        match_keys.filter("may_link").select(*join_keys, ROW_LOCATION_COL),
        shared_keys,
        join_keys,
        "left_semi",
    )
    candidates = (
        with_membership_flags(match_keys, is_shared=row_locations)
        .filter("is_shared")
        .select("series_key", "source_ref", *join_keys)
    )
    return _build_star_edges(materialize(candidates), join_keys)


def _agreement_by_name(points: DataFrame) -> DataFrame:
    """Count the value comparisons (``compared``) and agreements (``agreed``) for each name."""
    value_count = F.col("count").cast("double")
    total_count = F.sum("count")
    # A year with n observations contributes n - 1 comparisons, at the pairwise agreement rate of those observations.
    return (
        points.filter(F.col("data_value") != 0)
        .groupBy(*_NAME_MATCH_KEY, "word_count", "data_year", "data_value")
        .count()
        .groupBy(*_NAME_MATCH_KEY, "word_count", "data_year")
        .agg(
            (total_count - 1).alias("compared"),
            (F.sum(value_count * (value_count - 1)) / total_count).alias("agreed"),
        )
        .groupBy(*_NAME_MATCH_KEY, "word_count")
        .agg(F.sum("compared").alias("compared"), F.sum("agreed").alias("agreed"))
    )


def _with_generic_names(
    points: DataFrame, name_stats: DataFrame, min_agreement: float
) -> DataFrame:
    comparisons = F.sum("compared")
    is_generic = (comparisons >= _MIN_INFORMATIVE_COMPARISONS) & (
        F.sum("agreed") < min_agreement * comparisons
    )
    name_flags = name_stats.groupBy("wording").agg(is_generic.alias("is_generic"))
    # Materialize the generic names, or Spark shuffles all points before discovering that this side is small.
    generic_names = materialize(name_flags.filter("is_generic"))
    return lookup_join(points, generic_names, "wording", "left").fillna(
        {"is_generic": False}
    )


def _build_name_edges(
    series: DataFrame, name_stats: DataFrame, min_agreement: float
) -> DataFrame:
    # Small enough to broadcast: one row per word count.
    priors = broadcast(
        name_stats.groupBy("word_count").agg(
            (F.sum("agreed") / (F.sum("compared") + 1)).alias("prior")
        )
    )
    agreement = (F.col("agreed") + F.col("prior") * _PRIOR_COMPARISONS) / (
        F.col("compared") + _PRIOR_COMPARISONS
    )
    reliable_names = name_stats.join(priors, "word_count").filter(
        agreement >= min_agreement
    )
    candidates = lookup_join(
        series.select("series_key", "source_ref", *_NAME_MATCH_KEY),
        reliable_names,
        _NAME_MATCH_KEY,
        "left_semi",
    )
    return _build_star_edges(materialize(candidates), _NAME_MATCH_KEY)


def _build_star_edges(candidates: DataFrame, key_cols: list[str]) -> DataFrame:
    """Link each series to the smallest ``series_key`` sharing its match key, if that key spans multiple sources."""
    source_hash = xxhash64("source_ref")
    hubs = candidates.groupBy(*key_cols).agg(
        F.min("series_key").alias("first_key"),
        (F.min(source_hash) < F.max(source_hash)).alias("is_shared"),
    )
    return lookup_join(candidates, hubs.filter("is_shared"), key_cols).select(
        "series_key", "first_key"
    )

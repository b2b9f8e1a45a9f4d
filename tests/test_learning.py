import hashlib
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from tests.awkward_tables import make_stored_fact, create_input_df
from tests.comparing import collect_sorted_rows
from tests.row_by_row import fold, table
from yearbook.analytics.series import LABEL_COLUMNS, build_series_points
from yearbook.learning.categories import suggest_categories
from yearbook.learning.matching import match_indicators
from yearbook.learning.shapes import cluster_shapes
from yearbook.queries import catalogue, trends


def create_points_df(spark, series):
    """Build a DataFrame of series points from (source, name, unit, first_year, values) tuples."""
    facts = [
        {
            "source_ref": source,
            "element_name": name,
            "unit": unit,
            "data_year": year,
            "data_value": Decimal(value),
        }
        for source, name, unit, first_year, values in series
        for year, value in enumerate(values, first_year)
    ]
    rows = [make_stored_fact(i, **fact) for i, fact in enumerate(facts)]
    return build_series_points(create_input_df(spark, "stored_facts", rows), 2026)


@pytest.mark.parametrize("tables", ["sample_tables", "large_tables"], indirect=True)
def test_six_shape_clusters_explain_most_variance(spark, tables):
    series = defaultdict(dict)
    for point in (
        trends.trend_series(spark, tables).dropna(subset="data_value").collect()
    ):
        series[tuple(point[label] for label in LABEL_COLUMNS)][point.data_year] = float(
            point.data_value
        )
    recent_values = {
        labels: [values.get(year) for year in range(2019, 2024)]
        for labels, values in series.items()
    }
    rows = trends.cluster_series_shapes(spark, tables).collect()
    assert {row[:4] for row in rows} == {
        key
        for key, window in recent_values.items()
        if None not in window and len(set(window)) > 1
    }

    values = np.array([recent_values[row[:4]] for row in rows])
    z_scores = (values - values.mean(axis=1, keepdims=True)) / values.std(
        axis=1, keepdims=True
    )
    cluster_ids = np.array([row.cluster_id for row in rows])
    distances = np.array(
        [
            np.linalg.norm(z_scores - z_scores[cluster_ids == i].mean(axis=0), axis=1)
            for i in range(6)
        ]
    )
    assigned_distances = distances[cluster_ids, np.arange(len(rows))]
    assert np.allclose(assigned_distances, [row.distance for row in rows])
    assert np.mean(distances.argmin(axis=0) == cluster_ids) >= 0.95
    assert (assigned_distances**2).sum() <= 0.35 * (
        (z_scores - z_scores.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_shapes_than_clusters(spark, count):
    series = [
        ("a", f"Rise {step}", None, 2020, [step, 2 * step, 3 * step])
        for step in range(1, count + 1)
    ]
    clustered_df = cluster_shapes(
        create_points_df(spark, [*series, ("a", "Flat", None, 2020, [4, 4, 4])]),
        range(2020, 2023),
    )
    assert [row.distance for row in clustered_df.collect()] == pytest.approx(
        [0] * count
    )


@pytest.mark.parametrize(
    ("tables", "bound"),
    [("sample_tables", 0.7), ("large_tables", 0.4)],
    indirect=["tables"],
)
def test_suggestions_for_held_out_names_beat_majority_class_baseline(
    spark, tables, bound
):
    counts_by_name = defaultdict(Counter)
    for fact in table(tables, "stored_facts"):
        counts_by_name[fold(fact["element_name"])][fold(fact["category"])] += 1
    labels = {
        name: max(sorted(category_counts), key=category_counts.get)
        for name, category_counts in counts_by_name.items()
    }
    held_out = {
        name: label
        for name, label in labels.items()
        if hashlib.sha256(name.encode()).hexdigest()[0] in "012"
    }
    [(majority_class, _)] = Counter(
        labels[name] for name in labels.keys() - held_out
    ).most_common(1)

    rows = catalogue.suggest_categories(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(held_out.items())
    error_count = sum(row.actual_category != row.suggested_category for row in rows)
    assert error_count <= bound * sum(
        label != majority_class for label in held_out.values()
    )


def test_informative_token_outweighs_common_tokens_and_unknown_names_get_majority_class(
    spark,
):
    examples = [
        (f"number of {noun}", "health")
        for noun in ("beds", "nurses", "clinics", "births")
    ]
    examples += [
        (name, "farming")
        for name in ("number of goats", "goats sold", "number of barns")
    ]
    names_df = spark.createDataFrame(
        [("number of young goats",), ("???",), ("",)], "element_key string"
    )
    suggestions_df = suggest_categories(
        names_df,
        spark.createDataFrame(examples, "element_key string, actual_category string"),
    )
    assert collect_sorted_rows(suggestions_df) == [
        ("", "health"),
        ("???", "health"),
        ("number of young goats", "farming"),
    ]


def test_matches_reworded_duplicates_but_not_unrelated_series_with_same_name(spark):
    rng, series, ground_truth = random.Random(11), [], {}
    for i in range(60):
        values = [rng.randrange(100, 1_000) for _ in range(8)]
        name = f"Number of ward beds in district {i}"
        variants = [
            ("office", name, "beds", 2015, values),
            (
                "portal",
                f"District {i}: in ward beds, number of",
                "beds a year",
                2018,
                values[3:],
            ),
            ("press", f"Hospital capacity no. {i}", "units", 2016, [*values[1:6], 1]),
            (
                "archive",
                name.upper(),
                "beds",
                2001,
                [rng.randrange(100, 1_000) for _ in range(3)],
            ),
        ]
        unrelated_series = (
            f"town {i}",
            "Total",
            "beds",
            2015,
            [rng.randrange(1, 30) for _ in range(8)],
        )
        series += [*variants, unrelated_series]
        ground_truth |= {variant[:2]: i for variant in variants} | {
            unrelated_series[:2]: -1 - i
        }

    rows = match_indicators(create_points_df(spark, series)).collect()
    id_pairs = {
        (row.indicator_id, ground_truth[row.source_ref, row.element_name])
        for row in rows
    }
    assert len(rows) == len(series)
    assert (
        len(id_pairs)
        == len({row.indicator_id for row in rows})
        == len(set(ground_truth.values()))
    )
    assert {(row.series_count, row.source_count) for row in rows} == {(1, 1), (4, 4)}


def test_does_not_match_on_generic_names_or_within_a_source(spark):
    rng, series = random.Random(5), []

    def generate_values(count):
        return [rng.randrange(1_001, 9_999, 2) for _ in range(count)]

    for i in range(40):
        cross_source_values, same_source_values = generate_values(6), generate_values(6)
        series += [
            (source, f"Ward beds in district {i}", "beds", 2015, cross_source_values)
            for source in ("office", "portal")
        ]
        series += [
            ("annex", f"{name} of area {i}", "t", 2015, same_source_values)
            for name in ("Rice grown", "Rice sold")
        ]
        series.append(
            (
                f"town {i}",
                "Subtotal",
                "beds",
                2015,
                [*generate_values(5), 1_201 + 2 * (i // 4)],
            )
        )
    group_sizes_df = (
        match_indicators(create_points_df(spark, series))
        .selectExpr("left(element_name, 4)", "series_count")
        .distinct()
    )
    assert collect_sorted_rows(group_sizes_df) == [
        ("Rice", 1),
        ("Subt", 1),
        ("Ward", 2),
    ]


def test_catalogue_contains_each_series_exactly_once(spark, tables):
    series_df = trends.trend_series(spark, tables).select(*LABEL_COLUMNS).distinct()
    assert collect_sorted_rows(
        catalogue.match_indicators_across_sources(spark, tables), *LABEL_COLUMNS
    ) == collect_sorted_rows(series_df)

"""Test ML and approximate algorithms against brute-force search and held-out data."""

import itertools

import numpy as np
import pandas as pd
import pytest

from gridprep.model import HOURS, REGION_YEAR_HOUR, SITE_KEYS, profiles
from gridprep.model.price_model import predict_prices, with_grid_features
from gridprep.operators.learning.breaks import classify, natural_breaks
from gridprep.operators.learning.kmeans import kmeans
from gridprep.operators.learning.neighbours import nearest_neighbours
from gridprep.operators.learning.regression import fit_per_group
from gridprep.plans.learning import jobs
from gridprep.sources.store import Store
from gridprep.sources.stored import StoredPackage
from tests.support import make_altered_package, create_df, select, to_tuples


def squared_distances(points, others):
    return np.array([((others - point) ** 2).sum(axis=1) for point in points])


def factor_matrix(package_dir):
    factors = select(
        package_dir, "SELECT * FROM clean_capfactorvre WHERE hour BETWEEN 1 AND 168"
    )
    return factors.pivot(index=SITE_KEYS, columns="hour", values="value").reindex(
        columns=HOURS
    )


def compute_min_recall(actual, package_dir):
    """Validate the similar-profiles output and return the minimum recall across technologies."""
    matrix = factor_matrix(package_dir)
    matrix = matrix.T.fillna(matrix.mean(axis=1)).T
    by_site = dict(iter(actual.sort_values("position").groupby(SITE_KEYS)))
    hits = {}
    for tech, tech_profiles in matrix.groupby("tech"):
        distances = np.sqrt(
            squared_distances(tech_profiles.to_numpy(), tech_profiles.to_numpy())
        )
        for site, row in zip(tech_profiles.index, distances):
            exact_distances = dict(zip(tech_profiles.index, row))
            del exact_distances[site]
            neighbours = to_tuples(
                by_site[site], "distance", "other_region", "other_step"
            )
            assert by_site[site]["position"].tolist() == [1, 2, 3, 4, 5]
            assert neighbours == sorted(set(neighbours))
            for distance, region, step in neighbours:
                assert distance == pytest.approx(
                    exact_distances[region, tech, step], abs=1e-12
                )
                hits.setdefault(tech, []).append(
                    distance <= sorted(exact_distances.values())[4] + 1e-9
                )
    assert sum(map(len, hits.values())) == len(actual)
    return min(map(np.mean, hits.values()))


@pytest.mark.parametrize("package", ["small", "awkward"])
def test_similar_profiles_meet_recall_threshold_per_technology(spark, request, package):
    package_dir = request.getfixturevalue(package)
    assert (
        compute_min_recall(
            jobs.similar_profiles(spark, package_dir).toPandas(), package_dir
        )
        >= 0.95
    )


def test_similar_profiles_meet_recall_threshold_with_many_leaves(spark, small):
    factors = StoredPackage(spark, small).daily("capfactorvre")
    assert (
        compute_min_recall(
            profiles.similar_profiles(factors, leaf_points=80).toPandas(), small
        )
        >= 0.93
    )


def test_nearest_neighbours_handles_duplicate_vectors_and_small_groups(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 4))
    vectors[::2] = 0
    rows = [(1, i, vector) for i, vector in enumerate(vectors.tolist())]
    rows += [(2, 0, [0.0] * 4), (2, 1, [1.0] * 4), (3, 0, [0.0] * 4)]
    points = create_df(spark, "kind long, id long, vector array<double>", rows)
    actual = nearest_neighbours(points, "kind", ["id"], 5, leaf_points=100).toPandas()
    assert actual.groupby("kind").size().to_dict() == {1: 3000, 2: 2}
    assert actual.query("kind == 1 and id % 2 == 0")["distance"].max() == 0


def best_of_ten_kmeans(points, k):
    errors = []
    for seed in range(10):
        rng = np.random.default_rng(seed)
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            sq_dists = squared_distances(centroids, points).min(axis=0)
            centroids = np.vstack(
                [
                    centroids,
                    points[rng.choice(len(points), p=sq_dists / sq_dists.sum())],
                ]
            )
        for _ in range(100):
            labels = squared_distances(centroids, points).argmin(axis=0)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        errors.append(squared_distances(centroids, points).min(axis=0).sum())
    return min(errors)


@pytest.mark.parametrize("package", ["tiny", "small", "awkward"])
def test_representative_days_error_is_close_to_kmeans_with_restarts(
    spark, request, package, tmp_path
):
    package_dir = request.getfixturevalue(package)
    expected = select(
        package_dir,
        """SELECT region, 1 + floor((hour - 1) / 24) AS day, max(value) AS peak_load,
                  list(value ORDER BY hour) AS loads
           FROM clean_baseload GROUP BY ALL
           HAVING count(*) = 24 AND min(value) >= 0 AND max(value) > 0 ORDER BY region, day""",
    )
    shapes = np.stack(expected["loads"]) / expected[["peak_load"]].to_numpy()
    days = (
        jobs.representative_days(spark, package_dir, tmp_path)
        .orderBy("region", "day")
        .toPandas()
    )
    np.testing.assert_array_equal(days.iloc[:, :3], expected.iloc[:, :3])

    centroids = pd.DataFrame(shapes).groupby(days["cluster"]).mean()
    assigned_dists = np.linalg.norm(shapes - centroids.loc[days["cluster"]], axis=1)
    assert set(centroids.index) <= set(range(1, 9))
    assert days["weight"].equals(days.groupby("cluster")["day"].transform("size"))
    np.testing.assert_allclose(days["distance"], assigned_dists, atol=1e-12)
    min_sq_dists = squared_distances(centroids.to_numpy(), shapes).min(axis=0)
    assert np.mean(assigned_dists**2 <= min_sq_dists + 1e-12) >= 0.95
    assert (assigned_dists**2).sum() <= 1.1 * best_of_ten_kmeans(shapes, 8)

    written = Store(spark, tmp_path).read("shapes").orderBy("cluster").toPandas()
    np.testing.assert_allclose(np.stack(written["shape"]), centroids)
    assert written["weight"].sum() == len(days)


def test_kmeans_preserves_rare_cluster_across_summary_rounds(spark):
    rng = np.random.default_rng(0)
    vectors = np.vstack([rng.normal(size=(3000, 3)), rng.normal(500, size=(2, 3))])
    points = create_df(
        spark, "vector array<double>", [(v,) for v in vectors.tolist()]
    ).repartition(12)
    _, clusters = kmeans(points, 2, summary_points=64)
    assert sorted(row.weight for row in clusters.collect()) == [2, 3000]


def test_kmeans_caps_cluster_count_at_distinct_points(spark):
    points = create_df(
        spark, "vector array<double>", [([0.0, 1.0],), ([1.0, 1.0],)] * 10
    )
    assert [row.weight for row in kmeans(points, 8)[1].collect()] == [10, 10]


def min_clustering_error(values, k):
    values = np.sort(values)
    best = [0.0] + [np.inf] * len(values)
    errors = {
        span: values[slice(*span)].var() * (span[1] - span[0])
        for span in itertools.combinations(range(len(values) + 1), 2)
    }
    for _ in range(k):
        best = [0.0] + [
            min(best[start] + errors[start, end] for start in range(end))
            for end in range(1, len(values) + 1)
        ]
    return best[-1]


def assert_near_optimal_classes(values, grades, means):
    bounds = values.groupby(grades).agg(["min", "max"])
    assert bounds.index.tolist() == list(range(1, min(5, values.nunique()) + 1))
    assert (bounds["min"].to_numpy()[:-1] > bounds["max"].to_numpy()[1:]).all()
    np.testing.assert_allclose(
        means, values.groupby(grades).transform("mean"), atol=1e-15
    )
    assert ((values - means) ** 2).sum() <= 1.02 * min_clustering_error(
        values, 5
    ) + 1e-12


def test_resource_classes_are_nearly_optimal(spark, small, tmp_path):
    sites = jobs.resource_classes(spark, small, tmp_path).orderBy(*SITE_KEYS).toPandas()
    query = """SELECT region, tech, step, avg(value)
               FROM clean_capfactorvre GROUP BY ALL ORDER BY ALL"""
    np.testing.assert_allclose(sites.iloc[:, :4], select(small, query), rtol=1e-12)
    for _, group_df in sites.groupby("tech"):
        assert_near_optimal_classes(
            group_df["mean_factor"], group_df["grade"], group_df["class_factor"]
        )
    written = (
        Store(spark, tmp_path).read("boundaries").orderBy("tech", "grade").toPandas()
    )
    assert (
        written["low"].tolist()
        == sites.groupby(["tech", "grade"])["mean_factor"].min().tolist()
    )


def test_natural_breaks_handles_extreme_outliers_and_low_cardinality(spark):
    inliers = np.random.default_rng(0).beta(2, 5, 150).tolist()
    groups = [
        [*inliers, 1e6, 1e13],
        [0.3] * 9,
        [0.1, 0.1, 0.1 + 1e-12, 5.0],
        [1, 2, 3, 4, 5.5, 1e9],
    ]
    rows = [
        (group, float(value))
        for group, members in enumerate(groups)
        for value in members
    ]
    df = create_df(spark, "kind long, value double", rows)
    classified = classify(
        df, natural_breaks(df, "kind", "value", 5), "kind", "value"
    ).toPandas()
    assert len(classified) == len(rows)
    for _, group_df in classified.groupby("kind"):
        assert_near_optimal_classes(
            group_df["value"], group_df["grade"], group_df["mean"]
        )


def test_regression_is_robust_to_outliers_and_null_features(spark):
    rows = [(1, float(x), None, 3.0 + 2 * x + 500 * (x % 17 == 0)) for x in range(100)]
    points = create_df(
        spark, "key long, x double, z double, y double", [*rows, (2, 1.0, 1.0, 7.0)]
    )
    linear_fit, single_row_fit = (
        fit_per_group(points, ["key"], ["x", "z"], "y").orderBy("key").collect()
    )
    assert linear_fit.slopes == pytest.approx([2, 0], abs=0.01)
    assert (single_row_fit.intercept, single_row_fit.slopes) == (7, [0, 0])


@pytest.fixture(scope="module")
def predicted_prices(spark, small, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("prices")
    return (
        output_dir,
        jobs.price_model(spark, small, output_dir)
        .orderBy(*REGION_YEAR_HOUR)
        .toPandas(),
    )


def test_price_model_beats_mean_baseline_on_held_out_hours(small, predicted_prices):
    _, predictions = predicted_prices
    expected = select(
        small,
        """SELECT *, avg(value) FILTER (hour <= 120) OVER (PARTITION BY region, year) AS baseline
           FROM clean_baseelecprice QUALIFY hour > 120 AND baseline IS NOT NULL ORDER BY ALL""",
    )
    np.testing.assert_allclose(predictions.iloc[:, :5], expected, rtol=1e-12)
    assert np.isfinite(predictions["predicted"]).all()
    mae = (
        predictions[["predicted", "baseline"]]
        .sub(predictions["actual"], axis=0)
        .abs()
        .mean()
    )
    assert mae["predicted"] <= 0.5 * mae["baseline"]


def test_held_out_prices_do_not_leak_into_predictions(
    spark, small, predicted_prices, tmp_path
):
    raised_expr = "price_wt + (hour > 120)::INT * 99 AS price_wt"
    altered_package = make_altered_package(
        small, tmp_path, "baseelecprice", raised_expr
    )
    predictions = (
        jobs.price_model(spark, altered_package)
        .orderBy("region", "year", "hour")
        .toPandas()
    )
    np.testing.assert_allclose(
        predictions["predicted"], predicted_prices[1]["predicted"], atol=1e-7
    )


def test_saved_price_model_scores_hours_without_prices(spark, small, predicted_prices):
    output_dir, predictions = predicted_prices
    stored = StoredPackage(spark, small)
    inputs = (
        stored.daily("baseload"),
        stored.daily("capfactorvre"),
        stored.clean("supplycurve"),
    )
    one_day = create_df(spark, "region long, year long, day long", [(1, 2030, 6)])
    features = with_grid_features(one_day, *inputs)
    scored = predict_prices(Store(spark, output_dir).read("model"), features).toPandas()
    joined = predictions.merge(scored, on=["region", "year", "hour"])
    assert len(scored) == 24 and len(joined) > 0
    np.testing.assert_allclose(joined["predicted_x"], joined["predicted_y"])


@pytest.fixture(scope="module")
def estimated_factors(spark, tiny, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("factors")
    estimates = jobs.impute_capacity_factors(spark, tiny, output_dir)
    return output_dir, estimates.orderBy(*SITE_KEYS, "hour").toPandas()


def test_imputation_beats_mean_baseline_on_held_out_factors(tiny, estimated_factors):
    _, estimates = estimated_factors
    cells = factor_matrix(tiny).stack(future_stack=True).rename("actual").reset_index()
    cells["actual"] = cells["actual"].where(cells["actual"].between(0, 1))
    cells["visible"] = cells["actual"].mask(
        cells.eval("(region + step + hour) % 20 == 0")
    )
    cells["baseline"] = cells.groupby(SITE_KEYS)["visible"].transform("mean")
    expected = cells[cells["visible"].isna() & cells["baseline"].notna()].drop(
        columns="visible"
    )
    np.testing.assert_allclose(estimates.iloc[:, :6], expected, rtol=1e-12)

    assert estimates["estimate"].between(0, 1).all()
    rmse = (
        estimates[["estimate", "baseline"]]
        .sub(estimates["actual"], axis=0)
        .pow(2)
        .mean()
        ** 0.5
    )
    assert rmse["estimate"] <= 0.25 * rmse["baseline"]


def test_held_out_factors_do_not_leak_into_estimates(
    spark, tiny, estimated_factors, tmp_path
):
    flipped_expr = "if((region + step + hour) % 20 = 0, 1 - capfactorvre, capfactorvre) AS capfactorvre"
    altered_package = make_altered_package(tiny, tmp_path, "capfactorvre", flipped_expr)
    estimates = (
        jobs.impute_capacity_factors(spark, altered_package)
        .orderBy(*SITE_KEYS, "hour")
        .toPandas()
    )
    np.testing.assert_allclose(
        estimates["estimate"], estimated_factors[1]["estimate"], atol=1e-9
    )


def test_imputed_profiles_preserve_valid_observed_factors(
    spark, tiny, estimated_factors
):
    written = (
        Store(spark, estimated_factors[0])
        .read("profiles")
        .orderBy(*SITE_KEYS, "hour")
        .toPandas()
    )
    observed = factor_matrix(tiny).stack(future_stack=True)
    assert written["estimated"].tolist() == (~observed.between(0, 1)).tolist()
    non_imputed = written.query("not estimated")["capfactorvre"]
    assert non_imputed.tolist() == observed[observed.between(0, 1)].tolist()
    assert written["capfactorvre"].between(0, 1).all()

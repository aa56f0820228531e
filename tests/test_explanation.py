"""Compare permutation importance and partial dependence with brute-force references."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from pedalcast.models.leaf_masks import LeafMasks, Split, TreeScorer
from pedalcast.plans import explanation
from tests import brute_force
from tests.brute_force import counts, deviance
from tests.support import collect_by_key


def assert_exact_curves(curves, predict, rows):
    for feature, curve in curves.groupby("feature"):
        curve = curve.sort_values("point_no")
        values = curve["level" if feature == "holiday" else "x"]
        if feature != "holiday":
            grid = np.linspace(rows[feature].min(), rows[feature].max(), 101)
            assert values.to_numpy() == approx(grid)
        expected = [predict(rows.assign(**{feature: value})).mean() for value in values]
        assert curve["mean_prediction"].to_numpy() == approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    ("model", "query"),
    [
        ("glm", explanation.glm_permutation_importance),
        ("trees", explanation.tree_permutation_importance),
    ],
)
def test_importances_approximate_mean_of_repeated_permutations(
    spark, data_dir, model, query
):
    rows = brute_force.samples(data_dir)[1]
    predict = brute_force.load_predictors(data_dir)[model]
    y, rng = counts(rows), np.random.default_rng(0)
    expected_base_deviance = deviance(y, predict(rows))
    ranking = sorted(
        query(spark, data_dir).collect(), key=lambda r: (-r.importance, r.feature)
    )
    assert [row["rank"] for row in ranking] == list(range(1, 13))
    for feature, base_deviance, importance, _ in ranking:
        permutations = (
            rows.assign(**{feature: rng.permutation(rows[feature])}) for _ in range(40)
        )
        deviance_increases = [
            deviance(y, predict(permuted)) - expected_base_deviance
            for permuted in permutations
        ]
        assert base_deviance == approx(expected_base_deviance)
        assert abs(importance - np.mean(deviance_increases)) <= 1.6 * np.std(
            deviance_increases
        ), feature


@pytest.mark.parametrize(
    ("model", "query", "n_curves"),
    [
        ("glm", explanation.glm_partial_dependence, 11),
        ("trees", explanation.tree_partial_dependence, 6),
    ],
)
def test_partial_dependence_matches_reference(spark, data_dir, model, query, n_curves):
    curves = query(spark, data_dir).toPandas()
    assert len(curves) == 101 * n_curves
    predict = brute_force.load_predictors(data_dir)[model]
    assert_exact_curves(curves, predict, brute_force.samples(data_dir)[1])


def test_top_features_partial_dependence_matches_reference(spark, data_dir):
    curves = explanation.top_features_dependence(spark, data_dir).toPandas()
    ranking = (
        explanation.tree_permutation_importance(spark, data_dir)
        .where("rank <= 5")
        .toPandas()
    )
    assert set(zip(curves.feature, curves["rank"])) == set(
        zip(ranking.feature, ranking["rank"])
    )
    predict = brute_force.load_predictors(data_dir)["trees"]
    assert_exact_curves(curves, predict, brute_force.samples(data_dir)[1])


def test_holiday_ranking_breaks_ties_by_level(spark, data_dir):
    train, holdout = brute_force.samples(data_dir)
    levels = sorted(pd.concat([train, holdout]).holiday.dropna().unique())
    actual = collect_by_key(
        explanation.holiday_partial_dependence(spark, data_dir), "model", "rank"
    )
    assert len(actual) == 2 * len(levels)
    for model, predict in brute_force.load_predictors(data_dir).items():
        means = {
            level: predict(holdout.assign(holiday=level)).mean() for level in levels
        }
        for rank, level in enumerate(
            sorted(levels, key=lambda level: -means[level]), 1
        ):
            assert actual[model, rank][1:4] == (
                level,
                len(holdout),
                approx(means[level]),
            )


def test_swapped_scores_look_up_only_changed_leaves(monkeypatch):
    trees = [
        {
            1: Split(k, 0.5, True),
            2: Split(k + 1, 0.3, False),
            3: 1.0 + k,
            4: -2.0,
            5: 0.1 * k,
        }
        for k in range(6)
    ]
    original_rows, donor_rows = np.random.default_rng(0).choice(
        [0.2, 0.4, 0.6, np.nan], (2, 200, 8)
    )
    scorer = TreeScorer(trees)
    swaps = [[], [7], [0], [1, 2], [2], [3], [4], [5, 6]]
    expected = [
        scorer.scores(np.where(np.isin(range(8), swap), donor_rows, original_rows))
        for swap in swaps
    ]
    lookup_sizes = []
    original_word_values = LeafMasks.word_values

    def spy_word_values(self, masks, *args):
        lookup_sizes.append(masks.size)
        return original_word_values(self, masks, *args)

    monkeypatch.setattr(LeafMasks, "word_values", spy_word_values)
    scores = scorer.swapped_scores(original_rows, donor_rows, swaps).T
    assert (
        scores == approx(np.array(expected), rel=1e-12)
        and (scores[0] == scores[1]).all()
    )
    assert sum(lookup_sizes) < 3 * len(original_rows) * len(trees)

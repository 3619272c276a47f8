import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from onwing.llm import queries
from onwing.llm.additive_model import AdditiveModel, BoostingParams
from onwing.llm.quality import score_quality, train_quality_model
from onwing.llm.quality_features import FEATURES, measure
from tests.llm.support import generate_text, table, with_conflicting_columns

LABELS = "doc_id bigint, quality int"


def test_features_match_hand_computed_values():
    empty_features, features = (
        dict(zip(FEATURES, row))
        for row in measure(pa.array(["", "Go go GO now.\n#1 fan"]))
    )
    assert set(empty_features.values()) == {0}
    expected = {
        "n_words": 6,
        "upper_case_share": 3 / 20,
        "symbol_share": 1 / 20,
        "top_word_share": 3 / 6,
    }
    expected |= {
        "distinct_word_share": 4 / 6,
        "doubled_word_share": 2 / 6,
        "finished_line_share": 1 / 2,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def reference_tree_predictions(values, residuals, hessians, params, depth=2):
    """Fit a single-feature tree by exhaustive split search and return each row's Newton step.

    Return None if no split reaches the minimum gain.
    """

    def newton_step(rows):
        return residuals[rows].sum() / (hessians[rows].sum() + params.leaf_penalty)

    def leaf_score(rows):
        return newton_step(rows) * residuals[rows].sum()

    gains = {
        t: leaf_score(values <= t) + leaf_score(values > t) - leaf_score(slice(None))
        for t in np.unique(values)[:-1]
    }
    if not depth or max(gains.values(), default=0) < params.min_gain:
        return None
    threshold = max(gains, key=gains.get)
    steps = np.zeros(len(values))
    for mask in (values <= threshold, values > threshold):
        child_steps = reference_tree_predictions(
            values[mask], residuals[mask], hessians[mask], params, depth - 1
        )
        steps[mask] = newton_step(mask) if child_steps is None else child_steps
    return steps


def test_lookup_tables_match_cyclic_boosting_on_unbinned_rows():
    """Each feature has few enough distinct values that binning is lossless."""
    rng = np.random.default_rng(2)
    params = BoostingParams(n_pairs=0, max_cycles=40)
    features = rng.integers(0, 8, (1500, 3)).astype(float)
    labels = (
        rng.logistic(size=1500) < 2 * np.sin(features[:, 0]) + (features[:, 1] > 4)
    ).astype(float)
    log_odds = np.full(1500, np.log((labels.sum() + 0.5) / (1500 - labels.sum() + 0.5)))
    for values in [*features.T] * params.max_cycles:
        probs = 1 / (1 + np.exp(-log_odds))
        if (
            steps := reference_tree_predictions(
                values, labels - probs, probs * (1 - probs), params
            )
        ) is not None:
            log_odds += params.learning_rate * steps
    actual = AdditiveModel.fit(features, labels, params).probabilities(features)
    assert np.ptp(actual) > 0.5
    np.testing.assert_allclose(actual, 1 / (1 + np.exp(-log_odds)))


def test_pairwise_table_learns_xor_interaction():
    features = np.random.default_rng(0).random((6000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)
    with_pairs, no_pairs = (
        AdditiveModel.fit(features[:4000], labels[:4000], BoostingParams(n_pairs=n))
        for n in (1, 0)
    )
    accuracy = [
        np.mean(model.probabilities(features[4000:]).round() == labels[4000:])
        for model in (with_pairs, no_pairs)
    ]
    assert (1, 3) in with_pairs.tables and accuracy[0] > 0.95 > 0.6 > accuracy[1]


def test_main_effect_tables_recover_known_probabilities():
    rng = np.random.default_rng(1)
    features = rng.random((20_000, 3))
    true_probs = 1 / (
        1 + np.exp(-2 * np.sin(6 * features[:, 0]) - 2 * (features[:, 1] > 0.7))
    )
    model = AdditiveModel.fit(features, (rng.random(20_000) < true_probs).astype(float))
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.03


def test_holdout_accuracy_without_label_leakage(spark, medium_dir, tmp_path):
    scores = (
        queries.quality_scores(spark, medium_dir)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    labels = pd.read_parquet(f"{medium_dir}/labels.parquet").merge(scores)
    holdout = labels[labels.held_out]
    assert (
        scores.score.between(0, 1).all()
        and (holdout.predicted == holdout.quality).mean() > 0.95
    )

    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    flipped_labels = labels.assign(quality=labels.quality ^ labels.held_out)
    flipped_labels[["doc_id", "quality"]].to_parquet(tmp_path / "labels.parquet")
    rerun_scores = (
        queries.quality_scores(spark, tmp_path)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    pd.testing.assert_frame_equal(rerun_scores, scores)


def test_handles_edge_case_rows_and_caps_training_sample(spark, monkeypatch):
    good = [generate_text(40, i) for i in range(100)]
    junk = [f"{'$$$ ' * i}!" for i in range(5, 105)]
    rows = [
        *enumerate(good + junk),
        *[(0, good[0])] * 100,
        (300, None),
        (301, ""),
        (None, generate_text(300_000, 0)),
    ]
    labels = [(i, int(i < 100)) for i in range(200)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (2, 7),
        (999, 0),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    sample_sizes = []
    original_fit = AdditiveModel.fit
    monkeypatch.setattr(
        AdditiveModel,
        "fit",
        lambda x, *args: sample_sizes.append(len(x)) or original_fit(x, *args),
    )
    model = train_quality_model(
        docs, with_conflicting_columns(table(spark, labels, LABELS)), max_rows=80
    )
    scored = score_quality(docs, model).select("doc_id", "score").collect()
    scores = dict(scored)
    assert 50 < sample_sizes[0] <= 80 and len(scored) == len(rows)
    assert (
        scores[0] > 0.8 > 0.2 > scores[150]
        and scores[300] == scores[301]
        and 0 <= scores[None] <= 1
    )


def test_empty_tables(spark):
    model = train_quality_model(table(spark, []), table(spark, [], LABELS))
    assert score_quality(table(spark, []), model).collect() == []
    assert score_quality(table(spark, [(1, "anything")]), model).first().score == 0.5

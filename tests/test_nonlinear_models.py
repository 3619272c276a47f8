"""Test tree, kernel and neural network models: structure on small datasets and accuracy on held-out engines."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from onwing import cluster
from onwing.functions import sql
from onwing.models import forest, passes
from onwing.models.base import Trial
from onwing.models.boosting import GradientBoosting
from onwing.models.catalog import load_model
from onwing.models.data import TrainingSet
from onwing.models.forest import ExtraTrees, RandomForest
from onwing.models.kernel import SupportVectorRegression
from onwing.models.neighbours import NearestNeighbours
from onwing.models.network import Network, MultilayerPerceptron
from onwing.models.passes import conclude_from, sum_over
from onwing.plans import training
from onwing.schema import MODEL_INPUTS
from tests.support import (
    collect_column,
    read_pandas_readings,
    read_json,
    ridge_predictions,
    rmse,
    size_limits,
    standardise,
)

FEATURE_NAMES = ["a", "b", "c", "d", "constant"]
N_ROWS = 1200

# Low-cardinality features make binning lossless, so results can be compared with an exact tree.
_RNG = np.random.default_rng(5)
X = np.column_stack([_RNG.integers(0, 20, (N_ROWS, 4)), np.ones(N_ROWS)]).astype(float)
Y = 30 * np.sin(X[:, 0] / 3) + X[:, 1] * X[:, 2] / 4 + _RNG.normal(size=N_ROWS)
FOLDS = np.arange(N_ROWS) % 3


@pytest.fixture(scope="module")
def rows(spark):
    columns = {
        "reading_id": np.arange(N_ROWS),
        "fold_no": FOLDS,
        "rul": Y,
        **dict(zip(FEATURE_NAMES, X.T)),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def data(rows):
    with TrainingSet(rows, FEATURE_NAMES) as training_set:
        yield training_set


@pytest.fixture(scope="module")
def sharded(spark, rows):
    """Yield the same training set as `data`, split into two shards."""
    with size_limits(spark, task_rows=100, broadcast_rows=3):
        training_set = TrainingSet(rows, FEATURE_NAMES)
    with training_set:
        assert training_set.n_shards == 2
        yield training_set


def unwrap_ensemble(predictor):
    return getattr(predictor, "ensemble", predictor)


def predictions(model, rows):
    return np.array(collect_column(model.transform(rows), "predicted_rul"))


def scale_inputs(data):
    return (X - data.scaler.means) / data.scaler.deviations


def find_best_split(depth, indices, residuals, settings):
    best_gain, best_children = 0.0, None
    for x in (
        X[indices].T
        if len(indices) >= settings.min_split and depth < settings.max_depth
        else ()
    ):
        for threshold in np.unique(x)[:-1]:
            children = indices[x <= threshold], indices[x > threshold]
            gain = residuals[indices].var() * len(indices) - sum(
                residuals[idx].var() * len(idx) for idx in children
            )
            if gain > best_gain and min(map(len, children)) >= settings.min_leaf:
                best_gain, best_children = gain, children
    return best_gain, best_children


def reference_boosting(settings):
    """Return gradient boosting predictions using leaf-wise tree growth and exhaustive split search on the raw data."""
    y_pred = np.full(N_ROWS, Y.mean())
    for _ in range(settings.n_trees):
        residuals, leaves = Y - y_pred, [(0, np.arange(N_ROWS))]
        while len(leaves) < (settings.max_leaves or N_ROWS):
            splits = [find_best_split(*leaf, residuals, settings) for leaf in leaves]
            best = max(range(len(leaves)), key=lambda i: splits[i][0])
            if splits[best][1] is None:
                break
            depth, _ = leaves.pop(best)
            leaves += [(depth + 1, child) for child in splits[best][1]]
        for _, indices in leaves:
            y_pred[indices] += settings.learning_rate * residuals[indices].mean()
    return y_pred


@pytest.mark.parametrize(
    "shape",
    [
        {"max_depth": 3, "min_split": 200, "min_leaf": 60},
        {"max_depth": 5, "max_leaves": 9},
        {"max_depth": 12, "min_split": 300, "min_leaf": 20},
    ],
    ids=["size limits", "best leaf first", "branches that end early"],
)
def test_boosting_matches_reference(data, rows, shape):
    settings = GradientBoosting(n_trees=5, learning_rate=0.5, **shape)
    np.testing.assert_allclose(
        predictions(settings.fit(data), rows), reference_boosting(settings), atol=1e-8
    )


def test_sharded_boosting_matches_single_shard_and_collects_only_splits(
    data, sharded, monkeypatch
):
    settings = GradientBoosting(3, 0.5, max_depth=4, max_leaves=7, row_fraction=0.8)
    collected = []
    monkeypatch.setattr(
        passes,
        "conclude_from",
        lambda *args: collected.append(conclude_from(*args)) or collected[-1],
    )
    monkeypatch.setattr(passes, "sum_over", None)
    trials = [Trial(settings, 0), Trial(settings)]
    for single, multi in zip(
        *(settings.fit_trials(dataset, trials) for dataset in (data, sharded))
    ):
        np.testing.assert_allclose(
            single.predict_array(scale_inputs(data)),
            multi.predict_array(scale_inputs(data)),
        )
    assert (
        len(collected) >= 9
        and max(array.size for splits in collected for array in splits) <= 16
    )


@pytest.mark.parametrize("task_rows", [32768, 200], ids=["one shard", "two shards"])
def test_split_within_bin_requires_exact_thresholds(spark, task_rows):
    class NoBootstrapForest(RandomForest):
        bootstrap = False

    step_df = spark.range(3000).selectExpr(
        "id AS reading_id", "double(id) AS x", "IF(id > 1234, 100, 0) + sin(id) rul"
    )
    with size_limits(spark, task_rows, 3), TrainingSet(
        step_df, ["x"], standardise=False
    ) as dataset:
        stumps = GradientBoosting(1, max_depth=1), GradientBoosting(
            1, max_depth=1, n_bins=None
        )
        predictors = [
            settings.fit(dataset).predictor
            for settings in (*stumps, NoBootstrapForest(1, 1, n_bins=None))
        ]
    binned, *exact = (
        unwrap_ensemble(predictor).trees[0].threshold[0] for predictor in predictors
    )
    assert exact == [1234.5, 1234.5] and 1 < abs(binned - 1234.5) < 100


def test_leaf_limited_trees_compute_leaf_values_from_residuals(data):
    ensemble = (
        GradientBoosting(n_trees=25, max_depth=6, max_leaves=12).fit(data).predictor
    )
    columns = np.ascontiguousarray(scale_inputs(data).T)
    residuals = Y - ensemble.base
    assert len(ensemble.trees) == 25
    for tree in ensemble.trees:
        leaves = tree.route(columns)
        assert len(set(leaves)) == 12 and tree.depth <= 6
        for leaf in set(leaves):
            assert tree.value[leaf] == pytest.approx(
                0.1 * residuals[leaves == leaf].mean()
            )
        residuals = residuals - tree.value[leaves]


@pytest.mark.parametrize(
    "candidates",
    [
        [
            GradientBoosting(2),
            GradientBoosting(4),
            GradientBoosting(3, min_leaf=90),
            GradientBoosting(3, max_depth=2),
        ],
        [RandomForest(3, None, 9), RandomForest(2, 4), RandomForest(2, 30, 40)],
        [ExtraTrees(2, None, 2, 3), ExtraTrees(3, 5, 100, 3)],
    ],
    ids=["boosting", "forest", "extra trees"],
)
def test_scores_with_shared_trees_match_independent_fits(data, candidates):
    batched_scores = candidates[0].score_trials(
        data, [Trial(settings, 1) for settings in candidates]
    )
    for settings, score in zip(candidates, batched_scores):
        (standalone,) = settings.fit_trials(data, [Trial(settings, 1)])
        squared_errors = (
            unwrap_ensemble(standalone).predict_array(scale_inputs(data)) - Y
        ) ** 2
        expected = squared_errors[FOLDS == 1].mean(), squared_errors[FOLDS != 1].mean()
        assert (score.test_mse, score.train_mse) == pytest.approx(expected)


def test_boosting_subsamples_features_and_rows_per_tree(data):
    subsampled, full_sample = GradientBoosting.fit_trials(
        data,
        [
            Trial(GradientBoosting(n_trees=12, input_fraction=0.4, row_fraction=frac))
            for frac in (0.5, 1.0)
        ],
    )
    features_per_tree = [
        frozenset(tree.feature[tree.gain > 0]) for tree in subsampled.trees
    ]
    assert max(map(len, features_per_tree)) == 2 and len(set(features_per_tree)) > 2
    assert subsampled.trees[0].gain.sum() / full_sample.trees[
        0
    ].gain.sum() == pytest.approx(0.5, abs=0.15)


def test_extra_trees_are_distinct_and_predict_leaf_means(data):
    trees = (
        ExtraTrees(n_trees=6, max_depth=7, min_leaf=5)
        .fit(data)
        .predictor.ensemble.trees
    )
    columns = np.ascontiguousarray(scale_inputs(data).T)
    assert len({tuple(tree.threshold[:7]) for tree in trees}) == 6
    for tree in trees:
        leaves = tree.route(columns)
        assert 20 < len(set(leaves)) <= 2**7
        for leaf in set(leaves):
            assert (leaves == leaf).sum() >= 5
            assert 6 * tree.value[leaf] == pytest.approx(Y[leaves == leaf].mean())


def test_single_tree_forest_without_bootstrap_matches_reference(data, rows):
    class NoBootstrapForest(RandomForest):
        bootstrap = False

    limits = {"max_depth": 6, "min_split": 90, "min_leaf": 20}
    model = NoBootstrapForest(n_trees=1, split_inputs="all", **limits).fit(data)
    np.testing.assert_allclose(
        predictions(model, rows), reference_boosting(GradientBoosting(1, 1.0, **limits))
    )


@pytest.mark.parametrize(
    "settings",
    [
        RandomForest(3, 7, min_leaf=8),
        ExtraTrees(3, 7, min_leaf=8),
        RandomForest(3, 4, n_bins=None),
    ],
    ids=["forest", "extra trees", "exact forest"],
)
def test_task_local_subtree_training_matches_distributed_training(
    data, monkeypatch, settings
):
    task_local = settings.fit(data).predictor.ensemble
    monkeypatch.setattr(forest, "_ROWS_PER_NODE_SUMS", 0)
    distributed = settings.fit(data).predictor.ensemble
    np.testing.assert_allclose(
        *[
            ensemble.predict_array(scale_inputs(data))
            for ensemble in (task_local, distributed)
        ]
    )


def test_trees_have_no_implicit_size_limit_and_split_on_rare_values(spark):
    rare = {f"rare_{i}": f"double(id % 10000 = {i})" for i in range(4)}
    continuous = {f"smooth_{i}": f"xxhash64(id, {i}) / 1e19" for i in range(3)}
    label_expr = f"smooth_0 + smooth_1 * smooth_2 + 1000 * ({' + '.join(rare)})"
    df = sql.assign(
        sql.assign(spark.range(30_000), rare | continuous),
        {"reading_id": "id", "rul": label_expr},
    )
    with TrainingSet(df, [*rare, *continuous]) as dataset:
        (deep_tree,) = (
            ExtraTrees(n_trees=1, max_depth=20).fit(dataset).predictor.ensemble.trees
        )
        (boosted_tree,) = (
            GradientBoosting(n_trees=1, max_depth=4).fit(dataset).predictor.trees
        )
    assert np.isinf(deep_tree.threshold).sum() > 4096
    assert set(boosted_tree.feature[boosted_tree.gain > 1000]) == {0, 1, 2, 3}


def test_mlp_is_independent_of_task_slot_count(spark, monkeypatch):
    df = spark.range(12_000).selectExpr(
        "id AS reading_id", "sin(id) AS x", "10 * abs(sin(id)) AS rul"
    )
    weights = []
    for slots in (1, 4):
        monkeypatch.setattr(cluster, "task_slots", lambda _, slots=slots: slots)
        with TrainingSet(df.repartition(slots), ["x"]) as dataset:
            weights.append(
                MultilayerPerceptron((8,), max_epochs=20)
                .fit(dataset)
                .predictor.parameters
            )
    np.testing.assert_allclose(*weights, atol=1e-5)


def reference_mlp(x, y, batch_ids, settings):
    """Return predictions from an MLP with one tanh hidden layer (mini-batch Adam, float64, no early stopping)."""
    (width,), x, target = (
        settings.hidden_layers,
        np.column_stack([x, np.ones(len(x))]),
        (y - y.mean()) / y.std(),
    )
    rng = np.random.default_rng(settings.seed)
    shapes = [(x.shape[1], width), (width + 1, 1)]
    layers = [
        rng.uniform(-1, 1, shape) * np.sqrt(6 / (sum(shape) - 1)) for shape in shapes
    ]
    moment1, moment2 = [0, 0], [0, 0]

    def forward_hidden(rows):
        return np.column_stack([np.tanh(rows @ layers[0]), np.ones(len(rows))])

    for step in range(1, settings.max_epochs * settings.n_batches + 1):
        mask = batch_ids == (step - 1) % settings.n_batches
        hidden = forward_hidden(x[mask])
        errors = (hidden @ layers[1] - target[mask, None]) / mask.sum()
        for i, grad in enumerate(
            [
                x[mask].T @ (errors @ layers[1].T * (1 - hidden**2))[:, :-1],
                hidden.T @ errors,
            ]
        ):
            moment1[i], moment2[i] = (
                0.9 * moment1[i] + 0.1 * grad,
                0.999 * moment2[i] + 0.001 * grad**2,
            )
            scale = np.sqrt(moment2[i] / (1 - 0.999**step)) + 1e-8
            layers[i] = (
                layers[i]
                - settings.learning_rate * moment1[i] / (1 - 0.9**step) / scale
            )
    return y.mean() + y.std() * (forward_hidden(x) @ layers[1])[:, 0]


@pytest.mark.parametrize(
    ("n_rows", "task_rows"), [(2400, 32768), (7600, 32768), (7600, 400)]
)
def test_mlp_matches_reference_adam_across_row_and_shard_counts(
    spark, n_rows, task_rows
):
    df = spark.range(n_rows).selectExpr(
        "id reading_id", "sin(id) a", "cos(3 * id) b", "9 * abs(sin(id)) + 2 AS rul"
    )
    settings = MultilayerPerceptron(
        (6,), "tanh", l2=0, n_batches=4, max_epochs=5, patience=5
    )
    with size_limits(spark, task_rows, 3), TrainingSet(
        df, ["a", "b"], standardise=False
    ) as dataset:
        predictor = settings.fit(dataset).predictor
    pdf = df.selectExpr("*", "pmod(xxhash64(reading_id), 4) AS batch").toPandas()
    x = pdf[["a", "b"]].to_numpy()
    y = pdf.rul.to_numpy()
    np.testing.assert_allclose(
        predictor.predict_array(x), reference_mlp(x, y, pdf.batch, settings), atol=1e-4
    )


def test_adaptive_learning_rate_keeps_training_after_constant_rate_stops(data):
    constant, adaptive = (
        MultilayerPerceptron((8,), adaptive_rate=flag, tolerance=0.2, patience=4)
        for flag in (False, True)
    )
    stopped, continued = MultilayerPerceptron.fit_trials(
        data, [Trial(constant), Trial(adaptive)]
    )
    np.testing.assert_array_equal(
        stopped.parameters, constant.fit(data).predictor.parameters
    )
    assert rmse(continued.predict_array(scale_inputs(data)) - Y) < rmse(
        stopped.predict_array(scale_inputs(data)) - Y
    )


def test_svr_warns_when_not_converged(data, caplog):
    SupportVectorRegression(n_landmarks=20, max_passes=2).fit(data)
    assert "Stopped before converging" in caplog.text


def test_batched_svr_fits_match_independent_fits(data):
    params = [("rbf", 1.0), ("poly", 1.0), ("rbf", 30.0)]
    candidates = [
        SupportVectorRegression(c, kernel=kernel, n_landmarks=20, tolerance=1e-2)
        for kernel, c in params
    ]
    batched_predictors = SupportVectorRegression.fit_trials(
        data, [Trial(settings) for settings in candidates]
    )
    for settings, batched in zip(candidates, batched_predictors):
        standalone = settings.fit(data).predictor
        features = scale_inputs(data)
        np.testing.assert_allclose(
            batched.predict_array(features),
            standalone.predict_array(features),
            atol=1e-4,
        )


def test_svr_satisfies_kkt_conditions(rows):
    """With every row as a landmark, dual coefficients are +/-c outside the epsilon tube, 0 inside it, and sum to 0."""
    subset_df = rows.where("reading_id < 60")
    settings = SupportVectorRegression(
        c=5, epsilon=4, gamma=1, n_landmarks=60, max_passes=60, tolerance=0
    )
    with TrainingSet(subset_df, FEATURE_NAMES) as dataset:
        predictor = settings.fit(dataset).predictor
    scaled = (X[:60] - dataset.scaler.means) / dataset.scaler.deviations
    dual_coefs = predictor.weights[predictor.similarities(scaled).argmax(axis=1)]
    residuals = Y[:60] - predictor.predict_array(scaled)
    outside = np.abs(residuals) > 4.5
    inside = np.abs(residuals) < 3.5
    assert outside.any() and inside.any()
    np.testing.assert_allclose(
        dual_coefs[outside], 5 * np.sign(residuals[outside]), atol=0.05
    )
    np.testing.assert_allclose(dual_coefs[inside], 0, atol=0.05)
    assert dual_coefs.sum() == pytest.approx(0, abs=1e-6)


@pytest.mark.parametrize("activation", ["relu", "tanh"])
def test_mlp_gradient_matches_finite_differences(activation):
    parameters = np.random.default_rng(0).normal(size=6 * 4 + 5 * 3 + 4)
    features, labels = X[:30] / 10 - 1, Y[:30]

    def objective(flat_params):
        network = Network(np.array([5, 4, 3, 1]), activation, flat_params, 20.0, 30.0)
        errors = network.predict_array(features) - labels
        *hidden_penalties, output_penalty = [
            (weights**2).sum() for weights, _ in network.layers(flat_params)
        ]
        return (
            errors @ errors + 70 * (sum(hidden_penalties) + 30**2 * output_penalty)
        ) / 60

    gradient, _ = Network(
        np.array([5, 4, 3, 1]), activation, parameters, 20.0, 30.0
    ).gradient(features, labels, 70)
    steps = 1e-6 * np.eye(len(parameters))
    numerical_grad = [
        (objective(parameters + step) - objective(parameters - step)) / 2e-6 / 30**2
        for step in steps
    ]
    np.testing.assert_allclose(gradient, numerical_grad, atol=1e-6)


SMALL_MODELS = [
    RandomForest(n_trees=8, max_depth=6, split_inputs="all"),
    ExtraTrees(n_trees=8, max_depth=6),
    GradientBoosting(n_trees=8, learning_rate=0.4),
    SupportVectorRegression(n_landmarks=60, tolerance=1e-2),
    SupportVectorRegression(n_landmarks=60, tolerance=1e-2, kernel="poly"),
    SupportVectorRegression(n_landmarks=60, tolerance=1e-2, kernel="sigmoid"),
    MultilayerPerceptron(
        hidden_layers=(16, 8), activation="tanh", adaptive_rate=True, max_epochs=100
    ),
    NearestNeighbours(k=3, weighting="distance"),
]


@pytest.mark.parametrize(
    "settings", SMALL_MODELS, ids=lambda settings: type(settings).__name__
)
def test_model_fit_fold_scoring_and_save_load_round_trip(
    spark, data, rows, tmp_path, settings
):
    (fold_predictor,) = settings.fit_trials(data, [Trial(settings, 1)])
    (score,) = settings.predictor_type.score_folds(data, [fold_predictor], [1])
    errors = (
        np.array(collect_column(fold_predictor.predict(data.rows), "predicted_rul")) - Y
    )
    assert (score.n_test, score.test_mse) == (
        N_ROWS // 3,
        pytest.approx(rmse(errors[FOLDS == 1]) ** 2),
    )
    assert 0.5 < score.test_mse < 0.6 * Y.var()

    model = settings.fit(data)
    model.save(spark, tmp_path)
    edge_case_df = sql.assign(
        rows.where("reading_id < 50").drop("rul"),
        {"a": "nullif(a, 3)", "b": "b * 99", "constant": "7"},
    )
    reloaded_predictions = predictions(load_model(spark, tmp_path), edge_case_df)
    assert np.isfinite(reloaded_predictions).all()
    np.testing.assert_array_equal(
        reloaded_predictions, predictions(model, edge_case_df)
    )


@pytest.mark.parametrize(
    "settings",
    [SMALL_MODELS[index] for index in (1, 2, 3, 6)],
    ids=lambda s: type(s).__name__,
)
def test_held_out_fold_labels_do_not_leak_into_training(data, rows, settings):
    corrupted_df = rows.selectExpr(
        "* EXCEPT (rul)", "IF(fold_no = 2, -999, rul) AS rul"
    )
    with TrainingSet(corrupted_df, FEATURE_NAMES) as corrupted:
        expected, actual = (
            unwrap_ensemble(settings.fit_trials(dataset, [Trial(settings, 2)])[0])
            for dataset in (data, corrupted)
        )
    np.testing.assert_allclose(
        expected.predict_array(X / 10 - 1), actual.predict_array(X / 10 - 1)
    )


def test_repeated_cache_eviction_does_not_change_model(spark, sharded, monkeypatch):
    settings = GradientBoosting(n_trees=12, row_fraction=0.7)
    pass_counter = itertools.count(1)
    baseline = settings.fit(sharded).predictor

    def aggregate_with_cache_eviction(*args):
        if next(pass_counter) % 8 == 0:
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark._jsc.env().blockManager().master().removeRdd(rdd_id, True)
        return conclude_from(*args)

    monkeypatch.setattr(passes, "conclude_from", aggregate_with_cache_eviction)
    monkeypatch.setattr(passes, "_CHANGES_PER_CHECKPOINT", 15)
    recovered = settings.fit(sharded).predictor
    assert next(pass_counter) > 32
    np.testing.assert_array_equal(
        recovered.predict_array(X / 9), baseline.predict_array(X / 9)
    )


def test_sum_over_aggregates_many_partitions(spark, data):
    assert data.blocks.count() == 1
    rdd = spark.sparkContext.parallelize(range(100), 40)
    assert sum_over(rdd, lambda x: [np.array([1, x])])[0].tolist() == [100, 4950]


def test_sum_over_uses_tree_reduce_for_large_results_with_few_partitions(
    spark, monkeypatch
):
    rdd = spark.sparkContext.parallelize(range(8), 8)
    depths = []
    monkeypatch.setattr(
        "pyspark.RDD.treeReduce", lambda *_, depth: depths.append(depth)
    )
    for n_bytes in (1 << 20, 100 << 20):
        sum_over(rdd, lambda x: [np.array(x)], n_bytes)
    assert depths == [3]


def test_loading_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, tmp_path / "absent")


HELD_OUT_QUERIES = [
    training.fit_leaf_limited_boosting,
    training.fit_subsampled_boosting,
    training.fit_gradient_boosting,
    training.fit_exact_boosting,
    training.train_random_forest,
    training.fit_extra_trees,
    training.fit_svr,
    training.fit_mlp,
]


@pytest.fixture(scope="module")
def held_out_predictions(spark, medium_dir):
    """Return predictions by query, training concurrently because short boosting passes leave most cores idle."""
    results = cluster.map_concurrently(
        spark, lambda query: query(spark, medium_dir).toPandas(), HELD_OUT_QUERIES
    )
    return dict(zip(HELD_OUT_QUERIES, results))


@pytest.mark.parametrize("query", HELD_OUT_QUERIES)
def test_model_outperforms_least_squares_on_held_out_engines(
    held_out_predictions, medium_dir, query
):
    readings = read_pandas_readings(medium_dir)
    train = readings[~readings.held_out].dropna(subset="rul")
    test = readings[readings.held_out]
    least_squares = ridge_predictions(
        standardise(train, train), train.rul, standardise(test, train), alpha=1e-9
    )
    actual = held_out_predictions[query].sort_values("reading_id")
    assert list(actual.reading_id) == list(test.reading_id)
    assert np.isfinite(actual.predicted_rul).all()
    assert rmse(actual.predicted_rul - actual.rul) < rmse(least_squares - test.rul)


def test_feature_importance(spark, odd_dir, tmp_path):
    importances = training.feature_importance(spark, odd_dir, tmp_path).toPandas()
    forest, ridge = (
        group.set_index("feature") for _, group in importances.groupby("model_name")
    )
    weights = dict(training.fit_ridge(spark, odd_dir).collect())
    assert ridge.importance.to_dict() == pytest.approx(
        {name: abs(weights[name]) for name in MODEL_INPUTS}
    )
    assert forest.importance.sum() == pytest.approx(1)
    assert forest.importance["fan_speed_demand_pct"] == forest.importance.min() == 0
    assert forest.sort_values("rank_no").importance.is_monotonic_decreasing
    assert (
        read_json(tmp_path / "feature_importance.json")["random_forest"]
        == forest.importance.to_dict()
    )


@pytest.mark.parametrize(
    "settings", [RandomForest(3, 4), ExtraTrees(3, 4)], ids=["forest", "extra trees"]
)
def test_shallow_sharded_forest_does_not_shuffle_rows(data, sharded, settings):
    single, multi = (settings.fit(dataset).predictor for dataset in (data, sharded))
    assert multi.branches.count() == 0 < single.branches.count()
    np.testing.assert_allclose(
        *[
            predictor.ensemble.predict_array(scale_inputs(data))
            for predictor in (single, multi)
        ]
    )
    np.testing.assert_allclose(
        *[predictor.importances(len(FEATURE_NAMES)) for predictor in (single, multi)]
    )

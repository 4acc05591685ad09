"""Tests for the four classifier families against exact single-machine references, and for their experiments."""

import json
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler

from aquifold.classifiers import FAMILIES
from aquifold.classifiers.experiment import (
    build_holdout_experiment,
    build_learning_curve_experiment,
    build_shortage_examples,
    build_full_data_experiment,
)
from aquifold.columns import FEATURES
from aquifold.operators import metrics
from aquifold.queries import classification
from aquifold.runtime import create_local_table
from aquifold.sources.tables import read_table
from tests.support import (
    pairwise_distances,
    assert_rows_equal,
    brute_force_knn,
    brute_force_knn_proba,
    to_sorted_pandas,
    fit_reference_logistic,
    reference_tree_proba,
    load_report_features,
    resources,
    collect_sorted_rows,
    scaled,
    sigmoid,
    column_ranges,
)


def make_examples_df(spark, points, labels):
    rows = [
        (row_id, float(x), float(y), int(label))
        for row_id, ((x, y), label) in enumerate(zip(points, labels))
    ]
    return create_local_table(
        spark, rows, "row_id long, annual double, population double, label int"
    )


def matrix(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[list(FEATURES)].to_numpy(float)


def reference_logistic_proba(train: pd.DataFrame, queries: np.ndarray) -> np.ndarray:
    weights, _ = fit_reference_logistic(
        scaled(train, FEATURES), train["label"].to_numpy(), 100
    )
    return sigmoid(
        weights[0]
        + (queries - matrix(train).min(axis=0))
        / column_ranges(matrix(train))
        @ weights[1:]
    )


def learning_curve_splits(examples: pd.DataFrame):
    by_class = examples.groupby("label")["label"]
    folds = 10 * by_class.cumcount() // by_class.transform("size")
    sizes = sorted(
        {
            (folds != 0).sum() * per_mille // 1000
            for per_mille in (100, 325, 550, 775, 1000)
        }
        - {0}
    )
    for fold in sorted(set(folds)):
        for size in sizes:
            yield fold, size, examples[folds != fold].head(size), examples[
                folds == fold
            ]


def test_metrics_match_hand_computed_values(spark):
    counts = [
        ("m", 1, 1, 3),
        ("m", 1, 0, 1),
        ("m", 0, 1, 2),
        ("m", 0, 0, 4),
        ("never", 0, 2, 5),
    ]
    outcomes_df = create_local_table(
        spark, counts, "model string, actual int, predicted int, count long"
    )
    expected = [
        ("m", 10, 7, 3, 2, 1, 4, 0.7, 0.6, 0.75, 2 / 3),
        ("never", 5, 0, 0, 0, 0, 5, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(metrics.binary_metrics(outcomes_df, ["model"]), expected)
    report = to_sorted_pandas(
        metrics.class_report(outcomes_df, ["model"]).where("model = 'm'"), "report_line"
    )
    assert report.loc[
        ["macro", "weighted", "accuracy"], "f1"
    ].tolist() == pytest.approx([23 / 33, 116 / 165, 0.7])
    confusion_df = metrics.confusion_matrix(outcomes_df, ["model"]).where(
        "model = 'never'"
    )
    assert collect_sorted_rows(confusion_df.select("actual", "predicted", "share")) == [
        (0, 0, 0.0),
        (0, 2, 1.0),
        (2, 0, 0.0),
        (2, 2, 0.0),
    ]


def test_logistic_probabilities_match_reference(spark, data_dir):
    queries = (
        pd.read_parquet(f"{data_dir}/water_use.parquet")
        .set_index("row_id")
        .sort_index()
        .dropna(subset=FEATURES)
    )
    result = to_sorted_pandas(classification.logistic_classify(spark, data_dir))
    assert result.index.equals(queries.index) and result["actual"].isna().equals(
        queries["per_capita"].isna()
    )
    assert np.allclose(
        result["probability"],
        reference_logistic_proba(resources(data_dir), matrix(queries)),
        0,
        1e-5,
    )


def test_regularization_path_converges_for_each_c(spark, data_dir):
    examples = resources(data_dir)
    x = scaled(examples, FEATURES)
    y = examples["label"].to_numpy()
    path = classification.logistic_weight_path(spark, data_dir).collect()
    assert sorted(row.c_exponent for row in path) == [-2, -1, 0, 1, 2]
    for row in path:
        weights, objective = fit_reference_logistic(x, y, 10.0**row.c_exponent)
        assert row.objective == pytest.approx(objective, rel=1e-10)
        assert [
            row.intercept,
            row.annual_weight,
            row.population_weight,
        ] == pytest.approx(weights, rel=1e-4)
        assert row.train_accuracy == pytest.approx(
            ((weights[0] + x @ weights[1:] > 0) == y).mean()
        )


def test_tree_has_valid_leaves_and_accuracy_comparable_to_reference(spark, data_dir):
    examples = resources(data_dir).join(
        to_sorted_pandas(classification.tree_classify(spark, data_dir))
    )
    train = examples[examples["split_name"] == "train"]
    test = examples[examples["split_name"] == "test"]
    assert (
        len(test) == math.ceil(len(examples) / 5)
        and (examples["actual"] == examples["label"]).all()
    )
    leaves = train.groupby("leaf_id")["label"].agg(["size", "mean"])
    assert len(leaves) <= 1024 and leaves["size"].min() >= 2
    assert (
        examples["predicted"] == examples["leaf_id"].map(leaves["mean"] > 0.5)
    ).all()
    low, high = (
        matrix(examples.groupby("leaf_id")[list(FEATURES)].agg(agg_func))
        for agg_func in ("min", "max")
    )
    assert ((low[:, None] <= high) & (low <= high[:, None])).all(axis=2).sum() == len(
        low
    )
    reference_predictions = (
        reference_tree_proba(
            matrix(train), train["label"].to_numpy(), matrix(test), 10, 2
        )
        > 0.5
    )
    assert (test["predicted"] == test["label"]).mean() >= (
        reference_predictions == test["label"]
    ).mean() - 0.03


def test_tree_rule_statistics_match_covered_rows(spark, data_dir):
    examples = resources(data_dir)
    rules = classification.tree_rules(spark, data_dir).toPandas()
    assert rules["row_count"].sum() == len(examples)
    for _, rule in rules.iterrows():
        out_of_bounds = [
            (examples[name] < rule[f"{name}_from"])
            | (examples[name] >= rule[f"{name}_below"])
            for name in FEATURES
        ]
        labels = examples.loc[~np.any(out_of_bounds, axis=0), "label"]
        assert (len(labels), labels.mean()) == pytest.approx(
            (rule["row_count"], rule["scarce_share"])
        )


def test_forest_accuracy_is_comparable_to_mllib(spark, small):
    scored_df = classification.forest_classify(spark, small).withColumnRenamed(
        "probability", "own"
    )
    features_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        scored_df.join(read_table(spark, small, "water_use"), "row_id")
    )
    forest = RandomForestClassifier(
        labelCol="actual",
        numTrees=30,
        maxDepth=10,
        maxBins=256,
        featureSubsetStrategy="1",
        seed=1,
    )
    predictions_df = forest.fit(features_df.where("split_name = 'train'")).transform(
        features_df.where("split_name = 'test'")
    )
    accuracy, mllib_accuracy = predictions_df.selectExpr(
        "avg(int(predicted = actual))", "avg(int(prediction = actual))"
    ).first()
    assert accuracy >= mllib_accuracy - 0.02
    assert scored_df.where(
        "own NOT BETWEEN 0 AND 1 OR predicted != int(own > 0.5)"
    ).isEmpty()
    assert scored_df.select("own").distinct().count() > 100


def test_approximate_knn_is_within_distance_tolerance(spark, data_dir):
    water_use = (
        pd.read_parquet(f"{data_dir}/water_use.parquet")
        .set_index("row_id")
        .sort_index()
        .dropna(subset=FEATURES)
    )
    labelled = water_use[water_use["shortage"].isin([0, 1])]
    unlabelled = water_use[water_use["shortage"].isna()]
    result = to_sorted_pandas(classification.approx_knn_classify(spark, data_dir))
    distances = pairwise_distances(
        matrix(unlabelled), matrix(labelled), column_ranges(matrix(labelled))
    )
    neighbour_indices = np.array(
        [labelled.index.get_indexer(ids) for ids in result["neighbour_ids"]]
    )
    neighbour_distances = np.take_along_axis(distances, neighbour_indices, axis=1)
    assert (
        all(len(set(row)) == 5 for row in neighbour_indices)
        and (np.diff(neighbour_distances) >= 0).all()
    )
    assert np.allclose(result["farthest"], neighbour_distances[:, -1])
    assert (
        neighbour_distances[:, -1] <= 1.1 * brute_force_knn(distances, 5)[1][:, -1]
    ).all()
    assert (
        result["predicted"].tolist()
        == (
            labelled["shortage"].to_numpy()[neighbour_indices].sum(axis=1) >= 3
        ).tolist()
    )


@pytest.mark.parametrize(
    "labels", [[1, 0, 0, 1, 1, 0, 1], [0] * 23, [1] * 12 + [0] * 45, [1]]
)
def test_learning_curves_train_on_first_rows_outside_each_fold(spark, labels):
    experiment = build_learning_curve_experiment(
        make_examples_df(spark, [(i, 0) for i in range(len(labels))], labels)
    )
    parts = to_sorted_pandas(experiment.rows)["part"]

    def get_row_ids(selected_parts):
        return list(parts.index[parts.isin(selected_parts)])

    actual = [
        (fit.fold, get_row_ids(fit.train), get_row_ids({*fit.scored} - {*fit.train}))
        for fit in experiment.fits
    ]
    splits = learning_curve_splits(pd.DataFrame({"label": labels}))
    assert actual == [
        (fold, list(train.index), list(test.index)) for fold, _, train, test in splits
    ]


def test_knn_learning_curve_matches_brute_force(spark, data_dir):
    examples = resources(data_dir).reset_index(drop=True)
    distances = pairwise_distances(
        matrix(examples), matrix(examples), column_ranges(matrix(examples))
    )
    labels = examples["label"].to_numpy()
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :600]
    expected = []
    for fold, size, train, test in learning_curve_splits(examples):
        in_train = examples.index.isin(train.index)[nearest]
        assert in_train.sum(axis=1).min() >= 5
        is_correct = (
            (labels[nearest] * in_train * (in_train.cumsum(axis=1) <= 5)).sum(axis=1)
            >= 3
        ) == labels
        expected.append(
            (fold, size, is_correct[train.index].mean(), is_correct[test.index].mean())
        )
    assert_rows_equal(classification.knn_learning_curve(spark, data_dir), expected)


def test_learning_curve_errors_are_close_to_reference(spark, small, outputs):
    examples = resources(small)
    examples[list(FEATURES)] = scaled(examples, FEATURES)
    result = to_sorted_pandas(
        classification.learning_curve_errors(spark, small, outputs.root),
        ["model_name", "train_size"],
    )
    assert len(result) == 20 and outputs.read("curve_accuracies").count() == 200
    errors = []
    for _, size, train, test in learning_curve_splits(examples):
        x, y = matrix(train), train["label"].to_numpy()
        weights, _ = fit_reference_logistic(x, y, 100)
        for error_col, rows in (("train_mean", train), ("test_mean", test)):
            predictions = {
                "logistic": weights[0] + matrix(rows) @ weights[1:] > 0,
                "tree": reference_tree_proba(x, y, matrix(rows), 10) > 0.5,
            }
            errors += [
                (name, size, error_col, (predicted != rows["label"]).mean())
                for name, predicted in predictions.items()
            ]
    for (name, size, error_col), error in (
        pd.DataFrame(errors).groupby([0, 1, 2])[3].mean().items()
    ):
        assert result.loc[(name, size), error_col] == pytest.approx(
            error, abs=1e-3 if name == "logistic" else 0.02
        )


@pytest.mark.parametrize("name", FAMILIES)
def test_handles_single_class_and_constant_feature(spark, name):
    model = FAMILIES[name].fit(
        build_full_data_experiment(
            make_examples_df(spark, [(1, 7), (2, 7), (2, 7)], [1, 1, 1])
        )
    )
    outliers_df = make_examples_df(spark, [(-1e6, 0), (2, 1e18)], [0, 0])
    assert collect_sorted_rows(model.predict(outliers_df).select("predicted")) == [
        (1,),
        (1,),
    ]


def test_synthetic_rows_derive_from_training_split_and_are_never_scored(spark, tiny):
    experiment = build_holdout_experiment(
        build_shortage_examples(read_table(spark, tiny, "water_use"))
    ).oversampled()
    rows = experiment.rows.toPandas()
    for fit in experiment.fits:
        train = rows[rows["part"].isin(fit.train)]
        minority = matrix(train.query("part >= 0 and label == 1"))
        synthetic = matrix(train.query("part < 0"))
        assert train["label"].mean() == 0.5 and min(fit.scored) >= 0
        assert (minority.min(axis=0) <= synthetic).all() and (
            synthetic <= minority.max(axis=0)
        ).all()


def test_oversampling_improves_shortage_recall(spark, small):
    result = to_sorted_pandas(
        classification.oversampling_effect(spark, small), ["oversampled", "model_name"]
    )
    examples_df = build_shortage_examples(read_table(spark, small, "water_use"))
    assert len(result) == 8 and set(result["test_rows"]) == {
        math.ceil(examples_df.count() / 5)
    }
    assert (result[list(metrics.COUNTS)].sum(axis=1) == result["test_rows"]).all()
    assert (
        result.loc[False].eval("fitted_rows + test_rows") == examples_df.count()
    ).all()
    assert (
        result.loc[True].eval("fitted_rows / 2 + fp + tn")
        == examples_df.where("label = 0").count()
    ).all()
    assert result.loc[True, "recall"].mean() > result.loc[False, "recall"].mean()


def test_saved_models_score_report_feed(spark, small):
    examples = resources(small)
    result = to_sorted_pandas(
        classification.saved_model_scoring(spark, small), "report_id"
    )
    reports = load_report_features(small)
    assert result.index.tolist() == reports.index.tolist()
    assert (
        result["logistic"].tolist()
        == (reference_logistic_proba(examples, matrix(reports)) > 0.5).tolist()
    )
    distances = pairwise_distances(
        matrix(reports), matrix(examples), column_ranges(matrix(examples))
    )
    assert (
        result["knn"].tolist()
        == (
            brute_force_knn_proba(examples["label"].to_numpy(), distances, 5) > 0.5
        ).tolist()
    )
    assert (
        min((result[name] == result["knn"]).mean() for name in ("tree", "forest"))
        >= 0.85
    )

"""Classification queries that predict scarcity or declared shortages from annual usage and population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.classifiers import selection
from aquifold.classifiers.base import Classifier, Hyperparameters
from aquifold.classifiers.experiment import (
    TEST_SPLIT_ID,
    Experiment,
    build_cross_validation_experiment,
    build_holdout_experiment,
    build_learning_curve_experiment,
    build_scarcity_examples,
    build_shortage_examples,
    build_full_data_experiment,
)
from aquifold.classifiers.knn import NearestNeighbours
from aquifold.classifiers.logistic import Logistic, weight_path
from aquifold.classifiers.trees import MIN_SPLITS, Forest, Tree
from aquifold.columns import FEATURES
from aquifold.operators.medians import with_scarcity_label
from aquifold.operators.rows import complete_rows, union_all, drop_null_rows
from aquifold.operators.validation import filter_scorable_reports
from aquifold.plans import training
from aquifold.runtime import create_local_table
from aquifold.sources.outputs import Outputs
from aquifold.sources.tables import read_table

APPROXIMATE_SLACK = 0.09


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_scarcity_examples(read_table(spark, data_dir, "water_use"))


def _with_knn_setting(df: DataFrame) -> DataFrame:
    grid_rows = [
        (i, params["n_neighbors"], params["weights"], params["metric"])
        for i, params in enumerate(NearestNeighbours.grid)
    ]
    grid_df = create_local_table(
        df.sparkSession, grid_rows, "setting int, k int, weights string, metric string"
    )
    return df.join(F.broadcast(grid_df), "setting")


def _score_all(model: Classifier, experiment: Experiment) -> DataFrame:
    split_name = F.when(F.col("part") == TEST_SPLIT_ID, "test").otherwise("train")
    return model.predict(experiment.rows).withColumns(
        {"actual": F.col("label"), "split_name": split_name}
    )


def _fit_and_score_all(
    examples: DataFrame, family: type[Classifier], setting: Hyperparameters
) -> DataFrame:
    experiment = build_holdout_experiment(examples).final()
    return _score_all(family.fit(experiment, setting), experiment)


def logistic_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each row's scarcity probability with logistic regression, including rows with a null `per_capita`."""
    features_df = drop_null_rows(
        with_scarcity_label(read_table(spark, data_dir, "water_use"), "label"), FEATURES
    )
    model = Logistic.fit(
        build_full_data_experiment(drop_null_rows(features_df, ["label"]))
    )
    return model.predict(features_df).select(
        "row_id", F.col("label").alias("actual"), "probability", "predicted"
    )


def logistic_weight_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regularisation path: objective, weights and accuracy for C from 0.01 to 100."""
    path_df = weight_path(
        build_full_data_experiment(_read_examples(spark, data_dir)),
        [params["C"] for params in Logistic.grid],
    )
    return path_df.select(
        F.rint(F.log10("C")).cast("int").alias("c_exponent"), *path_df.drop("C").columns
    )


def tree_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree (max depth 10) on 80% of the complete rows and return each row's leaf and prediction."""
    predictions_df = _fit_and_score_all(
        _read_examples(spark, data_dir), Tree, {"max_depth": 10, "min_samples_leaf": 2}
    )
    return predictions_df.select(
        "row_id", "actual", "split_name", "leaf_id", "predicted"
    )


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rules from a shallow scarcity tree: each leaf's feature ranges, row count and fraction of scarce rows."""
    experiment = build_full_data_experiment(_read_examples(spark, data_dir))
    tree = Tree.fit(experiment, {"max_depth": 5})
    leaf_counts_df = (
        tree.predict(experiment.rows)
        .groupBy("leaf_id")
        .agg(F.count("*").alias("row_count"))
    )
    return (
        tree.rules()
        .withColumnRenamed("probability", "scarce_share")
        .join(leaf_counts_df, "leaf_id")
    )


def full_tree_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save an unlimited-depth scarcity tree for each minimum split size, then reload them and return all nodes."""
    outputs = Outputs.at(spark, output_dir)
    node_dfs = []
    full_tree = Tree.fit(
        build_full_data_experiment(_read_examples(spark, data_dir), kind="bigint"),
        {"max_depth": None},
    )
    for min_split in MIN_SPLITS:
        model_store = outputs.folder(f"min_split_{min_split}")
        training.save_model(full_tree.pruned(min_split), model_store)
        node_dfs.append(
            training.load_model(Tree.name, model_store)
            .nodes()
            .withColumn("min_split", F.lit(min_split))
        )
    return union_all(node_dfs).selectExpr(
        "min_split",
        "path AS node_path",
        "rows AS row_count",
        "positives AS scarce_rows",
        "feature",
        "below - 1 AS threshold",
        "int(2 * positives > rows) AS predicted",
    )


def forest_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest (100 trees, max depth 10) on 80% of the complete rows and score both splits."""
    predictions_df = _fit_and_score_all(
        _read_examples(spark, data_dir), Forest, {"n_estimators": 100, "max_depth": 10}
    )
    return predictions_df.select(
        "row_id", "actual", "split_name", "probability", "predicted"
    )


def full_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an unlimited-depth random forest (100 trees) on 80% of the rows and score all rows per minimum split size."""
    experiment = build_holdout_experiment(_read_examples(spark, data_dir)).final()
    full_forest = Forest.fit(experiment, {"n_estimators": 100, "max_depth": None})
    prediction_dfs = (
        _score_all(full_forest.pruned(size), experiment).withColumn(
            "min_split", F.lit(size)
        )
        for size in MIN_SPLITS
    )
    return union_all(prediction_dfs).select(
        "min_split", "row_id", "actual", "split_name", "probability", "predicted"
    )


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict scarcity with k-NN for rows with a null `per_capita`, under all 16 hyperparameter combinations."""
    resources = read_table(spark, data_dir, "water_use")
    unlabelled_df = complete_rows(
        resources.filter(F.col("per_capita").isNull()), FEATURES
    )
    votes_df = NearestNeighbours.fit(
        build_full_data_experiment(build_scarcity_examples(resources))
    ).vote(unlabelled_df, NearestNeighbours.grid)
    vote_share = F.col("probability")
    prediction_columns = [
        vote_share.alias("vote_share"),
        (vote_share > 0.5).cast("int").alias("predicted"),
    ]
    return _with_knn_setting(votes_df).select(
        "row_id", "k", "weights", "metric", *prediction_columns
    )


def approx_knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict `shortage` where it is null, using approximate k-NN with k=5.

    The farthest neighbour returned is at most 9% farther away than the true fifth-nearest neighbour.
    """
    resources = read_table(spark, data_dir, "water_use")
    model = NearestNeighbours.fit(
        build_full_data_experiment(build_shortage_examples(resources))
    )
    unlabelled_df = complete_rows(
        resources.filter(F.col("shortage").isNull()), FEATURES
    )
    return model.vote(
        unlabelled_df, with_neighbours=True, slack=APPROXIMATE_SLACK
    ).select(
        "row_id",
        F.col("neighbours.row_id").alias("neighbour_ids"),
        F.array_max("neighbours.distance").alias("farthest"),
        (F.col("probability") > 0.5).cast("int").alias("predicted"),
    )


def knn_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid-search the 16 k-NN configurations with 5-fold cross-validation, then refit the best on all rows and save it."""
    experiment = build_cross_validation_experiment(_read_examples(spark, data_dir))
    search_result = selection.grid_search(NearestNeighbours, experiment)
    training.save_model(
        NearestNeighbours.fit(experiment.final(), search_result.best_setting),
        Outputs.at(spark, output_dir),
    )
    accuracy_stats_df = search_result.scores.groupBy("setting").agg(
        F.avg("accuracy").alias("mean_accuracy"),
        F.stddev_pop("accuracy").alias("std_accuracy"),
    )
    is_best = (F.col("setting") == search_result.best).alias("is_best")
    return _with_knn_setting(accuracy_stats_df).select(
        "k", "weights", "metric", "mean_accuracy", "std_accuracy", is_best
    )


def cross_val_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model family's per-fold accuracy under 5-fold cross-validation, to assess its stability."""
    return selection.evaluate_families(
        build_cross_validation_experiment(_read_examples(spark, data_dir)).folds()
    ).select(
        "model_name",
        "fold",
        F.col("rows").alias("test_rows"),
        (F.col("tp") + F.col("fn")).alias("scarce_rows"),
        F.col("correct").alias("correct_rows"),
        "accuracy",
    )


def knn_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test accuracy of k-NN (k=5) for ten folds and five training set sizes."""
    scores_df = selection.evaluate(
        NearestNeighbours,
        build_learning_curve_experiment(_read_examples(spark, data_dir)),
    )
    return selection.curve_accuracies(scores_df).drop("model_name")


def learning_curve_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the mean, standard deviation and variance of training and test error by model family and training size."""
    accuracies_df = selection.curve_accuracies(
        selection.evaluate_families(
            build_learning_curve_experiment(_read_examples(spark, data_dir))
        )
    )
    return selection.curve_errors(
        Outputs.at(spark, output_dir).write("curve_accuracies", accuracies_df)
    )


def train_and_compare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune all four model families over their full hyperparameter grids, then refit, save, test and compare them."""
    comparison_df = training.train_and_compare(
        _read_examples(spark, data_dir), Outputs.at(spark, output_dir)
    )
    return comparison_df.drop("synthetic_rows")


def train_and_compare_oversampled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the same comparison as `train_and_compare`, balancing each training set with synthetic oversampling."""
    return training.train_and_compare(
        _read_examples(spark, data_dir), Outputs.at(spark, output_dir), oversample=True
    )


def oversampling_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how oversampling affects each model family's detection of declared shortages, the minority class."""
    return training.measure_oversampling(
        build_shortage_examples(read_table(spark, data_dir, "water_use"))
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save one model per family, then score the deduplicated reports with the reloaded models."""
    outputs = Outputs.at(spark, output_dir)
    training.fit_and_save(_read_examples(spark, data_dir), outputs)
    reports = filter_scorable_reports(
        read_table(spark, data_dir, "water_reports"), FEATURES
    ).distinct()
    return training.score_with_saved(reports, outputs).drop(*FEATURES)

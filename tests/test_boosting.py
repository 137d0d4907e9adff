"""Tests for gradient boosting over cached blocks: fitted trees, binning and Spark stage counts."""

import uuid
from threading import get_ident

import numpy as np
import pytest
from pyspark import RDD, SparkContext
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor

from deedmark.ml import boosting, trees
from deedmark.ml.blocks import merge_sketches
from deedmark.ml.boosting import BoostingSettings, boost, boost_many


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(7)
    inputs = rng.integers(0, 15, size=(600, 5)).astype(float)
    prices = 10_000 * (
        inputs[:, 0] * inputs[:, 1] + 20 * np.sin(inputs[:, 2]) + rng.normal(size=600)
    )
    rows = [
        (Vectors.dense(features), float(price))
        for features, price in zip(inputs, prices)
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), ["features", "actual_value"]
    ).checkpoint()


def collect_predictions(model, df) -> list[float]:
    return [row.predicted_value for row in model.transform(df).collect()]


def run_and_count_stages(spark, func):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    return result, sum(
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job_group)
    )


def test_boosting_matches_mllib_with_fewer_stages(spark, examples, monkeypatch):
    monkeypatch.setattr(trees, "ROWS_PER_BLOCK", 70)
    settings = BoostingSettings(4, 10, row_share=1, feature_share=1)
    model, n_stages = run_and_count_stages(spark, lambda: boost(examples, settings))
    mllib_model = GBTRegressor(
        labelCol="actual_value", predictionCol="predicted_value", **settings.params()
    ).fit(examples)
    assert collect_predictions(model, examples) == pytest.approx(
        collect_predictions(mllib_model, examples), rel=1e-9
    )
    assert n_stages < 2 * settings.depth * settings.trees


def test_boost_many_with_more_tasks_matches_individual_fits(examples, monkeypatch):
    monkeypatch.setattr(trees, "ROWS_PER_BLOCK", 70)
    train_dfs = [examples, examples.filter("actual_value > 2e5")]
    settings = [BoostingSettings(2, 6), BoostingSettings(4, 2, rate=0.3, max_bins=4)]
    expected = [
        collect_predictions(model, examples)
        for model in map(boost, train_dfs, settings)
    ]
    monkeypatch.setattr(trees, "ROWS_PER_TASK", 400)
    assert [
        collect_predictions(model, examples)
        for model in boost_many(train_dfs, settings)
    ] == expected


def test_python_rdd_transformation_count_is_independent_of_tree_depth(
    examples, monkeypatch
):
    thread_ids = []
    original_map_partitions = RDD.mapPartitionsWithIndex

    def map_partitions_spy(*args, **kwargs):
        thread_ids.append(get_ident())
        return original_map_partitions(*args, **kwargs)

    def count_transformations(depth: int) -> int:
        thread_ids.clear()
        assert [
            tree.splits.depth
            for tree in boost(examples, BoostingSettings(depth, 2)).trees
        ] == [depth] * 2
        return thread_ids.count(get_ident())

    monkeypatch.setattr(RDD, "mapPartitionsWithIndex", map_partitions_spy)
    assert count_transformations(6) == count_transformations(1)


def test_residuals_are_checkpointed_periodically(examples, monkeypatch):
    is_checkpointed = []

    def grow_spy(blocks, active_trees):
        trees.grow(blocks, active_trees)
        if [tree.splits.depth for tree in active_trees] == [1]:
            is_checkpointed.append(blocks.isCheckpointed())

    monkeypatch.setattr(boosting, "grow", grow_spy)
    boost(examples, BoostingSettings(1, 9))
    assert is_checkpointed == [
        iteration % boosting.TREES_PER_CHECKPOINT == 0 for iteration in range(9)
    ]


def test_last_active_fit_uses_same_task_count_as_individual_fit(examples, monkeypatch):
    task_counts = []

    def grow_spy(blocks, active_trees):
        trees.grow(blocks, active_trees)
        if {tree.splits.depth for tree in active_trees} == {1}:
            task_counts.append(blocks.getNumPartitions())

    monkeypatch.setattr(boosting, "grow", grow_spy)
    monkeypatch.setattr(trees, "ROWS_PER_TASK", 400)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    boost_many([examples] * 2, [BoostingSettings(1, 1), BoostingSettings(1, 3)])
    assert task_counts == [3, 2, 2]


def test_merged_sketch_preserves_rare_values_up_to_size_limit():
    sketches = [
        (np.array([1.0, 2.0]), np.array([900, 1])),
        (np.array([1.0, 3.0]), np.array([90, 9])),
    ]
    assert np.array(merge_sketches(sketches, 3)).tolist() == [[1, 2, 3], [990, 1, 9]]
    assert np.array(merge_sketches([(np.arange(100.0), np.ones(100))], 4)).tolist() == [
        [24, 49, 74, 99],
        [25] * 4,
    ]

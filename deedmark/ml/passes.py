"""Reusable passes over a cached RDD, for training loops that run thousands of short jobs.

Defining a Python job and collecting its result take as long as running its tasks. A pass is therefore
defined once: each run reads its query from a local property and returns results through an accumulator.
"""

import pickle
from base64 import b64decode, b64encode
from collections.abc import Callable, Iterable
from typing import Any

from pyspark import RDD, AccumulatorParam, TaskContext

QUERY_PROPERTY = "deedmark.pass.question"


class _PartitionResults(AccumulatorParam):
    """Accumulates results keyed by partition ID, so task retries are not double counted."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, results: dict, updates: dict) -> dict:
        results.update(updates)
        return results


class RepeatedPass:
    """Runs `partition_func(query, records)` on each partition of an RDD. `ask` is not thread-safe."""

    def __init__(
        self, rdd: RDD, partition_func: Callable[[Any, Iterable], Iterable]
    ) -> None:
        self._answers = accumulator = rdd.context.accumulator({}, _PartitionResults())

        def process_partition(partition_id: int, records: Iterable) -> tuple:
            query = pickle.loads(
                b64decode(TaskContext.get().getLocalProperty(QUERY_PROPERTY))
            )
            accumulator.add({partition_id: list(partition_func(query, records))})
            return ()

        self._tasks = rdd.mapPartitionsWithIndex(process_partition)
        self._n_tasks = rdd.getNumPartitions()

    def ask(self, query: Any) -> list:
        """Run the pass for `query` and return the flattened results in partition order."""
        self._tasks.context.setLocalProperty(
            QUERY_PROPERTY, b64encode(pickle.dumps(query)).decode()
        )
        try:
            # countAsync has the lowest launch latency but requires the Java API. It does not write checkpoints.
            self._tasks._jrdd.countAsync().get()
            return [
                result
                for partition_id in range(self._n_tasks)
                for result in self._answers.value[partition_id]
            ]
        finally:
            self._answers.value = {}
            self._tasks.context.setLocalProperty(QUERY_PROPERTY, None)


def write_checkpoint(rdd: RDD) -> None:
    """Eagerly checkpoint a persisted RDD, counting in the JVM to avoid sending rows to a Python worker."""
    rdd.checkpoint()
    rdd._jrdd.count()

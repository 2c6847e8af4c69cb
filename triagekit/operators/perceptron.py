"""Training of a network with one hidden layer on sparse features.

Spark's perceptron writes every feature vector out in full, so a text with a
hundred of 5,000 terms takes the memory and time of all 5,000.  Here
some rows at a time share the few columns that they use.  The start, the loss
and the finished model are those of Spark's classifier.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.functions.network import loss_and_gradient, packed

ROWS_A_TASK = 2_000
# Up to so many gradients are added up at once; more are first added in groups, by a stage of their own.
ADDED_AT_ONCE = 16


class SparsePerceptron(MultilayerPerceptronClassifier):
    """Spark's classifier for three ``layers``, fitted on sparse vectors; ``losses`` has the mean loss at the start and after each step."""

    losses: list[float]

    def _fit(self, dataset: DataFrame) -> MultilayerPerceptronClassificationModel:
        data = dataset.select(F.col(self.getFeaturesCol()).alias("features"), F.col(self.getLabelCol()).alias("label"))
        n, layers, spark = data.count(), self.getLayers(), dataset.sparkSession
        # A fit without steps gives the model at its first weights.
        still = MultilayerPerceptronClassifier(
            featuresCol=self.getFeaturesCol(), labelCol=self.getLabelCol(), layers=layers, seed=self.getSeed(), maxIter=0)
        one = spark.createDataFrame(dataset.limit(1).collect(), dataset.schema)
        start = self.getInitialWeights() if self.isDefined(self.initialWeights) else still.fit(one).weights
        # Each task returns a whole gradient, so there are no more of them than cores.
        n_tasks = min(1 + n // ROWS_A_TASK, spark.sparkContext.defaultParallelism)
        row = F.xxhash64("features", "label")
        blocks = data.repartition(n_tasks, row).sortWithinPartitions(row).rdd.mapPartitions(packed).persist(StorageLevel.MEMORY_AND_DISK)

        depth = 1 if n_tasks <= ADDED_AT_ONCE else 2

        def mean_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            shared = spark.sparkContext.broadcast(weights.astype(np.float32))
            total = blocks.mapPartitions(lambda part: [loss_and_gradient(part, shared.value, layers)]).treeReduce(np.add, depth) / n
            shared.destroy()
            return float(total[0]), total[1:]

        weights, self.losses = minimise(mean_loss, start.toArray(), self.getMaxIter(), self.getTol())
        blocks.unpersist()
        model = still.setInitialWeights(Vectors.dense(weights)).fit(one)
        model.clear(model.initialWeights)
        model.set(model.maxIter, self.getMaxIter())
        return model


def minimise(
    function: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, max_iter: int, tol: float,
) -> tuple[np.ndarray, list[float]]:
    """L-BFGS: the point reached, and the value at the start and after each step.

    It ends after ``max_iter`` steps, or when the last 20 have gained less than
    ``tol`` times the first value.
    """
    value, gradient = function(x)
    values, past = [value], deque(maxlen=10)
    while len(values) <= max_iter and np.linalg.norm(gradient) > max(tol * value, 1e-8):
        direction = downhill(gradient, past)
        slope = direction @ gradient
        step, low, high = 1.0 if past else 1 / np.linalg.norm(gradient), 0.0, np.inf
        for _ in range(20):
            new_value, new_gradient = function(x + step * direction)
            if not new_value <= value + 1e-4 * step * slope:
                high = step
            elif new_gradient @ direction < 0.9 * slope:
                low = step
            else:
                break
            step = (low + high) / 2 if high < np.inf else 2 * step
        else:
            break
        past.append((step * direction, new_gradient - gradient))
        x, value, gradient = x + step * direction, new_value, new_gradient
        values.append(value)
        if max(values[-21:]) - value <= tol * values[0]:
            break
    return x, values


def downhill(gradient: np.ndarray, past: deque[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The direction of the next step, from the moves and gradient changes of the last ones."""
    direction, used = -gradient, []
    for move, change in reversed(past):
        share = move @ direction / (move @ change)
        direction = direction - share * change
        used.append((share, move, change))
    if used:
        _, move, change = used[0]
        direction = direction * (move @ change / (change @ change))
    for share, move, change in reversed(used):
        direction = direction + (share - change @ direction / (move @ change)) * move
    return direction

"""Distributed training of a dense regression network, for which Spark ML has no estimator.

A single model is trained with synchronous data parallelism at any data size. For each Adam step, every task sums its
rows' gradients using the same weights and Spark tree-reduces the partial sums, so the result does not depend on
partitioning. Only the model-sized total is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.models.backprop import (
    Adam,
    as_layers,
    compute_gradient,
    initialize_parameters,
    predict,
)
from hazeline.models.dense_net import DenseNet
from hazeline.models.scaling import Scale, fit_scales
from hazeline.models.shards import deal
from hazeline.models.split import SEED, is_holdout
from hazeline.operators.frames import create_local_df
from hazeline.schema import TARGET
from hazeline.tasks import broadcast_model, register_module_by_value

register_module_by_value(__name__)

ROWS_PER_TASK = 5_000
_ROWS_PER_BLOCK = 4_096
# Sentinel batch number for validation rows.
_VALIDATION_BATCH = -1

_HISTORY_SCHEMA = "pass_no int, train_mse double, train_mae double, validation_mse double, validation_mae double"


@dataclass(frozen=True)
class NetConfig:
    """Network architecture and hyperparameters. Each pass (epoch) runs ``batches`` steps, one Spark job per step."""

    hidden_units: tuple[int, ...]
    passes: int = 200
    batches: int = 1
    learning_rate: float = 0.01
    weight_decay: float = 1.0
    seed: int = SEED


LARGE_NET = NetConfig((128, 64, 32))
SMALL_NET = NetConfig((64, 32, 16))


class TrainedNet(NamedTuple):
    """A trained network and its error metrics over all rows after each epoch. The last entry is for the final model."""

    net: DenseNet
    history: DataFrame


def train_net(
    df: DataFrame, keys: Sequence[str], input_scales: Sequence[Scale], config: NetConfig
) -> TrainedNet:
    """Train a PM2.5 model with MSE loss, hashing ``keys`` to assign batches and hold out 20% of rows for validation.

    The target is standardised for training and the last layer is rescaled afterwards, so predictions are in
    the target's original units. Null inputs are imputed with the feature's ``center``.
    """
    labelled_df = df.dropna(subset=[TARGET]).withColumn(
        "_validates", is_holdout(keys, "validation")
    )
    counts = labelled_df.agg(
        F.count_if(~F.col("_validates")), F.count_if("_validates")
    ).first()
    if not counts[0]:
        raise ValueError(f"there are no rows with {TARGET} to learn from")
    (target_scale,) = fit_scales(labelled_df.filter("NOT _validates"), [TARGET])
    scaled_cols = [
        F.coalesce(scale.apply(), F.lit(0.0)).alias(scale.feature)
        for scale in (*input_scales, target_scale)
    ]
    batch_col = F.when(F.col("_validates"), _VALIDATION_BATCH).otherwise(
        F.pmod(F.xxhash64(*keys), F.lit(config.batches))
    )
    shards_df = deal(
        labelled_df,
        keys,
        [*scaled_cols, batch_col.alias("_batch")],
        sum(counts),
        ROWS_PER_TASK,
    )

    sizes = (len(input_scales), *config.hidden_units, 1)
    parameters, error_sums = _run_gradient_descent(shards_df, sizes, config, counts[0])
    *hidden, (weights, biases) = as_layers(parameters, sizes)
    net = DenseNet(
        input_scales,
        [
            *hidden,
            (
                weights * target_scale.spread,
                biases * target_scale.spread + target_scale.center,
            ),
        ],
    )
    history = [
        (epoch, *_mean_errors(sums, counts, target_scale.spread))
        for epoch, sums in enumerate(error_sums, 1)
    ]
    return TrainedNet(net, create_local_df(df.sparkSession, history, _HISTORY_SCHEMA))


def _run_gradient_descent(
    shards_df: DataFrame, sizes: Sequence[int], config: NetConfig, n_rows: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the final parameters and each epoch's error sums, which are measured in the next epoch's first step.

    Like Spark ML's own optimisers, this iterates over a cached RDD of matrices to avoid query planning at each step.
    """
    n_columns = len(shards_df.columns)
    serialized_df = shards_df.mapInArrow(_serialize_blocks, "block binary")
    blocks_rdd = serialized_df.rdd.map(
        lambda row: np.frombuffer(row.block).reshape(-1, n_columns)
    ).cache()
    # Broadcast the function once so that each step serializes only the weights, not the code.
    broadcast_fn = broadcast_model(
        shards_df.sparkSession, _sum_block_gradients_and_errors
    )
    adam = Adam(initialize_parameters(sizes, config.seed), config.weight_decay)
    n_steps = config.passes * config.batches
    error_sums = []
    try:
        for step in range(n_steps + 1):
            batch_no = step % config.batches
            block_fn = partial(
                lambda *args: broadcast_fn.value(*args),
                adam.parameters,
                sizes,
                batch_no,
            )
            sums = blocks_rdd.map(block_fn).treeReduce(np.add, depth=3)
            if step and not batch_no:
                error_sums.append(sums[-4:].reshape(2, 2))
            if step < n_steps:
                adam.step(
                    sums[:-4] * config.batches / n_rows,
                    config.learning_rate * (1 - step / n_steps),
                )
    finally:
        blocks_rdd.unpersist()
    return adam.parameters, error_sums


def _serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize Arrow batches as binary matrix blocks to avoid creating a Python object per row."""
    for batch in batches:
        matrix = np.column_stack([column.to_numpy() for column in batch.columns])
        for start in range(0, len(matrix), _ROWS_PER_BLOCK):
            yield pa.record_batch(
                {"block": [matrix[start : start + _ROWS_PER_BLOCK].tobytes()]}
            )


def _sum_block_gradients_and_errors(
    parameters: np.ndarray, sizes: Sequence[int], batch_no: int, block: np.ndarray
) -> np.ndarray:
    """Sum the gradients of the block's rows in ``batch_no``. For batch 0, append the error sums over all its rows."""
    x = block[:, :-2]
    y = block[:, -2]
    batch_ids = block[:, -1]
    layers = as_layers(parameters, sizes)
    sums = np.zeros(len(parameters) + 4)
    in_batch = batch_ids == batch_no
    predictions = np.empty(len(block))
    if in_batch.any():
        predictions[in_batch] = compute_gradient(
            layers, x[in_batch], y[in_batch], as_layers(sums, sizes)
        )
        sums *= in_batch.sum()
    if not batch_no:
        predictions[~in_batch] = predict(layers, x[~in_batch])
        abs_errors = np.abs(predictions - y)
        is_validation = batch_ids == _VALIDATION_BATCH
        sums[-4:] = [
            np.sum(abs_errors[mask] ** power)
            for mask in (~is_validation, is_validation)
            for power in (2, 1)
        ]
    return sums


def _mean_errors(
    sums: np.ndarray, counts: Sequence[int], target_stddev: float
) -> Iterator[float | None]:
    for (squared, absolute), count in zip(sums, counts, strict=True):
        yield from (
            (squared / count * target_stddev**2, absolute / count * target_stddev)
            if count
            else (None, None)
        )

"""Persistence and batch scoring for a dense regression network."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hazeline.models.backprop import Layer, predict
from hazeline.models.scaling import Scale, scales_to_df
from hazeline.operators.frames import create_local_df
from hazeline.schema import PREDICTION
from hazeline.sinks.outputs import Outputs
from hazeline.sources.tables import SCHEMAS, Tables

# The network is serialized into every scoring task, so loading rejects one with more units or inputs than this.
MAX_UNITS = 4_096


@dataclass(frozen=True)
class DenseNet:
    """A dense network with standardised inputs, ReLU hidden layers and one linear output."""

    inputs: Sequence[Scale]
    layers: Sequence[Layer]

    def __post_init__(self):
        width = len(self.inputs)
        for layer_no, (weights, _) in enumerate(self.layers, start=1):
            if len(weights) != width:
                raise ValueError(
                    f"layer {layer_no} takes {len(weights)} values but is given {width}"
                )
            width = weights.shape[1]
        if width != 1 or not self.layers:
            raise ValueError("the last layer must have exactly one unit")

    @property
    def features(self) -> list[str]:
        return [scale.feature for scale in self.inputs]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the prediction column, which is null for rows with any null feature."""
        if missing_features := sorted(set(self.features) - set(df.columns)):
            raise ValueError(
                f"the table lacks the net's features {', '.join(missing_features)}"
            )
        layers = self.layers

        def predict_batch(*inputs: pa.Array) -> pa.Array:
            matrix = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in inputs]
            )
            return pa.array(predict(layers, matrix), mask=np.isnan(matrix).any(axis=1))

        return df.withColumn(
            PREDICTION,
            F.arrow_udf(predict_batch, "double")(*[s.apply() for s in self.inputs]),
        )

    def units_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights and biases as a DataFrame with the ``net_units`` schema."""
        rows = [
            (layer_no, unit_no, float(bias), weights[:, unit_no].tolist())
            for layer_no, (weights, biases) in enumerate(self.layers, start=1)
            for unit_no, bias in enumerate(biases)
        ]
        return create_local_df(spark, rows, SCHEMAS["net_units"])

    def save(self, outputs: Outputs) -> None:
        """Write the network to the ``net_inputs`` and ``net_units`` tables."""
        outputs.table("net_inputs", scales_to_df(outputs.spark, self.inputs))
        outputs.table("net_units", self.units_table(outputs.spark))

    @classmethod
    def load(cls, tables: Tables) -> DenseNet:
        """Load a saved network, validating that its inputs, layers and units are complete and their shapes match."""
        units = _collect_bounded_rows(tables, "net_units", "layer_no", "unit_no")
        units_by_layer = {
            layer_no: list(rows)
            for layer_no, rows in groupby(units, lambda row: row.layer_no)
        }
        _validate_consecutive(list(units_by_layer), 1, "layers")
        return cls(
            load_scales(tables),
            [_build_layer(layer_no, rows) for layer_no, rows in units_by_layer.items()],
        )


def load_scales(tables: Tables) -> list[Scale]:
    """Load a saved network's feature scaling parameters, in input order."""
    inputs = _collect_bounded_rows(tables, "net_inputs", "input_no")
    _validate_consecutive([row.input_no for row in inputs], 0, "inputs")
    return [Scale(row.feature, row.center, row.spread) for row in inputs]


def _collect_bounded_rows(tables: Tables, table_name: str, *order_by: str) -> list[Row]:
    rows = tables.read(table_name).orderBy(*order_by).take(MAX_UNITS + 1)
    if len(rows) > MAX_UNITS:
        raise ValueError(f"{table_name} has more than {MAX_UNITS} rows")
    return rows


def _validate_consecutive(indices: list[int], start: int, label: str) -> None:
    if indices != list(range(start, start + len(indices))):
        raise ValueError(
            f"the net's {label} must be numbered from {start} without gaps or repeats"
        )


def _build_layer(layer_no: int, units: list[Row]) -> Layer:
    _validate_consecutive(
        [unit.unit_no for unit in units], 0, f"units of layer {layer_no}"
    )
    if len({len(unit.weights) for unit in units}) > 1:
        raise ValueError(
            f"the units of layer {layer_no} differ in their number of weights"
        )
    return np.array([unit.weights for unit in units], float).T, np.array(
        [unit.bias for unit in units], float
    )

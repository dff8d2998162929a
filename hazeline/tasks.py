"""Serialization utilities that let the NumPy helpers run on executors without this package installed."""

import pickle
import sys
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def register_module_by_value(module_name: str) -> None:
    """Pickle the module's functions by value with each task that uses them, so executors need not import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size with its class definition, so each worker deserializes it only once."""
    return spark.sparkContext.broadcast(_SerializedModel(cloudpickle.dumps(model)))


class _SerializedModel:
    """Wraps a cloudpickle payload, because broadcasts use plain pickle, which serializes classes by reference."""

    def __init__(self, content: bytes):
        self.content = content

    def __reduce__(self):
        return pickle.loads, (self.content,)

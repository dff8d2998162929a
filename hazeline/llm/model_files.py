"""Persist fitted models as JSON, so later batches are scored consistently and do not need their own labels.

Unlike a pickle, a model file contains only numbers and names, so loading it cannot execute arbitrary code.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Callable
from typing import Any, TypeVar

import numpy as np
from pyspark.sql import SparkSession

from hazeline.llm.automata import Automaton
from hazeline.llm.language import LanguageModel
from hazeline.llm.lstm import BiLstm
from hazeline.llm.secret_scan import Format, SecretModel
from hazeline.llm.toxicity import Lexicon
from hazeline.llm.whitening import Centre, Whitener, Whitening
from hazeline.storage import exists, read_json, write_json

Model = TypeVar("Model", BiLstm, LanguageModel, Lexicon, SecretModel, Whitening)

_SERIALIZABLE_TYPES = {
    cls.__name__: cls
    for cls in (*Model.__constraints__, dict, Automaton, Centre, Format, Whitener)
}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write the model to a new file on any filesystem that Spark can access."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists and will not be replaced")
    write_json(spark, path, _to_json(model))


def load_model(spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load a model saved by :func:`save_model`. Raise if the file is missing, incomplete or of another model type."""
    content = read_json(spark, path)
    if not isinstance(content, dict) or content.get("kind") != model_cls.__name__:
        raise ValueError(f"{path} holds no complete {model_cls.__name__}")
    return _from_json(content)


def load_or_fit(
    spark: SparkSession,
    model_cls: type[Model],
    path: str | None,
    fit: Callable[[], Model],
) -> Model:
    """Load the model at ``path``, fitting and saving it first if missing. If ``path`` is None, fit without saving."""
    if path is None:
        return fit()
    if not exists(spark, path):
        save_model(spark, fit(), path)
    return load_model(spark, model_cls, path)


def _to_json(value: Any) -> Any:
    if isinstance(value, np.ndarray):
        return {
            "dtype": value.dtype.str,
            "shape": value.shape,
            "base64": b64encode(value.tobytes()).decode(),
        }
    if type(value) in _SERIALIZABLE_TYPES.values():
        fields = value if isinstance(value, dict) else value._asdict()
        return {
            "kind": type(value).__name__,
            "fields": {name: _to_json(field) for name, field in fields.items()},
        }
    if isinstance(value, list | tuple):
        return list(map(_to_json, value))
    return value.item() if isinstance(value, np.generic) else value


def _from_json(content: Any) -> Any:
    match content:
        case {"dtype": dtype, "shape": shape, "base64": data}:
            return np.frombuffer(b64decode(data), dtype).reshape(shape)
        case {"kind": type_name, "fields": fields}:
            return _SERIALIZABLE_TYPES[type_name](
                **{name: _from_json(field) for name, field in fields.items()}
            )
        case list():
            return list(map(_from_json, content))
    return content

"""Stage checkpoints that let an interrupted job resume where it left off."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hazeline.sinks.outputs import Outputs
from hazeline.storage import join_path, read_json, write_json

log = logging.getLogger(__name__)

COMPLETION_MARKER = "_FINISHED.json"


class Stage(NamedTuple):
    """A completed stage's persisted rows and a version token that changes on every rebuild."""

    rows: DataFrame
    token: str


def run_stage(
    out: Outputs, name: str, inputs: Sequence[str], build_fn: Callable[[], DataFrame]
) -> Stage:
    """Build and persist the stage ``name``, or reuse it if it already completed with the same ``inputs``.

    ``inputs`` identifies the stage's dependencies: table fingerprints and upstream stage tokens. The completion
    marker is written last, inside the table's folder, so a rebuild starts by invalidating it.
    """
    path = out.path(f"{name}.parquet")
    marker = read_json(out.spark, join_path(path, COMPLETION_MARKER))
    if marker and marker["inputs"] == list(inputs):
        log.info("reusing finished stage %s", name)
        return Stage(
            out.spark.read.schema(StructType.fromJson(marker["schema"])).parquet(path),
            marker["token"],
        )
    stage = Stage(out.table(name, build_fn()), uuid.uuid4().hex)
    marker = {
        "inputs": list(inputs),
        "token": stage.token,
        "schema": stage.rows.schema.jsonValue(),
    }
    write_json(out.spark, join_path(path, COMPLETION_MARKER), marker)
    return stage

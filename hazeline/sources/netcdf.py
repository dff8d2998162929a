"""Read classic NetCDF weather files (CDF-1, CDF-2 and CDF-5) one time step at a time.

A first pass reads only the file headers to build a table of time steps. Spark distributes these across the cluster
and each task reads only its own byte ranges, so a single file can hold a full year. NetCDF-4 is a different,
HDF5-based format; convert it with ``nccopy -k cdf5``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.schema import WEATHER_VARIABLES
from hazeline.sources.binary import open_file
from hazeline.sources.tables import SCHEMAS, nan_to_null
from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

CELLS_PER_TASK = 4_000_000

# Type codes from the NetCDF file format specification.
_TYPES = {
    1: "i1",
    2: "S1",
    3: "i2",
    4: "i4",
    5: "f4",
    6: "f8",
    7: "u1",
    8: "u2",
    9: "u4",
    10: "i8",
    11: "u8",
}
_AXES = (("valid_time", "time"), ("latitude", "lat"), ("longitude", "lon"))
_SHAPE_SCHEMA = (
    "file_path string, content binary, steps long, cells long, problem string"
)
_CELL_SCHEMA = f"file_path string, {SCHEMAS['weather_grid']}"


class _Variable(NamedTuple):
    """Variable metadata and byte layout: slice ``i`` of the first dimension starts at ``begin + i * stride``."""

    dimensions: tuple[str, ...]
    shape: tuple[int, ...]
    attributes: dict
    dtype: np.dtype
    begin: int
    stride: int


def read_shapes(files: DataFrame) -> DataFrame:
    """Return each file's number of time ``steps`` and ``cells`` per step, or its error in ``problem``."""
    schema = to_arrow_schema(StructType.fromDDL(_SHAPE_SCHEMA))
    return files.mapInArrow(
        lambda batches: _read_shape_batches(batches, schema), _SHAPE_SCHEMA
    )


def read_weather(shapes: DataFrame) -> DataFrame:
    """Read the files from :func:`read_shapes` into ``file_path`` plus the ``weather_grid`` columns.

    The coordinate variables define the rows. Weather variables missing from a file are null.
    Standalone files are split across tasks by time step. Files stored inline in ``content`` are read by one task each.
    """
    total_cells = shapes.agg(F.sum(F.col("steps") * F.col("cells"))).first()[0] or 0
    num_tasks = max(
        math.ceil(total_cells / CELLS_PER_TASK),
        shapes.sparkSession.sparkContext.defaultParallelism,
    )
    steps_per_split = F.ceil(total_cells / (8 * num_tasks) / F.col("cells"))
    splits = (
        shapes.where("steps > 0 AND cells > 0")
        .withColumn(
            "stride",
            F.when(F.col("content").isNull(), steps_per_split).otherwise(
                F.col("steps")
            ),
        )
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), F.col("steps") - 1, "stride"))
        )
    )
    return nan_to_null(
        splits.repartition(num_tasks, "file_path", "first").mapInArrow(
            _read_cell_batches, _CELL_SCHEMA
        )
    )


def _read_shape_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        uri = row["file_path"]
        try:
            with open_file(uri, row["content"]) as file:
                variables = _read_header(uri, file)
                n_steps, n_rows, n_cols = (
                    axis.shape[0] for axis in _get_axes(uri, variables)
                )
                if max(map(_end_offset, variables.values())) > file.size():
                    raise ValueError(f"{uri} is cut off")
            shape = row | {"steps": n_steps, "cells": n_rows * n_cols}
        except (ValueError, LookupError) as error:
            shape = {"file_path": uri, "problem": repr(error)}
        yield pa.RecordBatch.from_pylist([shape], schema)


def _read_cell_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        uri = split["file_path"]
        with open_file(uri, split["content"]) as file:
            variables = _read_header(uri, file)
            time, *spatial_axes = _get_axes(uri, variables)
            coords = [
                _read_values(file, axis, 0, axis.shape[0]) for axis in spatial_axes
            ]
            lat, lon = (grid.ravel() for grid in np.meshgrid(*coords, indexing="ij"))
            unit, epoch = (
                time.attributes["units"]
                .tobytes()
                .rstrip(b"\0")
                .decode()
                .split(" since ")
            )
            for step in range(
                split["first"], min(split["first"] + split["stride"], split["steps"])
            ):
                timestamp = pd.Timestamp(epoch) + pd.Timedelta(
                    _read_values(file, time, step, 1)[0], unit
                )
                weather = {
                    name: _read_values(file, variables.get(name), step, lat.size)
                    for name in WEATHER_VARIABLES
                }
                valid_time = np.full(
                    lat.size, timestamp.round("ms").to_datetime64(), "datetime64[us]"
                )
                key_cols = {
                    "file_path": pa.repeat(uri, lat.size),
                    "valid_time": valid_time,
                    "lat": lat,
                    "lon": lon,
                }
                yield pa.record_batch(key_cols | weather)


def _get_axes(uri: str, variables: dict[str, _Variable]) -> list[_Variable]:
    """Return the time, latitude and longitude variables, validating that weather variables have those dimensions."""
    dimensions = tuple(
        next((name for name in aliases if name in variables), None) for aliases in _AXES
    )
    if None in dimensions:
        raise ValueError(f"{uri} lacks a time, latitude or longitude")
    if any(
        variables[name].dimensions != dimensions
        for name in WEATHER_VARIABLES
        if name in variables
    ):
        raise ValueError(
            f"{uri} has weather variables that are not by time, latitude and longitude"
        )
    return [variables[name] for name in dimensions]


def _end_offset(variable: _Variable) -> int:
    """Return the offset of the first byte after a variable's data."""
    n_slices, *slice_shape = variable.shape or (1,)
    return (
        n_slices
        and variable.begin
        + (n_slices - 1) * variable.stride
        + math.prod(slice_shape) * variable.dtype.itemsize
    )


def _read_values(
    file: pa.NativeFile, variable: _Variable | None, index: int, count: int
) -> np.ndarray:
    """Read and unpack ``count`` values starting at slice ``index``, with NaN for missing values."""
    if variable is None:
        return np.full(count, np.nan)
    data = file.read_at(
        count * variable.dtype.itemsize, variable.begin + index * variable.stride
    )
    packed = np.frombuffer(data, variable.dtype, count)
    attributes = variable.attributes
    values = packed.astype("f8") * attributes.get("scale_factor", 1) + attributes.get(
        "add_offset", 0
    )
    fill_values = [
        *attributes.get("_FillValue", []),
        *attributes.get("missing_value", []),
    ]
    return np.where(np.isin(packed, fill_values), np.nan, values)


def _read_header(uri: str, file: pa.NativeFile) -> dict[str, _Variable]:
    magic = file.read(4)
    if magic not in (b"CDF\1", b"CDF\2", b"CDF\5"):
        raise ValueError(
            f"{uri} is not a classic NetCDF file; convert NetCDF-4 with `nccopy -k cdf5`"
        )

    def read_int(size: int = 8 if magic[3] == 5 else 4) -> int:
        return int.from_bytes(file.read(size), "big")

    def read_dtype() -> np.dtype:
        return np.dtype(">" + _TYPES[read_int(4)])

    def read_array(dtype: np.dtype) -> np.ndarray:
        size = read_int() * dtype.itemsize
        return np.frombuffer(file.read(size + -size % 4)[:size], dtype)

    def read_named_items(read_item) -> dict:
        read_int(4)
        return {
            read_array(np.dtype("S1")).tobytes().decode(): read_item()
            for _ in range(read_int())
        }

    def read_attributes() -> dict:
        return read_named_items(lambda: read_array(read_dtype()))

    def read_variable() -> _Variable:
        dim_names = tuple(list(dim_sizes)[read_int()] for _ in range(read_int()))
        shape = tuple(dim_sizes[name] or n_records for name in dim_names)
        attributes = read_attributes()
        dtype = read_dtype()
        _ = read_int()
        begin = read_int(4 if magic[3] == 1 else 8)
        return _Variable(
            dim_names,
            shape,
            attributes,
            dtype,
            begin,
            math.prod(shape[1:]) * dtype.itemsize,
        )

    n_records = read_int()
    dim_sizes = read_named_items(read_int)
    _ = read_attributes()
    variables = read_named_items(read_variable)
    # Variables along the unlimited dimension are interleaved, one padded slice of each per record.
    record_vars = {
        name: v
        for name, v in variables.items()
        if v.dimensions and dim_sizes[v.dimensions[0]] == 0
    }
    record_size = sum(v.stride + -v.stride % 4 for v in record_vars.values())
    return variables | {
        name: v._replace(stride=record_size) for name, v in record_vars.items()
    }

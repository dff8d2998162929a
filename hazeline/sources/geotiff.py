"""Distributed block-level reader for band 1 of north-up GeoTIFF files.

The first step reads only the file headers to build a table of blocks (tiles or strips). Spark distributes these
across the cluster, and each task reads and decodes only its own byte ranges, so no file has to fit in one task.
Compressed blocks must be decompressed sequentially, so one task streams a large block into chunks for other tasks.
Supports classic TIFF and BigTIFF, either uncompressed or with Deflate or LZW compression.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.sources.binary import open_file
from hazeline.sources.tables import SCHEMAS
from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

SAMPLES_PER_TASK = 8_000_000
MAX_BLOCK_BYTES = 8 * 1024**2
# Large enough for a full LZW code table; decompresses to about 10 MB at most.
_READ_BYTES = 8 * 1024
# Maximum offset, in pixels, between a file's edges and its pollutant's grid that is treated as rounding error.
MAX_ALIGNMENT_ERROR = 0.25

# Tag numbers from the TIFF 6.0 and GeoTIFF 1.1 specifications, and GDAL's no-data tag.
_TAGS = {
    256: "width",
    257: "height",
    258: "bits",
    259: "compression",
    273: "offsets",
    277: "bands",
    278: "block_height",
    279: "lengths",
    284: "planar",
    317: "predictor",
    322: "block_width",
    323: "block_height",
    324: "offsets",
    325: "lengths",
    339: "sample_format",
    33550: "scale",
    33922: "tiepoint",
    34264: "transform",
    34735: "geo_keys",
    42113: "nodata",
}
_DEFAULTS = {
    "compression": 1,
    "bands": 1,
    "planar": 1,
    "predictor": 1,
    "sample_format": 1,
}
_FIELD_TYPES = {1: "u1", 2: "u1", 3: "u2", 4: "u4", 12: "f8", 16: "u8"}
_SAMPLE_KINDS = {1: "u", 2: "i", 3: "f"}
_RASTER_TYPE_KEY = 1025
_GEOGRAPHIC_CRS_KEY = 2048
_PROJECTED_CRS_KEY = 3072

_HEADER_SCHEMA = (
    "file_path string, delivered_at timestamp_ntz, x0 double, dx double, y0 double, dy double, "
    "n_rows long, n_cols long, crs string, "
    "compression int, row_bytes long, "
    "coding struct<dtype: string, predictor: int, bands: int, width: long, nodata: double>, "
    "blocks array<struct<row: long, col: long, n_rows: long, n_cols: long, offset: long, length: long, data: binary>>, "
    "problem string"
)
_BLOCK_KEY = ["file_path", "row", "col"]

# LZW's two control codes, and the bit widths of the codes that follow each clear code.
_CLEAR, _END = 256, 257
_CODE_WIDTHS = np.repeat([9, 10, 11, 12], [254, 512, 1024, 2052])


def read_headers(files: DataFrame) -> DataFrame:
    """Read each file's georeferencing (as in ``raster_grids``), ``coding`` and ``blocks``.

    Unreadable files get an error in ``problem`` instead. Blocks of packed files include their bytes in ``data``.
    """
    schema = to_arrow_schema(StructType.fromDDL(_HEADER_SCHEMA))

    def parse_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                try:
                    header = _read_header(file["file_path"], file["content"])
                except (ValueError, KeyError, struct.error) as exc:
                    header = {"problem": repr(exc)}
                yield pa.RecordBatch.from_pylist([file | header], schema)

    return files.mapInArrow(parse_headers, _HEADER_SCHEMA)


def flag_misaligned_files(headers_df: DataFrame) -> DataFrame:
    """Set ``problem`` for files that are not aligned with their ``pollutant``'s reference pixel grid.

    The reference is the most common grid, so an outlier cannot invalidate other files. ``headers_df`` is scanned twice.
    """
    log_sizes = [F.round(F.log(size), 3) for size in ("dx", "dy")]
    subpixel_offsets = [
        F.pmod(
            F.rint(F.expr(edge) / MAX_ALIGNMENT_ERROR), F.lit(1 / MAX_ALIGNMENT_ERROR)
        )
        for edge in ("x0 / dx", "y0 / dy")
    ]
    candidates_df = (
        headers_df.where("problem IS NULL")
        .groupBy("pollutant", "crs", *log_sizes, *subpixel_offsets)
        .agg(
            (-F.count("*")).alias("rank"),
            F.min(F.struct("file_path", "x0", "dx", "y0", "dy", "crs")).alias(
                "lattice"
            ),
        )
    )
    grids_df = candidates_df.groupBy("pollutant").agg(
        F.min(F.struct("rank", "lattice"))["lattice"].alias("lattice")
    )

    alignment_errors = []
    for offset, size, count in (
        ("x0 - lattice.x0", "dx", "n_cols"),
        ("lattice.y0 - y0", "dy", "n_rows"),
    ):
        origin_offset = F.expr(f"({offset}) / lattice.{size}")
        origin_error = origin_offset - F.rint(origin_offset)
        alignment_errors += [
            F.abs(origin_error),
            F.abs(origin_error + F.expr(f"({size} / lattice.{size} - 1) * {count}")),
        ]
    is_misaligned = (F.greatest(*alignment_errors) > MAX_ALIGNMENT_ERROR) | F.expr(
        "crs != lattice.crs"
    )
    problem = F.coalesce(
        "problem",
        F.when(is_misaligned, "not on the grid of its pollutant's other files"),
    )
    return (
        headers_df.join(F.broadcast(grids_df), "pollutant", "left")
        .withColumn("problem", problem)
        .drop("lattice")
    )


def align_to_common_grids(headers_df: DataFrame) -> DataFrame:
    """Add each file's ``row_shift`` and ``col_shift`` within the bounding grid of its ``pollutant``'s files.

    Shifts are rounded to whole pixels. ``headers_df`` is scanned twice, so it should be checkpointed.
    """
    origins_df = headers_df.groupBy("pollutant").agg(
        F.min("x0").alias("west"), F.max("y0").alias("north")
    )
    offsets = {"row_shift": "(north - y0) / dy", "col_shift": "(x0 - west) / dx"}
    shifts = {
        name: F.rint(F.expr(offset)).cast("long") for name, offset in offsets.items()
    }
    return (
        headers_df.join(F.broadcast(origins_df), "pollutant")
        .withColumns(shifts)
        .drop("west", "north")
    )


def build_common_grids(aligned_df: DataFrame) -> DataFrame:
    """Build the ``raster_grids`` table from the output of :func:`align_to_common_grids`."""
    return aligned_df.groupBy("pollutant").agg(
        F.min("x0").alias("x0"),
        F.min("dx").alias("dx"),
        F.max("y0").alias("y0"),
        F.min("dy").alias("dy"),
        F.max(F.col("row_shift") + F.col("n_rows")).alias("n_rows"),
        F.max(F.col("col_shift") + F.col("n_cols")).alias("n_cols"),
        F.min("crs").alias("crs"),
    )


def has_overlapping_files(aligned_df: DataFrame, by: Sequence[str]) -> bool:
    """Check whether any two files from :func:`align_to_common_grids` overlap within the same ``by`` group."""
    row = F.explode(
        F.sequence("row_shift", F.col("row_shift") + F.col("n_rows") - 1)
    ).alias("row")
    intervals_df = aligned_df.select(
        *by, row, "col_shift", (F.col("col_shift") + F.col("n_cols")).alias("end")
    )
    prev_end = F.lag("end").over(Window.partitionBy(*by, "row").orderBy("col_shift"))
    return (
        intervals_df.withColumn("end_before", prev_end)
        .where("end_before > col_shift")
        .count()
        > 0
    )


def read_strips(aligned_df: DataFrame) -> DataFrame:
    """Read the samples of the files from :func:`align_to_common_grids` into the ``raster_strips`` schema."""
    file_cols = [
        "file_path",
        "delivered_at",
        "row_shift",
        "col_shift",
        "compression",
        "row_bytes",
        "coding",
    ]
    blocks = aligned_df.select(*file_cols, F.inline("blocks"))
    oversized_per_file = F.size(F.filter("blocks.n_rows", _is_oversized_block))
    n_samples, n_oversized = aligned_df.agg(
        F.sum(F.col("n_rows") * F.col("n_cols")), F.sum(oversized_per_file)
    ).first()
    if n_oversized:
        is_oversized = _is_oversized_block(F.col("n_rows"))
        blocks = blocks.where(~is_oversized).union(
            _split_blocks(
                blocks.where(is_oversized).repartition(n_oversized, *_BLOCK_KEY)
            )
        )
    n_partitions = max(
        math.ceil((n_samples or 0) / SAMPLES_PER_TASK),
        aligned_df.sparkSession.sparkContext.defaultParallelism,
    )
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS["raster_strips"]))

    def decode_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                yield pa.RecordBatch.from_pydict(_block_to_strips(block), schema)

    return blocks.repartition(n_partitions, *_BLOCK_KEY).mapInArrow(
        decode_strips, SCHEMAS["raster_strips"]
    )


def _is_oversized_block(n_rows: Column) -> Column:
    return (n_rows > 1) & (n_rows * F.col("row_bytes") > MAX_BLOCK_BYTES)


def _split_blocks(blocks: DataFrame) -> DataFrame:
    schema = to_arrow_schema(blocks.schema)

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                yield from (
                    pa.RecordBatch.from_pylist([chunk], schema)
                    for chunk in _split_compressed_block(block)
                )

    return blocks.mapInArrow(split_into_chunks, blocks.schema)


def _read_tags(uri: str, content: bytes | None) -> tuple[str, dict[str, list]]:
    """Return the byte order and the values of the first image's supported tags."""
    with open_file(uri, content) as file:
        header = file.read_at(16, 0)
        byte_order = {b"II*\0": "<", b"II+\0": "<", b"MM\0*": ">", b"MM\0+": ">"}.get(
            header[:4]
        )
        if byte_order is None:
            raise ValueError(f"{uri} is not a TIFF file")
        is_bigtiff = struct.unpack_from(byte_order + "H", header, 2)[0] == 43
        offset_fmt, count_fmt = (
            struct.Struct(byte_order + code) for code in ("QQ" if is_bigtiff else "IH")
        )
        entry_fmt = struct.Struct(byte_order + ("HHQ8s" if is_bigtiff else "HHI4s"))
        (ifd_offset,) = offset_fmt.unpack_from(header, offset_fmt.size)
        if ifd_offset >= file.size():
            raise ValueError(f"{uri} is cut off")
        (n_entries,) = count_fmt.unpack(file.read_at(count_fmt.size, ifd_offset))
        tags = {name: [value] for name, value in _DEFAULTS.items()}
        for tag, field_type, count, data in entry_fmt.iter_unpack(
            file.read_at(n_entries * entry_fmt.size, ifd_offset + count_fmt.size)
        ):
            if tag in _TAGS:
                dtype = np.dtype(byte_order + _FIELD_TYPES[field_type])
                if count * dtype.itemsize > offset_fmt.size:
                    data = file.read_at(
                        count * dtype.itemsize,
                        min(offset_fmt.unpack(data)[0], file.size()),
                    )
                tags[_TAGS[tag]] = np.frombuffer(data, dtype, count).tolist()
        if np.add(tags["offsets"], tags["lengths"]).max() > file.size():
            raise ValueError(f"{uri} is cut off")
    return byte_order, tags


def _parse_georeference(uri: str, tags: dict[str, list]) -> dict:
    key_directory = tags.get("geo_keys", [])
    geo_keys = dict(zip(key_directory[4::4], key_directory[7::4], strict=True))
    if "scale" in tags and "tiepoint" in tags:
        (dx, dy, *_), (col, row, _, x, y, *_) = tags["scale"], tags["tiepoint"]
        x0, y0, skew = x - col * dx, y + row * dy, 0
    elif "transform" in tags:
        dx, skew_x, _, x0, skew_y, scale_y, _, y0 = tags["transform"][:8]
        dy, skew = -scale_y, skew_x or skew_y
    else:
        raise ValueError(f"{uri} has no map placement")
    if skew or dx <= 0 or dy <= 0 or _PROJECTED_CRS_KEY in geo_keys:
        raise ValueError(f"{uri} is not a north-up raster in degrees")
    if geo_keys.get(_RASTER_TYPE_KEY) == 2:
        x0, y0 = x0 - dx / 2, y0 + dy / 2
    return {
        "x0": x0,
        "dx": dx,
        "y0": y0,
        "dy": dy,
        "crs": f"EPSG:{geo_keys.get(_GEOGRAPHIC_CRS_KEY, 4326)}",
    }


def _read_header(uri: str, content: bytes | None) -> dict:
    byte_order, tags = _read_tags(uri, content)
    tag = {name: values[0] for name, values in tags.items()}
    height, width = tag["height"], tag["width"]
    block_height = tag.get("block_height", height)
    block_width = tag.get("block_width", width)
    block_origins = [
        (row, col)
        for row in range(0, height, block_height)
        for col in range(0, width, block_width)
    ]
    bands = tag["bands"] if tag["planar"] == 1 else 1
    row_bytes = block_width * bands * tag["bits"] // 8
    blocks = []
    # Band 1's blocks come first. Compressed blocks must be decoded sequentially; others can be split by row.
    for (row, col), offset, length in zip(
        block_origins, tags["offsets"], tags["lengths"], strict=False
    ):
        n_rows = min(block_height, height - row)
        n_cols = min(block_width, width - col)
        step = (
            n_rows
            if length and tag["compression"] != 1
            else max(1, MAX_BLOCK_BYTES // row_bytes)
        )
        for row_offset in range(0, n_rows, step):
            chunk_rows = min(step, n_rows - row_offset)
            start = offset + row_offset * row_bytes
            size = (
                length if chunk_rows == n_rows else min(length, chunk_rows * row_bytes)
            )
            blocks.append(
                (
                    row + row_offset,
                    col,
                    chunk_rows,
                    n_cols,
                    start,
                    size,
                    content and content[start : start + size],
                )
            )
    encoding = {
        "dtype": f"{byte_order}{_SAMPLE_KINDS[tag['sample_format']]}{tag['bits'] // 8}",
        "predictor": tag["predictor"],
        "bands": bands,
        "width": block_width,
        "nodata": (
            float(bytes(tags["nodata"]).rstrip(b"\0")) if "nodata" in tags else None
        ),
    }
    storage = {
        "compression": tag["compression"],
        "row_bytes": row_bytes,
        "coding": encoding,
        "blocks": blocks,
    }
    return (
        _parse_georeference(uri, tags) | {"n_rows": height, "n_cols": width} | storage
    )


def _decompress_block(block: dict) -> Iterator[bytes]:
    """Yield a block's decompressed bytes in chunks of bounded size."""
    decompress = {1: _read_chunks, 5: unpack_lzw, 8: _inflate, 32946: _inflate}.get(
        block["compression"]
    )
    if decompress is None:
        raise ValueError(f"TIFF compression {block['compression']} is not supported")
    with open_file(block["file_path"], block["data"]) as file:
        stream = file.get_stream(
            block["offset"] if block["data"] is None else 0, block["length"]
        )
        yield from decompress(
            pa.BufferedInputStream(stream, min(block["length"], MAX_BLOCK_BYTES))
        )


def _split_compressed_block(block: dict) -> Iterator[dict]:
    """Split a compressed block into uncompressed blocks on row boundaries, without loading it all into memory."""
    step = max(1, MAX_BLOCK_BYTES // block["row_bytes"])
    chunks = _decompress_block(block)
    buffer = bytearray()
    for row_offset in range(0, block["n_rows"], step):
        n_rows = min(step, block["n_rows"] - row_offset)
        size = n_rows * block["row_bytes"]
        while len(buffer) < size:
            if (chunk := next(chunks, None)) is None:
                raise ValueError(
                    f"a block of {block['file_path']} ends before its last row"
                )
            buffer += chunk
        data, buffer = bytes(buffer[:size]), buffer[size:]
        yield block | {
            "row": block["row"] + row_offset,
            "n_rows": n_rows,
            "compression": 1,
            "length": size,
            "data": data,
        }


def _read_samples(block: dict) -> np.ndarray:
    """Read a block's samples. A zero-length (sparse) block was never written, so all its pixels are NaN."""
    if not block["length"]:
        return np.full((block["n_rows"], block["n_cols"]), np.nan)
    return _decode_block(
        b"".join(_decompress_block(block)), block["n_rows"], **block["coding"]
    )[:, : block["n_cols"]]


def _block_to_strips(block: dict) -> dict:
    samples = _read_samples(block)
    return {
        "file_path": [block["file_path"]] * len(samples),
        "pixel_row": block["row_shift"] + block["row"] + np.arange(len(samples)),
        "first_col": [block["col_shift"] + block["col"]] * len(samples),
        "samples": list(samples),
        "delivered_at": [block["delivered_at"]] * len(samples),
    }


def _decode_block(
    data: bytes,
    height: int,
    dtype: str,
    predictor: int,
    bands: int,
    width: int,
    nodata: float | None,
) -> np.ndarray:
    """Decode band 1 of an uncompressed block to doubles, replacing no-data values with NaN."""
    itemsize = np.dtype(dtype).itemsize
    shape = (height, width, bands)
    raw = np.frombuffer(data, "u1", math.prod(shape) * itemsize)
    if predictor == 3:
        byte_planes = (
            raw.reshape(height, -1, bands)
            .cumsum(axis=1, dtype="u1")
            .reshape(height, itemsize, -1)
        )
        values = byte_planes.transpose(0, 2, 1).copy().view(">" + dtype[1:])
    elif predictor == 2:
        values = (
            raw.view(f"{dtype[0]}u{itemsize}")
            .reshape(shape)
            .cumsum(axis=1, dtype=f"u{itemsize}")
            .view(dtype[1:])
        )
    else:
        values = raw.view(dtype)
    band = values.reshape(shape)[:, :, 0]
    return (
        band.astype("f8")
        if nodata is None
        else np.where(band == nodata, np.nan, band.astype("f8"))
    )


def _read_chunks(stream: pa.NativeFile) -> Iterator[bytes]:
    return iter(lambda: stream.read(_READ_BYTES), b"")


def _inflate(stream: pa.NativeFile) -> Iterator[bytes]:
    return map(zlib.decompressobj().decompress, _read_chunks(stream))


def unpack_lzw(stream: pa.NativeFile) -> Iterator[bytes]:
    """Decompress an LZW stream (TIFF specification, section 13), one code table at a time."""
    code_ends = np.cumsum(_CODE_WIDTHS)
    data = stream.read(_READ_BYTES)
    bit_offset = 0
    while n_codes := np.searchsorted(code_ends, 8 * len(data) - bit_offset, "right"):
        words = np.ndarray(len(data), ">u4", data + bytes(3), strides=1)
        ends = bit_offset + code_ends[:n_codes]
        widths = _CODE_WIDTHS[:n_codes]
        byte_offsets = (ends - widths) >> 3
        codes = (
            words[byte_offsets] >> (8 * byte_offsets + 32 - ends) & (1 << widths) - 1
        )
        stop = np.append((codes == _CLEAR) | (codes == _END), True).argmax()
        yield _decode_lzw_codes(codes[:stop])
        if stop == n_codes or codes[stop] == _END:
            break
        bytes_consumed, bit_offset = divmod(int(ends[stop]), 8)
        data = data[bytes_consumed:] + stream.read(bytes_consumed)


def _decode_lzw_codes(codes: np.ndarray) -> bytes:
    """Decode LZW codes by resolving back-references.

    Code ``258 + n`` expands to the output of the ``n``-th code plus one byte, so every byte resolves to a literal.
    """
    is_backref = codes > _END
    parents = np.where(is_backref, codes - (_END + 1), np.arange(len(codes)))
    if np.any(parents + is_backref > np.arange(len(codes))):
        raise ValueError("damaged LZW data")
    depths = is_backref.astype(np.int64)
    ancestors = parents
    while (ancestor_depths := depths[ancestors]).any():
        depths = depths + ancestor_depths
        ancestors = ancestors[ancestors]
    lengths = depths + 1
    starts = np.cumsum(lengths) - lengths
    source_indices = np.arange(lengths.sum()) + np.repeat(
        starts[parents] - starts, lengths
    )
    while not np.array_equal(
        source_indices, next_indices := source_indices[source_indices]
    ):
        source_indices = next_indices
    return np.repeat(codes.astype(np.uint8), lengths)[source_indices].tobytes()

"""Minimal encoders for the GeoTIFF and NetCDF variants that the readers must support."""

from __future__ import annotations

import struct
import zlib
from itertools import accumulate

import numpy as np

_TIFF_TYPES = {"B": 2, "H": 3, "I": 4, "d": 12, "Q": 16}
_NETCDF_TYPES = {"S1": 2, "i2": 3, "i4": 4, "f4": 5, "f8": 6, "i8": 10}


def lzw(data: bytes) -> bytes:
    codes, table, prefix = [(256, 9)], {}, b""

    def emit(code: int) -> None:
        codes.append((code, (258 + len(table)).bit_length()))

    for byte in data:
        candidate = prefix + bytes([byte])
        if len(candidate) == 1 or candidate in table:
            prefix = candidate
            continue
        emit(table.get(prefix, prefix[0]))
        table[candidate], prefix = 258 + len(table), candidate[-1:]
        if 258 + len(table) == 4094:
            emit(256)
            table.clear()
    emit(table.get(prefix, prefix[0]))
    codes.append((257, (259 + len(table)).bit_length()))
    return np.packbits(
        [int(bit) for code, width in codes for bit in f"{code:0{width}b}"]
    ).tobytes()


def _apply_predictor(block: np.ndarray, predictor: int) -> bytes:
    """Serialize a block of shape (rows, columns, bands), applying the TIFF predictor's horizontal differencing."""
    itemsize = block.dtype.itemsize
    order = block.dtype.str[0]
    if predictor == 2:
        unsigned = block.view(f"{order}u{itemsize}")
        return (
            np.diff(unsigned, axis=1, prepend=np.zeros_like(unsigned[:, :1]))
            .astype(unsigned.dtype)
            .tobytes()
        )
    if predictor == 3:
        sample_bytes = (
            block.astype(f">f{itemsize}").view("u1").reshape(len(block), -1, itemsize)
        )
        byte_planes = sample_bytes.transpose(0, 2, 1).reshape(
            len(block), -1, block.shape[2]
        )
        return np.diff(byte_planes, axis=1, prepend=np.uint8(0)).tobytes()
    return block.tobytes()


def encode_geotiff(
    band: np.ndarray,
    corner: tuple[float, float] = (70, 30),
    pixel: tuple[float, float] = (1, 1),
    dtype: str = "<f8",
    compression: int = 1,
    predictor: int = 1,
    tile: int | None = None,
    bands: int = 1,
    big: bool = False,
    matrix: bool = False,
    nodata: int | None = None,
) -> bytes:
    order, (height, width), (x0, y0), (dx, dy) = dtype[0], band.shape, corner, pixel
    image = np.dstack([band + band_index for band_index in range(bands)])
    block_height, block_width = (tile, tile) if tile else (40, width)
    if tile:
        image = np.pad(image, [(0, -height % tile), (0, -width % tile), (0, 0)])
    compress = {1: bytes, 5: lzw, 8: zlib.compress}[compression]
    blocks = [
        compress(
            _apply_predictor(
                image[row : row + block_height, col : col + block_width].astype(dtype),
                predictor,
            )
        )
        for row in range(0, height, block_height)
        for col in range(0, width, block_width)
    ]
    lengths = [len(block) for block in blocks]
    offset_fmt = "Q" if big else "I"
    offsets = list(accumulate(lengths[:-1], initial=16))
    tags = {
        256: ("I", [width]),
        257: ("H", [height]),
        258: ("H", [8 * int(dtype[2])] * bands),
        259: ("H", [compression]),
        262: ("H", [1]),
        277: ("H", [bands]),
        317: ("H", [predictor]),
        339: ("H", ["uif".index(dtype[1]) + 1] * bands),
        34735: ("H", [1, 1, 0, 2, 1024, 0, 1, 2, 2048, 0, 1, 4326]),
    }
    if tile:
        tags |= {
            322: ("H", [tile]),
            323: ("H", [tile]),
            324: (offset_fmt, offsets),
            325: (offset_fmt, lengths),
        }
    else:
        tags |= {
            273: (offset_fmt, offsets),
            278: ("H", [block_height]),
            279: (offset_fmt, lengths),
        }
    if matrix:
        tags[34264] = ("d", [dx, 0, 0, x0, 0, -dy, 0, y0, 0, 0, 0, 0, 0, 0, 0, 1])
    else:
        tags |= {33550: ("d", [dx, dy, 0]), 33922: ("d", [0, 0, 0, x0, y0, 0])}
    if nodata is not None:
        tags[42113] = ("B", list(f"{nodata}\0".encode()))

    body = b"".join(blocks)
    entries = b""
    offset_size = struct.calcsize(offset_fmt)
    for tag, (type_code, values) in sorted(tags.items()):
        data = struct.pack(f"{order}{len(values)}{type_code}", *values)
        if len(data) > offset_size:
            body, data = body + data, struct.pack(order + offset_fmt, 16 + len(body))
        entries += struct.pack(
            f"{order}HH{offset_fmt}{offset_size}s",
            tag,
            _TIFF_TYPES[type_code],
            len(values),
            data,
        )
    ifd_offset = 16 + len(body)
    header = (
        struct.pack(order + "HHHQ", 43, 8, 0, ifd_offset)
        if big
        else struct.pack(order + "HI8x", 42, ifd_offset)
    )
    entry_count = struct.pack(order + ("Q" if big else "H"), len(tags))
    return (
        (b"II" if order == "<" else b"MM")
        + header
        + body
        + entry_count
        + entries
        + bytes(offset_size)
    )


def encode_netcdf(
    variables: dict[str, tuple[np.ndarray, dict]],
    version: int = 1,
    unlimited: bool = False,
) -> bytes:
    """Encode variables as a classic NetCDF file.

    ``variables`` maps names to (values, attributes); the first three are the coordinate variables of the others.
    """

    def pack_count(value: int) -> bytes:
        return value.to_bytes(8 if version == 5 else 4, "big")

    def pack_array(values: np.ndarray) -> bytes:
        raw = values.astype(values.dtype.newbyteorder(">")).tobytes()
        return raw + bytes(-len(raw) % 4)

    def pack_type(values: np.ndarray) -> bytes:
        return struct.pack(">i", _NETCDF_TYPES[values.dtype.str[1:]])

    def as_array(value) -> np.ndarray:
        return (
            np.frombuffer(value.encode(), "S1")
            if isinstance(value, str)
            else np.array([value])
        )

    def pack_list(tag: int, items: dict[str, bytes]) -> bytes:
        entries = [
            pack_count(len(name)) + pack_array(as_array(name)) + item
            for name, item in items.items()
        ]
        return (
            struct.pack(">i", tag if items else 0)
            + pack_count(len(items))
            + b"".join(entries)
        )

    def pack_attrs(attrs: dict) -> bytes:
        arrays = {name: as_array(value) for name, value in attrs.items()}
        return pack_list(
            12,
            {
                name: pack_type(a) + pack_count(a.size) + pack_array(a)
                for name, a in arrays.items()
            },
        )

    dims = list(variables)[:3]
    dim_ids = {
        name: [dims.index(name)] if name in dims else [0, 1, 2] for name in variables
    }
    record_vars = [name for name in variables if unlimited and dim_ids[name][0] == 0]
    n_records = len(variables[dims[0]][0])
    chunks = [
        (name, pack_array(values))
        for name, (values, _) in variables.items()
        if name not in record_vars
    ]
    chunks += [
        (name, pack_array(variables[name][0][i : i + 1]))
        for i in range(n_records)
        for name in record_vars
    ]

    def pack_header(size: int) -> bytes:
        entries = {}
        for (name, chunk), offset in zip(
            chunks, accumulate([len(c) for _, c in chunks], initial=size), strict=False
        ):
            values, attrs = variables[name]
            metadata = (
                pack_count(len(dim_ids[name]))
                + b"".join(map(pack_count, dim_ids[name]))
                + pack_attrs(attrs)
            )
            size_and_offset = pack_count(len(chunk)) + offset.to_bytes(
                4 if version == 1 else 8, "big"
            )
            entries.setdefault(name, metadata + pack_type(values) + size_and_offset)
        dim_lengths = {
            name: pack_count(0 if name in record_vars else len(variables[name][0]))
            for name in dims
        }
        preamble = b"CDF" + bytes([version]) + pack_count(n_records if unlimited else 0)
        return (
            preamble
            + pack_list(10, dim_lengths)
            + pack_attrs({"title": "made up"})
            + pack_list(11, entries)
        )

    return pack_header(len(pack_header(0))) + b"".join(chunk for _, chunk in chunks)

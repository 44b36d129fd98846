"""Run NumPy kernels over text columns in size-bounded slices, without a shuffle."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

from barlake.llm.arrays import iter_bounded_slices

# Kernels use tens of bytes of memory per input byte, so this caps task memory regardless of the Arrow batch size.
SLICE_BYTES = 2 * 1024 * 1024
SLICE_ROWS = 4096

_ELEMENT_BYTES = 4


def whole_text(column: str = "text") -> Column:
    """Sanitize a text column for kernels, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def run_kernel(
    kernel: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF, passing one Arrow array for each text or array column in ``columns``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in iter_bounded_slices(
                sum(map(_get_row_byte_sizes, arrays)), slice_bytes, SLICE_ROWS
            ):
                yield kernel(*(array[row_slice] for array in arrays))

    # Kernels are deterministic; asNondeterministic only stops the optimizer re-evaluating one to filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(
        struct(*columns)
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Compute a struct once and add the named fields as columns."""
    temp_col = get_unused_column_name(df, "record")
    return (
        df.withColumn(temp_col, struct_col)
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes, and the offsets of its strings within that view."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def python_texts(texts: pa.Array) -> np.ndarray:
    """Convert an Arrow string array to a NumPy array of Python strings."""
    return texts.to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


def classify_bytes(
    data: np.ndarray, classify: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each UTF-8 byte with the ``uint8`` class ID that ``classify`` assigns to its code point."""
    lookup_table = classify(np.arange(256, dtype=np.uint32)).astype(np.uint8)
    classes = np.frombuffer(bytearray(data).translate(lookup_table.tobytes()), np.uint8)
    multibyte_indices = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[multibyte_indices].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    classes[multibyte_indices] = classify(code_points)[
        np.cumsum(is_code_point_start(data[multibyte_indices])) - 1
    ]
    return classes


def _get_row_byte_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(
            _ELEMENT_BYTES
        )
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)

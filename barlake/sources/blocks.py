"""Blocks of NumPy arrays in shared scratch storage, for jobs that pair each block with many others.

A shuffle would write each block once per pair. Instead, each block is written once, and a task reads the two
blocks it needs.
"""

import io
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame

from barlake.scratch import new_folder_path
from barlake.settings import get_shuffle_task_count
from barlake.sources.files import new_file, resolve_filesystem
from barlake.sources.folders import HadoopFileSystem


class BlockFolder(NamedTuple):
    """A directory of numbered blocks that tasks write and read."""

    location: str

    def names(self) -> list[int]:
        """Return the stored block IDs in ascending order."""
        fs, base_path = resolve_filesystem(self.location)
        files = fs.get_file_info(FileSelector(base_path, allow_not_found=True))
        return sorted(
            int(file.base_name.removesuffix(".npz"))
            for file in files
            if file.extension == "npz"
        )

    def write(self, block_id: int, arrays: Mapping[str, np.ndarray]) -> None:
        """Write a block atomically, so task retries are safe."""
        fs, base_path = resolve_filesystem(self.location)
        buffer = io.BytesIO()
        np.savez(buffer, allow_pickle=False, **arrays)
        with new_file(fs, f"{base_path}/{block_id}.npz") as stream:
            stream.write(buffer.getbuffer())

    def read(self, block_id: int) -> dict[str, np.ndarray]:
        """Read the arrays of a stored block."""
        fs, base_path = resolve_filesystem(self.location)
        with fs.open_input_stream(f"{base_path}/{block_id}.npz") as stream:
            return dict(np.load(io.BytesIO(stream.read())))


def write_blocks(
    df: DataFrame, key: str, to_arrays: Callable[[pa.Table], Mapping[str, np.ndarray]]
) -> BlockFolder:
    """Write one block per value of the integer column ``key`` to a new directory, converting rows with ``to_arrays``."""
    location = new_folder_path(df.sparkSession, "blocks")
    folder = BlockFolder(
        HadoopFileSystem(df.sparkSession, location).qualified(location)
    )

    def write_block(group_key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        folder.write(group_key[0].as_py(), to_arrays(block))
        return pa.table({"rows": [block.num_rows]})

    row_counts = (
        df.repartition(get_shuffle_task_count(df.sparkSession), key)
        .groupBy(key)
        .applyInArrow(write_block, "rows long")
    )
    row_counts.write.format("noop").mode("append").save()
    return folder

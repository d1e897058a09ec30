"""Helpers for running vectorised kernels on size-bounded slices inside Spark tasks."""

import io
import os
import threading
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from airstrata.storage import files
from airstrata.storage.scratch import scratch_folder

# Sized so that a slice and its intermediate arrays fit in the CPU cache.
SLICE_BYTES = 512 * 1024
MAX_VOCABULARY_BYTES = 64 * 1024 * 1024

_shipped_contexts = WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        # A package imported from an archive was already distributed with ``--py-files``.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        folder = scratch_folder(spark, package_dir.name)
        path = f"{folder.path}/{folder.name}.zip"
        files.write_bytes(spark, path, zip_buffer.getvalue())
        folder.remove_at_exit()
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_contexts.add(spark.sparkContext)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's bytes. Bare file names resolve against ``$TOKENIZER_DIR``."""
    file = (
        Path(path) if os.path.dirname(path) else Path(os.environ["TOKENIZER_DIR"], path)
    )
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large for a tokenizer file")
    return spark.sparkContext.broadcast(file.read_bytes())


def iter_slices(values: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or list array into row slices of about ``max_size``, keeping rows intact."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64)
    # Apply a minimum row size, since even empty rows have memory overhead in the kernels.
    slice_ids = np.cumsum(np.maximum(sizes, 256)) // max_size
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(bounds))


def map_slices(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, column: Column | str
) -> Column:
    """Apply ``kernel`` to slices of ``column`` in an Arrow UDF. No other column leaves the JVM."""
    ship_library(SparkSession.active())

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(values[rows]) for rows in iter_slices(values)])

    # Kernels are deterministic; the flag stops the optimizer from duplicating the UDF in a filter.
    return arrow_udf(apply, return_type).asNondeterministic()(column)


def list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)

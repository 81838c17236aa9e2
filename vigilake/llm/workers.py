"""Utilities for running this package's Python functions on Spark executors."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from vigilake.sources.files import Folder
from vigilake.sources.scratch import create_scratch_folder

# Texts are processed in slices of this size to bound worker memory regardless of Spark's batch size.
SLICE_BYTES = 4 * 2**20

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        # If the package is not a directory, it was loaded from an archive already distributed by `--py-files`.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, create_scratch_folder(spark))
        archive_name = f"{package_dir.name}-workers.zip"
        folder.create(archive_name, buffer.getvalue())
        sc.addPyFile(folder / archive_name)
        _shipped_app_ids.add(sc.applicationId)


def apply_text_udf(
    spark: SparkSession, func: Callable[[str], tuple], schema_ddl: str, text_col: Column
) -> Column:
    """Apply `func` to each text through an Arrow UDF, returning a struct with the fields in `schema_ddl`."""
    ship_package(spark)
    schema = DataType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in batch], arrow_type)

    return arrow_udf(process_batch, schema)(text_col)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each batch with the row whose `text` brings it to `target_bytes`."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        # Add a fixed per-row overhead so that empty texts also count toward the batch size.
        cum_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 16
        )
        while len(cum_bytes) and cum_bytes[-1] >= remaining_bytes:
            num_rows = int(np.searchsorted(cum_bytes, remaining_bytes)) + 1
            yield pa.concat_batches([*buffered, batch[:num_rows]])
            batch = batch[num_rows:]
            cum_bytes = cum_bytes[num_rows:] - cum_bytes[num_rows - 1]
            buffered = []
            remaining_bytes = target_bytes
        if len(cum_bytes):
            buffered = [*buffered, batch]
            remaining_bytes = remaining_bytes - cum_bytes[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def pack_arrays(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `values` into consecutive segments of the given lengths and pack each into one binary value."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )

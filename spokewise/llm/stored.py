"""Settings and storage for jobs that pass large texts through Python workers."""

import ctypes
import gc
import io
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spokewise.workspace import new_run_folder


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows as compressed Parquet under the shared folder, and read them back.

    Later steps start from the files, so a lost executor costs none of the work before.
    """
    folder = new_run_folder(rows.sparkSession, label)
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def every_pair(left: DataFrame, right: DataFrame) -> DataFrame:
    """Each row of ``left`` with all of ``right``, where both come from ``stored``.

    Tasks read their part of both sides from the files, so no copy is shuffled or broadcast,
    however many pairs there are. A task holds its part of ``right`` in memory; within a task the
    pairs of one left row follow each other.
    """
    return left.hint("shuffle_replicate_nl").crossJoin(right)


def packed(**arrays: np.ndarray) -> bytes:
    """Named arrays as one binary value; ``unpacked`` gives them back."""
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def unpacked(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as arrays:
        return dict(arrays)


def limit_batches(spark: SparkSession, size: str = "8m") -> None:
    """Hand Python workers rows of about this many bytes at a time.

    Without it a batch has 10,000 rows of any length, and each worker holds several copies.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def releasing(run):
    """Have a function over batches return its freed memory to the system when its task ends.

    Spark keeps Python workers for later stages, and otherwise they keep what the task needed at most.
    """

    @wraps(run)
    def wrapped(batches):
        try:
            yield from run(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return wrapped

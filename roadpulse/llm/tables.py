"""Reading input tables and cutting lineage through written ones."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.sizing import broadcast_if_small
from roadpulse.session import shared_folder


BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def bound_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python in batches of at most ``BATCH_BYTES``.

    A batch is held several times over, by the JVM and by a worker for each core,
    next to the heap; whole texts longer than this make a batch of their own.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name) != f"{BATCH_BYTES}b":
        spark.conf.set(name, f"{BATCH_BYTES}b")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new folder under the cluster's shared checkpoint folder, and read back.

    Later steps start from the files, so a lost executor costs no more than
    the step it was working on. The folder is the checkpoint folder's to clean.
    """
    bound_batches(df.sparkSession)
    path = f"{shared_folder(df.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sparing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, a function for ``mapInArrow``, that gives free memory back to the system when its task ends.

    Arrow and the C library would keep it for the worker's next task. Workers stay
    for a while, several for each core, next to the executor's heap.
    """
    def spared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim:
            trim(0)
    return spared


def without(docs: DataFrame, found: DataFrame, key: Column, most: int = 1_000_000) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is not among the values of ``found``, a table of one column.

    Up to ``most`` values are broadcast, so that texts need no shuffle.
    """
    found = written(found.toDF("__found").where("__found is not null").distinct(), "found")
    return docs.join(broadcast_if_small(found, most), key == F.col("__found"), "left_anti")

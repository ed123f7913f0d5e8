"""Tables that are replaced by later runs without removing anything.

Each run of a job writes to a folder of its own under the job's target and is
listed there once it has finished. Readers take the newest finished run, so
they never see a half-written one, and a run that failed leaves the earlier
result in place. A target may hold several parts (one per loaded hour, say);
each part has its own newest run. Folders of older runs are the owner's to
clean.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FINISHED = "part STRING, started LONG, folder STRING"


def run_folder(target: str) -> str:
    """A new folder for one run; its name sorts after those of earlier runs."""
    return f"{target.rstrip('/')}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def finish_run(spark: SparkSession, target: str, folder: str, part: str = "") -> None:
    """Make ``folder`` the newest run of ``part``, once all its tables are written."""
    started = int(folder.rsplit("run-", 1)[1].split("-")[0])
    row = spark.createDataFrame([(part, started, folder)], _FINISHED)
    row.coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}/finished")


def newest_runs(spark: SparkSession, target: str) -> list[str]:
    """The folder of each part's newest finished run, by part; none if no run has finished."""
    try:
        finished = spark.read.schema(_FINISHED).parquet(f"{target.rstrip('/')}/finished")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    newest = finished.groupBy("part").agg(F.max_by("folder", F.struct("started", "folder")).alias("folder"))
    return [row["folder"] for row in newest.orderBy("part").collect()]


def read_newest(spark: SparkSession, target: str, table: str) -> DataFrame:
    """``table`` as the newest finished run of each part left it."""
    return spark.read.parquet(*[f"{folder}/{table}" for folder in newest_runs(spark, target)])

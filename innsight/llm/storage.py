"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from innsight.session import work_folder


# Deletes the shuffle files of a query when it ends.  Without it they stay until the garbage collector
# of the driver finds their plans, so the disk holds those of many finished steps.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Where this process has written each table.
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(table: DataFrame) -> DataFrame:
    """``table`` written to the work folder and read back.

    This cuts its lineage like a checkpoint.  It also ends its plan and tells Spark the size, where
    a checkpoint hands on column constraints that double with every turn of a loop.
    """
    spark = table.sparkSession
    path = f"{work_folder(spark)}/table-{uuid.uuid4().hex}"
    table.write.parquet(path)
    written = spark.read.schema(table.schema).parquet(path)
    _paths[written] = path
    return written


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``saved`` returned.  All that was derived from them must be saved itself."""
    for table in tables:
        jvm = table.sparkSession.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(_paths.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def in_steps(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``job(docs, ...)`` run its steps with their shuffle files deleted as each of them ends.

    The table it returns is planned under the caller's own setting, as it may be read repeatedly.
    """
    @wraps(job)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        conf = docs.sparkSession.conf
        before = conf.get(CLEANUP, "false")
        conf.set(CLEANUP, "true")
        try:
            result = job(docs, *args, **kwargs)
        finally:
            conf.set(CLEANUP, before)
        return result.select("*")

    return run

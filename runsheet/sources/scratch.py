"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from runsheet.functions.syntax import exprs
from runsheet.sources.files import HadoopFileSystem


def new_work_folder(spark: SparkSession) -> str:
    """An unused path under the session's ``spark.checkpoint.dir``.

    Only a local session that has no such folder is given a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return (
        f"{(checkpoint_dir or _get_temp_folder()).rstrip('/')}/runsheet-{uuid4().hex}"
    )


class ScratchFolder:
    """A temporary folder for intermediate tables.

    When used as a context manager, it is deleted on exit. Otherwise it is retained until the
    application ends, because returned DataFrames may still read from it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_work_folder(spark)
        self._files = HadoopFileSystem(spark, self._folder)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet to truncate its lineage and give Spark size statistics."""
        path = f"{self._folder}/{uuid4().hex}"
        df.write.parquet(path)
        self._files.delete_folder_on_exit(self._folder)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_with_totals(
        self, df: DataFrame, *aggregates: str
    ) -> tuple[DataFrame, dict]:
        """Materialize ``df`` with ``keep`` and compute named aggregates during the write."""
        observation = Observation()
        return self.keep(df.observe(observation, *exprs(*aggregates))), observation.get

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete_folder(self._folder)


@cache
def _get_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="runsheet-")

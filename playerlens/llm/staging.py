"""Intermediate tables of one run, kept in the folder that all executors share.

A step whose rows are read more than once, or whose lineage should not be repeated after a
lost executor, is written as Parquet under spark.checkpoint.dir and read back. Every run
has a folder of its own, so runs never see each other's tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from playerlens.session import checkpoint_dir


class Staging:
    """Writes tables of one run and drops those that later steps no longer read."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark = spark
        self._folder = f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
        self._count = 0

    def table(self, df: DataFrame) -> DataFrame:
        """The rows of `df`, computed once and read back from shared storage."""
        self._count += 1
        path = f"{self._folder}/{self._count}"
        df.write.option("compression", "zstd").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, table: DataFrame) -> None:
        """Remove the files of a table that this run wrote and no later step reads."""
        for name in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
            if f"{self._folder.split(':', 1)[-1].lstrip('/')}/" in name:
                path = self._spark._jvm.org.apache.hadoop.fs.Path(name)
                path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

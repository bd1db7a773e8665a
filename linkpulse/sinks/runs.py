"""Tables that grow by whole runs: a run's rows count from the moment it is recorded, or not at all.

A run writes its files to a folder of its own and then adds one record, a single
small file that appears at once.  Readers take only recorded runs, so a run that
was stopped halfway leaves nothing behind that counts, and can be started again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunTable:
    """A table at ``path``; ``schema`` is that of its rows."""

    spark: SparkSession
    path: str
    schema: str

    def _read(self, folder: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{folder}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def records(self) -> DataFrame:
        """``run, key``: the recorded runs with what each was about, one row per key."""
        return self._read("runs", "run string, key string")

    def holds(self, key: str) -> bool:
        """Whether a recorded run is about ``key``."""
        return not self.records().where(F.col("key") == key).isEmpty()

    def add(self, rows: DataFrame, keys: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Writes rows as a new run, then records it with the single text column of ``keys``."""
        run = f"r{uuid.uuid4().hex[:16]}"
        writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
        writer.parquet(f"{self.path}/data/run={run}")
        (keys.toDF("key").select(F.lit(run).alias("run"), F.col("key").cast("string")).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/runs"))

    def read(self) -> DataFrame:
        """The rows of all recorded runs, and ``run``."""
        runs = [r["run"] for r in self.records().select("run").distinct().collect()]
        return self._read("data", f"{self.schema}, run string").where(F.col("run").isin(runs))

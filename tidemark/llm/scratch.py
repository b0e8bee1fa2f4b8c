"""Intermediate tables that are removed as soon as nothing reads them any more."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import run_dir


class Scratch:
    """One written table of this run.  Everything made from it has to be written before :meth:`remove`."""

    def __init__(self, df: DataFrame, name: str):
        self._spark, self._path = df.sparkSession, run_dir(df.sparkSession, f"scratch/{name}")
        df.write.parquet(self._path)
        self.rows = self._spark.read.parquet(self._path)

    def remove(self) -> None:
        """Delete the files of the table, which no other run knows of."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

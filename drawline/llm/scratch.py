"""Intermediate tables that an operator removes once its result is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drawline.session import scratch_path


class Scratch:
    """Named tables in new folders under the shared checkpoint folder. ``remove`` deletes these folders, no others."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folders: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write df and read it back: it is computed once and outlives lost executors."""
        # Executors drop the shuffle files of earlier steps once the driver has collected their plans, which may else
        # take long.
        self.spark._jvm.System.gc()
        folder = self.folder(name)
        df.write.mode("errorifexists").parquet(folder)
        return self.spark.read.parquet(folder)

    def read(self, *names: str) -> DataFrame:
        """The rows of several kept tables of the same columns."""
        return self.spark.read.parquet(*[self._folders[name] for name in names])

    def folder(self, name: str) -> str:
        """The path of a new folder for files that an operator's tasks write themselves."""
        self._folders[name] = scratch_path(self.spark, name)
        return self._folders[name]

    def remove(self, *names: str) -> None:
        """Delete the tables with these names, or all that are left."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for name in names or list(self._folders):
            path = jvm.org.apache.hadoop.fs.Path(self._folders.pop(name))
            path.getFileSystem(conf).delete(path, True)

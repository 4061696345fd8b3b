"""Parquet tables refreshed with dynamic partition overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import TableSpec


class PartitionedTable:
    """A table with one folder per partition value, including one for nulls."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec) -> None:
        self.spark = spark
        self.folder = folder
        self.spec = spec

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        rebalanced_df = df.select(*self.spec.columns).hint(
            "rebalance", *self.spec.partition_by
        )
        writer = rebalanced_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*self.spec.partition_by).parquet(self.folder)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return (
            self.spark.read.schema(self.spec.ddl)
            .parquet(self.folder)
            .select(*self.spec.columns)
        )

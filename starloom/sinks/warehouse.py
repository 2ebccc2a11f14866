"""Warehouse sinks. A sink replaces one table in full: ``sink(df, table)``.

``JdbcWarehouse`` writes through Spark's JDBC writer, one connection per
partition with batched inserts. ``ParquetWarehouse`` keeps each table as a
Parquet folder under a root, which is handy for tests and for lakehouse
targets. Spark's JDBC writer has no multi-table transaction: when a run
stops between table writes, a rerun overwrites every table again, and since
keys are reproducible the result equals one clean run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class ParquetWarehouse:
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def __call__(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(self.path(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))


@dataclass
class JdbcWarehouse:
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    num_partitions: int | None = None
    batch_size: int = 10_000
    truncate: bool = False

    def __call__(self, df: DataFrame, table: str) -> None:
        writer = (df.write.format("jdbc").mode("overwrite")
                  .option("url", self.url).option("dbtable", table)
                  .option("batchsize", str(self.batch_size))
                  .option("truncate", str(self.truncate).lower()))
        if self.num_partitions:
            writer = writer.option("numPartitions", str(self.num_partitions))
        for key, value in self.properties.items():
            writer = writer.option(key, value)
        writer.save()

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        reader = spark.read.format("jdbc").option("url", self.url).option("dbtable", table)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return reader.load()

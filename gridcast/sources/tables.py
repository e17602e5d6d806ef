"""Read the race-timing tables from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from gridcast import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` read with its declared schema (never inferred)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A typed table with no rows."""
    return spark.createDataFrame([], schemas.TABLES[name])


@dataclass
class Tables:
    """Lazy handles on the tables of one folder; each is read on first use."""

    spark: SparkSession
    root: str
    # Derived tables already stored for this folder, by name (the feature table).
    stored: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            df = read_table(self.spark, self.root, name)
            object.__setattr__(self, name, df)
            return df
        raise AttributeError(name)


def load(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)

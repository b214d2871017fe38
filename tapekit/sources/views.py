"""Named views: DataFrames and SQL queries published under a name.

BI tools and analysts read views; jobs can register their inputs as views
and express a step in Spark SQL when that reads better than the DataFrame API.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_views(spark: SparkSession, **frames: DataFrame) -> None:
    """Register each frame as a session view under its keyword name."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)


def create_view(spark: SparkSession, name: str, sql: str, global_view: bool = False) -> DataFrame:
    """Define view ``name`` as ``sql`` (re-evaluated on every read) and return it."""
    kind = "GLOBAL TEMPORARY" if global_view else "TEMPORARY"
    spark.sql(f"CREATE OR REPLACE {kind} VIEW {name} AS {sql}")
    return spark.table(f"global_temp.{name}" if global_view else name)

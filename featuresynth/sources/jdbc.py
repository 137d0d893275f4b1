"""Pull the result of a query run inside a relational database, in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_query(spark: SparkSession, url: str, query: str, partition_column: str,
                    lower_bound: int, upper_bound: int, num_partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Run ``query`` in the database and read its rows in ``num_partitions`` ranges.

    The ranges split ``partition_column`` (numeric, date or timestamp) between the bounds;
    Spark adds ``< lower`` and ``>= upper`` (with NULLs) to the outer ranges, so no row is lost
    or read twice whatever the bounds. The query runs once per range, inside the database.
    """
    return spark.read.jdbc(url, f"({query}) q", column=partition_column,
                           lowerBound=lower_bound, upperBound=upper_bound,
                           numPartitions=num_partitions, properties=properties or {})

"""Tables in an external SQL database, read and written through Spark's JDBC source.

Writes go in batches of ``batchsize`` rows per round trip.  ``replace``
drops and recreates the table (schema and rows); ``refresh`` truncates and
appends, so the table's schema, grants and dependent views survive.  Reads
can be split over ``num_partitions`` ranges of a numeric, date or timestamp
column so that executors fetch in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH_SIZE = 1000


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None) -> DataFrame:
    """A table or a parenthesised query of the database as a DataFrame."""
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if partition_column:
        r = (
            r.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return r.load()


def _writer(df: DataFrame, url: str, table: str, properties: dict | None, batchsize: int):
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batchsize))
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    return w


def replace_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 batchsize: int = DEFAULT_BATCH_SIZE) -> None:
    """Drop and recreate the table with the rows of ``df``."""
    _writer(df, url, table, properties, batchsize).mode("overwrite").save()


def refresh_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 batchsize: int = DEFAULT_BATCH_SIZE) -> None:
    """Truncate and refill the table, keeping its definition."""
    _writer(df, url, table, properties, batchsize).mode("overwrite").option("truncate", "true").save()

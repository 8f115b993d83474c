"""Database tables and queries over JDBC.

The stored ledger or a report query can live in a production database. Reads
run as one query, or split over executors by a numeric column; writes go to
a staging table in one job, because Spark's JDBC writer commits per partition
and the swap into the live table belongs to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str] | None = None,
    partition: tuple[str, int, int, int] | None = None,
) -> DataFrame:
    """Rows of ``query`` run on the database at ``url``.

    ``partition`` is (column, lower bound, upper bound, partitions): the query
    is wrapped as a derived table and read in parallel ranges of that
    column; without it the database returns the rows to one task.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition is None:
        return reader.option("query", query).load()
    column, lower, upper, parts = partition
    return (
        reader.option("dbtable", f"({query}) AS q")
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(parts))
        .load()
    )


def write_staging(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace the staging table ``table`` with ``df``; the database then swaps it in."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("truncate", "true")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("overwrite").save()

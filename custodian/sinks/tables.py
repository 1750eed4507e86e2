"""Named tables and views in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a DataFrame for SQL and ``spark.table``; returns the named table."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a derived table if present."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_table(df: DataFrame, name: str, path: str, partition_by: list[str] | None = None,
                comment: str | None = None, properties: dict[str, str] | None = None) -> None:
    """Overwrite a Parquet table at ``path`` and register it by name with its metadata."""
    spark = df.sparkSession
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    drop_table(spark, name)
    clauses = ["USING parquet"]
    if comment:
        clauses.append("COMMENT '" + comment.replace("'", "\\'") + "'")
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        clauses.append(f"TBLPROPERTIES ({props})")
    clauses.append(f"LOCATION '{path}'")
    spark.sql(f"CREATE TABLE {name} {' '.join(clauses)}")
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")

"""Catalog views and tables that expose results to SQL users."""

from pyspark.sql import DataFrame, SparkSession

from gamewatch.functions.sql_text import sql_name, quote_qualified_name
from gamewatch.sources.files import Folder, join_path
from gamewatch.sources.literals import create_local_df
from gamewatch.sources.tables import open_table


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view of ``df`` and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def save_table(
    df: DataFrame, name: str, schema_location: str | None = None
) -> DataFrame:
    """Overwrite the table ``schema.table`` with ``df`` and return the saved table.

    The schema is created if missing. If ``schema_location`` is set, files are written to a
    subfolder named after the table; otherwise they go to the catalog's warehouse directory.
    """
    spark = df.sparkSession
    writer = df.write.format("parquet").mode("overwrite")
    if schema_location is not None:
        schema_location = Folder(spark, schema_location).uri()
        writer = writer.option(
            "path", join_path(schema_location, name.rpartition(".")[2])
        )
    ensure_parent_schema(spark, name, schema_location)
    writer.saveAsTable(name)
    return spark.table(name)


def overwrite_partitions(
    df: DataFrame, name: str, column: str, schema_location: str
) -> DataFrame:
    """Dynamically overwrite the ``column`` partitions present in ``df`` and return the full table.

    The view ``name`` is created over the files once the table contains data.
    """
    spark = df.sparkSession
    quoted_name = quote_qualified_name(name)
    schema_location = Folder(spark, schema_location).uri()
    path = join_path(schema_location, name.rpartition(".")[2])
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", column
    )
    if Folder(spark, path).is_empty():
        return df
    ensure_parent_schema(spark, name, schema_location)
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted_name} AS SELECT * FROM parquet.{sql_name(path)}"
    )
    return spark.table(name).select(*df.columns)


def ensure_parent_schema(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create the parent schema of the object ``schema.name`` if it does not exist."""
    schema = name.rpartition(".")[0]
    if not schema:
        raise ValueError(f"the name must have the form schema.name, not {name!r}")
    create_sql = f"CREATE SCHEMA IF NOT EXISTS {quote_qualified_name(schema)}"
    if location is None:
        spark.sql(create_sql)
    else:
        spark.sql(f"{create_sql} LOCATION :location", {"location": location})


def list_columns(spark: SparkSession, source: str) -> DataFrame:
    """List the name, 1-based ordinal and data type of each column in a table or Parquet path."""
    columns = enumerate(open_table(spark, source).dtypes, start=1)
    rows = [(name, ordinal, data_type) for ordinal, (name, data_type) in columns]
    return create_local_df(
        spark, rows, "column_name string, ordinal int, data_type string"
    )

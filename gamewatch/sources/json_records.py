"""JSON Lines I/O for external tools: one object per row, explicit nulls and UTC timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialise each row as a JSON object in the ``json_line`` column."""
    return df.select(F.to_json(F.struct("*"), _WRITE_OPTIONS).alias("json_line"))


def write_json_records(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as UTF-8 JSON Lines. File name order preserves row order."""
    to_json_records(df).write.mode("overwrite").text(path)


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines as parsed columns plus the raw ``json_line``, failing on malformed lines."""
    record = F.from_json("value", schema, {"mode": "FAILFAST"})
    df = spark.read.text(path).select(
        record.alias("record"), F.col("value").alias("json_line")
    )
    return df.select("record.*", "json_line")

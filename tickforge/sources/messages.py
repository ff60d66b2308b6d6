"""Message streams: read landed subscription files, publish messages as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.sources.feed import BRONZE_SCHEMA, MESSAGE_SCHEMA


def read_messages(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """Unbounded table of (messageId, payload, publishTimestampInMillis) with a declared schema.

    ``format`` and ``options`` pass through to any installed connector; the
    default reads Parquet message files landed in ``path``.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(format).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def read_bronze_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze rows as a stream, with the bronze schema declared."""
    reader = spark.readStream.schema(BRONZE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def publish(df: DataFrame, path: str, id_col: str, time_col: str, payload_col: str = "payload") -> None:
    """Append records as messages (messageId, payload, publishTimestampInMillis) to ``path``.

    ``time_col`` is an instant; it is written as epoch milliseconds.  The
    files can be read by :func:`read_messages`.
    """
    (
        df.select(
            F.col(id_col).cast("string").alias("messageId"),
            F.col(payload_col).cast("binary").alias("payload"),
            F.unix_millis(F.col(time_col)).alias("publishTimestampInMillis"),
        )
        .write.mode("append")
        .parquet(path)
    )

"""Reading the feed's landed tables from a folder of Parquet files.

A feed folder holds one ``<name>.parquet`` per table: ``bronze_prices``
(landed messages), ``queue_messages`` (subscription backlog),
``api_snapshots`` (captured API responses) and ``smoke_probes`` (round-trip
probes sent).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from tickforge.sources.storage import single_file_glob
from tickforge.sources.tables import overwrite_table

BRONZE_COLUMNS = ["message_id", "raw_payload", "source_published_at", "_ingested_at"]

BRONZE_SCHEMA = StructType(
    [
        StructField("message_id", StringType()),
        StructField("raw_payload", StringType()),
        StructField("source_published_at", TimestampType()),
        StructField("_ingested_at", TimestampType()),
    ]
)

#: Partition column of bronze rows that are stored by landing day: days since 1970-01-01 in UTC.
LANDING_DAY, DAY_MICROS = "_landing_day", 86_400_000_000

MESSAGE_SCHEMA = StructType(
    [
        StructField("messageId", StringType()),
        StructField("payload", BinaryType()),
        StructField("publishTimestampInMillis", LongType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed_table(spark, folder, "bronze_prices").select(*BRONZE_COLUMNS)


def stored_by_landing_day(bronze: DataFrame, location: str) -> DataFrame:
    """Store bronze rows partitioned by landing day; a refresh then reads only the days since its last run."""
    rows = bronze.withColumn(LANDING_DAY, F.floor(F.unix_micros("_ingested_at") / DAY_MICROS).cast("int"))
    overwrite_table(rows, location, [LANDING_DAY])
    return bronze.sparkSession.read.schema(rows.schema).parquet(location)


def read_queue(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed_table(spark, folder, "queue_messages").select(*MESSAGE_SCHEMA.fieldNames())


def stream_path(folder: str, name: str) -> str:
    """Path pattern for reading one feed table as a file stream."""
    return single_file_glob(table_path(folder, name))

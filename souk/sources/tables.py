"""Loading the stored tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Stored times are UTC wall-clock values without a zone (``timestamp_ntz``);
they are cast to ``timestamp`` so that windows and watermarks work, which is
exact because the session zone is UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def with_utc_timestamps(df: DataFrame) -> DataFrame:
    """Cast every ``timestamp_ntz`` column to ``timestamp`` (session zone UTC)."""
    cols = []
    changed = False
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            cols.append(F.col(field.name).cast("timestamp").alias(field.name))
            changed = True
        else:
            cols.append(F.col(field.name))
    return df.select(*cols) if changed else df


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one stored table with zone-aware timestamps."""
    return with_utc_timestamps(spark.read.parquet(table_path(table_dir, name)))


def stream_schema(spark: SparkSession, table_dir: str, name: str) -> T.StructType:
    """The stored schema of a table, for declaring a streaming file source."""
    return spark.read.parquet(table_path(table_dir, name)).schema


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream with a declared schema."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_utc_timestamps(reader.load(path))


def table_stream(spark: SparkSession, table_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream of its files.

    A table stored as a folder is streamed as that folder; a table stored as
    a single file is streamed from its parent folder filtered to that file
    name, since a file stream source watches folders.
    """
    schema = stream_schema(spark, table_dir, name)
    path = table_path(table_dir, name)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.getFileStatus(jvm_path).isDirectory():
        return with_utc_timestamps(reader.load(path))
    return with_utc_timestamps(reader.option("pathGlobFilter", f"{name}.parquet").load(table_dir))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a socket source as a stream (``line`` column).

    The socket source is for demonstrations: it keeps no offsets, so it
    cannot replay after a failure; production feeds should come from files or
    a broker topic.
    """
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load().withColumnRenamed("value", "line")

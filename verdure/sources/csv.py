"""CSV extracts: export, explicit-schema reads, and exactly-once landing.

Conventions, used on both sides so that a table survives a round trip:
a header row; RFC 4180 quoting (a quote inside a field is doubled, fields may
span lines); NULL is an empty unquoted field and the empty string a quoted
empty field (``""``); zoned timestamps carry a UTC offset and microseconds;
unzoned ones carry no offset. Types are never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# The reader's NULL text. Spark reads a quoted empty field as the empty string
# and an unquoted empty one as this text; any text that never occurs as a
# whole field works, and a NUL character does not occur in these tables.
READ_NULL_TEXT = "\u0000"

_FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "encoding": "UTF-8",
    # Spark trims blanks around fields on write by default; text keeps them here.
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, path: str, upper_case_header: bool = False, mode: str = "overwrite") -> str:
    """Write ``df`` as headered CSV files under ``path`` (one file per task)."""
    out = df.toDF(*[c.upper() for c in df.columns]) if upper_case_header else df
    (
        out.write.mode(mode)
        .options(**_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .csv(path)
    )
    return path


def _reader(reader, schema: StructType | str, timestamp_format: str | None):
    r = reader.schema(schema).options(**_FORMAT).option("nullValue", READ_NULL_TEXT).option("enforceSchema", True)
    if timestamp_format is not None:
        r = r.option("timestampFormat", timestamp_format)
    return r


def read_csv(spark: SparkSession, path: str, schema: StructType | str, timestamp_format: str | None = None) -> DataFrame:
    """Read headered CSV by column position with a declared schema.

    The header's names are not used (columns are matched by position). With no
    ``timestamp_format``, timestamps are parsed leniently: with or without
    fractional seconds, with a ``Z`` or ``±hh:mm`` offset.
    """
    return _reader(spark.read, schema, timestamp_format).csv(path)


def land_files(
    spark: SparkSession,
    landing: str,
    target: str,
    schema: StructType | str,
    checkpoint: str,
    archive_to: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append every CSV file in ``landing`` not loaded before to the Parquet table ``target``.

    A Structured Streaming file source with ``availableNow`` reads exactly the
    files it has not seen; its checkpoint records them, and the Parquet sink's
    commit log records what was written, so a stopped or repeated run neither
    loses nor repeats a file. Rows are kept as they appear, copies included.
    ``archive_to`` moves loaded files out of the landing folder (the source
    files are never deleted by this job).
    """
    stream = _reader(spark.readStream, schema, None)
    if archive_to is not None:
        stream = stream.option("cleanSource", "archive").option("sourceArchiveDir", archive_to)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    query = (
        stream.csv(landing)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()
    return spark.read.schema(schema).parquet(target)

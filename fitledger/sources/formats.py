"""Read and write CSV, Parquet or JSON tables, inferring the format from the file extension."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    current_timezone,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from fitledger.functions.numbers import ISO_MICROSECONDS_FORMAT
from fitledger.sources import files

# These options make each format round-trip nulls, NaN, +/-Infinity and microseconds, and fail on malformed records.
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "positiveInf": "Infinity",
        "negativeInf": "-Infinity",
        "escape": '"',
        "timestampNTZFormat": ISO_MICROSECONDS_FORMAT,
    },
    "parquet": {},
    "json": {"mode": "FAILFAST", "timestampNTZFormat": ISO_MICROSECONDS_FORMAT},
}


def infer_format(path: str) -> str:
    for file_format in FORMAT_OPTIONS:
        if path.endswith(f".{file_format}"):
            return file_format
    raise ValueError(
        f"{path} must end in one of: {', '.join(f'.{name}' for name in FORMAT_OPTIONS)}."
    )


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a file, or a directory of part files, with an explicit schema."""
    file_format = infer_format(path)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no data at {path}.")
    return (
        spark.read.schema(schema)
        .options(**FORMAT_OPTIONS[file_format])
        .format(file_format)
        .load(path)
    )


def read_whole_files(reader: DataFrameReader, directory: str) -> DataFrame:
    """Read each text file as one row with ``path_id`` (a path hash), ``file_path``, ``modified_at`` and ``body``."""
    modified_at = convert_timezone(
        current_timezone(), lit("UTC"), "_metadata.file_modification_time"
    )
    return reader.text(directory, wholetext=True).withColumns(
        {
            "path_id": shiftrightunsigned(xxhash64("_metadata.file_path"), 1),
            "file_path": col("_metadata.file_path"),
            "modified_at": modified_at,
            "body": col("value"),
        }
    )


def write_table(df: DataFrame, path: str) -> None:
    """Write a DataFrame to ``path``, failing if the path already exists."""
    file_format = infer_format(path)
    df.write.options(**FORMAT_OPTIONS[file_format]).format(file_format).save(path)

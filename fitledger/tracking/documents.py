"""Runs as JSON documents, for tools that do not read Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    map_filter,
    struct,
    to_json,
)

from fitledger.functions.documents import STRICT_JSON_OPTIONS
from fitledger.functions.maps import map_or_empty, drop_null_values
from fitledger.functions.numbers import ISO_MICROSECONDS_FORMAT, is_finite
from fitledger.sources.stored import Table

DOCUMENT_SCHEMA = """
    run_id bigint, experiment string, run_name string, status string, timestamp timestamp_ntz,
    params map<string, string>, metrics map<string, double>, tags map<string, string>"""
TIME_FORMAT = {"timestampNTZFormat": ISO_MICROSECONDS_FORMAT}


def write_documents(runs_df: DataFrame, folder: str) -> None:
    """Write runs as JSON Lines. Null map entries are omitted, as are non-finite metrics, which JSON cannot represent."""
    document = struct(
        *("run_id", "experiment", "run_name", "status"),
        col("start_time").alias("timestamp"),
        drop_null_values("params").alias("params"),
        map_filter(map_or_empty("metrics"), lambda _, value: is_finite(value)).alias(
            "metrics"
        ),
        drop_null_values("tags").alias("tags"),
    )
    json_col = to_json(document, {"ignoreNullFields": "false", **TIME_FORMAT})
    Table(runs_df.sparkSession, folder, "text").replace(
        runs_df.select(json_col.alias("document"))
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each exported ``document`` with its parsed fields. Malformed JSON fails the read instead of yielding nulls."""
    parsed_col = from_json(
        "document",
        DOCUMENT_SCHEMA,
        {"mode": "FAILFAST", **STRICT_JSON_OPTIONS, **TIME_FORMAT},
    )
    return (
        Table(spark, folder, "text")
        .read()
        .select("document", inline(array(parsed_col)))
    )

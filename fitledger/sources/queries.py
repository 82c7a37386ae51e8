"""Ingestion queries over the project's tables. Any output is written to a new scratch directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fitledger.session import new_scratch_path, run_concurrently
from fitledger.sources import formats, report_files
from fitledger.sources.schemas import SCHEMAS, load, table_path


def read_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the feature table through CSV, Parquet and JSON, and union the results."""
    tracts_df = load(spark, data_dir, "tracts")
    export_dir = new_scratch_path(spark, "exports")

    def round_trip(file_format: str) -> DataFrame:
        path = f"{export_dir}/tracts.{file_format}"
        formats.write_table(tracts_df, path)
        return formats.read_table(spark, path, SCHEMAS["tracts"]).select(
            lit(file_format).alias("file_format"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, round_trip, formats.FORMAT_OPTIONS),
    )

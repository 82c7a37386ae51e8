"""Schema definitions for the project's tables."""

from pyspark.sql import DataFrame, SparkSession

KEY_COLUMN = "tract_id"
# The thirteen features and the target, in the column order of the raw data files.
FEATURES = (
    "crim",
    "zn",
    "indus",
    "chas",
    "nox",
    "rm",
    "age",
    "dis",
    "rad",
    "tax",
    "ptratio",
    "b",
    "lstat",
)
TARGET = "medv"
VALUE_COLUMNS = (*FEATURES, TARGET)

SCHEMAS = {
    "tracts": f"{KEY_COLUMN} bigint, "
    + ", ".join(f"{name} double" for name in VALUE_COLUMNS),
    "source_files": """
        file_id bigint, dataset_id bigint, source_rank int, layout string, fetched_at timestamp_ntz, body string""",
    "model_catalog": """
        model_type string, model_family string, description string, default_params map<string, string>,
        param_rules array<struct<
            param string, kind string, low double, low_open boolean, high double, allowed array<string>,
            null_ok boolean>>""",
    "configs": """
        config_id bigint, experiment string, submitted_at timestamp_ntz, model_cfg map<string, string>,
        data_cfg map<string, string>, training_cfg map<string, string>, tags array<string>, overrides array<string>""",
    "runs": """
        run_id bigint, experiment string, run_name string, parent_run_id bigint, status string,
        start_time timestamp_ntz, end_time timestamp_ntz, params map<string, string>, metrics map<string, double>,
        tags map<string, string>, artifact_uri string""",
    "metric_points": "run_id bigint, metric string, step bigint, metric_value double, logged_at timestamp_ntz",
    "predictions": f"run_id bigint, {KEY_COLUMN} bigint, actual double, predicted double",
    "model_versions": "model_name string, version_no bigint, stage string, run_id bigint, created_at timestamp_ntz",
    "stage_requests": """
        request_id bigint, model_name string, version_no bigint, stage string, archive_existing boolean,
        requested_at timestamp_ntz""",
    "job_history": """
        save_id bigint, job_name string, run_key string, saved_at timestamp_ntz, start_time timestamp_ntz,
        end_time timestamp_ntz, duration_seconds double, status string,
        stages array<struct<
            stage_name string, start_time timestamp_ntz, end_time timestamp_ntz, duration_seconds double,
            status string, metrics map<string, double>, error_message string>>,
        details map<string, string>""",
    "task_events": "delivery_id bigint, received_at timestamp_ntz, body string",
    "report_files": "report_id bigint, kind string, file_path string, modified_at timestamp_ntz, body string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))

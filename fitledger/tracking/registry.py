"""Model registry: numbered versions of named models, each with a source run and a stage."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from fitledger.operators.joins import salted_join
from fitledger.operators.ranking import highest, lowest
from fitledger.session import create_local_df, materialize
from fitledger.sources.schemas import SCHEMAS
from fitledger.sources.stored import Table
from fitledger.tracking.fields import metric
from fitledger.tracking.run_log import utc_now

STAGES = ("None", "Staging", "Production", "Archived")
EXCLUSIVE_STAGES = ("Staging", "Production")
# Maps each metric to whether higher is better.
RANKED_METRICS = {"r2_score": True, "rmse": False}
VERSION_KEY = ["model_name", "version_no"]
STORED_COLUMNS = f"{SCHEMAS['model_versions']}, execution string"


def best_and_worst_runs(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the best and worst run per experiment and metric, with the best run's model URI and version count."""
    metric_structs = [
        struct(
            lit(name).alias("metric"),
            metric(name).alias("value"),
            lit(maximize).alias("higher_is_better"),
        )
        for name, maximize in RANKED_METRICS.items()
    ]
    score = when(col("higher_is_better"), col("value")).otherwise(-col("value"))
    run = struct("run_id", "value", "artifact_uri")
    extremes = (
        runs.select(
            "experiment", "run_id", "artifact_uri", inline(array(*metric_structs))
        )
        .filter(isnotnull("value"))
        .groupBy("experiment", "metric")
        .agg(
            highest(run, score, "run_id").alias("best"),
            lowest(run, score, "run_id").alias("worst"),
        )
    )
    version_counts = versions.groupBy("run_id").agg(count("*").alias("n_versions"))
    return extremes.join(
        version_counts, col("best.run_id") == col("run_id"), "left"
    ).select(
        *("experiment", "metric"),
        col("best.run_id").alias("best_run_id"),
        col("best.value").alias("best_value"),
        col("worst.run_id").alias("worst_run_id"),
        col("worst.value").alias("worst_value"),
        concat("best.artifact_uri", lit("/model")).alias("model_uri"),
        coalesce("n_versions", lit(0)).alias("n_versions"),
    )


def latest_versions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each registered model's latest version, its stage, and the R2 of its source run."""
    latest = F.max(struct("version_no", "stage", "run_id"))
    models = versions.groupBy("model_name").agg(
        count("*").alias("n_versions"),
        F.min("created_at").alias("first_created_at"),
        latest.version_no.alias("latest_version"),
        latest.stage.alias("latest_stage"),
        latest.run_id.alias("latest_run_id"),
    )
    scores = runs.select(col("run_id").alias("latest_run_id"), metric("r2_score"))
    return salted_join(
        models, scores, ["latest_run_id"], ["model_name"], "left"
    ).select(*models.columns, "r2_score")


def deployed_versions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each model's latest version in Staging and in Production, with its model URI and R2."""
    latest = F.max(struct("version_no", "run_id"))
    deployed = (
        versions.filter(col("stage").isin(*EXCLUSIVE_STAGES))
        .groupBy("model_name", "stage")
        .agg(
            count("*").alias("n_versions"),
            latest.version_no.alias("version_no"),
            latest.run_id.alias("run_id"),
        )
    )
    models = runs.select(
        "run_id",
        concat("artifact_uri", lit("/model")).alias("model_uri"),
        metric("r2_score"),
    )
    joined = salted_join(deployed, models, ["run_id"], ["model_name"], "left")
    return joined.select(*deployed.columns, "model_uri", "r2_score")


class StageChanges(NamedTuple):
    """Every version with its ``new_stage`` and ``n_applied``, and the rejected requests with their ``reason``."""

    versions: DataFrame
    rejected: DataFrame


def stage_changes(versions: DataFrame, requests: DataFrame) -> StageChanges:
    """Compute the result of applying stage transition requests in timestamp and id order, without replaying them.

    A version takes the stage of its latest request, or keeps its current stage if it has none. It is archived instead
    if that stage is exclusive and a later request promoted another version to it with ``archive_existing`` enabled.
    Two aggregations resolve this for all versions at once.
    """
    reason = when(isnull("is_known"), "unknown version").when(
        ~coalesce(col("stage").isin(*STAGES), lit(False)), "unknown stage"
    )
    known_versions = versions.select(*VERSION_KEY, lit(True).alias("is_known"))
    joined = salted_join(
        requests.distinct(), known_versions, VERSION_KEY, ["request_id"], "left"
    )
    validated = materialize(joined.select(*requests.columns, reason.alias("reason")))
    accepted = validated.filter(isnull("reason")).withColumn(
        "turn", struct("requested_at", "request_id")
    )

    last_requests = accepted.groupBy(*VERSION_KEY).agg(
        count("*").alias("n_own"), F.max(struct("turn", "stage")).alias("last")
    )
    promotions = (
        accepted.filter(
            col("stage").isin(*EXCLUSIVE_STAGES)
            & coalesce("archive_existing", lit(True))
        )
        .groupBy("model_name", col("stage").alias("own_stage"))
        .agg(F.max("turn").alias("last_promotion"))
    )
    stages = versions.join(last_requests, VERSION_KEY, "left").withColumn(
        "own_stage", coalesce("last.stage", "stage")
    )
    is_superseded = isnotnull("last_promotion") & (
        isnull("last") | (col("last_promotion") > col("last.turn"))
    )
    updated = salted_join(
        stages, promotions, ["model_name", "own_stage"], ["version_no"], "left"
    ).select(
        *versions.columns,
        when(is_superseded, "Archived").otherwise(col("own_stage")).alias("new_stage"),
        coalesce("n_own", lit(0)).alias("n_applied"),
    )
    return StageChanges(updated, validated.filter(isnotnull("reason")))


class ModelRegistry:
    """A model registry stored under ``base_dir``. Each change is committed atomically as one new table revision."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.versions = Table(spark, f"{base_dir}/versions")
        self.without_run = Table(spark, f"{base_dir}/experiments_without_run")
        self.rejected_requests = Table(spark, f"{base_dir}/rejected_requests")

    def adopt(self, versions: DataFrame) -> None:
        """Initialize the registry from existing versions. No-op if it is already initialized."""
        if not self.versions.exists():
            self.versions.replace(
                versions.withColumn("execution", lit(None).cast("string"))
            )

    def register(self, model_name: str, run_id: int) -> int:
        """Register a run as the model's next version, unless already registered, and return its version number."""
        spark = self.versions.spark
        df = self._versions_of(model_name)
        max_version, existing = df.agg(
            F.max("version_no"), F.max(when(df.run_id == run_id, df.version_no))
        ).first()
        if existing is not None:
            return existing
        version = {
            "model_name": model_name,
            "version_no": (max_version or 0) + 1,
            "run_id": run_id,
        }
        self.versions.append(
            create_local_df(
                spark,
                [version | {"stage": "None", "created_at": utc_now()}],
                STORED_COLUMNS,
            )
        )
        return version["version_no"]

    def move(self, model_name: str, version_no: int, stage: str) -> None:
        """Transition a version to a stage. For Staging or Production, archive the model's other versions there."""
        if stage not in STAGES:
            raise ValueError(
                f"Unknown stage '{stage}'; choose from: {', '.join(STAGES)}."
            )
        if (
            self._versions_of(model_name)
            .filter(col("version_no") == version_no)
            .isEmpty()
        ):
            raise LookupError(f"The model '{model_name}' has no version {version_no}.")
        new_stage = (
            when(col("model_name") != model_name, col("stage"))
            .when(col("version_no") == version_no, stage)
            .when((col("stage") == stage) & lit(stage in EXCLUSIVE_STAGES), "Archived")
            .otherwise(col("stage"))
        )
        self.versions.replace(self.versions.read().withColumn("stage", new_stage))

    def version_in(self, model_name: str, stage: str) -> Row:
        """Return the latest version of a model in the given stage."""
        latest = (
            self._versions_of(model_name)
            .filter(col("stage") == stage)
            .orderBy(desc("version_no"))
            .first()
        )
        if latest is None:
            raise LookupError(
                f"The model '{model_name}' has no version in the stage '{stage}'."
            )
        return latest

    def register_best(
        self,
        runs: DataFrame,
        execution: str,
        order_by: str = "r2_score",
        ascending: bool = False,
    ) -> DataFrame:
        """Register each experiment's best run as the next version of the same-named model; return the full registry.

        New versions are tagged with ``execution``, which acts as an idempotency key so a scheduler can retry safely.
        Experiments with no eligible run are written to ``without_run``.
        """
        is_current_execution = col("execution").eqNullSafe(execution)
        existing = self.versions.read()
        if existing.filter(is_current_execution).isEmpty():
            best_id = (lowest if ascending else highest)(
                col("run_id"), metric(order_by), "run_id"
            )
            best = materialize(
                runs.groupBy(col("experiment").alias("model_name")).agg(
                    best_id.alias("run_id")
                )
            )
            self.without_run.replace(
                best.filter(isnull("run_id")).select(
                    col("model_name").alias("experiment")
                )
            )
            max_versions = existing.groupBy("model_name").agg(
                F.max("version_no").alias("highest")
            )
            self.versions.append(
                best.filter(isnotnull("run_id"))
                .join(max_versions, "model_name", "left")
                .select(
                    "model_name",
                    coalesce(col("highest") + 1, lit(1)).alias("version_no"),
                    lit("None").alias("stage"),
                    "run_id",
                    lit(utc_now().isoformat())
                    .cast("timestamp_ntz")
                    .alias("created_at"),
                    lit(execution).alias("execution"),
                )
            )
        return self.versions.read().select(
            *VERSION_KEY, "stage", "run_id", is_current_execution.alias("is_new")
        )

    def apply_requests(self, requests: DataFrame) -> DataFrame:
        """Apply stage transition requests idempotently and return each version's old and new stage."""
        existing = self.versions.read()
        changes = stage_changes(existing, requests)
        updated = materialize(changes.versions)
        self.rejected_requests.replace(changes.rejected)
        self.versions.replace(
            updated.withColumn("stage", col("new_stage")).select(*existing.columns)
        )
        return updated.select(
            *VERSION_KEY, col("stage").alias("old_stage"), "new_stage", "n_applied"
        )

    def _versions_of(self, model_name: str) -> DataFrame:
        table = self.versions
        versions = (
            table.read()
            if table.exists()
            else create_local_df(table.spark, [], STORED_COLUMNS)
        )
        return versions.filter(col("model_name") == model_name)

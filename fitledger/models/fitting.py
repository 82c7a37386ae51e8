"""Fit and evaluate any model in the catalog. Training rows stay on the executors, even for small datasets."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched
from operator import add
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode

from fitledger import limits
from fitledger.models import boosting, fitted, kernels, linear
from fitledger.models.base import RegressionModel, Signature
from fitledger.models.blocks import Block, TrainingSubset, total
from fitledger.models.catalog import ModelSpec
from fitledger.models.data import Dataset, require_rows
from fitledger.models.forests import fit_forest
from fitledger.models.held_out import PREDICTION_COLUMNS, forest_predictions
from fitledger.models.moments import Moments
from fitledger.models.neighbors import NeighborModel
from fitledger.models.trees import UNLIMITED_DEPTH, BinningMetadata
from fitledger.operators.metrics import METRICS, regression_metrics

ITERATIVE = {"huber": linear.fit_huber, "sgd": linear.fit_sgd, "svr": kernels.fit_svr}
BOOSTED = {
    "gradient_boosting": boosting.fit_gradient_boosting,
    "adaboost": boosting.fit_adaboost,
}
AVERAGED = ("decision_tree", "random_forest", "extra_trees", "bagging")
MODEL_CLASSES: dict[str, type[RegressionModel]] = {
    **dict.fromkeys((*linear.CLOSED_FORM, "sgd"), fitted.LinearModel),
    **dict.fromkeys(BOOSTED, fitted.TreeModel),
    **dict.fromkeys(AVERAGED, fitted.ForestModel),
    "huber": fitted.HuberModel,
    "svr": fitted.KernelModel,
    "knn": NeighborModel,
}
# Maximum number of boosted models fitted together. Each stores one value per row and slows every shared pass.
MAX_BOOSTED_FITS_PER_GROUP = 16


class Job(NamedTuple):
    """A model spec and the training subset to fit it on."""

    spec: ModelSpec
    part: TrainingSubset = TrainingSubset()


def fit(
    spec: ModelSpec, train: Dataset, among: Sequence[ModelSpec] = ()
) -> RegressionModel:
    """Fit a model. The result is deterministic for given data, spec and seed, regardless of row order or partitioning.

    ``among`` lists all specs that are about to be fitted on this dataset. Those that can share work with ``spec`` are
    fitted along with it and cached for later calls.
    """
    if spec.model_type == "knn":
        require_rows(train.size)
        return NeighborModel(spec, Signature.of(train), table=train.rows)
    if spec.model_type in linear.CLOSED_FORM:
        return fitted.LinearModel(
            spec, Signature.of(train), linear.solve(train.moments, spec)
        )
    if spec not in among:
        return fit_job_group(train, [Job(spec)])[Job(spec)]
    (group,) = (
        group
        for group in group_related_jobs(train.spark, map(Job, among))
        if Job(spec) in group
    )
    return train.once(group, lambda: fit_job_group(train, group))[Job(spec)]


def group_related_jobs(
    spark: SparkSession, jobs: Iterable[Job]
) -> list[tuple[Job, ...]]:
    """Group jobs that can share one fit, ordered with boosted groups first, then by descending ensemble size.

    A group holds a forest and its truncated variants, least-squares models on the same training subset, or boosted
    models with the same tree parameters, batched so that their worst-case total size fits the broadcast limit.
    """
    covered_jobs = defaultdict(list)
    jobs_by_key = defaultdict(list)
    groups = []
    for job, covering in _map_to_covering_jobs(jobs).items():
        covered_jobs[covering].append(job)
    for job in covered_jobs:
        if job.spec.model_type in BOOSTED:
            jobs_by_key[
                job.spec.model_type, *map(job.spec.params.get, boosting.SHARED_PARAMS)
            ].append(job)
        else:
            jobs_by_key[
                job.part if job.spec.model_type in linear.CLOSED_FORM else job
            ].append(job)
    for related in jobs_by_key.values():
        batch_size = len(related)
        if related[0].spec.model_type in BOOSTED:
            max_models = limits.broadcast_bytes(spark) // max(
                boosting.max_model_bytes(job.spec) for job in related
            )
            batch_size = min(max(max_models, 1), MAX_BOOSTED_FITS_PER_GROUP)
        groups += [
            tuple(job for covering in batch for job in covered_jobs[covering])
            for batch in batched(related, batch_size)
        ]
    return sorted(
        groups,
        key=lambda group: (
            group[0].spec.model_type in BOOSTED,
            _ensemble_size(group[0]),
        ),
        reverse=True,
    )


def fit_job_group(data: Dataset, group: Sequence[Job]) -> dict[Job, RegressionModel]:
    """Fit the models in one group from ``group_related_jobs``. Supports every model type except k-NN."""
    covering_jobs = _map_to_covering_jobs(group)
    model_type = group[0].spec.model_type
    signature = Signature.of(data)
    jobs = list(dict.fromkeys(covering_jobs.values()))
    model_class = MODEL_CLASSES[model_type]
    if model_type in BOOSTED:
        boosting_jobs = [
            boosting.BoostingJob(*job, data.summary(BinningMetadata.of, job.part))
            for job in jobs
        ]
        results = zip(
            BOOSTED[model_type](
                data.blocks.whole, boosting_jobs, limits.broadcast_bytes(data.spark)
            )
        )
    elif model_type in AVERAGED:
        results = (
            fit_forest(
                data.blocks, subset, spec, data.summary(BinningMetadata.of, subset)
            )
            for spec, subset in jobs
        )
    else:
        return {
            job: model_class(job.spec, signature, _solve(data, job)) for job in group
        }
    models = {
        job: model_class(job.spec, signature, *model_args)
        for job, model_args in zip(jobs, results)
    }
    return {
        job: models.get(job) or models[covering_jobs[job]].reduced_to(job.spec)
        for job in group
    }


def held_out_predictions(
    data: Dataset, models: Mapping[Job, RegressionModel]
) -> DataFrame:
    """Return ``job_no``, ``actual`` and ``predicted`` for the held-out rows of each model in a group."""
    if not all(model.is_broadcast for model in models.values()):
        scored_dfs = (
            predictions(
                model,
                Dataset(data.rows.filter(_is_held_out(data, job.part)), data.columns),
            )
            for job, model in models.items()
        )
        return reduce(
            DataFrame.union,
            (
                df.withColumn("job_no", lit(job_no))
                for job_no, df in enumerate(scored_dfs)
            ),
        )
    if (largest := max(models, key=_ensemble_size)).spec.model_type in AVERAGED:
        shapes = [
            (len(model.predictor.roots), model.predictor.max_depth)
            for model in models.values()
        ]
        return forest_predictions(
            data, largest.part, models[largest].predictor, models[largest].table, shapes
        )
    predictors = [(job.part, model.remote_predictor()) for job, model in models.items()]

    def predict(block: Block) -> Iterator[pa.RecordBatch]:
        for job_no, (subset, get_predictor) in enumerate(predictors):
            if len((held_out := block.take(subset.masks(block)[1])).ids):
                columns = [
                    np.full(len(held_out.ids), job_no, np.int32),
                    held_out.y,
                    get_predictor().predict(held_out.x),
                ]
                yield pa.record_batch(columns, ["job_no", "actual", "predicted"])

    return data.blocks.to_frame(predict, PREDICTION_COLUMNS)


def _is_held_out(data: Dataset, subset: TrainingSubset) -> Column:
    in_training = data.splits[subset.split_no]
    return (
        ~in_training
        if subset.fold is None
        else in_training & col(data.columns.key).between(*subset.fold)
    )


def _solve(data: Dataset, job: Job) -> Any:
    moments = data.summary(_compute_moments, job.part)
    if job.spec.model_type in ITERATIVE:
        return ITERATIVE[job.spec.model_type](
            data.blocks.training(job.part), job.spec, moments
        )
    return linear.solve(moments, job.spec)


def _compute_moments(blocks: RDD[Block]) -> Moments:
    return total(
        blocks,
        lambda block: reduce(
            add, (Moments.of(chunk.x, chunk.y) for chunk in block.slices())
        ),
        add,
    )


def _map_to_covering_jobs(jobs: Iterable[Job]) -> dict[Job, Job]:
    """Map each job, largest first, to a covering job whose model can be truncated to produce its own.

    Trees are seeded by index and nodes by path. The first trees of an ensemble therefore equal the smaller ensemble,
    and the upper levels of a forest tree equal the shallower tree, so only the largest models need to be trained.
    """
    candidates_by_key = defaultdict(list)
    covering_jobs = {}
    for job in sorted(dict.fromkeys(jobs), key=_ensemble_size, reverse=True):
        ignored_params = (
            "n_estimators",
            "n_jobs",
            "max_depth" if job.spec.model_type in AVERAGED else None,
        )
        candidates = candidates_by_key[
            job.part,
            job.spec.model_type,
            *(v for name, v in job.spec.params.items() if name not in ignored_params),
        ]
        covering_jobs[job] = next(
            (
                other
                for other in candidates
                if _ensemble_size(other)[1] >= _ensemble_size(job)[1]
            ),
            job,
        )
        if covering_jobs[job] is job:
            candidates.append(job)
    return covering_jobs


def _ensemble_size(job: Job) -> tuple[int, int]:
    params = job.spec.params
    return params.get("n_estimators", 1), params.get("max_depth") or UNLIMITED_DEPTH


def predictions(model: RegressionModel, test: Dataset) -> DataFrame:
    """Return the key, ``actual`` and ``predicted`` columns for every test row."""
    key, _, target = test.columns
    return model.transform(test.rows).select(
        key, col(target).alias("actual"), "predicted"
    )


def evaluate(model: RegressionModel, test: Dataset) -> dict[str, Any]:
    """Return ``test_size`` and the four regression metrics. The metrics are None if the test set is empty."""
    return evaluate_all([model], test)[0]


def evaluate_all(
    models: Sequence[RegressionModel], test: Dataset
) -> list[dict[str, Any]]:
    """Return the ``evaluate`` result for each model, using a single pass over the test set."""
    scored_df = test.rows
    prediction_cols = [f"_predicted_{index}" for index in range(len(models))]
    for model, name in zip(models, prediction_cols):
        scored_df = model.transform(scored_df).withColumnRenamed("predicted", name)
    stacked_df = scored_df.select(
        col(test.columns.target).alias("actual"),
        posexplode(array(*prediction_cols)).alias("place", "predicted"),
    )
    results = [{"test_size": 0} | dict.fromkeys(METRICS) for _ in models]
    for row in regression_metrics(stacked_df, ["place"]).collect():
        results[row.place] = {"test_size": row.n_rows} | {
            name: row[name] for name in METRICS
        }
    return results

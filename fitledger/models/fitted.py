"""Fitted linear, kernel and tree models as Spark ML transformers."""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    expr,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from fitledger import limits
from fitledger.functions.numbers import all_finite, expand_sql_template
from fitledger.models.base import RegressionModel
from fitledger.models.blocks import byte_slices, to_matrix
from fitledger.models.catalog import ModelSpec
from fitledger.models.kernels import KernelMachine
from fitledger.models.linear import Linear, HuberPredictor
from fitledger.models.trees import NODE, Ensemble, descend, attach_branches
from fitledger.operators.joins import replicate_to_shards, assign_shards, find_hot_keys
from fitledger.session import materialize, distribute_package


class LinearModel(RegressionModel):
    predictor_type = Linear

    def terms(self) -> dict[str, float]:
        """Return the coefficients keyed by feature name, plus an 'intercept' entry."""
        return self.predictor.terms(self.columns.features)

    def _with_predictions(self, df: DataFrame) -> DataFrame:
        terms = zip(self.columns.features, self.predictor.weights)
        dot_sql = " + ".join(
            expand_sql_template(f"{{0}} * double('{weight}')", [name])
            for name, weight in terms
        )
        return df.withColumn(
            "predicted", self._if_usable(expr(dot_sql) + self.predictor.intercept)
        )


class HuberModel(LinearModel):
    predictor_type = HuberPredictor


class KernelModel(RegressionModel):
    predictor_type = KernelMachine


class TreeModel(RegressionModel):
    predictor_type = Ensemble
    # The full model this one was truncated from. Both share one broadcast variable.
    _whole: Self | None = None

    def with_tree_outputs(self, df: DataFrame) -> DataFrame:
        """Apply ``transform`` and add the per-tree ``tree_predictions`` and ``leaf_ids`` array columns."""
        return self.transform(df).withColumns(
            {
                "tree_predictions": self._in_python("outputs", "array<double>"),
                "leaf_ids": self._in_python("leaf_ids", "array<bigint>"),
            }
        )

    def reduced_to(self, spec: ModelSpec) -> Self:
        """Return this model truncated to ``spec``, which may differ only as ``Ensemble.reduced_to`` allows."""
        predictor = self.predictor.reduced_to(spec.params)
        table = (
            None
            if self.table is None
            else self.table.filter(col("tree") < len(predictor.roots))
        )
        reduced = type(self)(spec, self.signature, predictor, table)
        reduced._whole = self._whole or self
        return reduced

    def importances(self) -> dict[str, float]:
        """Return gain-based feature importances, which sum to 1 unless no tree has a split.

        Additive ensembles pool the gains of all trees. Other ensembles use a weighted mean of per-tree importances.
        """
        gains = self._gains()
        if self.predictor.combine != "sum":
            tree_gains = gains.sum(axis=1)
            gains = (
                gains
                * (self.predictor.weights / np.where(tree_gains > 0, tree_gains, 1))[
                    :, None
                ]
            )
        normalized_gains = gains.sum(axis=0) / (gains.sum() or 1)
        return dict(zip(self.columns.features, normalized_gains.tolist()))

    def remote_predictor(self) -> Callable[[], Ensemble]:
        broadcast = (self._whole or self)._shared
        params = self.spec.params
        return lambda: broadcast.value.reduced_to(params)

    def release(self) -> None:
        RegressionModel.release(self._whole or self)

    def _gains(self) -> np.ndarray:
        return self.predictor.gains


class ForestModel(TreeModel):
    """A forest that stores its top trees in ``predictor`` and the branches (subtrees) below them in ``table``.

    A forest within the broadcast limit is scored without a shuffle. A larger one routes each distinct feature vector
    through the top trees and joins it to the matching branches. Both strategies give the same result.
    """

    def with_tree_outputs(self, df: DataFrame) -> DataFrame:
        if self.is_broadcast:
            return super().with_tree_outputs(df)
        self.signature.check(df)
        return self._joined_to_branches(df, "predicted", "tree_predictions", "leaf_ids")

    def _with_predictions(self, df: DataFrame) -> DataFrame:
        if self.is_broadcast:
            return super()._with_predictions(df)
        return self._joined_to_branches(df, "predicted")

    @cached_property
    def is_broadcast(self) -> bool:
        if self._whole is not None:
            return self._whole.is_broadcast
        byte_budget = (
            limits.broadcast_bytes(self.table.sparkSession)
            - self.predictor.nodes.nbytes
        )
        max_bytes = (
            len(self.predictor.roots)
            * NODE.itemsize
            * 2 ** ((self.spec.params.get("max_depth") or 64) + 1)
        )
        return (
            max_bytes <= byte_budget
            or (self.table.agg(F.sum(length("nodes"))).first()[0] or 0) <= byte_budget
        )

    def _to_broadcast(self) -> Ensemble:
        """Build the full ensemble, attaching branches in leaf order so leaf IDs do not depend on partitioning."""
        branches = self.table.select("crown_leaf", "nodes").toArrow()
        order = np.argsort(leaf_indices := branches["crown_leaf"].to_numpy())
        branch_nodes = [
            np.frombuffer(branches["nodes"][row].as_buffer(), NODE)
            for row in order.tolist()
        ]
        return replace(
            self.predictor,
            nodes=attach_branches(
                self.predictor.nodes, leaf_indices[order], branch_nodes
            ),
        )

    def _gains(self) -> np.ndarray:
        gains = self.predictor.gains.copy()
        gains_df = self.table.select(
            "tree", posexplode("gains").alias("feature", "gain")
        )
        for tree, feature, gain in (
            gains_df.groupBy("tree", "feature").sum("gain").collect()
        ):
            gains[tree, feature] += gain
        return gains

    def _joined_to_branches(self, df: DataFrame, *output_cols: str) -> DataFrame:
        distribute_package(df.sparkSession)
        top_trees = self.predictor
        join_keys = ["crown_leaf"]
        features_df = df.withColumn("_x", self.columns.vector())
        distinct_df = (
            features_df.filter(all_finite(self.columns.features))
            .select("_x")
            .distinct()
        )
        vectors_df = materialize(
            distinct_df.withColumn("id", monotonically_increasing_id())
        )
        schema = "id bigint, tree int, crown_leaf bigint, value double, codes binary"
        routed_df = materialize(
            vectors_df.mapInArrow(partial(_route_to_branches, top_trees), schema)
        )
        hot_keys = find_hot_keys(routed_df, join_keys, ["id"])
        branches_df = self.table.select(*join_keys, "depth", "nodes")
        outputs_df = (
            assign_shards(routed_df, hot_keys, join_keys, ["id"], "shard")
            .groupBy(*join_keys, "shard")
            .cogroup(
                replicate_to_shards(branches_df, hot_keys, join_keys, "shard").groupBy(
                    *join_keys, "shard"
                )
            )
            .applyInArrow(
                _make_branch_scorer(top_trees.max_depth),
                "id bigint, tree int, leaf_id bigint, value double",
            )
        )

        def clip(value: Column | str) -> Column:
            return least(greatest(value, lit(top_trees.low)), lit(top_trees.high))

        tree_outputs = sort_array(
            collect_set(struct("tree", clip("value").alias("value"), "leaf_id"))
        )
        per_vector_df = (
            outputs_df.groupBy("id")
            .agg(tree_outputs.alias("trees"))
            .join(vectors_df, "id")
        )
        mean = aggregate("trees.value", lit(0.0), lambda acc, value: acc + value) / len(
            top_trees.roots
        )
        result_struct = struct(
            clip(mean).alias("predicted"),
            col("trees.value").alias("tree_predictions"),
            col("trees.leaf_id").alias("leaf_ids"),
        )
        scored_df = features_df.join(
            per_vector_df.select("_x", result_struct.alias("_found")), "_x", "left"
        )
        return scored_df.withColumns(
            {name: col("_found")[name] for name in output_cols}
        ).drop("_x", "_found")


def _route_to_branches(
    crown: Ensemble, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = crown.codes(to_matrix(batch["_x"])).astype(np.uint16)
        packed_codes = byte_slices(codes, np.arange(len(codes) + 1))
        for tree, root in enumerate(crown.roots):
            leaf_indices = descend(crown.nodes, codes, root, crown.max_depth)
            trees = np.full(len(leaf_indices), tree, np.int32)
            values = crown.nodes["value"][leaf_indices]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "tree": trees,
                    "crown_leaf": leaf_indices,
                    "value": values,
                    "codes": packed_codes,
                }
            )


def _make_branch_scorer(max_depth: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score_branch(rows: pa.Table, branch: pa.Table) -> pa.Table:
        leaf_id = rows["crown_leaf"].to_numpy() << 32
        value = rows["value"]
        if len(rows) and len(branch):
            nodes = np.frombuffer(branch["nodes"][0].as_buffer(), NODE)
            codes = np.frombuffer(
                b"".join(rows["codes"].to_pylist()), np.uint16
            ).reshape(len(rows), -1)
            leaf_indices = descend(
                nodes, codes, 0, max_depth - branch["depth"][0].as_py()
            )
            leaf_id = leaf_id + leaf_indices
            value = nodes["value"][leaf_indices]
        return pa.table(
            {"id": rows["id"], "tree": rows["tree"], "leaf_id": leaf_id, "value": value}
        )

    return score_branch

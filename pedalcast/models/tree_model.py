"""A boosted-tree demand model.

As CASE expressions, a few hundred trees exceed the JVM's compilation limits. Instead, Spark builds
the features, and Arrow batches are scored against a single broadcast set of lookup tables.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    exp,
    posexplode,
    try_divide,
)

from pedalcast.errors import SizeLimitError
from pedalcast.features.spec import Feature
from pedalcast.functions.arrays import to_list_array, to_matrix
from pedalcast.functions.tweedie import DEFAULT_POWER
from pedalcast.models import loss
from pedalcast.models.base import DONOR_PREFIX, DemandModel, grid_value, input_value
from pedalcast.models.leaf_masks import Split, Tree, TreeScorer
from pedalcast.runtime import create_local_dataframe, ship_package
from pedalcast.schema import COUNT_COLUMN

MAX_NODES = 1_000_000

_ROWS_PER_LOOKUP = 2_048
# Swap scoring uses smaller chunks because it holds every feature's original and donor leaf masks.
_ROWS_PER_CHUNK = 512
_GRID_POINT_KEYS = ["feature", "point_no"]


class TreeModel(DemandModel):
    """Predicts ``exp`` of the sum of one leaf value per tree. Splits refer to features by index."""

    def __init__(self, features: Iterable[Feature], trees: Mapping[int, Tree]):
        if sum(map(len, trees.values())) > MAX_NODES:
            raise SizeLimitError(
                f"a model of more than {MAX_NODES:,} nodes cannot be broadcast"
            )
        self.features = list(features)
        self.trees = dict(sorted(trees.items()))
        self._broadcasts: dict[str, Broadcast] = {}

    def prediction(self, df: DataFrame) -> Column:
        scorer = self._scorer(df.sparkSession)

        @arrow_udf("double")
        def tree_score(values: pa.Array) -> pa.Array:
            return pa.array(_apply_in_chunks(scorer.value.scores, to_matrix(values)))

        return exp(tree_score(self._row_features(df)))

    def with_swaps(self, df: DataFrame, inputs: Sequence[str]) -> DataFrame:
        scorer = self._scorer(df.sparkSession)
        swap_indices = [[], *map(self._places, inputs)]

        @arrow_udf("array<double>")
        def predict_with_swaps(
            original_values: pa.Array, donor_values: pa.Array
        ) -> pa.Array:
            scores = _apply_in_chunks(
                lambda *chunks: scorer.value.swapped_scores(*chunks, swap_indices),
                to_matrix(original_values),
                to_matrix(donor_values),
                size=_ROWS_PER_CHUNK,
            )
            return to_list_array(np.exp(scores))

        feature_arrays = self._row_features(df), self._row_features(df, DONOR_PREFIX)
        return df.withColumn("predictions", predict_with_swaps(*feature_arrays))

    def mean_response(self, df: DataFrame, grid_df: DataFrame) -> DataFrame:
        """Compute the mean prediction at each grid point.

        Each task sums its predictions for all points, which avoids replicating rows per point.
        """
        scorer = self._scorer(df.sparkSession)
        points = grid_df.select(
            *_GRID_POINT_KEYS, self._features(grid_value).alias("values")
        ).toArrow()
        points = points.sort_by([(name, "ascending") for name in _GRID_POINT_KEYS])
        feature_grids = [
            (
                self._places(name),
                to_matrix(points.filter(pc.field("feature") == name)["values"]),
            )
            for name in points["feature"].unique().to_pylist()
        ]
        point_keys = points.select(_GRID_POINT_KEYS)

        def sum_predictions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(point_keys))
            n_rows = np.zeros(len(point_keys))
            for batch in batches if feature_grids else ():
                scores = scorer.value.scores_along(
                    to_matrix(batch["values"]), feature_grids
                )
                totals += np.concatenate(
                    [np.exp(curve).sum(axis=1) for curve in scores]
                )
                n_rows += len(batch)
            partial_sums = point_keys.append_column("total", [totals]).append_column(
                "n_rows", [n_rows]
            )
            yield from partial_sums.to_batches()

        schema = "feature string, point_no int, total double, n_rows double"
        means_df = (
            df.select(self._row_features(df).alias("values"))
            .mapInArrow(sum_predictions, schema)
            .groupBy(*_GRID_POINT_KEYS)
            .agg(try_divide(F.sum("total"), F.sum("n_rows")).alias("mean_prediction"))
        )
        return grid_df.join(broadcast(means_df), _GRID_POINT_KEYS, "left")

    def staged_deviance(
        self,
        df: DataFrame,
        by: str,
        target: str = COUNT_COLUMN,
        power: float = DEFAULT_POWER,
    ) -> DataFrame:
        """Compute the mean deviance and mean prediction after each boosting stage, grouped by the
        string column ``by``. All stages are evaluated in a single pass."""
        loss.validate_fit_power(power)
        spark = df.sparkSession
        scorer = self._scorer(spark)

        def sum_chunk_metrics(values: np.ndarray, y: np.ndarray) -> np.ndarray:
            scores = scorer.value.staged_scores(values)
            metrics = loss.deviance(y[:, None], scores, power), np.exp(scores)
            return np.array([[metric.sum(axis=0) for metric in metrics]])

        def sum_batch_metrics(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for key in batch[by].unique():
                    group = batch.filter(pc.is_in(batch[by], pa.array([key])))
                    sums = _apply_in_chunks(
                        sum_chunk_metrics,
                        to_matrix(group["values"]),
                        group["y"].to_numpy(),
                    )
                    columns = [
                        [key],
                        [len(group)],
                        *[[metric] for metric in sums.sum(axis=0)],
                    ]
                    yield pa.record_batch(columns, [by, "n", "deviance", "prediction"])

        features = self._row_features(df).alias("values")
        schema = (
            f"{by} string, n bigint, deviance array<double>, prediction array<double>"
        )
        tree_numbers_df = create_local_dataframe(
            spark, enumerate(self.trees), "pos int, tree_no bigint"
        )
        return (
            df.select(by, col(target).cast("double").alias("y"), features)
            .mapInArrow(sum_batch_metrics, schema)
            .select(by, "n", posexplode(arrays_zip("deviance", "prediction")))
            .join(broadcast(tree_numbers_df), "pos")
            .groupBy("tree_no", by)
            .agg(
                F.sum("n").alias("n"),
                (F.sum("col.deviance") / F.sum("n")).alias("tweedie_deviance"),
                (F.sum("col.prediction") / F.sum("n")).alias("mean_prediction"),
            )
        )

    def to_dict(self) -> dict:
        return {
            "features": [asdict(feature) for feature in self.features],
            "trees": self.trees,
        }

    @classmethod
    def from_dict(cls, data: dict) -> Self:
        trees = {
            int(tree_no): {
                int(position): Split(*node) if isinstance(node, Sequence) else node
                for position, node in nodes.items()
            }
            for tree_no, nodes in data["trees"].items()
        }
        return cls([Feature(**feature) for feature in data["features"]], trees)

    def _scorer(self, spark: SparkSession) -> Broadcast:
        ship_package(spark)
        sc = spark.sparkContext
        if sc.applicationId not in self._broadcasts:
            scorer = TreeScorer(self.trees.values())
            self._broadcasts[sc.applicationId] = sc.broadcast(scorer)
        return self._broadcasts[sc.applicationId]

    def _places(self, source: str) -> list[int]:
        return [
            index
            for index, feature in enumerate(self.features)
            if feature.source == source
        ]

    def _row_features(self, df: DataFrame, prefix: str = "") -> Column:
        return self._features(lambda feature: input_value(df, feature, prefix))

    def _features(self, get_value: Callable[[Feature], Column]) -> Column:
        values = [feature.of(get_value(feature)) for feature in self.features]
        return array(*values).cast("array<double>")


def _apply_in_chunks(
    func: Callable[..., np.ndarray], *arrays: np.ndarray, size: int = _ROWS_PER_LOOKUP
) -> np.ndarray:
    """Apply ``func`` to chunks that fit in the CPU cache and concatenate the results."""
    offsets = range(0, max(len(arrays[0]), 1), size)
    return np.concatenate([func(*[a[i : i + size] for a in arrays]) for i in offsets])

"""Train and persist models so that later jobs can score without retraining."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stargauge.operators.features import ProfileFeatures
from stargauge.operators.item_cf import ItemCf
from stargauge.operators.matrix import RatingMatrix
from stargauge.operators.ratings import PAIR_KEYS
from stargauge.operators.trees import RatingModel
from stargauge.session import run_in_parallel
from stargauge.settings import CfSettings, TreeSettings
from stargauge.sources.store import (
    BatchToken,
    PartitionStore,
    number_of,
    format_partition_name,
)
from stargauge.workspace import scratch_scope

_CF_TABLES = ("users", "businesses", "cells", "correlations")


class ModelRegistry:
    """Versioned storage for the rating model. A version becomes visible only once it is fully written."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._parts = PartitionStore(spark, folder)

    def version(self) -> int:
        """Return the latest version number (zero-based), or -1 if the registry is empty."""
        return max(map(number_of, self._parts.completed()), default=-1)

    def version_of(self, batch: BatchToken) -> int:
        """Return the version published for a batch, or -1 if there is none."""
        return max(
            map(number_of, self._parts.completed(f"*-{_version_label(batch)}")),
            default=-1,
        )

    def publish(self, model: RatingModel, batch: BatchToken | None = None) -> int:
        """Save a model as the next version, tagged with its source batch, and return the version number."""
        version = self.version() + 1
        self._parts.ensure(
            format_partition_name(version, _version_label(batch)), model.save
        )
        return version

    def load(self, version: int | None = None) -> RatingModel:
        """Load a model version, defaulting to the latest."""
        version = self.version() if version is None else version
        for path in self._parts.completed(format_partition_name(version, "*")).values():
            return RatingModel.load(path)
        raise FileNotFoundError(
            f"No such model has been saved to {self._parts.folder}."
        )


def _version_label(batch: BatchToken | None) -> str:
    return f"model-{batch.sender}-{batch.number}" if batch else "model"


def train_and_save(
    folder: str,
    ratings: DataFrame,
    features: ProfileFeatures,
    settings: TreeSettings = TreeSettings(),
) -> int:
    """Train the rating model and save it, with its feature order, as the next version in ``folder``."""
    with scratch_scope():
        model = RatingModel.fit(features.training_set(ratings), settings=settings)
    return ModelRegistry(ratings.sparkSession, folder).publish(model)


def score_with_latest_model(
    folder: str, requests_df: DataFrame, features: ProfileFeatures
) -> DataFrame:
    """Return the raw ``prediction`` for each request from the latest model in ``folder``, without training."""
    model = ModelRegistry(requests_df.sparkSession, folder).load()
    return model.score(features.scoring_set(requests_df)).select(
        "line_no", *PAIR_KEYS, "prediction"
    )


def saved_item_cf(
    folder: str, ratings: DataFrame, settings: CfSettings = CfSettings()
) -> ItemCf:
    """Load the item-based collaborative filtering model from ``folder``, fitting and saving it on first use.

    Correlations depend on ``min_overlap``, so a separate model is stored for each value.
    """
    spark = ratings.sparkSession

    def fit_and_save(path: str) -> None:
        with scratch_scope():
            cf = ItemCf.fit(ratings, settings)
            tables = (
                cf.matrix.users,
                cf.matrix.businesses,
                cf.matrix.cells,
                cf.correlations,
            )
            named_tables = zip(_CF_TABLES, tables, strict=True)
            writers = {
                name: df.write.option("compression", "zstd")
                for name, df in named_tables
            }
            run_in_parallel(
                spark,
                *[
                    partial(writer.parquet, f"{path}/{name}")
                    for name, writer in writers.items()
                ],
            )

    path = PartitionStore(spark, folder).ensure(
        f"item-cf-overlap-{settings.min_overlap}", fit_and_save
    )
    *matrix_dfs, correlations_df = (
        spark.read.parquet(f"{path}/{name}") for name in _CF_TABLES
    )
    return ItemCf(RatingMatrix(*matrix_dfs), correlations_df, settings)

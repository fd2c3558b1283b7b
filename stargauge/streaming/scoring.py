"""Streaming jobs that score incoming requests and retrain the rating model."""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.jobs.saved import ModelRegistry, saved_item_cf, train_and_save
from stargauge.operators.features import FEATURES, ProfileFeatures
from stargauge.operators.hybrid import Hybrid
from stargauge.operators.ratings import PAIR_KEYS, filter_valid_ratings
from stargauge.operators.trees import RatingModel, TrainingCells, bin_column, to_cells
from stargauge.session import run_in_parallel
from stargauge.settings import BlendSettings, CfSettings, TreeSettings
from stargauge.sources.store import BatchToken, PartitionStore, Table
from stargauge.streaming.base import (
    STARTING_STATE,
    SeenNumbers,
    StreamJob,
    accumulate,
    append,
)


class ScoringJob(StreamJob):
    """Append one row of scores per request to an output directory. Request ratings are dropped before scoring."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.predictions = PartitionStore(spark, f"{output}/predictions")

    @abstractmethod
    def score(self, requests: DataFrame) -> DataFrame:
        """Add score columns to a batch of requests."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Select only the columns that identify a request."""
        return stream.select("line_no", *PAIR_KEYS)

    def apply(self, df: DataFrame, batch: BatchToken) -> None:
        """Score the batch and append the predictions."""
        append(self.predictions, self.score(df), batch)

    def result(self) -> DataFrame:
        """Return all requests scored so far."""
        return self.predictions.read()


class CfScoringJob(ScoringJob):
    """Score requests with collaborative filtering, fitted once on static ratings and reloaded on restart."""

    def __init__(
        self, ratings: DataFrame, output: str, settings: CfSettings = CfSettings()
    ) -> None:
        super().__init__(ratings.sparkSession, output)
        self._ratings = ratings
        self._settings = settings

    def set_up(self) -> None:
        """Load the predictor, fitting it on the first run."""
        self._cf = saved_item_cf(self.output, self._ratings, self._settings)

    def score(self, requests: DataFrame) -> DataFrame:
        """Add ``prediction`` as a whole-number star rating."""
        return self._cf.for_batch(requests).predict(requests)


class HybridScoringJob(ScoringJob):
    """Score requests with the hybrid model. Both predictors are saved first, so scores are stable across restarts."""

    def __init__(
        self,
        ratings: DataFrame,
        features: ProfileFeatures,
        output: str,
        cf: CfSettings = CfSettings(),
        trees: TreeSettings = TreeSettings(),
        blend: BlendSettings = BlendSettings(),
    ) -> None:
        super().__init__(ratings.sparkSession, output)
        self._ratings = ratings
        self._features = features
        self._cf = cf
        self._trees = trees
        self._blend = blend

    def set_up(self) -> None:
        """Load both predictors, fitting them on the first run."""
        load_cf = partial(saved_item_cf, self.output, self._ratings, self._cf)
        self._hybrid = Hybrid(
            *run_in_parallel(self.spark, load_cf, self._saved_model),
            self._features,
            self._blend,
        )

    def score(self, requests: DataFrame) -> DataFrame:
        """Add ``cf_score``, ``model_score`` and the blended ``prediction``."""
        return self._hybrid.for_batch(requests).score(requests)

    def _saved_model(self) -> RatingModel:
        model_dir = f"{self.output}/models"
        registry = ModelRegistry(self.spark, model_dir)
        if registry.version() < 0:
            train_and_save(model_dir, self._ratings, self._features, self._trees)
        return registry.load(0)


class LatestModelScoringJob(ScoringJob):
    """Score requests with the latest model in the registry, switching versions between batches without a restart."""

    def __init__(
        self, registry: ModelRegistry, features: ProfileFeatures, output: str
    ) -> None:
        super().__init__(features.users.sparkSession, output)
        self._shelf = registry
        self._features = features
        self._model_version: int | None = None

    def score(self, requests: DataFrame) -> DataFrame:
        """Add the raw ``prediction`` and the ``model_version`` that produced it."""
        if (latest_version := self._shelf.version()) != self._model_version:
            self._model, self._model_version = (
                self._shelf.load(latest_version),
                latest_version,
            )
        scored_df = self._model.score(
            self._features.for_batch(requests).attach(requests)
        )
        return scored_df.select(
            *requests.columns,
            "prediction",
            F.lit(latest_version).alias("model_version"),
        )


class ModelTrainingJob(StreamJob):
    """Publish a new version of the rating model for every batch of new ratings in an at-least-once stream.

    Each version is trained on the stored ratings and the full stream history without rereading either: batches are
    aggregated incrementally into the stored training cells. Bins and profiles are fixed at the first version.
    """

    def __init__(
        self,
        ratings: DataFrame,
        features: ProfileFeatures,
        output: str,
        settings: TreeSettings = TreeSettings(),
    ) -> None:
        super().__init__(ratings.sparkSession, output)
        self._ratings = ratings
        self._features = features
        self._settings = settings
        self.shelf = ModelRegistry(self.spark, f"{output}/models")
        self.cells = Table(
            self.spark, f"{output}/cells", list(map(bin_column, FEATURES))
        )
        self._seen = SeenNumbers(self.spark, f"{output}/seen")

    def set_up(self) -> None:
        """Train and publish the initial model from the stored ratings on the first run."""
        training_df = self._features.training_set(self._ratings)
        if (initial_version := self.shelf.version_of(STARTING_STATE)) < 0:
            initial_cells = TrainingCells.of(training_df, settings=self._settings)
            self.shelf.publish(initial_cells.fit(self._settings), STARTING_STATE)
        else:
            binner = self.shelf.load(initial_version).binner
            initial_cells = TrainingCells(binner, to_cells(training_df, binner))
        # Write the cells after the model that defines their bins, so a crash in between cannot leave them inconsistent.
        self.cells.merge(initial_cells.cells, STARTING_STATE)
        self._binner = initial_cells.binner

    def transform(self, stream: DataFrame) -> DataFrame:
        """Filter the stream to valid ratings."""
        return filter_valid_ratings(stream).select("seq_no", *PAIR_KEYS, "rating")

    def apply(self, df: DataFrame, batch: BatchToken) -> None:
        """If the batch has unseen ratings, add them to the training cells and retrain."""
        new_ratings = self._seen.unseen(df)
        if not new_ratings.isEmpty() and self.shelf.version_of(batch) < 0:
            accumulate(
                self.cells,
                to_cells(
                    self._features.for_batch(new_ratings).attach(new_ratings),
                    self._binner,
                ),
                {},
                batch,
            )
            self.shelf.publish(
                TrainingCells(self._binner, self.cells.read()).fit(self._settings),
                batch,
            )
        self._seen.note(new_ratings, batch)

    def result(self) -> DataFrame:
        """Return the training cells used to fit the latest model version."""
        return self.cells.read()

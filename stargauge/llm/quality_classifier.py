"""Document quality grading using ordinal regression on hashed text features.

A single weight vector scores each text, and ordered thresholds convert the score into the probability of reaching
each grade. Unlike with separate per-grade classifiers, these probabilities are always mutually consistent.
"""

import math
import string
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.batches import apply_text_udf
from stargauge.llm.ordinal import fit_ordinal, significant_feature_mask
from stargauge.llm.rows import nest_columns, unnest_columns
from stargauge.operators.grouping import add_running_totals
from stargauge.workspace import materialize

_PUNCTUATION = string.punctuation.encode()
_WORDS_ONLY_TABLE = bytes.maketrans(
    _PUNCTUATION + string.digits.encode(), b" " * len(_PUNCTUATION) + b"0" * 10
)
_PUNCTUATION_ONLY_TABLE = bytes(
    byte if byte in _PUNCTUATION else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class ClassifierSettings:
    """Training settings. Features are hashed into ``2**hash_bits`` buckets; ``penalty`` is the regularization strength.

    Training runs in a single process on a seeded sample of the rated documents, limited to ``max_examples``
    examples and ``max_entries`` features in total. Texts are not truncated. Training runs until convergence and
    warns if it reaches ``max_steps`` first.
    """

    hash_bits: int = 20
    penalty: float = 0.1
    max_steps: int = 5000
    max_examples: int = 20_000
    max_entries: int = 4_000_000
    seed: int = 42


def hashed_features(text: bytes, hash_bits: int) -> np.ndarray:
    """Return the distinct hashes of a text's words, punctuation runs and thermometer-encoded shape statistics."""
    lowered = text.lower()
    words = lowered.translate(_WORDS_ONLY_TABLE).split()
    punctuation_runs = text.translate(_PUNCTUATION_ONLY_TABLE).split()
    terms = set(words)
    n_capitals = np.count_nonzero(
        np.frombuffer(text, np.uint8) != np.frombuffer(lowered, np.uint8)
    )
    shape_stats = {
        b"brevity": 2 * math.log2(64 / (len(words) + 1)),
        b"repetition": 2 * math.log2((len(words) + 1) / (len(terms) + 1)),
        b"capitals": 10 * n_capitals / (len(text) + 1),
        b"marks": 10 * len(punctuation_runs) / (len(words) + len(punctuation_runs) + 1),
    }
    terms.update(
        punctuation_runs,
        (
            b"%s %d" % (name, level)
            for name, value in shape_stats.items()
            for level in range(int(value))
        ),
    )
    hashes = np.sort(
        np.fromiter(map(crc32, terms), np.int64, len(terms)) % (1 << hash_bits)
    )
    return hashes[np.diff(hashes, prepend=-1) > 0].astype(np.int32)


@dataclass(frozen=True)
class GradeModel:
    """Ordinal regression model with ``P(grade > grades[k]) = sigmoid(score - thresholds[k])``.

    The score is the sum of a text's feature weights. Fields are plain Python values, so a model can be serialized
    with ``dataclasses.asdict`` and JSON.
    """

    grades: list[float]
    thresholds: list[float]
    features: list[int]
    weights: list[float]
    hash_bits: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        settings: ClassifierSettings = ClassifierSettings(),
    ) -> "GradeModel":
        """Train on ``doc_id, text`` documents and ``doc_id, grade`` ratings, where a higher grade is better.

        Ratings with a null grade or no matching document are ignored. A document with several grades yields one
        example per grade, and duplicate rows count once. Null text is treated as empty, and other columns are ignored.
        If either input is empty, the model has no grades. Only features that pass a chi-squared test get a weight.
        """
        sample = _sample_training_data(docs, ratings, settings).toArrow()
        grades, labels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
        if len(grades) < 2:
            return cls(grades.tolist(), [], [], [], settings.hash_bits)
        feature_lists = sample["features"].combine_chunks()
        example_ids = feature_lists.value_parent_indices().to_numpy()
        features = feature_lists.flatten().to_numpy()
        is_significant = significant_feature_mask(
            example_ids, features, labels, 1 << settings.hash_bits
        )
        entry_mask = is_significant[features]
        selected_features = np.flatnonzero(is_significant)
        columns = np.searchsorted(selected_features, features[entry_mask])
        weights, thresholds = fit_ordinal(
            example_ids[entry_mask],
            columns,
            labels,
            settings.penalty,
            settings.max_steps,
        )
        return cls(
            grades.tolist(),
            thresholds.tolist(),
            selected_features.tolist(),
            weights.tolist(),
            settings.hash_bits,
        )

    def grade(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Add ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and ``kept`` to each row.

        ``kept`` is true if the tail probability is at least ``min_probability``. Null text is treated as empty, and
        identical texts get identical results. A model trained on a single grade predicts it for every row. A model
        with no grades predicts null and keeps every row. Texts are not truncated, and empty input produces empty
        output. Output columns overwrite existing columns of the same name.
        """
        probs_above = [
            (1 + F.tanh((F.col("score") - threshold) / 2)) / 2
            for threshold in self.thresholds
        ]
        expected_grade = tail_prob = F.lit(None).cast("double")
        if self.grades:
            increments = [
                (high - low) * prob
                for (low, high), prob in zip(
                    pairwise(self.grades), probs_above, strict=True
                )
            ]
            expected_grade = sum(increments, F.lit(self.grades[0]))
            tail_prob = [F.lit(1.0), *probs_above, F.lit(0.0)][
                sum(grade < min_grade for grade in self.grades)
            ]
        is_kept = F.coalesce(tail_prob >= min_probability, F.lit(True))
        graded = nest_columns(docs, score=self.score(F.col("text"))).withColumns(
            {
                "expected_grade": expected_grade,
                "tail_probability": tail_prob,
                "kept": is_kept,
            }
        )
        return unnest_columns(graded, "expected_grade", "tail_probability", "kept")

    def score(self, text: Column) -> Column:
        """Return the sum of the text's feature weights."""
        # Append a sentinel larger than any hash so that searchsorted always returns a valid index.
        model_features = np.array([*self.features, 1 << self.hash_bits])
        weights = np.array([*self.weights, 0.0])
        hash_bits = self.hash_bits

        def score_text(text_bytes: bytes) -> float:
            features = hashed_features(text_bytes, hash_bits)
            indices = np.searchsorted(model_features, features)
            return weights[indices[model_features[indices] == features]].sum()

        return apply_text_udf(text, score_text, "double")


def _sample_training_data(
    docs: DataFrame, ratings: DataFrame, settings: ClassifierSettings
) -> DataFrame:
    """Return the training sample as ``grade, features`` rows. Sampling is done on ids to avoid shuffling text."""
    valid_ratings = (
        ratings.select("doc_id", F.col("grade").cast("double")).dropna().distinct()
    )
    sampled_ratings = (
        valid_ratings.join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64(F.lit(settings.seed), "doc_id", "grade"))
        .orderBy("draw")
        .limit(settings.max_examples)
    )
    features = apply_text_udf(
        F.col("text"),
        partial(hashed_features, hash_bits=settings.hash_bits),
        "array<int>",
    )
    examples = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ratings), "doc_id"
    )
    examples = materialize(
        examples.select("draw", "grade", features.alias("features")).distinct()
    )
    sizes = examples.groupBy("draw").agg(F.sum(F.size("features")).alias("size"))
    running_totals = add_running_totals(sizes, [], ["draw"], {"total": F.col("size")})
    within_budget = running_totals.filter(F.col("total") <= settings.max_entries)
    return (
        examples.join(F.broadcast(within_budget), "draw", "left_semi")
        .orderBy("draw")
        .select("grade", "features")
    )

"""Rating scale constants and model hyperparameters."""

from dataclasses import dataclass

MIN_STARS = 1.0
MAX_STARS = 5.0
DEFAULT_RATING = 3.0

# Similarities and scores are rounded to this many decimal places before they are compared or rounded to stars,
# so that results do not depend on Spark's floating-point summation order.
SIMILARITY_DECIMALS = 12
SCORE_DECIMALS = 9

COLD_START_POLICIES = ("flat", "tiered")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class CfSettings:
    """Settings for item-based collaborative filtering.

    Attributes:
        neighbors: The maximum number of a user's rated businesses used as neighbors for a prediction.
        min_overlap: The minimum number of common raters for Pearson correlation; pairs with fewer use
            mean-difference similarity.
        min_similarity: The exclusive lower bound on a neighbor's similarity.
        gap_scale: The difference between two mean ratings at which their similarity falls to zero.
        default_rating: The score used when no rating history is available.
        user_weight: The weight of the user's mean in the fallback score; ``default_rating`` gets the remainder.
        cold_start: The policy for unseen users and businesses: ``flat`` predicts ``default_rating``; ``tiered``
            first tries the business's mean or the user's fallback score, whichever is available.
        lowest_stars, highest_stars: The range that the neighbor-based score is clamped to.
        page_size: The approximate maximum number of one user's ratings or requests processed together.
            Affects performance only.
    """

    neighbors: int = 18
    min_overlap: int = 3
    min_similarity: float = 0.0
    gap_scale: float = 5.0
    default_rating: float = DEFAULT_RATING
    user_weight: float = 0.8
    cold_start: str = "flat"
    lowest_stars: float = MIN_STARS
    highest_stars: float = MAX_STARS
    page_size: int = 1000

    def __post_init__(self) -> None:
        _require(self.neighbors >= 1, "neighbors must be at least 1")
        _require(self.min_overlap >= 1, "min_overlap must be at least 1")
        _require(self.min_similarity >= 0, "min_similarity must not be negative")
        _require(self.gap_scale > 0, "gap_scale must be positive")
        _require(0 <= self.user_weight <= 1, "user_weight must lie between 0 and 1")
        _require(
            self.cold_start in COLD_START_POLICIES,
            f"cold_start must be one of {COLD_START_POLICIES}",
        )
        _require(
            self.lowest_stars <= self.highest_stars,
            "lowest_stars must not exceed highest_stars",
        )
        _require(self.page_size >= 1, "page_size must be at least 1")


@dataclass(frozen=True)
class TreeSettings:
    """Settings for gradient-boosted regression trees.

    Attributes:
        n_trees: The number of trees.
        max_depth: The maximum depth of each tree.
        learning_rate: The step size of every tree after the first.
        n_bins: The number of quantile bins used to discretize each feature.
        min_leaf_share: The minimum fraction of training rows in a leaf.
        seed: The random seed for the tree learner.
    """

    n_trees: int = 20
    max_depth: int = 5
    learning_rate: float = 0.3
    n_bins: int = 32
    min_leaf_share: float = 0.005
    seed: int = 42

    def __post_init__(self) -> None:
        _require(self.n_trees >= 1, "n_trees must be at least 1")
        _require(self.max_depth >= 1, "max_depth must be at least 1")
        _require(
            0 < self.learning_rate <= 1, "learning_rate must be above 0 and at most 1"
        )
        _require(self.n_bins >= 2, "n_bins must be at least 2")


@dataclass(frozen=True)
class BlendSettings:
    """Settings for blending collaborative filtering with the tree model.

    Attributes:
        cf_weight: The weight of the collaborative filtering score; the tree model gets the remainder.
        missing_cf_score: The fill value for pairs with no collaborative filtering score.
        lowest_blend, highest_blend: The range that the blended score is clamped to.
        decimals: The number of decimal places in the final prediction.
    """

    cf_weight: float = 0.01
    missing_cf_score: float = DEFAULT_RATING
    lowest_blend: float = MIN_STARS
    highest_blend: float = MAX_STARS
    decimals: int = 2

    def __post_init__(self) -> None:
        _require(0 <= self.cf_weight <= 1, "cf_weight must lie between 0 and 1")
        _require(
            self.lowest_blend <= self.highest_blend,
            "lowest_blend must not exceed highest_blend",
        )
        _require(self.decimals >= 0, "decimals must not be negative")


@dataclass(frozen=True)
class FactorSettings:
    """Settings for low-rank matrix factorization.

    Attributes:
        rank: The number of latent factors per user and per business.
        n_sweeps: The number of alternating iterations used to fit the user and business factors.
        regularization: The L2 penalty on the factor vectors, per rating.
        offset_sweeps: The number of alternating iterations used to fit the baseline user and business biases.
        seed: The random seed for factor initialization.
    """

    rank: int = 8
    n_sweeps: int = 5
    regularization: float = 0.3
    offset_sweeps: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        _require(self.rank >= 1, "rank must be at least 1")
        _require(self.regularization > 0, "regularization must be positive")
        _require(self.n_sweeps >= 1, "n_sweeps must be at least 1")

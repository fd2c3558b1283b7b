"""User and business profiles: the lifetime metrics that the site reports for each id."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.numbers import is_finite
from stargauge.operators.grouping import get_latest_records

COMMON_METRICS = ("stars", "review_count", "fans")


@dataclass(frozen=True)
class ProfileKind:
    """Describes the user or business profile table. ``figures`` lists its metric columns in ``COMMON_METRICS`` order."""

    name: str
    figures: tuple[str, ...]

    @property
    def key(self) -> str:
        """The name of the id column."""
        return f"{self.name}_id"

    def current(self, profiles: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the latest row per id whose metrics are all finite. An invalid row never supersedes a valid one."""
        is_valid = reduce(
            and_,
            [is_finite(F.col(name)) for name in self.figures],
            F.col(self.key).isNotNull(),
        )
        return get_latest_records(
            profiles.filter(is_valid).select(
                self.key, "line_no", *self.figures, *extra_columns
            ),
            [self.key],
        )

    def in_common_form(self, profiles: DataFrame, *extra_columns: str) -> DataFrame:
        """Normalize to the schema shared by both profile kinds: ``kind``, ``entity_id`` and ``COMMON_METRICS``."""
        source_columns = dict(
            zip(COMMON_METRICS, map(F.col, self.figures), strict=False)
        )
        metric_columns = [
            source_columns.get(name, F.lit(None).cast("double")).alias(name)
            for name in COMMON_METRICS
        ]
        key_columns = [
            F.lit(self.name).alias("kind"),
            F.col(self.key).alias("entity_id"),
        ]
        return profiles.select(*key_columns, *metric_columns, *extra_columns)


USER_PROFILE_KIND = ProfileKind("user", ("average_stars", "review_count", "fans"))
BUSINESS_PROFILE_KIND = ProfileKind("business", ("stars", "review_count"))

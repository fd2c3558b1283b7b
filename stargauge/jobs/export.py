"""Export stored ratings and profiles as the data folder and labelled test file that the predictors read."""

from dataclasses import astuple, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.grouping import skew_join
from stargauge.operators.profiles import (
    BUSINESS_PROFILE_KIND,
    COMMON_METRICS,
    USER_PROFILE_KIND,
)
from stargauge.operators.ratings import PAIR_KEYS, deduplicate_ratings
from stargauge.session import run_in_parallel
from stargauge.sources.layouts import HEADER_PREFIX
from stargauge.sources.text_output import TextOutput, replace_outputs
from stargauge.workspace import materialize

_CSV_HEADER = (*PAIR_KEYS, "stars")


@dataclass(frozen=True)
class ExportNames:
    """Names of the four files in the output directory. The predictors discover the defaults automatically."""

    train: str = "train.csv"
    test: str = "test.csv"
    user: str = "user.json"
    business: str = "business.json"

    def __post_init__(self) -> None:
        if len(set(astuple(self))) < len(astuple(self)):
            raise ValueError("Each file needs a name of its own.")


def hold_out_latest(ratings: DataFrame) -> DataFrame:
    """Deduplicate ratings and label each with its split in ``file_name``: ``train``, ``test`` or ``rejected``.

    A rating is rejected if its ids cannot be written as unquoted CSV, or if its line would be parsed as a header. Each
    user's latest remaining rating is held out for testing, unless it is the only one. Null timestamps sort earliest,
    and ties go to the highest line number.
    """
    is_unwritable = F.concat(*PAIR_KEYS).rlike("[,\r\n]") | F.col("user_id").startswith(
        HEADER_PREFIX
    )
    deduplicated = materialize(
        deduplicate_ratings(ratings, rated_at=F.max_by("rated_at", "line_no"))
    )
    holdout_line_no = F.when(
        F.count("*") > 1, F.max(F.struct("rated_at", "line_no"))["line_no"]
    )
    user_holdouts = (
        deduplicated.filter(~is_unwritable)
        .groupBy("user_id")
        .agg(holdout_line_no.alias("held_out"))
    )
    split = (
        F.when(is_unwritable, "rejected")
        .when(F.col("line_no") == F.col("held_out"), "test")
        .otherwise("train")
    )
    return skew_join(deduplicated, user_holdouts, "user_id").select(
        split.alias("file_name"), "line_no", *PAIR_KEYS, "rating"
    )


def export_folder(
    ratings: DataFrame,
    user_profiles: DataFrame,
    business_profiles: DataFrame,
    output: str,
    names: ExportNames = ExportNames(),
) -> DataFrame:
    """Write the four outputs as directories of part files in source line order, overwriting any previous export.

    Returns every current rating and profile with its ``file_name`` label, source ``line_no``, ids and metrics.
    """
    spark = ratings.sparkSession
    split_ratings, users, businesses = run_in_parallel(
        spark,
        lambda: materialize(hold_out_latest(ratings)),
        partial(materialize, USER_PROFILE_KIND.current(user_profiles)),
        partial(materialize, BUSINESS_PROFILE_KIND.current(business_profiles)),
    )
    train, test = (
        split_ratings.filter(F.col("file_name") == split).drop("file_name")
        for split in ("train", "test")
    )
    replace_outputs(
        {
            TextOutput(spark, f"{output}/{names.train}", _CSV_HEADER): train,
            TextOutput(spark, f"{output}/{names.test}", _CSV_HEADER): test,
            TextOutput(spark, f"{output}/{names.user}"): users,
            TextOutput(spark, f"{output}/{names.business}"): businesses,
        }
    )
    report_parts = [split_ratings.withColumnRenamed("rating", "stars")] + [
        df.select(F.lit(kind.name).alias("file_name"), "*").withColumnRenamed(
            kind.figures[0], "stars"
        )
        for kind, df in [
            (USER_PROFILE_KIND, users),
            (BUSINESS_PROFILE_KIND, businesses),
        ]
    ]
    report = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), report_parts
    )
    return report.select("file_name", "line_no", *PAIR_KEYS, *COMMON_METRICS)

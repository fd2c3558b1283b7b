"""The prediction file: unquoted CSV headed ``user_id,business_id,prediction``."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.sources.layouts import ACCEPTED, PREDICTIONS_CSV
from stargauge.sources.lines import read_text
from stargauge.sources.text_output import TextOutput, replace_outputs

_COLUMNS = tuple(PREDICTIONS_CSV.schema.names)


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write CSV part files, replacing any previous output. Read in filename order, rows are sorted by ``line_no``."""
    replace_outputs(
        {
            TextOutput(predictions.sparkSession, path, _COLUMNS): predictions.select(
                "line_no", *_COLUMNS
            )
        }
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read predictions written by this library. Row order is not guaranteed."""
    parsed_df = PREDICTIONS_CSV.parse(read_text(spark, path))
    return parsed_df.filter(parsed_df["verdict"] == ACCEPTED).select(*_COLUMNS)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the path contains anything but previous predictions, e.g. an input path passed by mistake."""
    TextOutput(spark, path, _COLUMNS).require_replaceable()

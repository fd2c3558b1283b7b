"""Input file layouts and their line-level validation rules.

Parsing keeps every line and adds its typed fields and a ``verdict``: ``accepted``, ``header``, or the first
matching rejection reason out of ``blank``, ``malformed``, ``bad_id`` and ``bad_number``.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from stargauge.functions.parsing import (
    csv_fields,
    is_blank,
    json_string,
    json_values,
    parse_number,
    sole_json_object,
)

ACCEPTED, HEADER = "accepted", "header"
HEADER_PREFIX = "user_id"


@dataclass(frozen=True)
class CsvLayout:
    """Positional fields, split on every comma with no quoting or trimming. Extra fields are ignored.

    Any line that starts with ``user_id`` is a header, regardless of position, so files can be concatenated.
    Spark's CSV reader is not used because it detects headers by position and interprets quotes. A nullable
    field may be missing or unparseable.
    """

    schema: StructType

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse the ``line`` column, adding the schema's fields and a ``verdict``."""
        line, fields = F.col("line"), F.col("_fields")
        parsed_cols = {}
        for position, field in enumerate(self.schema):
            raw_value = F.get(fields, position)
            parsed_cols[field.name] = (
                parse_number(raw_value) if field.dataType == DoubleType() else raw_value
            )
        required_cols = [field.name for field in self.schema if not field.nullable]
        verdict = (
            F.when(line.startswith(HEADER_PREFIX), HEADER)
            .when(is_blank(line), "blank")
            .when(F.size(fields) < len(required_cols), "malformed")
            .when(_any_null(required_cols), "bad_number")
            .otherwise(ACCEPTED)
        )
        split_df = lines.withColumn("_fields", csv_fields(line, len(self.schema)))
        return (
            split_df.withColumns(parsed_cols)
            .withColumn("verdict", verdict)
            .drop("_fields")
        )


@dataclass(frozen=True)
class JsonLayout:
    """One JSON object per line, with every schema field as a required top-level key.

    IDs must be JSON strings. Numbers may be quoted or unquoted.
    """

    schema: StructType

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse the ``line`` column, adding the schema's fields and a ``verdict``."""
        line, record = F.col("line"), F.col("_record")
        numeric_cols = [
            field.name for field in self.schema if field.dataType == DoubleType()
        ]
        id_cols = [name for name in self.schema.names if name not in numeric_cols]
        # StringType would accept a JSON number as an ID, and DoubleType would lose quoted numbers like "4.5".
        raw_schema = StructType(
            [
                StructField(name, VariantType() if name in id_cols else StringType())
                for name in self.schema.names
            ]
        )
        parsed_cols = {name: json_string(record[name]) for name in id_cols}
        parsed_cols |= {name: parse_number(record[name]) for name in numeric_cols}
        verdict = (
            F.when(is_blank(line), "blank")
            .when(record.isNull(), "malformed")
            .when(_any_null(id_cols), "bad_id")
            .when(_any_null(numeric_cols), "bad_number")
            .otherwise(ACCEPTED)
        )
        return (
            lines.withColumn("_values", json_values(line, raw_schema))
            .withColumn("_record", sole_json_object(line, F.col("_values")))
            .withColumns(parsed_cols)
            .withColumn("verdict", verdict)
            .drop("_values", "_record")
        )


Layout = CsvLayout | JsonLayout


def _any_null(names: list[str]) -> Column:
    return reduce(or_, [F.col(name).isNull() for name in names])


def _build_schema(
    id_cols: list[str], numeric_cols: list[str], optional: bool = False
) -> StructType:
    id_fields = [StructField(name, StringType(), nullable=False) for name in id_cols]
    return StructType(
        id_fields
        + [StructField(name, DoubleType(), nullable=optional) for name in numeric_cols]
    )


RATINGS_CSV = CsvLayout(_build_schema(["user_id", "business_id"], ["rating"]))
PAIRS_CSV = CsvLayout(
    _build_schema(["user_id", "business_id"], ["rating"], optional=True)
)
PREDICTIONS_CSV = CsvLayout(_build_schema(["user_id", "business_id"], ["prediction"]))
USERS_JSON = JsonLayout(
    _build_schema(["user_id"], ["average_stars", "review_count", "fans"])
)
BUSINESSES_JSON = JsonLayout(_build_schema(["business_id"], ["stars", "review_count"]))

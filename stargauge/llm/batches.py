"""Arrow UDF wrapper for text processing that would be slow or hard to read as column expressions."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def apply_text_udf(
    text: Column, func: Callable[[bytes], Any], return_type: str
) -> Column:
    """Apply a Python function to the UTF-8 bytes of each text using an Arrow UDF. Nulls are passed as empty bytes."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([func(value.as_py() or b"") for value in batch], arrow_type)

    return F.arrow_udf(apply, spark_type)(text.cast("binary"))

"""Binary packing of rating lists (three or four bytes per rating) for shuffles that replicate a list many times."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STAR_BITS = 4
_MAX_HALF_STARS = 2**_STAR_BITS - 1


@dataclass(frozen=True)
class RatingBundles:
    """Lossless codec that packs each integer code and its rating, in half stars, into the binary column ``entries``.

    A rating that cannot be encoded this way is stored at the same index in ``odd_ratings``, which is null for
    bundles without such ratings.

    Attributes:
        code: The name of the code column, whose values must be between 0 and ``2**60 - 1``.
        width: The size of one entry in bytes.
    """

    code: str
    width: int

    @classmethod
    def of(cls, cells: DataFrame, code_col: str) -> "RatingBundles":
        """Create a codec with the smallest entry width that fits every code in ``cells``."""
        max_code = cells.agg(F.max(code_col)).first()[0] or 0
        return cls(code_col, math.ceil((max_code.bit_length() + _STAR_BITS) / 8))

    def fields(self) -> list[Column]:
        """Return the struct fields that encode a row's code and ``rating`` for packing with ``bundle``."""
        doubled = F.col("rating").cast("double") * 2
        half_stars = F.when(
            doubled.between(1, _MAX_HALF_STARS) & (doubled == F.rint(doubled)),
            doubled.cast("long"),
        )
        entry = F.shiftleft(F.col(self.code).cast("long"), _STAR_BITS) + F.coalesce(
            half_stars, F.lit(0)
        )
        hex_digits = F.lpad(F.hex(entry), 2 * self.width, "0")
        return [
            hex_digits.alias("digits"),
            F.when(half_stars.isNull(), F.col("rating")).alias("odd_rating"),
        ]

    def bundle(self, array_col: str) -> list[Column]:
        """Pack an array of structs built from ``fields`` into the ``entries`` and ``odd_ratings`` columns."""
        hex_digits = F.col(array_col)["digits"]
        raw_ratings = F.col(array_col)["odd_rating"]
        entries = F.unhex(F.array_join(hex_digits, ""))
        return [
            entries.alias("entries"),
            F.when(F.array_max(raw_ratings).isNotNull(), raw_ratings).alias(
                "odd_ratings"
            ),
        ]

    def unbundled(self, df: DataFrame, array_cols: Sequence[str] = ()) -> DataFrame:
        """Explode bundles to one row per entry, with its code, ``rating`` and element of each of ``array_cols``."""
        placeholders = F.array_repeat(
            F.lit(0), (F.length("entries") / self.width).cast("int")
        )
        index, entry = F.col("_at"), F.col("_entry")
        exploded = df.select(
            "*", F.posexplode_outer(placeholders).alias("_at", "_entry")
        ).filter(index.isNotNull())
        hex_digits = F.hex(F.substring("entries", index * self.width + 1, self.width))
        stars = (entry.bitwiseAND(_MAX_HALF_STARS) * 0.5).cast(
            df.schema["odd_ratings"].dataType.elementType
        )
        rating = F.coalesce(F.get("odd_ratings", index), stars)
        columns = {self.code: F.shiftrightunsigned(entry, _STAR_BITS), "rating": rating}
        return (
            exploded.withColumn("_entry", F.conv(hex_digits, 16, -10).cast("long"))
            .withColumns(columns | {name: F.col(name)[index] for name in array_cols})
            .drop("_at", "_entry", "entries", "odd_ratings")
        )

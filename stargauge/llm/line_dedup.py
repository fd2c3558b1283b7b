"""Boilerplate removal: drop lines that appear on too large a fraction of a site's pages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.rows import count_at_most, digest, nest_columns, unnest_columns
from stargauge.llm.text import WHITESPACE, text_or_empty
from stargauge.operators.grouping import skew_join
from stargauge.workspace import materialize


@dataclass(frozen=True)
class BoilerplateSettings:
    """Thresholds for boilerplate detection.

    A line is dropped if it appears on more than ``max_ratio`` of its site's pages and on at least ``min_pages`` pages.
    The ratio is low because sites rotate their ads, menus and footers, so each variant appears on only a few pages.
    Without ``min_pages``, every line of a small site would count as boilerplate.
    """

    max_ratio: float = 0.01
    min_pages: int = 3


def find_boilerplate_lines(
    pages: DataFrame,
    site: str = "host",
    settings: BoilerplateSettings = BoilerplateSettings(),
) -> DataFrame:
    """Return ``site, line_hash, n_pages, site_pages`` for each boilerplate line of each site.

    Pages with identical text on a site count once in both totals, so duplicates do not turn content into boilerplate.
    Only hashes are shuffled, after map-side aggregation, so hot sites and lines do not cause skew.
    """
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: _trim_line(line) != ""
    )
    # Append a null sentinel to every page, so that its count is the site's total page count.
    line_hashes = F.array_append(
        F.array_distinct(F.transform(lines, _line_hash)), F.lit(None).cast("bigint")
    )
    counts = materialize(
        pages.select(
            F.col(site).alias("site"),
            digest(text_or_empty()).alias("digest"),
            line_hashes.alias("held"),
        )
        .distinct()
        .select("site", F.explode("held").alias("line_hash"))
        .groupBy("site", "line_hash")
        .agg(F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") >= settings.min_pages)
    )
    is_total = F.col("line_hash").isNull()
    site_totals = counts.filter(is_total).select(
        "site", F.col("n_pages").alias("site_pages")
    )
    line_counts = skew_join(counts.filter(~is_total), site_totals, "site", "inner")
    return line_counts.filter(
        F.col("n_pages") / F.col("site_pages") > settings.max_ratio
    )


def strip_boilerplate(
    pages: DataFrame,
    site: str = "host",
    settings: BoilerplateSettings = BoilerplateSettings(),
    counted: DataFrame | None = None,
) -> DataFrame:
    """Remove each site's boilerplate from ``text``, and add ``n_lines`` (before removal) and ``n_dropped_lines``.

    Lines are split on ``\\n`` and compared after trimming whitespace. A line counts at most once per page, and
    identical texts on a site count as one page. Blank lines are kept. Every row is returned: a null text stays null
    and has zero lines, a page containing only boilerplate becomes empty, and a page with a null site is unchanged.
    Texts are never truncated, and empty input yields empty output. Output columns overwrite existing columns of the
    same name.

    Near duplicates are counted separately, so enough of them can turn their content into boilerplate. If the input
    may contain any, pass one page per duplicate group as ``counted``, the pages used to compute line frequencies.
    """
    # A site's list is bounded by its mean lines per page divided by max_ratio, regardless of its page count.
    boilerplate_by_site = (
        find_boilerplate_lines(pages if counted is None else counted, site, settings)
        .groupBy("site")
        .agg(F.sort_array(F.collect_list("line_hash")).alias("boilerplate"))
    )

    def should_keep_line(line: Column, index: Column) -> Column:
        boilerplate_hashes = F.col("boilerplate")
        line_hash = F.col("hashes")[index]
        return ~F.get(
            boilerplate_hashes, count_at_most(boilerplate_hashes, line_hash) - 1
        ).eqNullSafe(line_hash)

    n_lines, n_kept = (
        F.coalesce(F.array_size(name), F.lit(0)).cast("bigint")
        for name in ("lines", "staying")
    )
    stripped = (
        skew_join(
            nest_columns(pages, site=F.col(site)),
            materialize(boilerplate_by_site),
            "site",
        )
        .withColumn("lines", F.split("row.text", "\n"))
        .withColumn("hashes", F.transform("lines", _line_hash))
        .withColumn("staying", F.filter("lines", should_keep_line))
        .withColumn("text", F.array_join("staying", "\n"))
        .withColumns({"n_lines": n_lines, "n_dropped_lines": n_lines - n_kept})
    )
    return unnest_columns(stripped, "text", "n_lines", "n_dropped_lines")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITESPACE))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_trim_line(line))

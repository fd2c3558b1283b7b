"""Turn raw documents into packed training sequences in five stages.

Each stage takes the session, the previous stage's output, and the corpus directory. All but the last return the
columns of ``documents``. Each result is materialized to shared storage before the next stage reads it, so losing an
executor recomputes at most part of one stage.

The first stage drops null, blank and very short texts, the second drops texts that are too short after boilerplate
removal, and the third drops rows with a null id or a duplicate id and text. When run on its own, a later stage passes
null or blank texts through, except that mixing never samples them. A null language or source forms its own group.
Texts are never truncated, extra columns are preserved up to the packing stage regardless of their names, and empty
input produces empty output.
"""

import argparse
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.llm.line_dedup import strip_boilerplate
from stargauge.llm.mixing import MixtureConfig, sample_mixture
from stargauge.llm.near_duplicates import drop_near_duplicates
from stargauge.llm.packing import assemble_sequences, place_pieces
from stargauge.llm.quality_rules import QualityRules, drop_low_quality
from stargauge.llm.queries import MIXTURE, checksummed_pieces
from stargauge.llm.rows import apply_preserving_columns
from stargauge.llm.tables import read_corpus
from stargauge.llm.text import words
from stargauge.session import build_session
from stargauge.workspace import materialize_with_cleanup


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers within their language and source."""
    return drop_low_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are frequent within a source (a proxy for the site), and recompute ``n_chars``.

    Each group of near duplicates counts as one page; otherwise an article would be stripped from all its copies.
    Documents that fall below the quality rules' minimum length after losing lines are dropped.
    """

    def strip_and_filter(df: DataFrame) -> DataFrame:
        stripped = strip_boilerplate(
            df, site="source", counted=drop_near_duplicates(df)
        )
        should_keep = (F.col("n_dropped_lines") == 0) | (
            F.size(words(F.col("text"))) >= QualityRules.min_words
        )
        # Filter with explode: Spark would push down a plain predicate and repeat the stripping for every line.
        return stripped.withColumn(
            "stays", F.explode(F.when(should_keep, F.lit([True])))
        )

    stripped = apply_preserving_columns(
        docs, ["doc_id", "source", "text"], strip_and_filter
    )
    return stripped.withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: str, mixture: MixtureConfig = MIXTURE
) -> DataFrame:
    """Sample documents by mixture weight, one row per occurrence. The word budget defaults to the input size."""
    return apply_preserving_columns(
        docs,
        ["doc_id", "text", "lang", "source"],
        lambda df: sample_mixture(df, mixture),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each piece, with its token ``ids``, a position in a 4,096-token sequence.

    A document sampled several times is tokenized once and packed once per zero-based ``epoch``. Pieces are placed
    in epoch order, which keeps repeats of a document apart.
    """
    doc_counts = (
        docs.groupBy("doc_id", "text")
        .count()
        .select(F.struct("doc_id", "count").alias("doc_id"), "text")
    )
    pieces = checksummed_pieces(doc_counts).withColumn(
        "epoch", F.expr("explode(sequence(0, int(doc_id.count) - 1))")
    )
    placed = place_pieces(
        pieces.withColumn("doc_id", F.struct("epoch", "doc_id.doc_id"))
    )
    return placed.select(
        "doc_id.doc_id", *placed.drop("doc_id", "epoch", "ids").columns, "epoch", "ids"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, mixture: MixtureConfig = MIXTURE
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        stage_kwargs = {"mixture": mixture} if stage is mix_sources else {}
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir, **stage_kwargs)
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    parser.add_argument(
        "--words",
        type=int,
        help="how many words to draw; by default as many as the cleaning leaves",
    )
    args = parser.parse_args()
    pieces = run(
        build_session(), args.data_dir, replace(MIXTURE, total_tokens=args.words)
    )
    assemble_sequences(pieces).write.parquet(args.output)


if __name__ == "__main__":
    main()

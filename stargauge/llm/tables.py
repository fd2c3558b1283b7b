"""Schemas and a reader for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )

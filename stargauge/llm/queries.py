"""Predefined queries, each applying one operator to a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.llm.licenses import default_catalogue, scan_licenses
from stargauge.llm.line_dedup import strip_boilerplate
from stargauge.llm.mixing import MixtureConfig, sample_mixture
from stargauge.llm.near_duplicates import find_duplicate_groups
from stargauge.llm.packing import (
    tokenize_into_pieces,
    place_pieces,
    resolve_tokenizer_path,
)
from stargauge.llm.quality_classifier import GradeModel
from stargauge.llm.quality_rules import evaluate_quality
from stargauge.llm.sharding import record_size, write_shards
from stargauge.llm.tables import read_corpus
from stargauge.llm.text import text_or_empty
from stargauge.llm.token_files import TokenFiles
from stargauge.llm.url_filters import (
    ALLOW,
    BLOCK,
    classify_urls,
    mine_rules,
    create_rule_table,
)
from stargauge.llm.vector_codes import compress_vectors
from stargauge.llm.web import url_host, url_path, extract_visible_text
from stargauge.operators.grouping import skew_join
from stargauge.workspace import materialize, create_scratch_dir

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

# Ordinal grades derived from the quality and toxic labels, from worst to best.
JUNK, TOXIC, CLEAN = 0, 1, 2

# Upsample curated sources and lower-resource languages.
MIXTURE = MixtureConfig(
    domains={
        "src1": "books",
        "src2": "books",
        "src3": "news",
        "src4": "news",
        "src5": "news",
        "src6": "science",
    },
    weights={
        "domain": {"web": 55, "books": 15, "news": 15, "science": 15},
        "lang": {"en": 50, "de": 17, "fr": 17, "es": 16},
    },
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using ``URL_RULES``, falling back to rules mined from labelled pages.

    Pages are joined to document labels on the last number in the URL path, and count as blocked unless graded clean.
    """
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(url_path(F.col("url")), r"/(\d++)\D*+$", 1).try_cast(
        "bigint"
    )
    labelled = skew_join(
        pages.withColumn("doc_id", doc_id),
        _read_grades(spark, data_dir),
        "doc_id",
        "inner",
    )
    mined_rules = mine_rules(labelled.withColumn("blocked", F.col("grade") < CLEAN))
    return classify_urls(pages, create_rule_table(spark, URL_RULES), mined_rules).drop(
        "url"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return find_duplicate_groups(read_corpus(spark, data_dir))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards on disk and return a listing of their contents."""
    shards = write_shards(
        read_corpus(spark, data_dir), f"{create_scratch_dir(spark)}/shards"
    )
    return shards.select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a junk/toxic/clean classifier on the labels and flag documents that are likely clean as ``kept``."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return (
        GradeModel.fit(docs, _read_grades(spark, data_dir))
        .grade(docs, min_grade=CLEAN)
        .drop("text")
    )


def weighted_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the corpus's total word count at the target weights, repeating scarce sources for up to four epochs."""
    return sample_mixture(read_corpus(spark, data_dir), MIXTURE)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known license texts and notices that each document matches or contains."""
    return scan_licenses(read_corpus(spark, data_dir), default_catalogue(spark))


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text and remove boilerplate lines that are frequent on its host."""
    host = F.nullif(url_host(F.col("url")), F.lit(""))
    text = extract_visible_text(F.col("html"))
    pages = read_corpus(spark, data_dir, "pages").select(
        "page_id", host.alias("host"), text.alias("text")
    )
    return strip_boilerplate(materialize(pages))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter for its language and source."""
    evaluated = evaluate_quality(read_corpus(spark, data_dir).drop("n_chars"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece's sequence and offset."""
    return place_pieces(checksummed_pieces(read_corpus(spark, data_dir)).drop("ids"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return a listing of their contents."""
    output_dir = f"{create_scratch_dir(spark)}/tokens"
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    return TokenFiles.write(
        read_corpus(spark, data_dir), output_dir, tokenizer_path
    ).documents(ids_crc32=F.crc32("ids"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to four bytes, reporting its error, its label's total error and the codebook checksum."""
    codes = compress_vectors(read_corpus(spark, data_dir, "embeddings"))
    rows = codes.rows.withColumn("group", F.struct("label"))
    label_errors = rows.groupBy("group").agg(F.sum("error").alias("label_error"))
    return skew_join(rows, label_errors, "group").select(
        "vec_id",
        F.lower(
            F.array_join(
                F.transform("code", lambda byte: F.lpad(F.hex(byte), 2, "0")), ""
            )
        ).alias("code"),
        "error",
        "label_error",
        F.lit(codes.checksum()).alias("codebooks_sha256"),
    )


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces with the default tokenizer and add ``ids_crc32``, a checksum of the token ids."""
    return tokenize_into_pieces(docs, resolve_tokenizer_path()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def _read_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels as ``doc_id, grade``; the grade is null if a label needed to determine it is missing."""
    quality, toxic = F.col("quality"), F.col("toxic")
    grade = F.when(quality == 0, JUNK).when(
        quality == 1, F.when(toxic == 1, TOXIC).when(toxic == 0, CLEAN)
    )
    return read_corpus(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))

"""Synthetic documents and embeddings for tests, including random text and edge-case rows."""

import math
import random
from collections.abc import Iterable
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.llm.tables import CORPUS_SCHEMAS
from tests.building import make_df

_SYLLABLES = ["ba", "de", "ki", "lo", "mu", "né", "or", "pa", "ri", "st", "tu", "ve"]
_VOCABULARY = [
    "".join(parts)
    for size in (1, 2, 3, 4)
    for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(5, len(_VOCABULARY) + 5))
)


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate a text of ``n_words`` words sampled from a Zipf distribution."""
    return " ".join(rng.choices(_VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(_VOCABULARY)
    return " ".join(words)


def make_document_rows(
    texts: Iterable[str | None],
    lang: str = "en",
    source: str = "site",
    first_id: int = 0,
) -> list[tuple]:
    """Convert texts to ``documents`` rows with sequential IDs."""
    return [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in enumerate(texts, first_id)
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a ``documents`` DataFrame. Each extra column holds its own name, to test for name collisions."""
    return make_df(spark, CORPUS_SCHEMAS["documents"], rows).withColumns(
        {name: F.lit(name) for name in extra_columns}
    )


def create_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create an ``embeddings`` DataFrame. Each extra column holds its own name, to test for name collisions."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).withColumns(
        {name: F.lit(name) for name in extra_columns}
    )


def generate_clustered_embeddings(
    rng: random.Random, n_rows: int, n_dims: int, cluster_std: float
) -> list[tuple]:
    """Generate ``embeddings`` rows in 12 Gaussian clusters, with labels independent of the clusters."""
    centers = [[rng.gauss(0, 0.3) for _ in range(n_dims)] for _ in range(12)]
    return [
        (
            vec_id,
            [rng.gauss(x, cluster_std) for x in rng.choice(centers)],
            rng.randrange(3),
        )
        for vec_id in range(n_rows)
    ]


def is_valid_vector(vector: list | None) -> bool:
    """Return whether the vector is non-null and contains only finite numbers."""
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def assert_extra_columns_preserved(rows: list, *names: str) -> None:
    """Assert that the extra columns were passed through unchanged."""
    assert {tuple(row[name] for name in names) for row in rows} == {names}


_rng = random.Random(0)
LONG_TEXT = generate_text(_rng, 150_000)
_REPEATED = generate_text(_rng, 30)

EDGE_CASE_DOCUMENTS = [
    (-1, None, "en", "site", None),
    (-2, "", "en", "site", 0),
    (-3, " \t\r\n\x0b\x0c", "en", "site", 6),
    (-4, generate_text(_rng, 30), None, None, None),
    (None, generate_text(_rng, 30), "en", "site", 1),
    (None, None, None, None, None),
    (-5, _REPEATED, "en", "site", 1),
    (-5, _REPEATED, "en", "site", 1),
    (-6, generate_text(_rng, 30), "en", "site", 1),
    (-6, generate_text(_rng, 30), "en", "site", 1),
    (-7, "İ\u00a0ß 𝒳\0 漢字\u2003ΣΑΣ e\u0301", "", "", 1),
    (-(2**63), "x" * 300_000, "en", "site", 1),
    (2**63 - 1, LONG_TEXT, "en", "site", 1),
]

EDGE_CASE_EMBEDDINGS = [
    (-1, None, 1),
    (-2, [], 1),
    (-3, [0.5, None, 0.5], 1),
    (-4, [0.5, math.nan], 2),
    (-5, [-math.inf], 2),
    (-6, [0.25, -0.25], None),
    (-7, [0.0, -0.0, 0.0], 0),
    (-8, [0.3, 0.2, 0.1], 1),
    (-8, [0.3, 0.2, 0.1], 1),
    (-9, [0.3, 0.1, 0.2], 2),
    (-9, [-0.1, 0.3], 0),
    (None, [0.4, 0.4], 1),
    (None, None, None),
    (-(2**63), [0.1] * 9, 0),
    (2**63 - 1, [0.3, 0.2, 0.1], None),
]

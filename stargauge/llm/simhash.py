"""SimHash fingerprints (Charikar, 2002) and all-pairs search within a Hamming radius (Manku et al., 2007)."""

import math
import operator
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.rows import nest_columns, unnest_columns
from stargauge.llm.text import text_or_empty, words
from stargauge.operators.graphs import find_connected_components
from stargauge.operators.grouping import skew_join, salt_join_sides, repartition_by_keys
from stargauge.workspace import materialize

FINGERPRINT_BITS = 64
_FULL_WEIGHT_LENGTH = 16


@dataclass(frozen=True)
class HammingSearch:
    """Settings for finding fingerprints that differ in at most ``radius`` bits. The others affect performance only.

    Near-duplicate fingerprints match on all but at most ``radius`` of ``n_blocks`` bit blocks. There is one hash table
    per combination of matching blocks: by default 20, with keys of about 32 bits. More blocks give more tables and
    longer keys.
    """

    radius: int = 3
    n_blocks: int = 6
    page_size: int = 1000

    def __post_init__(self) -> None:
        if not 0 <= self.radius < self.n_blocks <= FINGERPRINT_BITS:
            raise ValueError(f"Need 0 <= radius < n_blocks <= {FINGERPRINT_BITS}.")

    def sized_for(self, n_fingerprints: int) -> "HammingSearch":
        """Return a copy with more blocks if the extra tables cost less than the random key collisions they avoid.

        With a fixed key length, collisions would grow quadratically with the corpus size.
        """

        def estimate_cost(n_blocks: int) -> float:
            key_bits = FINGERPRINT_BITS * (n_blocks - self.radius) / n_blocks
            return math.comb(n_blocks, self.radius) * (1 + n_fingerprints / 2**key_bits)

        return replace(
            self,
            n_blocks=min(range(self.n_blocks, FINGERPRINT_BITS + 1), key=estimate_cost),
        )

    @property
    def table_masks(self) -> list[int]:
        """The signed bitmask of each table's key, i.e. the leading blocks of its permutation."""
        boundaries = [
            1 << (block * FINGERPRINT_BITS // self.n_blocks)
            for block in range(self.n_blocks + 1)
        ]
        block_masks = map(operator.sub, boundaries[1:], boundaries)
        masks = map(sum, combinations(block_masks, self.n_blocks - self.radius))
        return [int.from_bytes(mask.to_bytes(8), signed=True) for mask in masks]


def compute_fingerprints(docs_df: DataFrame) -> DataFrame:
    """Replace ``text`` with its 64-bit ``fingerprint``, computed from the full, untruncated text alone.

    Each bit is a weighted majority vote over the hashes of the distinct lowercased words. A word's weight grows with
    the log of its count and with its length, a proxy for rarity that needs no pass over the corpus. Ties give 0, so
    null and blank texts get fingerprint 0. All rows are returned, including duplicates; empty input gives empty output.
    Votes are aggregated by a 128-bit hash of the text and joined back, so other columns may have any type, and
    ``docs_df`` is scanned twice. An existing ``fingerprint`` column is replaced.
    """
    text = text_or_empty()
    sorted_words = F.col("ordered")
    starts = F.col("starts")
    run_starts = F.transform(
        sorted_words,
        lambda word, i: F.when(~word.eqNullSafe(F.get(sorted_words, i - 1)), i),
    )

    def build_term(start: Column, run_index: Column) -> Column:
        count = F.coalesce(F.get(starts, run_index + 1), F.size(sorted_words)) - start
        weight = F.least(F.length(sorted_words[start]), F.lit(_FULL_WEIGHT_LENGTH)) * (
            1 + F.ln(count)
        )
        word_hash = F.xxhash64(sorted_words[start])
        return F.struct(
            word_hash.alias("hash"),
            weight.cast("bigint").alias("weight"),
            run_index.alias("place"),
        )

    join_keys = {
        "text_hash": F.xxhash64(text),
        "other_hash": F.xxhash64(F.lit(1), text),
    }
    terms_df = (
        docs_df.select(*join_keys.values(), F.sort_array(words(F.lower(text))))
        .toDF(*join_keys, "ordered")
        .withColumn("starts", F.array_compact(run_starts))
        .select(*join_keys, F.inline_outer(F.transform(starts, build_term)))
    )
    # Duplicate texts are aggregated together, which does not change any bit's majority.
    bit_weights = [
        F.sum(
            F.shiftright(F.shiftleft("hash", bit), FINGERPRINT_BITS - 1).bitwiseAND(
                F.col("weight")
            )
        )
        for bit in range(FINGERPRINT_BITS)
    ]
    votes_df = terms_df.groupBy(*join_keys).agg(
        F.sum("weight").alias("total"), F.array(*bit_weights).alias("ayes")
    )
    fingerprint = F.aggregate(
        "ayes",
        F.lit(0).cast("bigint"),
        lambda acc, bit_weight: F.shiftleft(acc, 1).bitwiseOR(
            F.when(2 * bit_weight > F.col("total"), 1).otherwise(0)
        ),
    )
    fingerprints_df = votes_df.select(*join_keys, fingerprint.alias("fingerprint"))
    return unnest_columns(
        skew_join(
            nest_columns(docs_df, without=["text"], **join_keys),
            fingerprints_df,
            list(join_keys),
        ),
        "fingerprint",
    )


def hamming_distance(a: Column, b: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def hamming_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(a, b) / FINGERPRINT_BITS


def find_near_fingerprint_pairs(
    df: DataFrame, search: HammingSearch = HammingSearch()
) -> DataFrame:
    """Return one ``a, b, distance`` row for each pair of ``fingerprint`` values ``a < b`` within the radius.

    Fingerprints are deduplicated first, and hot keys are salted into pages to spread them across tasks.
    """
    distinct_df = materialize(df.select("fingerprint").dropna().distinct())
    masks = search.sized_for(distinct_df.count()).table_masks
    entries_df = distinct_df.withColumn(
        "mask", F.explode(F.lit(masks).cast("array<bigint>"))
    ).withColumn(
        "key", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    )
    shared_keys_df = entries_df.groupBy("key").count().filter(F.col("count") > 1)
    candidates_df = materialize(skew_join(entries_df, shared_keys_df, "key", "inner"))
    salted_df, replicated_df = salt_join_sides(
        candidates_df,
        candidates_df,
        "fingerprint",
        F.col("count"),
        search.page_size,
        "page",
    )

    a = F.col("x.fingerprint")
    b = F.col("y.fingerprint")
    matching_masks = [
        F.when(a.bitwiseXOR(b).bitwiseAND(mask) == 0, F.lit(mask)) for mask in masks
    ]
    is_first_matching_table = F.coalesce(*matching_masks) == F.col("x.mask")
    return (
        repartition_by_keys(salted_df, "key", "page")
        .alias("x")
        .join(replicated_df.alias("y"), ["key", "page"])
        .filter(
            (a < b)
            & (hamming_distance(a, b) <= search.radius)
            & is_first_matching_table
        )
        .select(a.alias("a"), b.alias("b"), hamming_distance(a, b).alias("distance"))
    )


def cluster_fingerprints(
    df: DataFrame, search: HammingSearch = HammingSearch()
) -> DataFrame:
    """Add ``n_links`` and ``class_id`` to each ``doc_id, fingerprint`` row, replacing existing columns of those names.

    ``n_links`` counts the other rows within the radius, and ``class_id`` is the smallest id in the row's connected
    component. A row with a null fingerprint has no links and forms a singleton cluster. Duplicate rows are linked
    to each other. Empty input gives empty output.
    """
    nodes_df = materialize(
        df.groupBy("fingerprint").agg(
            F.count("*").alias("n_rows"), F.min("doc_id").alias("first_id")
        )
    )
    pairs_df = materialize(
        find_near_fingerprint_pairs(nodes_df, search).select("a", "b")
    )
    directed_edges_df = pairs_df.union(pairs_df.select("b", "a")).toDF(
        "near", "fingerprint"
    )
    neighbor_counts_df = (
        skew_join(directed_edges_df, nodes_df, "fingerprint", "inner")
        .groupBy("near")
        .agg(F.sum("n_rows"))
    )
    nodes_df = materialize(
        nodes_df.join(
            neighbor_counts_df.toDF("fingerprint", "n_nearby"), "fingerprint", "left"
        )
        .join(
            find_connected_components(pairs_df).toDF("root", "fingerprint"),
            "fingerprint",
            "left",
        )
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    clusters_df = skew_join(
        nodes_df,
        nodes_df.groupBy("root").agg(F.min("first_id").alias("class_id")),
        "root",
    )
    clustered_df = skew_join(
        nest_columns(df, fingerprint=F.col("fingerprint")), clusters_df, "fingerprint"
    ).withColumns(
        {
            "n_links": F.coalesce(F.col("n_rows") - 1, F.lit(0))
            + F.coalesce("n_nearby", F.lit(0)),
            "class_id": F.coalesce("class_id", "row.doc_id"),
        }
    )
    return unnest_columns(clustered_df, "n_links", "class_id")

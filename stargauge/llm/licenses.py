"""License detection by matching digests of canonicalized text.

Canonicalization ignores what the SPDX matching guidelines treat as insignificant: case, whitespace, punctuation,
comment markers, list markers, copyright statements and spelling variants. Any other difference counts as a different
license, so matches are exact, and a text that only mentions or amends a license does not match.
"""

import re
import unicodedata
from collections.abc import Mapping
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.llm.batches import apply_text_udf
from stargauge.llm.license_texts import iter_license_texts
from stargauge.operators.grouping import skew_join
from stargauge.workspace import materialize

# Catalogues with up to this many digests are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_DIGESTS = 200_000

# Maps each spelling variant to its canonical form.
_SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "noncommercial": "non commercial",
    "noninfringement": "non infringement",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sub license",
    "sublicense": "sub license",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

_TOKEN_PATTERN = re.compile(r"[^\W\d_]+|\d+|&")
_LIST_MARKER = re.compile(r"\W*+(?:\d{1,2}|[a-h])[.)]\s+(?=\S)")

# Words that can continue a copyright holder's name after a period, and license-term words that never occur in a name.
_HOLDER_NAME_WORDS = "and|co|com|corp|et|gmbh|inc|jr|llc|ltd"
_LICENSE_TERM_WORDS = (
    "all rights|are|available|distributed under|everyone|forbidden|is|licen[cs]ed?|may not|must|not|only|permission"
    "|prohibited|redistribution|released|spdx|this|use"
)
# License bodies also use the word "copyright", but never followed by a symbol or a year. A statement ends after the
# holder's name: at a sentence boundary (not an initial or a title), where license terms begin, or at end of line.
_COPYRIGHT_STATEMENT = re.compile(
    r"(?:copyright[\s:]*+(?:\(c\)|©|[<\[]?(?:\d{4}|year|yyyy))|©|\(c\)\s*+\d{4})[\W\d]*+.*?"
    rf"(?=(?<!\b\w)(?<!\b[dm]r)[.;!]\s++(?!(?:{_HOLDER_NAME_WORDS})\b)\w|(?<![\w@./-])(?:{_LICENSE_TERM_WORDS})\b|$)"
)
_ALL_RIGHTS_RESERVED = b"all rights reserved "

_SEGMENTS_SCHEMA = (
    "array<struct<scope: string, first_line: int, last_line: int, digest: binary>>"
)


def canonicalize_lines(text: bytes) -> list[bytes]:
    """Return the canonical form of each line. Their concatenation does not depend on how the terms are wrapped."""
    return _canonicalize(text)[0]


def _canonicalize(text: bytes) -> tuple[list[bytes], list[int]]:
    """Return the canonical lines and the indices of those with a copyright statement's "all rights reserved"."""
    canonical_lines = []
    rights_reserved_lines = []
    follows_copyright = False
    for line_idx, line in enumerate(
        unicodedata.normalize("NFKC", text.decode(errors="replace"))
        .casefold()
        .split("\n")
    ):
        marker = _LIST_MARKER.match(line)
        canonical_parts = []
        may_have_copyright = "copyright" in line or "©" in line or "(c)" in line
        for part_idx, part in enumerate(
            _COPYRIGHT_STATEMENT.split(line) if may_have_copyright else [line]
        ):
            tokens = _TOKEN_PATTERN.findall(
                part, marker.end() if marker and not part_idx else 0
            )
            canonical = " ".join(
                [*map(_SPELLING_VARIANTS.get, tokens, tokens), ""]
            ).encode()
            if (part_idx or follows_copyright) and canonical.startswith(
                _ALL_RIGHTS_RESERVED
            ):
                canonical = canonical.removeprefix(_ALL_RIGHTS_RESERVED)
                rights_reserved_lines.append(line_idx)
            follows_copyright = (part_idx > 0 or follows_copyright) and not canonical
            canonical_parts.append(canonical)
        canonical_lines.append(b"".join(canonical_parts))
    return canonical_lines, rights_reserved_lines


def _digest(canonical_text: bytes) -> bytes:
    return sha256(canonical_text).digest()[:16]


def _extract_segments(text: bytes) -> list[tuple[str, int, int, bytes]]:
    """Return segments for the full text, its paragraphs, its lines and its "all rights reserved" statements.

    A paragraph or line is omitted if it makes up its entire enclosing segment.
    """
    canonical_lines, rights_reserved_lines = _canonicalize(text)

    def make_segment(scope: str, first: int, last: int) -> tuple[str, int, int, bytes]:
        return (
            scope,
            first + 1,
            last + 1,
            _digest(b"".join(canonical_lines[first : last + 1])),
        )

    paragraphs = [
        list(lines)
        for non_empty, lines in groupby(
            range(len(canonical_lines)), lambda i: bool(canonical_lines[i])
        )
        if non_empty
    ]
    return [
        make_segment("text", 0, len(canonical_lines) - 1),
        *[
            make_segment("paragraph", lines[0], lines[-1])
            for lines in paragraphs
            if len(paragraphs) > 1
        ],
        *[
            make_segment("line", i, i)
            for lines in paragraphs
            if len(lines) > 1
            for i in lines
        ],
        *[
            ("statement", i + 1, i + 1, _digest(_ALL_RIGHTS_RESERVED))
            for i in rights_reserved_lines
        ],
    ]


def default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in ``license, terms, text`` catalogue. Callers can extend it or replace it with their own."""
    return spark.createDataFrame(
        pa.table(
            list(zip(*iter_license_texts(), strict=True)),
            names=["license", "terms", "text"],
        )
    )


def read_catalogue(
    spark: SparkSession, folder: str, terms: Mapping[str, str]
) -> DataFrame:
    """Read a ``license, terms, text`` catalogue from a folder with one full license per file, e.g. ``GPL-3.0.txt``.

    The license name is the file name without ``.txt``. Licenses missing from ``terms`` get the terms ``unknown``.
    """
    # File names are percent-encoded here, but a plus sign is literal and must not be decoded as a space.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    license_name = F.regexp_replace(file_name, r"\.txt$", "")
    terms_by_license = F.map_from_arrays(
        *[F.lit(list(items)).cast("array<string>") for items in (terms, terms.values())]
    )
    return spark.read.text(folder, wholetext=True).select(
        license_name.alias("license"),
        F.coalesce(
            F.try_element_at(terms_by_license, license_name), F.lit("unknown")
        ).alias("terms"),
        F.col("value").alias("text"),
    )


def find_licenses(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return ``doc_id, scope, first_line, last_line, license, terms`` for each segment that matches the catalogue.

    ``scope`` is a full ``text``, ``paragraph`` or ``line``; line numbers are 1-based. An "all rights reserved"
    copyright ``statement`` is reported only if the text has no other match, since many licenses start with one.

    Null and empty texts never match. Every ``doc_id, text`` row is scanned in full, including duplicates, and other
    columns are ignored. A text listed under several licenses matches all of them. Empty input yields empty output.
    """
    matches = _match_catalogue(docs, catalogue).filter(F.col("license").isNotNull())
    matches = materialize(
        matches.withColumn("document", F.struct("doc_id", "text_digest"))
    )
    license_matches = matches.filter("scope != 'statement'")
    statement_matches = matches.filter("scope = 'statement'")
    matches = license_matches.union(
        skew_join(
            statement_matches,
            license_matches.select("document").distinct(),
            "document",
            "left_anti",
        )
    )
    return matches.select(
        "doc_id", "scope", "first_line", "last_line", "license", "terms"
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate the matches of ``find_licenses`` into one row per document, including documents with no match.

    ``canonical_digest`` and ``text_license`` describe the full text. ``licenses`` and ``terms`` list the matches from
    all scopes. Rows with the same id (which may be null) and canonical text are collapsed into one.
    """

    def collect_matches(col_name: str) -> Column:
        non_statement_values = F.collect_set(
            F.when(F.col("scope") != "statement", F.col(col_name))
        )
        return F.sort_array(
            F.when(F.size(non_statement_values) > 0, non_statement_values).otherwise(
                F.collect_set(col_name)
            )
        )

    return (
        _match_catalogue(docs, catalogue)
        .filter(F.col("license").isNotNull() | (F.col("scope") == "text"))
        .groupBy("doc_id", F.lower(F.hex("text_digest")).alias("canonical_digest"))
        .agg(
            F.min(F.when(F.col("scope") == "text", F.col("license"))).alias(
                "text_license"
            ),
            collect_matches("license").alias("licenses"),
            collect_matches("terms").alias("terms"),
        )
    )


def _text_segments() -> Column:
    return apply_text_udf(F.col("text"), _extract_segments, _SEGMENTS_SCHEMA)


def _match_catalogue(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    digests = catalogue.select(
        "license", "terms", _text_segments()[0]["digest"].alias("digest")
    )
    known_digests = materialize(digests.distinct()).filter(
        F.col("digest") != F.lit(_extract_segments(b"")[0][-1])
    )
    if known_digests.count() <= MAX_BROADCAST_DIGESTS:
        known_digests = F.broadcast(known_digests)
    segments = docs.select("doc_id", _text_segments().alias("units")).select(
        "doc_id",
        F.col("units")[0]["digest"].alias("text_digest"),
        F.inline_outer("units"),
    )
    return skew_join(segments, known_digests, "digest")

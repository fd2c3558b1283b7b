"""Column expressions for parsing URLs and extracting visible text from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Elements whose content browsers do not render, and block-level tags that start a new line.
_HIDDEN_HTML_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|title|template)\b.*?(?:</\1\s*>|\z))"
)
_BLOCK_TAG_PATTERN = (
    r"(?i)</?(?:article|aside|blockquote|br|dd|div|dt|footer|h[1-6]|header|hr|li|main|nav|ol|p|pre|section"
    r"|table|td|th|tr|ul)\b[^<>]*+>"
)
_TAG_PATTERN = r"<[!/a-zA-Z][^<>]*+>"

# The most common HTML entities. The ampersand must come last to avoid double decoding.
_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), ASCII-lowercased; empty if absent."""
    return F.translate(
        _url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if absent."""
    return _url_part(url, 2)


def url_query(url: Column) -> Column:
    """Extract the query string (after the path, up to ``#``); empty if absent."""
    return _url_part(url, 3)


def _url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))


def extract_visible_text(html: Column) -> Column:
    """Extract a page's text, with one line per block and no empty lines. Tolerates unclosed tags; preserves nulls."""
    text = F.regexp_replace(
        F.regexp_replace(
            F.regexp_replace(html, _HIDDEN_HTML_PATTERN, ""), _BLOCK_TAG_PATTERN, "\n"
        ),
        _TAG_PATTERN,
        "",
    )

    def decode_entities(line: Column) -> Column:
        decoded = line
        for entity, character in _ENTITIES.items():
            decoded = F.replace(decoded, F.lit(entity), F.lit(character))
        return F.when(line.contains("&"), decoded).otherwise(line)

    return F.array_join(
        F.transform(F.array_remove(F.split(text, "\n"), ""), decode_entities), "\n"
    )

"""Per-row text statistics: character, word and line counts, and repetition metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.text import WORD_PATTERN, words

WINDOW_WORDS = 5

# The character classes to count, keyed by output column.
_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_punctuation": r"[\p{P}\p{S}]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
}

# Matches most of any prose but none of the classes above, so it is stripped in one pass before they are counted.
_PLAIN_TEXT_PATTERN = "[a-z ]+"

STATISTICS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
)


def with_statistics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which must not be null, with the ``STATISTICS`` columns.

    ``word_chars`` counts the code points in words. ``n_lines`` counts the lines that contain a word, and
    ``n_dup_lines`` those that duplicate an earlier one. ``n_repeat_words`` counts the words covered by repeated
    5-grams, including the first occurrence. ``n_stutters`` counts the words that equal the preceding word.
    """
    text = F.col("text")
    all_words = F.col("words")
    lines = F.col("lines")
    split_df = df.withColumns(
        {
            "words": words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            "marks": F.regexp_replace(text, _PLAIN_TEXT_PATTERN, ""),
        }
    )
    counts = {
        "n_words": F.size(all_words),
        "word_chars": F.length(F.concat_ws("", all_words)),
        **{
            name: F.regexp_count("marks", F.lit(pattern))
            for name, pattern in _CHARACTER_CLASSES.items()
        },
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_covered_words(F.col("repeat_starts")),
        "n_stutters": F.size(
            F.filter(all_words, lambda word, i: word == F.get(all_words, i - 1))
        ),
    }
    passthrough_cols = [name for name in df.columns if name != "text"]
    return _with_repeat_starts(split_df).select(
        *passthrough_cols,
        *[counts[name].cast("bigint").alias(name) for name in STATISTICS]
    )


def _with_repeat_starts(df: DataFrame) -> DataFrame:
    """Add ``repeat_starts``, the sorted start positions of repeated n-grams; null or empty if there are none.

    N-grams are built and compared as strings only in texts where two of them share a hash. The sorted array is a
    separate column because an expression inside a lambda is re-evaluated for every element.
    """
    all_words = F.col("words")
    sorted_ngrams = F.col("ordered")
    n_ngrams = F.size(all_words) - WINDOW_WORDS + 1
    starts = F.when(n_ngrams > 1, F.sequence(F.lit(0), n_ngrams - 1))

    def get_ngram(start: Column) -> list[Column]:
        return [all_words[start + offset] for offset in range(WINDOW_WORDS)]

    def build_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            F.get(sorted_ngrams, i - 1)["window"], F.get(sorted_ngrams, i + 1)["window"]
        )

    hashes = F.transform(starts, lambda start: F.hash(*get_ngram(start)))
    has_duplicate_hash = F.size(F.array_distinct(hashes)) < n_ngrams
    ngrams_df = df.withColumn(
        "ordered",
        F.when(has_duplicate_hash, F.sort_array(F.transform(starts, build_entry))),
    )
    return ngrams_df.withColumn(
        "repeat_starts", F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])
    )


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.lit(WINDOW_WORDS), start - F.get(starts, i - 1)),
    )
    return F.coalesce(
        F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x), F.lit(0)
    )

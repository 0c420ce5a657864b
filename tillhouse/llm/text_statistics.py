"""Text statistics computed with built-in Spark expressions in a single pass, without shuffles or Python UDFs.

A word is a run of characters other than ASCII whitespace, and a line is a newline-delimited segment with at least
one word. Null text is treated as empty. Spark re-evaluates an expression at every reference, and once per element
inside a lambda, so reused expressions are first bound with ``_let``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat_ws,
    explode,
    get,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_SENTENCE_TERMINATORS = ".!?。！？؟।"
_NGRAM_SIZE = 8


def compute_text_stats(text: Column) -> Column:
    """Return a generator expression that produces one struct per row with the counts listed below.

    Using a generator prevents the optimizer from inlining the computation into downstream filters and projections.

    - ``n_words`` and ``word_chars`` (total characters in words);
    - ``n_letters``, ``n_upper``, ``n_digits``, ``n_sentence_ends`` and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_lines`` and ``n_dup_lines`` (lines that duplicate an earlier line);
    - ``n_repeat_words`` (words covered by an 8-gram that occurs more than once).
    """
    text = coalesce(text.cast("string"), lit(""))
    parts = struct(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        # Stripping lowercase letters and whitespace leaves a short string, so other character classes are cheap to count.
        regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("unusual"),
    )
    return explode(transform(array(parts), _build_counts_struct))


def _build_counts_struct(parts: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return F.length(regexp_replace(parts.unusual, f"[^{char_class}]+", ""))

    word_chars = F.length(concat_ws("", parts.words))
    counts = {
        "n_words": size(parts.words),
        "word_chars": word_chars,
        "n_letters": word_chars
        - F.length(regexp_replace(parts.unusual, r"[\p{L}\p{M}]+", "")),
        "n_upper": count_chars(r"\p{Lu}"),
        "n_digits": count_chars(r"\p{Nd}"),
        "n_sentence_ends": count_chars(_SENTENCE_TERMINATORS),
        "n_symbols": count_chars(_SYMBOLS),
        "n_lines": size(parts.lines),
        "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
        "n_repeat_words": _count_repeated_words(parts.words),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    return transform(array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    A hash check rules out most texts. For the rest, the n-grams themselves are sorted so that duplicates are adjacent.
    """
    num_ngrams = size(words) - (_NGRAM_SIZE - 1)
    all_distinct = (
        size(
            array_distinct(
                _build_ngrams(words, lambda left, right: xxhash64(left, right))
            )
        )
        == num_ngrams
    )
    ngrams = _build_ngrams(words, lambda left, right: concat_ws(" ", left, right))
    windows = transform(
        ngrams, lambda text, start: struct(text.alias("text"), start.alias("start"))
    )
    duplicate_starts = _let(sort_array(windows), _find_duplicate_ngram_starts)
    return (
        when(num_ngrams < 2, 0)
        .when(all_distinct, 0)
        .otherwise(_let(duplicate_starts, _count_covered_words))
    )


def _build_ngrams(
    words: Column,
    combine: Callable[[Column, Column], Column],
    length: int = _NGRAM_SIZE,
) -> Column:
    """Build all n-grams of ``length`` words by recursively combining pairs of half-length n-grams.

    Slicing out each n-gram would take quadratic time, because each ``slice`` copies the whole array.
    """
    if length == 1:
        return words

    def combine_halves(halves: Column) -> Column:
        num_ngrams = size(halves) - length // 2
        return zip_with(
            F.slice(halves, 1, num_ngrams),
            F.slice(halves, 1 + length // 2, num_ngrams),
            combine,
        )

    return _let(_build_ngrams(words, combine, length // 2), combine_halves)


def _find_duplicate_ngram_starts(windows: Column) -> Column:
    def equals_neighbour(window: Column, i: Column) -> Column:
        return (get(windows, i - 1).text == window.text) | (
            get(windows, i + 1).text == window.text
        )

    return sort_array(F.filter(windows, equals_neighbour).start)


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(_NGRAM_SIZE))
    )
    return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

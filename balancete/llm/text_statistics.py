"""Text quality statistics built from native Spark expressions, with no shuffle or Python UDF."""

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_OTHER_WHITESPACE = "\t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 3


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text, all zero if the text is null or empty.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, including those in
    ``n_symbols``, ``n_capitals`` and ``n_nonletters``. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    a trigram that occurs more than once.
    """

    def build_counts(words: Column, lines: Column, residual_chars: Column) -> Column:
        def count_chars(*, excluding: str) -> Column:
            return F.length(F.regexp_replace(residual_chars, f"[{excluding}]+", ""))

        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars(excluding=f"^{_SYMBOLS}"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_ngram_words(words),
            "n_lines": F.size(lines),
            "n_capitals": count_chars(excluding=r"\P{Lu}"),
            "n_nonletters": count_chars(excluding=r"\p{L}\p{M}"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    # Regexes are slow, so split words on a single character and strip a-z only once.
    text = F.coalesce(text, F.lit(""))
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        _OTHER_WHITESPACE,
        text,
    )
    words = F.array_remove(F.split(normalized, " "), "")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^ {_OTHER_WHITESPACE}]")
    )
    residual_chars = F.regexp_replace(
        text, f"[{string.ascii_lowercase} {_OTHER_WHITESPACE}]+", ""
    )
    parts = F.struct(
        words.alias("words"), lines.alias("lines"), residual_chars.alias("unusual")
    )
    return _evaluate_once(
        parts,
        lambda parts: build_counts(parts["words"], parts["lines"], parts["unusual"]),
    )


def _repeated_ngram_words(words: Column) -> Column:
    """Count words in repeated n-grams: sort by hash to find candidates, then sort those by text."""
    n_ngrams = F.size(words) - (_WINDOW_WORDS - 1)

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def find_candidate_starts(mask: Column) -> Column:
        def pack_sort_key(start: Column) -> Column:
            return F.xxhash64(*ngram_at(start)).bitwiseOR(mask) - start

        keys = F.sort_array(
            F.transform(F.sequence(F.lit(0), n_ngrams - 1), pack_sort_key)
        )
        candidates = _filter_adjacent_duplicates(
            keys, lambda a, b: a.bitwiseOR(mask) == b.bitwiseOR(mask)
        )
        return F.transform(
            candidates, lambda key: (key.bitwiseOR(mask) - key).cast("int")
        )

    def to_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    start_mask = F.pow(F.lit(2), F.length(F.bin(n_ngrams))).cast("long") - 1
    ngrams = F.sort_array(
        F.transform(_evaluate_once(start_mask, find_candidate_starts), to_ngram_struct)
    )
    starts = _filter_adjacent_duplicates(ngrams, lambda a, b: a["words"] == b["words"])[
        "start"
    ]
    word_indices = F.transform(
        starts, lambda start: F.sequence(start, start + (_WINDOW_WORDS - 1))
    )
    return F.when(
        n_ngrams > 1, F.size(F.array_distinct(F.flatten(word_indices)))
    ).otherwise(0)


def _filter_adjacent_duplicates(
    sorted_array: Column, equals: Callable[[Column, Column], Column]
) -> Column:
    """Keep the elements of a sorted array that equal an adjacent element."""

    def keep_duplicates(values: Column) -> Column:
        return F.filter(
            values,
            lambda x, i: equals(x, F.get(values, i - 1))
            | equals(x, F.get(values, i + 1)),
        )

    return _evaluate_once(sorted_array, keep_duplicates)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    An expression referenced directly inside a lambda would be re-evaluated for every element.
    """
    return F.transform(F.array(value), func)[0]

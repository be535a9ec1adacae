"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi é ão in or un st ch".split()

# Covers null and duplicate IDs; null, empty and blank texts; and a duplicate row.
EDGE_CASE_TEXTS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (None, "a text without an id"),
    (None, None),
    (904, "one id on two texts"),
    (904, "the second text of that id"),
    (905, "a row that is there twice"),
    (905, "a row that is there twice"),
    (906, "nul\0 ÀÉ 漢字 \U0001f600 no-break\x1cseparator\x85next\rline\x0bend"),
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text of `n_words` words, with a few sentences per line."""
    rng = random.Random(seed)
    words = []
    is_sentence_start = True
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3])[0]
        words.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(words).rstrip()


def make_documents_df(spark, rows) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those the operators use, plus one that needs quoting."""
    defaults = [
        "id_hash",
        "content_hash",
        "salt",
        "row",
        "count",
        "column_0",
        "input_0",
        "a.b c",
    ]
    return df.withColumns({name: F.lit("extra") for name in (*defaults, *names)})


def to_multiset(rows) -> list:
    """Return rows as sorted tuples for order-independent, null-safe comparison."""
    return sorted(map(tuple, rows), key=repr)

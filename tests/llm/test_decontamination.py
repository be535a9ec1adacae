import random
import re
from itertools import combinations

from balancete.llm import decontamination
from balancete.llm.inverted_index import build_index
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_text,
    make_documents_df,
    with_clashing_columns,
)


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_phrase_matches(words, phrase, slop):
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        search_range = range(start + 1, min(start + len(phrase) + slop, len(words)))
        for tail_positions in combinations(search_range, len(phrase) - 1):
            if [words[pos] for pos in tail_positions] == phrase[1:]:
                yield start, *tail_positions


def brute_force_contamination(rows, items, window, slop):
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        exact_ids = set()
        near_ids = set()
        for item_id, item_words in (
            (i, tokenize(text)) for i, text in items if tokenize(text)
        ):
            for start in range(max(1, len(item_words) - window + 1)):
                for positions in find_phrase_matches(
                    words, item_words[start : start + window], slop
                ):
                    near_ids.add("" if item_id is None else str(item_id))
                    if positions[-1] - positions[0] < len(positions):
                        exact_ids.add("" if item_id is None else str(item_id))
                        matched_positions.update(positions)
        yield doc_id, len(words), len(matched_positions), sorted(exact_ids), sorted(
            near_ids - exact_ids
        )


def benchmark(spark, items):
    return make_documents_df(spark, items).toDF("item_id", "text")


def test_contamination_matches_brute_force_on_random_and_edge_case_texts(spark):
    rng = random.Random(1)
    rows = [
        (i, " ".join(rng.choices("abcde", k=rng.randint(0, 25)))) for i in range(150)
    ]
    items = [
        (i, ",".join(rng.choices("ABCde", k=rng.randint(2, 7)))) for i in range(12)
    ]
    rows += EDGE_CASE_TEXTS
    items += [
        (None, "WITHOUT"),
        (20, None),
        (21, "?!"),
        (22, "ÀÉ"),
        (22, "twice"),
        items[0],
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows), "n_words", "item_id"
    )
    result_df = decontamination.measure_contamination(
        docs_df, benchmark(spark, items), window=4, slop=2
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_contamination(rows, items, 4, 2)
    )


def test_passages_are_independent_of_segment_and_block_size(spark):
    docs_df = make_documents_df(
        spark,
        [
            (i, f"{generate_text(i, 30)} {generate_text(i % 4 + 100, 15)}")
            for i in range(20)
        ],
    )
    items_df = benchmark(spark, [(i, generate_text(i + 100, 15)) for i in range(3)])
    baseline = decontamination.find_passages(build_index(docs_df), items_df).collect()
    segmented = decontamination.find_passages(
        build_index(docs_df, 700), items_df, block_bytes=1
    ).collect()
    assert to_multiset(baseline) == to_multiset(segmented)
    assert [(row.exact, row.start, row.end) for row in baseline] == [
        (True, 30, 45)
    ] * 15


def test_drops_only_documents_matching_a_full_window(spark):
    item_words = "one two three four five six seven eight nine ten eleven".split()
    clean = [
        (1, " ".join(item_words[:9])),
        (2, " ".join(item_words[9:])),
        (3, "one " * 200_000),
        *EDGE_CASE_TEXTS,
    ]
    contaminated = [
        (4, f"{generate_text(1, 100_000)} {'-'.join(item_words[1:]).upper()}"),
        (904, " ".join(item_words)),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, clean + contaminated).coalesce(1)
    )
    result_df = decontamination.drop_contaminated(
        docs_df, benchmark(spark, [(1, " ".join(item_words))])
    )
    assert result_df.columns == docs_df.columns
    assert to_multiset(row[:2] for row in result_df.collect()) == to_multiset(clean)


def test_handles_empty_tables_and_null_text(spark):
    def collect_contamination(rows, items):
        result_df = decontamination.measure_contamination(
            make_documents_df(spark, rows), benchmark(spark, items)
        )
        return to_multiset(result_df.collect())

    assert collect_contamination([], [(1, "a")]) == []
    assert collect_contamination([(1, "a")], []) == [(1, 1, 0, [], [])]
    assert collect_contamination([(1, None)], [(1, "a")]) == [(1, 0, 0, [], [])]

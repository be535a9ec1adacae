"""Reference SQL for the `categories` queries with deterministic results."""

from balancete.plans.inputs_sql import (
    CATEGORY,
    CLAIMS_KEY,
    CONTROL_TOTALS,
    clean_text_sql,
)

FREQUENT_DESCRIPTIONS = f"""
SELECT upper({clean_text_sql("strip_accents(descricao)")}) AS category, count(*) AS n_records
FROM statement_lines WHERE descricao IS NOT NULL
GROUP BY category HAVING n_records * 500 >= (SELECT count(descricao) FROM statement_lines)"""

# DuckDB computes edit distance on bytes, so each character is first mapped to a unique byte.
_CATEGORIES_CTE = f"""
totals AS (
    SELECT {CATEGORY} AS category, {CONTROL_TOTALS}
    FROM stored_ledger WHERE descricao IS NOT NULL GROUP BY ALL
),
alphabet AS (
    SELECT list_distinct(flatten(list(string_split(category || {CLAIMS_KEY}, '')))) AS letters,
        array_to_string(letters, '') AS characters,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, len(letters) + 1)], '') AS bytes
    FROM totals
),
categories AS (
    SELECT totals.*, translate(category, characters, bytes) AS spelled,
        translate({CLAIMS_KEY}, characters, bytes) AS target
    FROM totals, alphabet
)"""

CATEGORY_NEAR_MISSES = f"""
WITH {_CATEGORIES_CTE}
SELECT category, levenshtein(spelled, target)::INTEGER AS n_edits, n_rows, n_insurers, total
FROM categories WHERE n_edits BETWEEN 1 AND 3"""

DESCRIPTION_FAMILIES = f"""
WITH RECURSIVE {_CATEGORIES_CTE},
links AS MATERIALIZED (
    SELECT one.category AS here, other.category AS there
    FROM categories AS one
    JOIN categories AS other ON abs(length(one.spelled) - length(other.spelled)) <= 1
    WHERE levenshtein(one.spelled, other.spelled) = 1
),
reached(category, here) AS (
    SELECT category, category FROM categories
    UNION SELECT category, there FROM reached JOIN links USING (here)
)
SELECT own.category, own.n_rows,
    first(member.category ORDER BY member.n_rows DESC, member.category) AS family_name,
    count(*) AS family_size
FROM reached
JOIN categories AS own ON own.category = reached.category
JOIN categories AS member ON member.category = reached.here
GROUP BY ALL"""

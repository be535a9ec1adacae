import random
from urllib.parse import urljoin

from pyspark.sql import functions as F

from balancete.llm import urls
from balancete.llm.queries import URL_RULES
from balancete.llm.url_filter import RULE_SCHEMA, filter_urls
from tests.llm.corpus import to_multiset, with_clashing_columns


def run_url_filter(spark, rows, redirects=(), rules=URL_RULES):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    return filter_urls(
        with_clashing_columns(pages_df, "host", "rule", "verdict", "targets"),
        spark.createDataFrame(rules, RULE_SCHEMA).coalesce(1),
        spark.createDataFrame(redirects, "url string, location string").coalesce(1),
    ).collect()


def make_canonical_link(target):
    return f'<link rel="canonical" href="{target}">'


def test_applies_longest_matching_rule_and_allows_malformed_urls(spark):
    cases = [
        (
            "http://A.Example.COM/en/x?y#z",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "https://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://b.com?/", "b.com", "", None, "allow"),
        ("x://net/es/?u=http://a.com/", "net", "/es/", "net/es/", "block"),
        ("http://É.net:81/fr/", "É.net:81", "/fr/", None, "allow"),
        ("http://tie.org/", "tie.org", "/", "tie.org/", "allow"),
        (
            "http://" + "a." * 50_000 + "net/fr/",
            "a." * 50_000 + "net",
            "/fr/",
            "net/fr/",
            "block",
        ),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rules = [
        *URL_RULES,
        ("block", "tie.org", "/"),
        ("allow", "tie.org", "/"),
        ("block", None, ""),
    ]
    actual = run_url_filter(
        spark, [(None, url, None) for url, *_ in cases], rules=rules
    )
    assert to_multiset(row[1:5] for row in actual) == to_multiset(
        case[1:] for case in cases
    )


def test_matches_brute_force_with_many_rules_per_domain(spark, no_broadcast):
    rng = random.Random(1)
    hosts = ["org", "files.org", "a.files.org", "b.files.org"]

    def generate_host_path(min_length, max_length):
        path_chars = rng.choices(
            "abcé\U0001f600", k=rng.randint(min_length, max_length)
        )
        return rng.choices(hosts, [1, 9, 2, 1])[0], "/" + "".join(path_chars)

    def match_longest_rule(host, path):
        matching_rules = [
            (len(domain + prefix), verdict == "allow", domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matching_rules)[2:] if matching_rules else (None, "allow")

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_path(3, 7)) for _ in range(1500)
    ]
    host_paths = [generate_host_path(0, 9) for _ in range(1000)]
    rows = [
        (i, f"http://{host}{path}", None) for i, (host, path) in enumerate(host_paths)
    ]
    actual = {
        row.page_id: (row.rule, row.verdict)
        for row in run_url_filter(spark, rows, rules=rules)
    }
    assert actual == {
        i: match_longest_rule(*host_path) for i, host_path in enumerate(host_paths)
    }


def test_block_rules_propagate_to_aliases_unless_an_alias_is_allowed(
    spark, no_broadcast
):
    meta_refresh = "<META HTTP-EQUIV=Refresh CONTENT=\"0; URL='../1'\">"
    rows = [
        (1, "http://a.org/1", "x" * 500_000 + make_canonical_link("//spam.net/es/1")),
        (2, "http://a.org/deep/2", meta_refresh),
        (3, "https://www.a.org/1/?utm_source=feed#top", ""),
        (4, "http://short.org/4", None),
        (
            5,
            "http://a.org/5",
            f"<!-- {make_canonical_link('/1')} --><script>'{make_canonical_link('/1')}'</script>",
        ),
        (6, "http://b.org/6", make_canonical_link("http://spam.net/fr/6")),
        (7, "http://good.com/7", make_canonical_link("http://b.org/6")),
        (8, "http://spam.net/fr/6", None),
        (9, None, make_canonical_link("http://spam.net/es/1")),
        *(
            (10, f"http://mirror{i}.org/", make_canonical_link("http://a.org/1"))
            for i in range(700)
        ),
    ]
    redirects = [
        ("http://short.org/4", "hop"),
        ("http://short.org/hop", "http://a.org/deep/2"),
        ("http://a.org/deep/2", "http://short.org/4"),
        ("http://a.org/5", None),
    ]
    actual = run_url_filter(spark, rows, redirects)
    assert len(actual) == len(rows)
    assert {(row.page_id, row.verdict, row.alias_rule) for row in actual} == {
        *((page_id, "block", "net/es/") for page_id in (1, 2, 3, 4, 10)),
        *((page_id, "allow", None) for page_id in (5, 7, 9)),
        (6, "allow", "com/"),
        (8, "block", None),
    }


def test_resolve_url_matches_urljoin(spark):
    base_urls = ["https://a.org/b/c/d?q", "http://a.org"]
    references = [
        "e",
        "./e/",
        "/e?x#y",
        "../e",
        "../../../e",
        "..",
        "?z",
        "//f.org/g",
        "ftp://h/",
    ]
    pairs = [
        (base_url, reference) for base_url in base_urls for reference in references
    ]
    resolved_df = spark.createDataFrame(pairs).select(
        urls.resolve_url(F.col("_1"), F.col("_2"))
    )
    assert [row[0] for row in resolved_df.collect()] == [
        urljoin(*pair) for pair in pairs
    ]


def test_handles_empty_input(spark):
    assert run_url_filter(spark, [], rules=[]) == []

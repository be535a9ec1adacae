"""Allow or block pages by URL rules, and propagate blocks to each page's URL aliases.

Uses only DataFrame operations. Rules are passed as a DataFrame, so blocklists can be any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm import urls
from balancete.llm.components import connected_components
from balancete.llm.tables import find_hot_keys, join_salted, materialize
from balancete.operators.joins import lookup_join

RULE_SCHEMA = "verdict string, host string, path string"


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule`` per page.

    Rules follow `RULE_SCHEMA` and match by host (including subdomains) and path prefix. The longest
    matching rule applies, and ``allow`` wins ties. Rules containing a null are ignored.

    URLs are aliases if they share a `url_key` or are transitively connected by canonical links or
    meta refreshes in ``html``, or by ``redirects``, a DataFrame of ``url`` and ``location``. A page
    with no matching rule is blocked if a rule blocks one of its aliases and no rule allows any of
    them; ``alias_rule`` is the inherited rule. All other pages are allowed.

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and is allowed.
    A null ``html`` has no links. Duplicate input rows produce duplicate output rows.
    """
    url = F.col("url")
    targets = urls.extract_alias_urls(url, F.col("html")).alias("targets")
    page_urls = materialize(pages.select("page_id", "url", targets), "addresses")
    links = page_urls.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(
            redirects.select("url", urls.resolve_url(url, F.col("location")))
        )

    page_urls = page_urls.select("page_id", F.coalesce(url, F.lit("")).alias("url"))
    linked_urls = links.select(F.explode(F.array("url", "target"))).dropna()
    distinct_urls = _assign_alias_classes(
        page_urls.select("url").union(linked_urls), links
    )
    url_rules = materialize(
        distinct_urls.join(_match_best_rules(distinct_urls, rules), "url", "left"),
        "addresses",
    )

    best_rule = F.max(F.struct("allows", "rule")).alias("strongest")
    classes = url_rules.groupBy("alias_class").agg(
        F.count("*").alias("n_urls"), best_rule
    )
    class_rules = materialize(
        classes.filter("n_urls > 1 AND strongest.rule IS NOT NULL"), "classes"
    )
    hot_keys = find_hot_keys(classes, "alias_class", "n_urls")
    combined_rules = join_salted(
        url_rules, class_rules, "alias_class", hot_keys, "left"
    )
    is_allowed = F.coalesce("allows", "strongest.allows", F.lit(True))
    return join_salted(
        page_urls, combined_rules, "url", find_hot_keys(url_rules, "url", "count")
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.when(is_allowed, "allow").otherwise("block").alias("verdict"),
        F.when(F.isnull("rule"), F.col("strongest.rule")).alias("alias_rule"),
    )


def _assign_alias_classes(all_urls: DataFrame, links: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with its ``count``, ``host``, ``path`` and ``alias_class``."""
    url = F.col("url")
    # A URL without a key gets its own node. No key starts with "#", so these cannot collide.
    node = F.coalesce(urls.url_key(url), F.concat(F.lit("#"), url))
    url_columns = {"host": urls.host(url), "path": urls.path(url), "node": node}
    distinct_urls = all_urls.groupBy("url").count().withColumns(url_columns)
    components = connected_components(
        links.select(urls.url_key(url), urls.url_key(F.col("target")))
    )
    labelled = distinct_urls.join(components, "node", "left")
    alias_class = F.coalesce("component", "node").alias("alias_class")
    return materialize(
        labelled.select("url", "count", "host", "path", alias_class), "addresses"
    )


def _match_best_rules(distinct_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``allows`` flag for each matched ``url``.

    Each path is truncated to the prefix lengths used by its domain's rules, then equi-joined on the
    prefix. This avoids a Cartesian product for sites with many URLs and many rules.
    """
    rules = materialize(_deduplicate_rules(rules), "rules")
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    max_dots = rules.agg(F.max(F.regexp_count("domain", F.lit("[.]")))).first()[0] or 0
    depths = f"sequence(1, 1 + least(regexp_count(host, '[.]'), {max_dots}))"
    domains = F.expr(
        f"transform({depths}, depth -> substring_index(host, '.', -depth))"
    )
    candidates = distinct_urls.select("url", "path", F.explode(domains).alias("domain"))
    prefixes = (
        lookup_join(candidates, prefix_lengths, ["domain"])
        .withColumn("cut_at", F.explode("lengths"))
        .filter("cut_at <= length(path)")
        .select("url", "domain", F.left("path", "cut_at").alias("prefix"))
    )
    matches = lookup_join(prefixes, rules, ["domain", "prefix"])
    rule = F.concat("domain", "prefix")
    best = F.max(F.struct(F.length(rule), "allows", rule.alias("rule")))
    return matches.groupBy("url").agg(
        best["rule"].alias("rule"), best["allows"].alias("allows")
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate by ``domain`` and path ``prefix``; ``allows`` is true if any duplicate allows."""
    domain = urls.host(F.concat(F.lit("://"), "host"))
    return (
        rules.select("verdict", "host", "path")
        .dropna()
        .groupBy(domain.alias("domain"), F.col("path").alias("prefix"))
        .agg(F.bool_or(F.col("verdict") == "allow").alias("allows"))
    )

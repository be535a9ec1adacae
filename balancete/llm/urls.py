"""Column expressions for parsing URLs, resolving references and extracting a page's alias URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"(?s)^(.*?)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid)="

# Also matches comments and scripts, so that tags inside them are skipped.
_HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|((?:link|meta)\s(?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+))"""
)


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first ``://`` up to ``/``, ``?`` or ``#``), or ''."""
    return F.translate(
        _extract_url_part(url, 2),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )


def path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``), or ''."""
    return _extract_url_part(url, 3)


def url_key(url: Column) -> Column:
    """Normalize a URL to a SURT-style key like ``com,example)/a?b=1``, shared by equivalent URLs.

    Strips the scheme, user info, ``www.``, default port, trailing slash, fragment and tracking
    parameters, and sorts the remaining parameters. The host is reversed so that a site's keys sort
    together. Returns null for a URL without a host.
    """
    normalized_host = F.regexp_replace(
        host(url), r"(?s)^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    reversed_host = F.array_join(F.reverse(F.split(normalized_host, r"\.")), ",")
    parameters = F.filter(
        F.split(_extract_url_part(url, 4), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    base_key = F.concat(
        reversed_host, F.lit(")/"), F.regexp_replace(path(url), r"^/|/\z", "")
    )
    return F.when(_extract_url_part(url, 2) != "", F.concat_ws("?", base_key, query))


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a URL reference against the ``base`` URL."""
    scheme = _extract_url_part(base, 1)
    origin = F.concat(scheme, F.lit("://"), _extract_url_part(base, 2))
    reference_path = F.regexp_extract(reference, r"^[^?#]*", 0)
    base_dir = F.regexp_extract(path(base), r"(?s)^(.*)/", 1)
    full_path = (
        F.when(reference_path == "", path(base))
        .when(reference_path.startswith("/"), reference_path)
        .otherwise(F.concat(base_dir, F.lit("/"), reference_path))
    )
    query_and_fragment = F.substr(reference, F.length(reference_path) + 1)
    return (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(scheme, F.lit(":"), reference))
        .otherwise(
            F.concat(origin, _remove_dot_segments(full_path), query_and_fragment)
        )
    )


def extract_alias_urls(url: Column, html: Column) -> Column:
    """Extract a page's canonical link and meta refresh targets, resolved against its URL."""

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        refresh_url_pattern = r"""(?i)^[\d.]*\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""
        return F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh,
            F.regexp_extract(
                _extract_attribute(tag, "content"), refresh_url_pattern, 1
            ),
        )

    tags = F.regexp_extract_all(
        F.coalesce(html, F.lit("")), F.lit(_HEAD_TAGS_PATTERN), 1
    )
    references = F.filter(
        F.transform(F.array_remove(tags, ""), extract_target),
        lambda target: target != "",
    )
    return F.transform(references, lambda reference: resolve_url(url, reference))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1
    )
    return F.replace(
        F.btrim(raw_value, F.lit("\"' \t\r\n")), F.lit("&amp;"), F.lit("&")
    )


def _remove_dot_segments(full_path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        appended = F.array_append(acc, segment)
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(appended)
        )

    segments = F.split(F.regexp_replace(full_path, r"(/\.\.?)\z", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )

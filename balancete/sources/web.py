"""Fetch a DataFrame of URLs from the network or recorded responses, without raising on failure.

A fetch follows up to `MAX_REDIRECTS` redirects and retries from the original URL after a timeout,
for at most `MAX_TRIES` attempts. Its ``outcome`` is ``fetched`` (status 200), ``failed`` (any other
status), ``timeout`` or ``too_many_redirects``. Only the first two include a final response.
"""

from collections.abc import Callable, Iterator
from http.client import HTTPException
from time import sleep
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urljoin
from urllib.request import HTTPRedirectHandler, build_opener

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.operators.aggregates import first_per_group, last_per_group
from balancete.operators.joins import lookup_join
from balancete.scratch import materialize
from balancete.sources.per_file import map_files

MAX_TRIES = 3
MAX_REDIRECTS = 30

# Adds the `_RESULT` columns to a DataFrame with one row per ``url``.
Source = Callable[[DataFrame], DataFrame]

_RESULT = "outcome string, n_tries int, final_url string, http_status int, body binary"
_REDIRECT_STATUSES = (301, 302, 303, 307, 308)
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


class Response(NamedTuple):
    """The response to a single HTTP request."""

    status: int
    location: str | None = None
    body: bytes | None = None


# Takes a URL and a 1-based attempt number, and returns the response or None on timeout.
Request = Callable[[str, int], Response | None]


class _NoRedirectHandler(HTTPRedirectHandler):
    def redirect_request(self, *_) -> None:
        return None


def http_request(url: str, try_no: int, timeout: float = 120) -> Response | None:
    """Send one request after a quadratic backoff. Return None for non-HTTP(S) URLs."""
    if not url.lower().startswith(("http://", "https://")):
        return None
    sleep((try_no - 1) ** 2)
    try:
        with build_opener(_NoRedirectHandler).open(
            quote(url, _URL_PUNCTUATION), None, timeout
        ) as response:
            return Response(response.status, body=response.read())
    except HTTPError as response:
        return Response(response.code, response.headers.get("Location"))
    except (OSError, HTTPException, ValueError):
        return None


def fetch(url: str, request: Request) -> dict:
    """Fetch one URL with redirects and retries. Result columns omitted from the dict are null."""
    for try_no in range(1, MAX_TRIES + 1):
        current_url, n_redirects = url, 0
        while response := request(current_url, try_no):
            if response.status not in _REDIRECT_STATUSES or not response.location:
                response_fields = {
                    "final_url": current_url,
                    "http_status": response.status,
                    "body": response.body,
                }
                outcome = "fetched" if response.status == 200 else "failed"
                return {"outcome": outcome, "n_tries": try_no} | response_fields
            if n_redirects == MAX_REDIRECTS:
                return {"outcome": "too_many_redirects", "n_tries": try_no}
            current_url = _resolve_url(current_url, response.location)
            n_redirects = n_redirects + 1
    return {"outcome": "timeout", "n_tries": MAX_TRIES}


def network(n_connections: int = 8, request: Request = http_request) -> Source:
    """Create a source that fetches in ``n_connections`` tasks. Each Spark action fetches again."""

    def fetch_one(url: str) -> Iterator[dict]:
        yield fetch(url, request)

    def fetch_urls(urls: DataFrame) -> DataFrame:
        partitioned_urls = urls.repartition(n_connections, "url")
        return map_files(
            partitioned_urls,
            fetch_one,
            arguments=["url"],
            keep=["url"],
            returns=_RESULT,
            batch_rows=1,
        )

    return fetch_urls


def make_replay_source(responses: DataFrame) -> Source:
    """Create a source that replays a table like ``recorded_responses``, for reruns or dry runs.

    Each request matches the row for its URL with the highest ``try_no`` up to the current attempt.
    All redirects are resolved together by pointer-doubling self-joins that exclude response bodies.
    """
    attempt_numbers = F.explode(F.sequence(F.lit(1), F.lit(MAX_TRIES)))
    candidates = (
        responses.drop("body")
        .withColumn("n_tries", attempt_numbers)
        .filter("try_no <= n_tries")
    )
    latest_responses = last_per_group(
        candidates, ["request_url", "n_tries"], ["try_no"]
    )
    latest_responses = materialize(
        latest_responses.dropna(subset="http_status"), "responses"
    )
    is_redirect = F.col("http_status").isin(*_REDIRECT_STATUSES) & (
        F.col("location") != ""
    )
    chains = _follow_redirects(latest_responses.filter(is_redirect))
    final_responses = latest_responses.filter(~is_redirect.eqNullSafe(True)).drop(
        "location"
    )

    def replay_responses(urls: DataFrame) -> DataFrame:
        attempts = urls.withColumn("n_tries", attempt_numbers).join(
            chains, ["url", "n_tries"], "left"
        )
        too_many_redirects = F.zeroifnull("n_redirects") > MAX_REDIRECTS
        attempts = attempts.withColumn(
            "request_url", F.when(~too_many_redirects, F.coalesce("target", "url"))
        )
        outcome = (
            F.when(too_many_redirects, "too_many_redirects")
            .when(F.isnull("http_status"), "timeout")
            .when(F.col("http_status") == 200, "fetched")
            .otherwise("failed")
        )
        terminal_attempts = (
            lookup_join(attempts, final_responses, ["request_url", "n_tries"], "left")
            .withColumn("outcome", outcome)
            .filter(f"outcome != 'timeout' OR n_tries = {MAX_TRIES}")
        )
        results = materialize(
            first_per_group(terminal_attempts, ["url"], ["n_tries"]), "fetches"
        )
        join_keys = ["request_url", "try_no"]
        final_url = F.when(F.isnotnull("http_status"), F.col("request_url")).alias(
            "final_url"
        )
        results_with_body = results.join(
            responses.select(*join_keys, "body"), join_keys, "left"
        )
        return results_with_body.select(
            "url", "outcome", "n_tries", final_url, "http_status", "body"
        )

    return replay_responses


def _follow_redirects(redirects: DataFrame) -> DataFrame:
    """Return the ``target`` reached after ``n_redirects`` hops for each ``url`` and attempt."""
    target = F.udf(_resolve_url, "string", useArrow=True)(
        "request_url", "location"
    ).alias("target")
    url = F.col("request_url").alias("url")
    n_redirects = F.lit(1).alias("n_redirects")
    chains = materialize(
        redirects.select(url, "n_tries", target, n_redirects), "redirects"
    )
    for _ in range(MAX_REDIRECTS.bit_length()):
        next_hops = chains.toDF("target", "n_tries", "further", "n_more")
        extended_chains = lookup_join(
            chains, next_hops, ["target", "n_tries"], "left"
        ).selectExpr(
            "url",
            "n_tries",
            "coalesce(further, target) AS target",
            "n_redirects + coalesce(n_more, 0) AS n_redirects",
        )
        chains = materialize(extended_chains, "redirects")
    return chains


def _resolve_url(address: str, location: str) -> str:
    try:
        return urljoin(address, location)
    except ValueError:
        return location

"""Detect and redact credentials in text using known formats and Shannon entropy."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from balancete.llm.arrays import to_strings
from balancete.llm.tasks import Columns, add_columns


class SecretFormat(NamedTuple):
    """A known secret format. The last capture group is the secret, if it meets ``min_length``."""

    kind: str
    pattern: re.Pattern
    min_length: int


class CharacterClass(NamedTuple):
    """A key alphabet with its window size and entropy threshold in bits per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


class Span(NamedTuple):
    """A secret's location as code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)

SECRET_FORMATS = (
    SecretFormat(
        "assign", re.compile(_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 12
    ),
    SecretFormat("access", re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    SecretFormat("hex", re.compile(r"([0-9a-f]{16,})"), 16),
)

# Each threshold is about two standard deviations below the mean entropy of random windows.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 24, 3.1),
    CharacterClass("entropy_base32", "A-Z2-7", 20, 3.45),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 24, 3.95),
)

# High-entropy strings that are not secrets. A pattern must match the entire candidate.
ALLOW_LIST = (
    # UUIDs
    r"(?i).*[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    # Words, camel-case names, slugs and paths, which may have numbers between their parts
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}(?![a-z])|[A-Za-z]?[0-9]*+(?:[+/_-]|$))++",
    # Placeholders in documentation
    r"(?i).*(?:example|placeholder|changeme|xxxxxx).*",
    # Sequential letters or digits
    r"(?i).*(?:abcdefgh|01234567|12345678).*",
)


@dataclass(frozen=True)
class SecretScanner:
    """A configurable secret detector. The allow-list only suppresses entropy findings.

    With ``whole_matches``, a format's span covers the full regex match, such as ``token=`` and the
    value. Otherwise it covers only the secret value, which is the part that must be redacted.
    """

    formats: Sequence[SecretFormat] = SECRET_FORMATS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False

    def scan(self, text: str) -> list[Span]:
        """Return a text's secrets sorted by start offset, with ties in format and class order.

        A high-entropy span is skipped if earlier findings already cover it entirely.
        """
        spans = [
            Span(kind, *match.span(0 if self.whole_matches else pattern.groups))
            for kind, pattern, min_length in self.formats
            for match in pattern.finditer(text)
            if len(match[pattern.groups]) >= min_length
        ]
        if entropy_spans := list(self._random_spans(text)):
            covered = bytearray(len(text))
            for _, start, end in spans:
                covered[start:end] = b"\1" * (end - start)
            for span in entropy_spans:
                if covered.find(0, span.start, span.end) >= 0:
                    covered[span.start : span.end] = b"\1" * (span.end - span.start)
                    spans.append(span)
        return sorted(spans, key=lambda span: span.start)

    def _random_spans(self, text: str) -> Iterator[Span]:
        for candidate in self._candidates(text):
            for kind, alphabet, window, min_bits in self.classes:
                runs = re.compile(f"[{alphabet}]{{{window},}}").finditer(
                    text, *candidate.span()
                )
                for run in (run for run in runs if not self._is_allowed(run[0])):
                    entropies = enumerate(
                        iter_window_entropies(run[0], window), run.start()
                    )
                    windows = (
                        (start, start + window)
                        for start, entropy in entropies
                        if entropy >= min_bits
                    )
                    yield from (Span(kind, *span) for span in _merge_spans(windows))

    def _candidates(self, text: str) -> Iterator[re.Match]:
        """Yield strings that are long enough for some class and not allow-listed, in one pass."""
        if self.classes:
            alphabets = "".join(
                re.sub(r"^-|-$", r"\\-", char_class.alphabet)
                for char_class in self.classes
            )
            min_window = min(char_class.window for char_class in self.classes)
            for match in re.finditer(
                f"(?<![{alphabets}])[{alphabets}]{{{min_window},}}", text
            ):
                if not self._is_allowed(match[0]):
                    yield match

    def _is_allowed(self, candidate: str) -> bool:
        return any(re.fullmatch(pattern, candidate) for pattern in self.allow_list)


def iter_window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window over a text.

    The entropy is ``log2(window) - sum(n * log2(n)) / window`` over the character counts, so each
    step only updates the terms for the incoming and outgoing characters.
    """
    terms = [0.0, *(n * log2(n) for n in range(1, window + 1))]
    counts, total = Counter(), 0.0
    for i, incoming in enumerate(text):
        if i >= window:
            outgoing = text[i - window]
            counts[outgoing] -= 1
            total -= terms[counts[outgoing] + 1] - terms[counts[outgoing]]
        total += terms[counts[incoming] + 1] - terms[counts[incoming]]
        counts[incoming] += 1
        if i >= window - 1:
            yield log2(window) - total / window


def find_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    *,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (all by default) plus ``secrets``, the `Span`s found in ``text``.

    Each row is scanned independently and in full, in time linear in its length, so duplicate rows
    produce duplicate results. A null or empty text has no secrets.
    """

    def scan(texts: pa.Array) -> Columns:
        return [[scanner.scan(text) for text in to_strings(texts)]]

    output_schema = "secrets array<struct<kind: string, start: int, end: int>>"
    return add_columns(docs, ["text"], scan, output_schema, keep)


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    replacement: str = "[SECRET]",
) -> DataFrame:
    """Replace the secrets in ``text``, merging overlapping spans and leaving all else unchanged.

    All rows are preserved. Null texts and texts without secrets are returned as is.
    """

    def redact(texts: pa.Array) -> Columns:
        redacted = texts.cast(pa.large_binary()).to_pylist()
        for row_idx, text in enumerate(to_strings(texts)):
            secrets = _merge_spans((start, end) for _, start, end in scanner.scan(text))
            if boundaries := [offset for span in secrets for offset in span]:
                clean_spans = zip([0, *boundaries[1::2]], [*boundaries[::2], len(text)])
                redacted[row_idx] = replacement.join(
                    text[start:end] for start, end in clean_spans
                ).encode()
        return [pa.array(redacted, pa.large_binary()).view(pa.large_string())]

    return add_columns(docs, ["text"], redact, "text string").to(
        docs.schema.toNullable()
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged

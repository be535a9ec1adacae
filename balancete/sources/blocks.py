"""Split delimited files into blocks of complete records so large files can be parsed in parallel.

Quoted fields may contain line breaks, so finding record boundaries requires a sequential scan from
the start of the file. That scan streams the file and does minimal work: Spark splits and casts the
fields later, block by block.

Every file yields at least one block, with ``first_record`` 0. ``header`` is its first record.
``fault`` is the reason a file was unreadable, or `UNCLOSED_QUOTE` if it was read despite that error.
"""

import codecs
import io
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, count, islice
from typing import BinaryIO, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.sources.filesystem import open_file, read_chunks
from balancete.sources.per_file import map_files

BLOCK_COLUMNS = (
    "fault string, header string, first_record bigint, records array<string>"
)
BLOCK_RECORDS = 10_000

# Files up to this size are read once and buffered in memory; larger files are streamed twice.
MAX_HELD_BYTES = 64 << 20

# An unclosed quoted field is terminated at the end of its line, preserving all other records.
UNCLOSED_QUOTE = "unclosed_quote"

# Matches a line that ends inside a quoted field. Only a quote at the start of a field opens one.
_OPEN_FIELD = re.compile(r'(?:(?:"[^"]*")*+(?!")[^;]*;)*+(?:"[^"]*")*+"')

# Matches text up to an unclosed quoted field. Group 1 captures the last closed quoted field.
_BALANCED = re.compile(r'(?:[^"]++|(?<=[^;\n])"|((?:"[^"]*+")++)(?!"))*+')


class FileProfile(NamedTuple):
    """A file's encoding (None if undecodable) and the line number of any unclosed quote."""

    encoding: str | None
    unclosed_line: int | None = None


def is_utf8(content: Column) -> Column:
    """Check whether a binary column contains valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def split_files_into_blocks(
    files: DataFrame, keep: Sequence[str], fallback_encoding: str | None = None
) -> DataFrame:
    """Split each file into blocks, passing through the identifier columns listed in ``keep``.

    Each row provides either the content in ``file_bytes`` or a ``location`` to stream from
    storage. Non-UTF-8 files are decoded with ``fallback_encoding``, if provided.
    """

    def split_file(content: bytes | None, location: str | None) -> Iterator[dict]:
        try:
            open_stream = (
                _make_opener(location) if location else partial(io.BytesIO, content)
            )
        except FileNotFoundError:
            return iter([{"fault": "missing_file", "first_record": 0}])
        return stream_blocks(open_stream, examine(open_stream, fallback_encoding))

    return map_files(
        files,
        split_file,
        arguments=["file_bytes", "location"],
        keep=keep,
        returns=BLOCK_COLUMNS,
    )


def examine(
    open_stream: Callable[[], BinaryIO], fallback_encoding: str | None = None
) -> FileProfile:
    """Check a file's encoding and quoting in the same full pass, reading one chunk at a time."""
    for encoding in filter(None, ["utf-8", fallback_encoding]):
        with open_stream() as stream:
            chunks = read_chunks(stream)
            try:
                unclosed_line = _find_unclosed_quote_line(
                    codecs.iterdecode(chunks, encoding)
                )
                return FileProfile(
                    "utf-8-sig" if encoding == "utf-8" else encoding, unclosed_line
                )
            except UnicodeDecodeError:
                # Drain the stream: an archive member's checksum is only verified once fully read.
                deque(chunks, maxlen=0)
    return FileProfile(None)


def stream_blocks(
    open_stream: Callable[[], BinaryIO], examined: FileProfile
) -> Iterator[dict]:
    """Split one file into blocks within a task, keeping one block in memory at a time."""
    if examined.encoding is None:
        yield {"fault": "not_utf8", "first_record": 0}
        return

    with io.TextIOWrapper(open_stream(), examined.encoding, newline="\n") as lines:
        fault, records = None, _iter_records(lines)
        if examined.unclosed_line is not None:
            fault = UNCLOSED_QUOTE
            records = chain(
                _iter_records(islice(lines, examined.unclosed_line + 1)), records
            )
        header = next(records, None)
        for first_record in count(0, BLOCK_RECORDS):
            block = list(islice(records, BLOCK_RECORDS))
            if first_record and not block:
                return
            yield {
                "fault": fault,
                "header": header,
                "first_record": first_record,
                "records": block,
            }


def _make_opener(location: str) -> Callable[[], BinaryIO]:
    with open_file(location) as stream:
        chunks, n_bytes = [], 0
        for chunk in read_chunks(stream):
            chunks.append(chunk)
            n_bytes += len(chunk)
            if n_bytes > MAX_HELD_BYTES:
                return partial(open_file, location)
    return partial(io.BytesIO, b"".join(chunks))


def _find_unclosed_quote_line(chunks: Iterable[str]) -> int | None:
    """Return the zero-based line number where an unclosed quoted field starts, or None."""
    # Carry the quoting state across chunks with a short prefix equivalent to all preceding text.
    state_prefix = ";"
    n_lines = 0
    open_quote_line = None
    for index, chunk in enumerate(chunks):
        text = state_prefix + (chunk if index else chunk.removeprefix("\ufeff"))
        balanced = _BALANCED.match(text) if '"' in text else None
        if balanced and balanced.end() < len(text):
            field_start, state_prefix = balanced.end(), '"'
        elif balanced and balanced.end(1) == len(text):
            field_start = balanced.start(1)
            state_prefix = '""'
        else:
            field_start = 0
            state_prefix = ";" if text[-1] in ";\n" else "x"
        if field_start:
            open_quote_line = n_lines + text.count("\n", 0, field_start)
        n_lines += chunk.count("\n")
    return open_quote_line if state_prefix == '"' else None


def _iter_records(lines: Iterator[str]) -> Iterator[str]:
    """Yield records, joining multiline quoted fields and dropping line endings and empty lines."""
    for line in lines:
        # Fast path for most lines: no field is open if the last quote follows ordinary text.
        quote_pos = line.rfind('"')
        if (
            quote_pos >= 0
            and line[quote_pos - 1 : quote_pos] in ';"'
            and _OPEN_FIELD.match(line)
        ):
            line += "".join(_iter_continuation_lines(lines))
        record = line[:-2] if line.endswith("\r\n") else line.removesuffix("\n")
        if record:
            yield record


def _iter_continuation_lines(lines: Iterator[str]) -> Iterator[str]:
    for line in lines:
        yield line
        if not _OPEN_FIELD.match(f'"{line}'):
            return

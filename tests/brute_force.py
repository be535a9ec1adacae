"""Pure-Python, row-at-a-time reference implementations used as test oracles."""

import io
import re
import unicodedata
import zipfile
import zlib
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_EVEN, Context, Decimal
from html import unescape

from balancete.schemas import MEDICAL_CLAIMS, REGISTRY_FILE_NAME

STATEMENT_HEADER = [
    "DATA",
    "REG_ANS",
    "DESCRICAO",
    "VL_SALDO_INICIAL",
    "VL_SALDO_FINAL",
]
REGISTRY_HEADER = ["Registro_ANS", "Razao_Social"]

HIGH_PRECISION_CONTEXT = Context(prec=60, rounding=ROUND_HALF_EVEN)


def key(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text.strip(" ")):
        return None
    return int(text) if -(2**31) <= int(text) < 2**31 else None


def amount(text):
    number = (text or "").strip(" ").replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", number):
        return None
    if Decimal(number).copy_abs() >= 10**28:
        return None
    rounded = HIGH_PRECISION_CONTEXT.quantize(Decimal(number), Decimal("0.01"))
    return rounded if rounded.copy_abs() < 10**28 else None


def day(text):
    text = (text or "").strip(" ")
    if re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        parts = text.split("/")[::-1]
    elif re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        parts = text.split("-")
    else:
        return None
    try:
        return date(*map(int, parts)) if int(parts[0]) >= 1000 else None
    except ValueError:
        return None


def clean_text(text, fold_accents=True):
    if text is None:
        return None
    text = unicodedata.normalize("NFD", text) if fold_accents else text
    return "".join(
        char for char in text if char.isspace() or (char.isascii() and char.isalnum())
    )


def fold(text):
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        char for char in decomposed if unicodedata.category(char)[0] != "M"
    ).upper()


def format_brazilian_amount(value):
    return f"{value:,.2f}".translate(str.maketrans(",.", ".,"))


def split_records(text):
    """Parse delimited text character by character and return the fields of each record."""
    records = []
    fields = []
    field = ""
    record_start = 0
    in_quotes = False
    pos = 0
    text += "\r\n"
    while pos < len(text):
        char = text[pos]
        if in_quotes and text.startswith('""', pos):
            field, pos = field + '"', pos + 1
        elif in_quotes:
            field = field + char.strip('"')
            in_quotes = char != '"'
        elif char == '"' and (pos == record_start or text[pos - 1] == ";"):
            in_quotes = True
        elif char == ";":
            fields, field = [*fields, field], ""
        elif char == "\n" or text.startswith("\r\n", pos):
            if pos > record_start:
                records.append([*fields, field])
            pos = text.index("\n", pos)
            fields, field, record_start = [], "", pos + 1
        else:
            field += char
        pos += 1
    return records


def read_file(content, names=STATEMENT_HEADER, encoding="utf-8-sig"):
    """Return a file's parse status and, on success, each record's values for the named columns."""
    try:
        records = split_records(content.decode(encoding))
    except UnicodeDecodeError:
        return "not_utf8", []
    if not records:
        return "no_header", []
    header = records.pop(0)
    if not set(names) <= set(header):
        return "missing_column", []
    padded = (record + [""] * len(header) for record in records)
    return "ok", [
        tuple(record[header.index(name)] or None for name in names) for record in padded
    ]


def read_numbered_records(content, **options):
    return [
        (record_no, *values)
        for record_no, values in enumerate(read_file(content, **options)[1])
    ]


def is_statement_file(path):
    return path.endswith(".csv") and path.split("/")[-1] != REGISTRY_FILE_NAME


def unzip(content):
    """Return a mapping of member names to bytes, or None for a corrupt archive."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        return {
            name: archive.read(name)
            for name in archive.namelist()
            if not name.endswith("/")
        }
    except (zipfile.BadZipFile, zlib.error):
        return None


def links(page, suffix):
    """Return the URLs in a directory listing that end with ``suffix``, in document order."""
    if page["http_status"] != 200:
        return []
    html = re.sub(r"(?is)<!--.*?-->|<script.*?</script>", "", page["html"] or "")
    anchor_pattern = (
        r"""(?i)<a(?:\s[^>]*?)?\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))"""
    )
    hrefs = (unescape("".join(groups)) for groups in re.findall(anchor_pattern, html))
    return [page["page_url"] + href for href in hrefs if href.endswith(suffix)]


def load_registry(contents):
    names = {}
    for content in contents:
        for reg_ans, name in read_file(content, REGISTRY_HEADER)[1]:
            if key(reg_ans) is not None and len(name or "") <= 255:
                names.setdefault(key(reg_ans), name)
    return names


def load_file(content, names):
    """Return the record number and five typed values of each valid, deduplicated record."""
    loaded = {}
    for record_no, date_str, insurer, text, opening, closing in read_numbered_records(
        content
    ):
        row = (
            key(insurer),
            clean_text(text),
            amount(closing),
            amount(opening),
            day(date_str),
        )
        if row[0] in names and len(row[1] or "") <= 255 and None not in row[2:4]:
            loaded.setdefault(row, record_no)
    return [(record_no, *row) for row, record_no in loaded.items()]


def compute_top_spender_reports(contents, names):
    """Load the files and return the top ten spenders for Q4 2025 and for the full year."""
    ledger = [row[1:] for content in contents for row in load_file(content, names)]
    report = []
    for n_months, period_start in ((3, date(2025, 10, 1)), (12, date(2025, 1, 1))):
        groups = defaultdict(list)
        for insurer, text, closing, _, entry_date in ledger:
            if (
                fold(text) == fold(MEDICAL_CLAIMS)
                and entry_date
                and entry_date >= period_start
            ):
                groups[fold(names[insurer]), entry_date].append(
                    (closing, names[insurer], text)
                )
        totals = []
        for (name_key, entry_date), group_rows in groups.items():
            amounts, spellings, texts = zip(*group_rows)
            name = None if name_key is None else min(spellings)
            totals.append((-sum(amounts), name is None, name, entry_date, min(texts)))
        for rank, (negated_total, _, name, entry_date, text) in enumerate(
            sorted(totals)[:10], start=1
        ):
            report.append(
                (
                    n_months,
                    rank,
                    name,
                    format_brazilian_amount(-negated_total),
                    text,
                    entry_date,
                )
            )
    return report


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    return labels

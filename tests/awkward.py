"""A small synthetic dataset of edge cases, many of them deliberately malformed."""

from datetime import datetime
from pathlib import Path

from balancete.schemas import (
    DOWNLOADS,
    LISTING_PAGES,
    MEDICAL_CLAIMS,
    PREMIUM_INCOME,
    PUBLISHING_SITES,
    RECORDED_RESPONSES,
    REGISTRY_FILE_NAME,
    REGISTRY_LINES,
    STAGED_FILES,
    STATEMENT_LINES,
    STORED_LEDGER,
    STORED_REGISTRY,
)
from tests.builders import (
    RAW_CLAIMS_DESCRIPTION,
    NORMALIZED_CLAIMS_DESCRIPTION,
    HEADER,
    NOON,
    archive,
    as_bytes,
    entry,
    line,
    add_record_numbers,
    write_data_folder,
)

COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"
MAX_AMOUNT = "9" * 28 + ".99"
QUARTERS = [f"{year}-{month:02}-01" for year in (2023, 2024) for month in (1, 4, 7, 10)]
LATER = datetime(2025, 3, 1, 23, 59, 59)
LATEST = datetime(2025, 8, 2)
SITE = "https://data.example/FTP/one/"

STORED_NAMES = {
    1: "ALFA SAÚDE E VIDA LTDA",
    2: f"alfa sau{COMBINING_ACUTE}de e vida ltda",
    3: "ALFA SAUDE E VIDA LTDA.",
    4: None,
    5: None,
    6: "",
    7: ' "GAMA"; \\ G ',
    8: "TWO\r\nLINES",
    9: "ALFA\xa0SAÚDE E VIDA LTDA",
    10: "𝔸" * 255,
    11: "N" * 256,
    12: "NNN",
    13: "AB",
    14: "NO NAME",
    -5: '"',
    2**40: "BEYOND 32 BITS",
}

INCOMING_INSURERS = [
    ("1", "ALFA SAÚDE E VIDA LTDA", "Vida", "Mútua", "ka"),
    (" 0002 ", " alfa saude e vida ltda ", None, "MUTUA", " KA "),
    ("+3", "BETA", " vida", " mútua", ""),
    ("3", "BETA AGAIN", None, None, None),
    ("4", None, "", None, None),
    ("5", "béta", "Mais", "unknown", "KB"),
    ("6", "", " ", "  ", "KB"),
    ("7", "L" * 256, None, None, None),
    ("7", None, "MAIS", "Clube", "KB"),
    ("8", "L" * 256, None, None, None),
    ("10", "𝔸" * 255, "BETA", "Clube", "KA"),
    ("-5", "Mais", None, "Clube", "KA"),
    ("2147483647", " ", None, None, None),
    *(
        (key, "INVALID", None, None, None)
        for key in (None, "", "2147483648", "9.0", "9\n", "٩")
    ),
]


def _build_stored_ledger() -> list[tuple]:
    typos = [
        NORMALIZED_CLAIMS_DESCRIPTION[:-1],
        NORMALIZED_CLAIMS_DESCRIPTION[:-2],
        NORMALIZED_CLAIMS_DESCRIPTION[:-4],
    ]
    spellings = [
        NORMALIZED_CLAIMS_DESCRIPTION.lower(),
        NORMALIZED_CLAIMS_DESCRIPTION.replace("U", "U" + COMBINING_ACUTE),
    ]
    other_descriptions = [MEDICAL_CLAIMS + " ", MEDICAL_CLAIMS.replace(" ", "\xa0", 1)]
    other_descriptions += [None, "", "A", "AB", "b"]
    boundary_dates = [
        "2024-09-29",
        "2024-09-30",
        "2023-12-30",
        "2023-12-31",
        "2022-11-28",
        "2022-11-27",
    ]
    outlier_dates = [None, "1000-01-01", "9999-12-31", "2025-06-30", "2025-07-01"]
    steady_balances = zip(
        QUARTERS, ["1", "1.01", "1.02", "1.03", "1.04", "1.05", "1.23", "1.24"]
    )
    return [
        *(entry(insurer, 100) for insurer in [*STORED_NAMES, 99] if insurer != 13),
        *(entry(1, 30 * n, 7 * n, dated=quarter) for n, quarter in enumerate(QUARTERS)),
        *(
            entry(2, 50 - 20 * n, dated=quarter)
            for n, quarter in enumerate(QUARTERS[::2])
        ),
        *(
            entry(3, "1234567.80", dated=date_str)
            for date_str in boundary_dates + outlier_dates
        ),
        *(
            entry(4, "-0.50", text=text)
            for text in typos + spellings + other_descriptions
        ),
        *(
            entry(5, closing, text="Steady", dated=quarter)
            for quarter, closing in steady_balances
        ),
        *(
            entry(6, 5, text="Flat", dated=quarter)
            for quarter in [*QUARTERS, QUARTERS[0]]
        ),
        *(
            entry(insurer, 40 * insurer - 80, text=PREMIUM_INCOME)
            for insurer in (1, 2, 3, 4, 13)
        ),
        *[entry(7, "12.34", dated="2024-04-01")] * 3,
        *[entry(8, 1, text=None, dated=None)] * 2,
        entry(9, MAX_AMOUNT, f"-{MAX_AMOUNT}", text="Huge"),
        entry(9, MAX_AMOUNT[:-1] + "8", text="Huge"),
        entry(12, "123456789012345678901.23", dated="2023-04-01"),
        entry(99, 1, dated="2021-01-01"),
    ]


def _build_statement_lines() -> list[tuple]:
    keys = [
        None,
        "",
        "abc",
        "1.0",
        "1\n",
        "2147483648",
        "2147483647",
        " 001 ",
        "-5",
        "8",
        "99",
    ]
    amounts = [
        "0,125",
        "0,1250000000000000000001",
        "2,675",
        "1e3",
        "-,5",
        "7,",
        "0e99",
        "1e-99",
    ]
    amounts += [
        MAX_AMOUNT,
        MAX_AMOUNT + "5",
        "1e28",
        "inf",
        "",
        None,
        "100000000",
        "-100000000,01",
    ]
    thousands_cases = [
        "1.234,56",
        " -1.234,565 ",
        "1.234,560",
        "2.000,00",
        "2000",
        "1234.567,00",
        "1.234",
    ]
    dates = [
        None,
        "",
        "31/02/2024",
        "1/4/2024",
        "2024-4-1",
        " 2025-10-01 ",
        "01/01/0999",
    ]
    dates += [
        "01/01/1000",
        "31/12/9999",
        "30/09/2025",
        "2024-10-01 00:00:00",
        "31/12/2023",
    ]
    descriptions = [None, "", "!!!", "é" * 255, "é" * 256, "x" * 255 + "!" * 9]
    descriptions += ["a\xa0b\x1c\n\N{KELVIN SIGN} ßº"]
    account_tree = {
        "4": "60",
        "41": "30",
        "4101": "10",
        "4102": "20,01",
        " 4230001 ": "30",
        "5": "1",
    }
    correction = {"file": "in/4T2024.r1.csv", "received": LATER}
    return add_record_numbers(
        [
            *(line(key) for key in keys),
            *(
                line("2", closing, account=f"9{n}")
                for n, closing in enumerate(amounts + thousands_cases)
            ),
            *(line("3", dated=date_str, account="42") for date_str in dates),
            *(
                line("4", text=text, account=f"1{n}")
                for n, text in enumerate(descriptions)
            ),
            *(
                line("5", closing, account=account)
                for account, closing in account_tree.items()
            ),
            *(
                line("5", "10", account=account, dated="1/7/2024")
                for account in ("4101", "5")
            ),
            *(
                line("6", str(n), account=account)
                for n, account in enumerate([None, "", " ", "7"])
            ),
            line("99", "1.234,56"),
            line("2", "1.234,56", opening="n/a"),
            line(
                "5", "5", opening="7", account="5", dated="1/1/2025", file="1T2025.csv"
            ),
            line("7", "10"),
            line("007", "10,0", dated="2024-10-01", account="43"),
            line("7", "11", **correction),
            line("7", "12", account="43", **correction),
            line("7", "10", account="43", file="in/4T2024.r2.csv", received=LATEST),
            line("10", "1", file="b/notes.csv"),
            line("10", "2", file="a/4T0999.csv"),
            line(
                "10", "3", account="44", text="NEVER SEEN HOSPITALAR", received=LATEST
            ),
            line(None, None, None, None, None, None, "4T2024.d/all null.csv"),
        ]
    )


def _build_statement_file(
    *closings: str, insurer: str = "1", dated: str = "01/10/2025"
) -> str:
    records = [
        f"{dated};{insurer};{RAW_CLAIMS_DESCRIPTION};0;{closing};41"
        for closing in closings
    ]
    return "\n".join([f"{HEADER};CD_CONTA", *records, ""])


UPLOADS = {
    f"a/{REGISTRY_FILE_NAME}": 'Razao_Social;Registro_ANS\n"ALFA; ""A""";001\n;2\nBAD;x\n',
    f"b/deep/{REGISTRY_FILE_NAME}": "Registro_ANS;Razao_Social\n1;TOO LATE\n3;GAMA\n",
    f"c/{REGISTRY_FILE_NAME}": "registro_ans;razao_social\n4;WRONG HEADER\n",
    "a/4T2025.csv": _build_statement_file("1,5", "1,50", "x"),
    "a/4T2025 [copy] (1).csv": _build_statement_file("1,5", "1,50", "x"),
    "a/1T2025.csv": _build_statement_file("3", insurer="2", dated="2025-01-01"),
    "b/unknown.csv": _build_statement_file("9", insurer="4"),
    "b/reordered.csv": (
        '\N{BOM}\r\n"VL_SALDO_FINAL";NOTE;DATA;REG_ANS;DESCRICAO;VL_SALDO_INICIAL;DATA\r\n'
        '7;"a;\r\n""b""";1/10/2025;3;"x\n\ny";0;other;surplus\r\n\r\n'
        '"";;;3\r\n \r\n;\r\n8;;;3;lone\rreturn;0'
    ),
    "b/latin1.csv": _build_statement_file("5").encode("latin-1"),
    "b/latin1 short.csv": "DATA;DESCRIÇÃO\n1;2\n".encode("latin-1"),
    "b/late bad byte.csv": _build_statement_file("5").encode() + b"\xff",
    "b/empty.csv": b"",
    "b/blank.csv": "\N{BOM}\n\r\n",
    "b/header only.csv": HEADER,
    "b/lower.csv": _build_statement_file("5").lower(),
    "b/4T2025.CSV": _build_statement_file("5"),
    "b/4T2025.csv.tmp": _build_statement_file("5"),
    "top.csv": _build_statement_file("-0,5", insurer="3"),
}

_VALID_ARCHIVE = archive(("4T2025.csv", _build_statement_file("100")))
_UNCOMPRESSED_ARCHIVE = archive(
    ("a.csv", _build_statement_file("1")), ("b.txt", "checked"), compression=0
)

ARCHIVES = {
    "2025/4T2025.zip": _VALID_ARCHIVE,
    "2025/4T2025.r1.zip": _VALID_ARCHIVE,
    "2025/a&b.zip": archive(*UPLOADS.items()),
    "2025/1T2025.zip": archive(
        ("x/", ""),
        ("x/1T2025.csv", _build_statement_file("1")),
        ("y/1T2025.csv", _build_statement_file("2")),
        ("y/1T2025.csv", _build_statement_file("3")),
        ("../../_escape:me.csv", _build_statement_file("4")),
        ("notes/..", "dots"),
    ),
    "2025/2T2025.zip": _VALID_ARCHIVE[:-30],
    "2025/3T2025.zip": _UNCOMPRESSED_ARCHIVE.replace(b"checked", b"changed"),
    "2024/1T2024.zip": archive(("only/", "")),
    "2024/2T2024.zip": None,
    "2023/4T2023.zip": archive(("4T2023.csv", _build_statement_file("999"))),
}


def _build_pages_and_downloads() -> tuple[list[tuple], list[tuple]]:
    def build_anchors(year: str) -> str:
        names = [
            path[5:].replace("&", "&amp;") for path in ARCHIVES if path.startswith(year)
        ]
        return "".join(
            f"<A data-href='no.zip' HREF = {name}>x</A>" for name in names * 2
        )

    ignored_html = '<!-- <a href="old.csv"> --><script>"<a href=js.csv>"</script><link href="l.csv"><a>'
    pages = [
        *(
            (f"{SITE}contabeis/{year}/", 200, build_anchors(year))
            for year in ("2023", "2025")
        ),
        (
            f"{SITE}contabeis/2024/",
            200,
            build_anchors("2024") + "<a href=gone.zip><a href=404.zip>",
        ),
        (
            f"{SITE}contabeis/",
            200,
            '<a href="2025/4T2025.zip"><a href="x.ZIP"><a href="x.zip ">',
        ),
        (
            f"{SITE}ativas/",
            200,
            ignored_html + "<a href='now.csv'><a href='before.csv'>",
        ),
        (f"{SITE}ativas/A/ativas/", 200, "<a href='now.csv'>"),
        (
            "https://data.example/two/ativas/",
            200,
            "<a href='gone.csv'><a href='now.csv'>",
        ),
        ("https://data.example/three/ativas/", 200, None),
        ("https://data.example/four/ativas/", 503, "<a href='now.csv'>"),
        ("https://data.example/four/contabeis/2025/", 404, "<a href='4T2025.zip'>"),
    ]
    bodies = {f"{SITE}contabeis/{path}": content for path, content in ARCHIVES.items()}
    bodies[f"{SITE}ativas/now.csv"] = as_bytes(UPLOADS[f"a/{REGISTRY_FILE_NAME}"])
    bodies[f"{SITE}ativas/A/ativas/now.csv"] = as_bytes(
        UPLOADS[f"b/deep/{REGISTRY_FILE_NAME}"]
    )
    bodies["https://data.example/two/ativas/now.csv"] = b"never tried"
    downloads = [(url, 200, NOON, content) for url, content in bodies.items()]
    return pages, [
        *downloads,
        (f"{SITE}contabeis/2024/404.zip", 404, NOON, _VALID_ARCHIVE),
    ]


def _build_recorded_responses() -> list[tuple]:
    year_url = f"{SITE}contabeis/2025/"
    names = ["30", "31", "loop", "late", "lost", "blank", "empty", "absent"]
    page = b"\xff" + "".join(f"<a href={name}.zip>" for name in names * 2).encode()
    return [
        (year_url, 1, 301, "//mirror.example/a/", None),
        ("https://mirror.example/a/", 1, 200, "ignored", page),
        (f"{SITE}ativas/", 1, 503, None, b"<a href=now.csv>"),
        (f"{SITE}ativas/", 2, 200, None, b"<a href=now.csv>"),
        *(
            (f"{year_url}{n}.zip", 1, 302, f"../2025/{n - 1}.zip", None)
            for n in range(1, 32)
        ),
        (f"{year_url}0.zip", 1, 200, None, b"arrived"),
        (f"{year_url}loop.zip", 2, 307, "loop.zip", None),
        (f"{year_url}late.zip", 1, 308, "/late", None),
        ("https://data.example/late", 1, None, None, b"part of a bo"),
        ("https://data.example/late", 3, 200, None, b"part of a body"),
        (f"{year_url}lost.zip", 4, 200, None, b"too late"),
        (f"{year_url}blank.zip", 1, 302, "", None),
        (f"{year_url}empty.zip", 1, 200, None, None),
    ]


def write_edge_case_folder(folder: Path) -> str:
    pages, downloads = _build_pages_and_downloads()
    insurers = [(index * 3, *fields) for index, fields in enumerate(INCOMING_INSURERS)]
    uploads = [(path, NOON, as_bytes(content)) for path, content in UPLOADS.items()]
    tables = [
        (
            PUBLISHING_SITES,
            [(SITE, None), ("https://silent.example/", "never answers")],
        ),
        (RECORDED_RESPONSES, _build_recorded_responses()),
        (LISTING_PAGES, pages),
        (DOWNLOADS, downloads),
        (STAGED_FILES, uploads),
        (STATEMENT_LINES, _build_statement_lines()),
        (REGISTRY_LINES, insurers),
        (STORED_LEDGER, _build_stored_ledger()),
        (STORED_REGISTRY, list(STORED_NAMES.items())),
    ]
    return write_data_folder(folder, tables)

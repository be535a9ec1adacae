"""Round-trip tests for an embedded relational database and CSV exports."""

import logging
import random
from datetime import date
from pathlib import Path

import pytest
from balancete.sources import exports
from tests.builders import (
    entry,
    make_df,
    line,
    registry,
    statements,
)
from tests.helpers import rows


def test_export_round_trip_preserves_special_characters_and_nulls(spark, tmp_path):
    rng = random.Random(17)
    alphabet = ['"', ";", " ", "\n", "\r", "\t", "\\", "#", "a", "é", "null"]
    random_names = [
        "".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(2000)
    ]
    data = [(name, number, 2024) for number, name in enumerate([None, *random_names])]
    schema = "name string, number int, year int"
    exports.write_export(make_df(spark, data, schema), str(tmp_path), "year")
    assert rows(exports.read_export(spark, str(tmp_path), schema)) == rows(data)

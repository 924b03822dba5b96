"""Delimited text that gives back every value, with made-up and given odd rows."""

from __future__ import annotations

import datetime

import pytest

from corpusflow.sources.files import read_exact_text, write_exact_text
from corpusflow.sources.tables import read_table

TEXTS = ["", " ", " pad ", None, "\\N", "\\", "\\\\n", "\\n", "a\\", 'say "hi", then', '"', '""', "two\nlines", "\r", "\r\n", " \x85\x0b",
         "tab\there", "#no comment", "null", "NaN", "é 中 😀", "'", ",", ",,", "\\\"", "﻿mark"]


@pytest.mark.parametrize("sep, header", [(",", True), ("\t", False)])
def test_every_value_comes_back(spark, tmp_path, sep, header):
    numbers = [1.5, float("nan"), None, 0.1 + 0.2, -0.0, 1e-300, float("inf")]
    times = [datetime.datetime(2024, 2, 29, 23, 59, 59, 123456), None]
    rows = [(text, i if i % 3 else None, numbers[i % 7], times[i % 2], [True, False, None][i % 3], text) for i, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows * 2, "first string, n long, x double, at timestamp, yes boolean, `last one` string")
    write_exact_text(df, str(tmp_path / "out"), sep, header)
    back = read_exact_text(spark, str(tmp_path / "out"), df.schema, sep, header)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


@pytest.mark.parametrize("name", ["reviews", "films"])
def test_given_tables_come_back(spark, odd, tmp_path, name):
    df = read_table(spark, odd, name)
    write_exact_text(df, str(tmp_path / "out"))
    back = read_exact_text(spark, str(tmp_path / "out"), df.schema)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0

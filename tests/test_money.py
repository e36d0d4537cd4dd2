"""Price text parsing, loose token values and money formatting, on hand-derived cases."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrine.functions.money import compat_price, half_up_mean, loose_value, money_br, money_us, strict_price

PARSE_CASES = [
    ("R$ 1.234,56", "1234.56", "1234.56"),
    ("R$ 1.234.567,89", "1234567.89", "1234567.89"),
    ("De R$ 2.499,00 por R$ 1.999,90", "1999.90", "1999.90"),
    ("R$ 1.999,90 ou 10x de R$ 235,28", "235.28", "235.28"),
    ("$1,234.56", "456.00", None),
    ("19.99", "1999.00", None),
    ("R$ 1.999", "199.00", None),
    ("R$ 1234,56", "234.56", "1234.56"),
    ("-R$ 10,00", "10.00", "10.00"),
    ("R$ 0,00", "0.00", "0.00"),
    ("R$ 500", None, None),
    ("R$ 899,00 com 15% off", "899.00", "899.00"),
    ("", None, None),
    (None, None, None),
]


def _dec(v):
    return None if v is None else Decimal(v)


def test_compat_and_strict_grammars(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in PARSE_CASES], "t string")
    got = df.select("t", compat_price("t").alias("c"), strict_price("t").alias("s")).collect()
    for (text, compat, strict), row in zip(PARSE_CASES, got):
        assert row.c == _dec(compat), text
        assert row.s == _dec(strict), text


LOOSE_CASES = [
    ("R$ 1.999", 1999.0),
    ("R$ 1.234,56", 1234.56),
    ("R$ 1,234.56", 1.23456),
    ("R$ 1,234,56", 1234.56),
    ("R$ 10,00,", 1000.0),
    ("R$ 49,90 em 12x", 49.9012),
    ("R$ ,", None),
    ("R$ .", None),
]


def test_loose_values(spark):
    df = spark.createDataFrame([(t,) for t, _ in LOOSE_CASES], "t string")
    got = [r.v for r in df.select(loose_value("t").alias("v")).collect()]
    for (text, want), value in zip(LOOSE_CASES, got):
        if want is None:
            assert value is None, text
        else:
            assert value == pytest.approx(want), text


def test_money_formats(spark):
    df = spark.createDataFrame(
        [(Decimal("1234.5"),), (Decimal("-4.00"),), (Decimal("0.005"),), (Decimal("1234567.891"),)],
        "v decimal(18,3)",
    )
    got = df.select(money_us("v").alias("us"), money_br("v").alias("br")).collect()
    assert [r.us for r in got] == ["R$ 1,234.50", "R$ -4.00", "R$ 0.01", "R$ 1,234,567.89"]
    assert [r.br for r in got] == ["R$ 1.234,50", "R$ -4,00", "R$ 0,01", "R$ 1.234.567,89"]


def test_half_up_mean_is_exact(spark):
    df = spark.createDataFrame(
        [(Decimal("2040.00"), 5), (Decimal("440.00"), 3), (Decimal("0.05"), 2), (Decimal("100.01"), 2), (Decimal("0.03"), 2)],
        "t decimal(38,2), n long",
    )
    got = [r.m for r in df.select(half_up_mean(F.col("t"), F.col("n")).alias("m")).collect()]
    assert got == [Decimal("408.00"), Decimal("146.67"), Decimal("0.03"), Decimal("50.01"), Decimal("0.02")]

"""Column functions on the edge cases of each rule."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from stockrecon.functions.flags import counts_for_stock, stock_sign
from stockrecon.functions.numbers import read_number
from stockrecon.functions.text import clean_description, clean_tags, decimal_text, split_tags
from stockrecon.operators.pricing import vat_factor


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_flag_signs(spark):
    flags = ["NNN+", "NNN-", "NNN", "NNN ", "NNN0", "NNN7", "NNNX", None, "snn-", "NNN+S"]
    got = one_col(spark, flags, "string").select(stock_sign(F.col("v")), counts_for_stock(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [
        (1, True), (-1, True), (1, False), (1, False), (1, True), (71, True), (0, True), (None, False),
        (-1, True), (1, True)]


@pytest.mark.parametrize("text,tags,desc,names", [
    ("freno, disco;;ABS", "freno,disco,ABS", "freno discoABS", ["freno", " disco;;ABS"]),
    ("Qualità  top!", "Qualit,top,", "Qualit top", ["Qualità  top!"]),
    ("a, b,,a", "a,b,a", "a ba", ["a", " b", "a"]),
    ("annullato", "annullato", "annullato", ["annullato"]),
    ("", "", "", []),
    (None, "", "", None),
    ("tab\there\nnew", "tab,here,new", "tabherenew", ["tab\there\nnew"]),
])
def test_text_cleaning(spark, text, tags, desc, names):
    r = one_col(spark, [text], "string").select(
        clean_tags(F.col("v")), clean_description(F.col("v")), split_tags(F.col("v"))).first()
    assert r[0] == tags and r[1] == desc
    assert (None if r[2] is None else [t["name"] for t in r[2]]) == names


def test_decimal_text(spark):
    values = [D("12.2"), D("100"), D("0"), D("12.1878"), D("-3.5"), D("0.000001"), None]
    got = [r[0] for r in one_col(spark, values, "decimal(22,6)").select(decimal_text(F.col("v"))).collect()]
    assert got == ["12.2", "100", "0", "12.1878", "-3.5", "0.000001", None]


def test_lenient_numbers(spark):
    got = [r[0] for r in one_col(spark, ["12", '"7"', "", None, "abc", "1,5", " 3.25 "], "string")
           .select(read_number(F.col("v"), "decimal(18,3)", 0)).collect()]
    assert got == [D("12"), D("7"), D("0"), D("0"), D("0"), D("0"), D("3.25")]


def test_vat_factor_is_exact():
    assert vat_factor(22) == D("1.22") and vat_factor("10.5") == D("1.105")

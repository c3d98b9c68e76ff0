"""Values at the edges: large and tiny amounts, odd JSON, stray quotes, Unicode forms. All inputs are made up for the tests."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from grantflow.functions.amounts import amount_sum
from grantflow.functions.codec import decode_messages
from grantflow.functions.dates import date_format_kind
from grantflow.functions.text import identifier


def test_sums_keep_large_and_tiny_amounts(spark):
    def total(*amounts):
        return spark.createDataFrame([(a,) for a in amounts], "a double").agg(amount_sum(F.col("a"))).first()[0]

    assert total(0.004, 0.004) == 0.008
    assert total(2e16, 5.0) == 2e16 + 5
    assert total(1e25, 1.0) == 1e25
    assert total(None, float("nan")) is None


def decode(spark, value: bytes):
    df = spark.createDataFrame([(value, None)], "value binary, headers array<struct<key:string,value:binary>>")
    return decode_messages(df).first()


def test_nan_inside_a_string_stays(spark):
    row = decode(spark, b'{"acteur": "codes: NaN, 3", "total_autorise": NaN, "total_indus": 2}')
    assert (row.corrupt, row.acteur, row.total_autorise, row.total_indus) == (False, "codes: NaN, 3", None, 2.0)


def test_other_keys_do_not_hide_a_field(spark):
    assert decode(spark, b'{"total_autorise":5,"zzz":{"a":1,"total_autorise":"x"}}').total_autorise == 5.0


def test_a_repeated_key_is_valid(spark):
    assert not decode(spark, b'{"acteur":"A","acteur":"B"}').corrupt


@pytest.mark.parametrize("value", [
    b'{"code_projet":"A"} trailing', b'{"code_projet":"\xff"}', b"[1]", b"", b'[{"code_projet":"A"}]', b'{"code_projet":"A"', b'"{}"',
    b'{"code_projet":"A"} {"code_projet":"B"}', b'{"code_projet":"A"}, {"code_projet":"B"}', b'{"code_projet":"A"}}', b'\n{"code_projet":"A"} trailing',
    b'{"code_projet":"A"}] {}', b'{"code_projet":"A"}, [{}]}'])
def test_corrupt_values(spark, value):
    assert decode(spark, value).corrupt


@pytest.mark.parametrize("value", [b'{"code_projet":"A"}\n', b'\r\n {"code_projet":"A"}\t\r\n ', b'{"x":[{"y":1} ],"code_projet":"A"}', b'{"x":"}] {","code_projet":"A"}'])
def test_white_space_around_an_object_and_brackets_in_it_are_no_fault(spark, value):
    assert (decode(spark, value).corrupt, decode(spark, value).code_projet) == (False, "A")


def test_both_unicode_forms_fold_alike(spark):
    df = spark.createDataFrame([("Nguyễn",), ("Nguyễn",)], "t string")
    assert [r[0] for r in df.select(identifier(F.col("t"))).collect()] == ["nguyen", "nguyen"]


def test_a_line_break_is_not_part_of_a_date(spark):
    assert spark.createDataFrame([("2021-02-03\n",)], "t string").select(date_format_kind(F.col("t"))).first()[0] != "iso"

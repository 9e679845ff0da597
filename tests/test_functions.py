import math

import pytest
from pyspark.sql import functions as F

from petrolens.functions import bytes as B
from petrolens.functions.parsing import finite_decimal, integer_text, valid_year
from petrolens.functions.text import display_width, split_spaces, utf16_length


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {typ}")


def test_split_keeps_leading_and_inner_empty_tokens(spark):
    lines = ["a  b", " a", "a  ", "", "  ", "a\tb ", "x"]
    got = [r[0] for r in one_col(spark, lines).select(split_spaces("c")).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a"], [""], [], ["a\tb"], ["x"]]


def test_utf16_length_and_width(spark):
    values = ["ab", "油田a", "Ωé", "\U0001F600", ""]
    rows = one_col(spark, values).select(utf16_length("c"), display_width("c")).collect()
    assert [r[0] for r in rows] == [2, 3, 2, 2, 0]
    assert [r[1] for r in rows] == [2, 5, 3, 4, 0]


def test_finite_decimal_accepts_only_ascii_decimals(spark):
    values = [" 1.5 ", "", "1,5", "NaN", None, "n/a", "-", "１２.５", "1e999", "-2E3", ".5", "7.", "+3", "\t4"]
    got = [r[0] for r in one_col(spark, values).select(finite_decimal("c")).collect()]
    assert got == [1.5, None, None, None, None, None, None, None, None, -2000.0, 0.5, 7.0, 3.0, None]


def test_year_rules(spark):
    values = ["2009", "2009 ", " 2010", "209", "20090", "abcd", None]
    rows = one_col(spark, values).select(valid_year("c"), integer_text("c")).collect()
    assert [r[0] for r in rows] == [2009, 2009, 2010, None, None, None, None]
    assert [r[1] for r in rows] == [2009, 2009, 2010, 209, 20090, None, None]


def test_byte_order_comparison(spark):
    df = one_col(spark, ["10", "9", "8", "Z", "a", "é"])
    assert [r[0] for r in df.where(B.compare_bytes("c", "<", "9")).collect()] == ["10", "8"]
    assert [r[0] for r in df.where(B.compare_bytes("c", ">", "a")).collect()] == ["é"]


@pytest.mark.parametrize("op,expected", [
    ("=", ["Tarim", "Tar"]), ("<", ["Ta", "Sar"]), (">=", ["Tarim", "Tar", "Tb"]), ("!=", ["Ta", "Sar", "Tb"]),
])
def test_prefix_compares_leading_bytes(spark, op, expected):
    df = one_col(spark, ["Tarim", "Tar", "Ta", "Sar", "Tb"])
    assert [r[0] for r in df.where(B.compare_prefix("c", op, "Tar")).collect()] == expected


def test_bitmask_needs_same_length_and_a_nonzero_byte(spark):
    df = one_col(spark, ["oil", "OIL", "gas", "oi", "\x00\x00\x00"])
    got_and = [r[0] for r in df.where(B.bitmask_match("c", "AND", b"OIL")).collect()]
    assert got_and == ["oil", "OIL", "gas"]
    got_xor = [r[0] for r in df.where(B.bitmask_match("c", "XOR", b"OIL")).collect()]
    assert got_xor == ["oil", "gas", "\x00\x00\x00"]


def test_nan_is_never_finite(spark):
    df = spark.createDataFrame([(float("nan"),), (math.inf,), (1.0,)], "x double")
    assert df.where(F.abs("x") < float("inf")).count() == 1


def java_style_split(line):
    """Reference tokeniser: split on U+0020, drop trailing empty tokens."""
    if line != "" and line.strip(" ") == "":
        return []
    parts = line.split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts


def utf16_units(text):
    return len(text.encode("utf-16-be")) // 2


def test_tokeniser_and_lengths_match_a_reference_on_generated_lines(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from([" ", " ", "a", "b", "\t", "é", "Ω", "油", "\U0001F600", ","])

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.text(alphabet=alphabet, max_size=12), min_size=1, max_size=30))
    def check(lines):
        df = spark.createDataFrame([(s,) for s in lines], "c string")
        got = df.select(split_spaces("c").alias("t"), utf16_length("c").alias("n"), display_width("c").alias("w"))
        for line, row in zip(lines, got.collect()):
            assert row.t == java_style_split(line)
            assert row.n == utf16_units(line)
            wide = sum(2 if 0x0391 <= u <= 0xFFE5 else 1
                       for u in (int.from_bytes(line.encode("utf-16-be")[i:i + 2], "big")
                                 for i in range(0, 2 * utf16_units(line), 2)))
            assert row.w == wide

    check()

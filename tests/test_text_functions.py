"""Column expressions: stripping, splitting, strict parsing, case folding, printing."""

from pyspark.sql import functions as F

from linkscope.functions.text import (
    case_fold,
    is_upper_tag,
    java_double_string,
    parse_double,
    parse_long,
    split_dropping_trailing,
    strip_white_space,
)


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")) \
        .first()["r"]


def test_strip_removes_unicode_white_space_only_at_ends(spark):
    assert _one(spark, strip_white_space, " \t　a b\r ") == "a b"
    assert _one(spark, strip_white_space, "\r") == ""
    assert _one(spark, strip_white_space, "a\tb") == "a\tb"


def test_split_drops_trailing_empty_fields_only(spark):
    assert _one(spark, lambda c: split_dropping_trailing(c, " "), "1 2 ") == ["1", "2"]
    assert _one(spark, lambda c: split_dropping_trailing(c, " "), "1  2") == ["1", "", "2"]
    assert _one(spark, lambda c: split_dropping_trailing(c, " "), " 1") == ["", "1"]
    assert _one(spark, lambda c: split_dropping_trailing(c, "\t"), "0.5\t") == ["0.5"]


def test_parse_long_is_strict(spark):
    good = {"01": 1, "+2": 2, "-3": -3, "9223372036854775807": 9223372036854775807}
    bad = ["2\r", " 1", "1.0", "a", "", "9223372036854775808", "+", "1 "]
    for text, value in good.items():
        assert _one(spark, parse_long, text) == value
    for text in bad:
        assert _one(spark, parse_long, text) is None, text


def test_parse_double_reads_java_style(spark):
    assert _one(spark, parse_double, "1.0E-4") == 1.0e-4
    assert _one(spark, parse_double, "0.5") == 0.5
    assert _one(spark, parse_double, "x") is None
    assert _one(spark, parse_double, " 0.5") is None


def test_java_double_printing_round_trips(spark):
    for v in [1.0e-4, 0.001, 1.0, 0.1 + 0.2, 1 / 3, 123456789.0]:
        text = _one(spark, java_double_string, v, "double")
        assert float(text) == v
    assert _one(spark, java_double_string, 1.0e-4, "double") == "1.0E-4"


def test_upper_tag(spark):
    for tag, expected in {"TOKEN": True, "123": True, "note": False, "Mention": False, "": False}.items():
        assert _one(spark, is_upper_tag, tag) is expected


def test_case_folding_uses_single_unit_mappings(spark):
    fold = lambda v: _one(spark, case_fold, v)
    assert fold("İzmirli") == fold("ızmirli") == fold("IZMIRLI") == "izmirli"
    assert fold("STRAẞE") == fold("Straße") == "straße"
    assert fold("STRASSE") != fold("Straße")
    assert fold("ǅemal") == fold("ǄEMAL") == fold("ǆemal")
    assert fold("σοφίας") != fold("ΣΟΦΙΑΣ")
    assert fold("ΣΟΦΊΑΣ") == fold("σοφίασ") == fold("σοφίας".replace("ς", "σ"))
    assert fold("ſolven") == "solven"
    assert fold("ﬁlo") != "filo"
    # composed and decomposed forms stay different (no normalisation)
    assert fold("café") != fold("café")

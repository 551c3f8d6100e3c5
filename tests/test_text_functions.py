"""Column expressions on small made-up texts, including odd ones."""

import re

from pyspark.sql import functions as F

from escalade.functions.text import normalize_text, readable_text, redact_pii, strip_text, text_snippet, tidy_narrative, title_case
from escalade.functions.times import parse_text_time

# Made-up contact details for the masking cases.
CASES = [
    ("Call 5551234567 now!", "Call [PHONE] now!", "call phone now!", "Call 5551234567 now!"),
    ("ref 123456789012", "ref 123456789012", "ref phone", "ref 123456789012"),
    ("(a@b.com), thanks", "[EMAIL] thanks", "email thanks", "ab.com, thanks"),
    ("555-123-4567", "555-123-4567", "5551234567", "555-123-4567"),
    ("Café isn't  OK :)", "Café isn't  OK :)", "caf isnt  ok", "Café isnt OK "),
    ("a # b", "a # b", "a  b", "a  b"),
    ("###", "###", "", ""),
]


def test_masks_and_snippets(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    out = df.select(redact_pii("t"), normalize_text("t"), text_snippet(F.col("t"))).collect()
    for (src, t1, t2, t3), row in zip(CASES, out):
        assert tuple(row) == (t1, t2, t3), src


def test_readable_text_has_the_words_of_the_normalised_one(spark):
    texts = [*(c[0] for c in CASES), "It's -- REALLY_late!", "one\u2003two", " a\tb7c "]
    for row in spark.createDataFrame([(t,) for t in texts], "t string").select("t", readable_text("t").alias("r"), normalize_text("t").alias("n")).collect():
        kept = re.sub(r"[^A-Za-z0-9\s.,!?]", "", row.r).lower()
        assert re.findall("[a-z]+", kept) == re.findall("[a-z]+", row.n), row.t


def test_snippet_lengths(spark):
    df = spark.createDataFrame([("x" * 120,), ("abcd " * 30,), (None,), ("",)], "t string")
    out = [r[0] for r in df.select(text_snippet(F.col("t"))).collect()]
    assert len(out[0]) == 103 and len(out[1]) == 102
    assert out[2] == out[3] == "no conversation text available"


def test_title_case_and_tidy(spark):
    df = spark.createDataFrame([("north-east",), ("SOUTH",), ("2h",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(title_case("t")).collect()] == ["North-East", "South", "2H", "", None]
    df = spark.createDataFrame([("the text says  hello",), ("fine!",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(tidy_narrative("t")).collect()] == ["The text says hello.", "Fine!", "", None]


def test_text_times(spark):
    vals = [" 2024-03-04 09:15:00 ", "2024-03-04T09:15:00.123456", "31/02/2024 25:61", "2024-13-45 99:00:00",
            "0000-00-00 00:00:00", "yesterday", "", None, "2024-02-30 10:00:00"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] is not None for r in df.select(parse_text_time("t")).collect()]
    assert got == [True, True, False, False, False, False, False, False, False]


def test_strip_takes_all_white_space_without_a_pattern(spark):
    spaces = [chr(i) for i in range(0x3100) if chr(i).isspace() and not 0x1C <= i <= 0x1F]
    df = spark.createDataFrame([(f"{c}a{c}b{c}{c}",) for c in spaces] + [("\x1ca",), ("".join(spaces),)], "t string").select("t", strip_text("t").alias("s"))
    assert [r.s for r in df.collect()] == [f"a{c}b" for c in spaces] + ["\x1ca", ""]
    assert "regexp" not in df._jdf.queryExecution().optimizedPlan().toString()

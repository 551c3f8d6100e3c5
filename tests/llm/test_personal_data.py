"""Personal data against plain patterns; all persons, numbers and addresses here are made up."""

import random
import re

from escalade.llm.personal_data import KINDS, find_personal_data, passes_luhn

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in found.split(".")),
            "card": 16 <= len(digits) <= 19 and passes_luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def plain(text):
    return [(kind, m.start(), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text or "") if holds(kind, m[0])]


def found_in(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    rows = {r.doc_id: [tuple(x) for x in r["items"]] for r in find_personal_data(docs).collect()}
    return [rows[i] for i in range(len(texts))]


def test_plain_kinds_equal_their_patterns(spark):
    rng = random.Random(4)
    parts = ["a", "b.c", "@", "@x.org", ".", "-", "+", " ", "(", ")", "1", "12", "255", "300", "4111 1111 1111 1111", "4111-1111-1111-1111", "0.", "é", "\U0001f600",
             "+1 (555) 010-0199", "10.0.0.1", "user@mail.example.com", "%", "_"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(4000)] + [None]
    for text, found in zip(texts, found_in(spark, texts)):
        assert [x for x in found if x[0] in PATTERNS] == plain(text), text


def test_items_that_need_a_word_or_scheme_before_them(spark):
    texts = ["ftp://ann:s3cret@host.example/x and http://host.example/a:b@c", "Account no. 12345678, account of 1999", "IBAN GB82 WEST 1234 5698 7654 32.", "IBAN GB83 WEST 1234 5698 7654 32.",
             "discount 12345678", "mail 12345678"]
    names = [[(k, t[a:b]) for k, a, b in found if k not in PATTERNS] for t, found in zip(texts, found_in(spark, texts))]
    assert names == [[("login", "ann:s3cret")], [("account", "12345678")], [("account", "GB82 WEST 1234 5698 7654 32")], [], [], []]
    assert KINDS[:4] == tuple(PATTERNS)


def test_very_long_runs_take_no_longer_than_their_length(spark):
    n = 300_000
    texts = ["1" * n, "1." * n, "a" * n + "@", "@" * n, "+1" * n, "+1" + "(" * n, "a@b" * n, "1 " * n, "x://" * n]
    assert [len(found) for found in found_in(spark, texts)][1] == n // 4


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0

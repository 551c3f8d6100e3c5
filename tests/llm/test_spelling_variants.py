"""Near words against comparing all pairs, on small words made up for the test."""

import random
import re
from collections import Counter

from escalade.llm.spelling_variants import count_words, spelling_variants


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain(words):
    near = {w: sorted((v for v in words if one_edit_apart(v, w)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: v[0] if v and words[v[0]] >= 2 * words[w] else None for w, v in near.items()}
    out = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (words[w], len(near[w]), form[w], form[w] and words[form[w]], root)
    return out


def test_equal_to_all_pairs(spark):
    rng = random.Random(9)
    words = {"".join(rng.choices("abàÿ", k=rng.randint(1, 6))): rng.choice([3, 3, 4, 6, 9, 12, 40, 90]) for _ in range(700)}
    found = spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found.collect()} == plain(words)
    assert found.count() == len(words)


def test_counts_of_whole_texts(spark):
    texts = ["Amber AMBER amber-ambers", "amber \u00c9t\u00e9sque \u00e9t\u00e9sque \u00c9t\u00e9sque", None, "", "tiny tiny tiny", "x" * 50_000, "birch7birch birch\u4e2dbirch"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    want = Counter(w for t in texts for w in re.findall("[a-z\u00c0-\u00ff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 5)
    assert {r.word: r.n for r in count_words(docs).collect()} == {w: n for w, n in want.items() if n >= 3} == {"amber": 4, "birch": 4}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0

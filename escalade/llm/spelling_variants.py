"""Words that differ by one character, found through their rotations.

A word with an end mark can be turned so that any of its characters comes
last.  Without that character the turned word is a prefix that all words
share which differ in just this place; the shorter word that lacks the place
is this prefix itself.  So each prefix gathers at most one word for each
letter of the alphabet and one shorter word, and no two words are ever
compared that are not one edit apart.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escalade.llm.stored import stored

#: Stands at the end of each word; no word holds it.
END = "$"
WORD = r"[A-Za-zÀ-ÿ]+"


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n``: the runs of Latin letters in all texts with A-Z lower-cased, if long and frequent enough.

    A null text has none.
    """
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))
    words = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return words.where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n``: how many words are one edit away, and the most frequent of them.

    Reads distinct ``word, n``; words without a near one have no row.  An edit
    inserts, deletes or replaces one character.  Of equally frequent near
    words the first in code-point order counts.
    """
    at = F.sequence(F.lit(1), F.length("word"))
    before, after = (lambda i: F.substr("word", F.lit(1), i - 1)), (lambda i: F.substr("word", i + 1))
    # Where a character repeats the one before it, leaving out either gives the same shorter word: only the first counts.
    turned = F.transform(at, lambda i: F.struct(
        F.concat(after(i), F.lit(END), before(i)).alias("prefix"), F.substr("word", i, F.lit(1)).alias("last"),
        ((i == 1) | (F.substr("word", i, F.lit(1)) != F.substr("word", i - 1, F.lit(1)))).alias("first")))
    whole = F.transform(F.sequence(F.lit(0), F.length("word")), lambda i: F.struct(
        F.concat(F.substr("word", i + 1), F.lit(END), F.substr("word", F.lit(1), i)).alias("prefix"),
        F.lit("").alias("last"), F.lit(True).alias("first")))
    rows = words.select("n", F.inline(F.concat(turned, whole)))

    groups = rows.groupBy("prefix").agg(F.collect_list(F.struct("last", "n", "first")).alias("those"))
    groups = groups.where(F.size("those") > 1)
    # The word of a member: what follows the end mark in its prefix, its own character, what precedes the mark.
    cut = F.instr("prefix", END)
    groups = groups.select("those", F.substr("prefix", cut + 1).alias("head"), F.substr("prefix", F.lit(1), cut - 1).alias("tail"))

    def word(x):
        return F.concat("head", x["last"], "tail")

    def near(x):
        others = F.filter("those", lambda y: (x["last"] != y["last"]) & (((x["last"] != "") & (y["last"] != "")) | (x["first"] & y["first"])))
        return F.transform(others, lambda y: F.struct((-y["n"]).alias("less"), word(y).alias("form")))

    found = groups.select(F.explode(F.transform("those", lambda x: F.struct(word(x).alias("word"), near(x).alias("near")))).alias("x"))
    found = found.select("x.word", F.size("x.near").alias("n_near"), F.array_min("x.near").alias("best")).where("n_near > 0")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return found.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def spelling_variants(words: DataFrame, ratio: float = 2) -> DataFrame:
    """Group rare spellings under frequent ones: ``word, n, n_near, form, form_n, root``.

    Reads distinct ``word, n`` and returns one row for each.  ``form`` is the
    most frequent near word if it occurs at least ``ratio`` times as often as
    the word, else null; ``root`` is reached by following forms to the last.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")
    words = stored(words.select("word", F.col("n").cast("long").alias("n")), "words")
    near = words.join(near_words(words), "word", "left")
    has_form = F.col("form_n") >= ratio * F.col("n")
    near = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                              F.when(has_form, F.col("form")).alias("form"), F.when(has_form, F.col("form_n")).alias("form_n")), "near-words")
    # Each round doubles how many forms a word has followed; counts grow at each form, so chains are short.
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return near.join(roots.drop("moved"), "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))

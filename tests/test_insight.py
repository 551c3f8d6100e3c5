"""Precedents, phrases, workload and narratives on small rows made up for the tests, and jobs over the small tables."""

import random
import re

import numpy as np
import pandas as pd
import pytest

from escalade.operators import narratives
from escalade.operators.phrases import phrase_statistics
from escalade.plans import features


def test_phrases_equal_plain_counting(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(["late", "refund", "again", "7", "no-reply", "x"]) for _ in range(rng.randint(0, 9))), rng.choice([1, 2, 3, None]), rng.randrange(2)) for i in range(200)]
    found = phrase_statistics(spark.createDataFrame([r[:2] for r in rows], "ticket_id long, document string"),
                              spark.createDataFrame([(i, c, y) for i, _, c, y in rows], "ticket_id long, customer_id long, escalated_flag int"))
    want = {}
    for i, text, customer, flag in rows:
        words = re.findall("[a-z]+", text)
        for phrase in set(zip(words, words[1:])):
            want.setdefault(" ".join(phrase), []).append((customer, flag))
    share = sum(r[3] for r in rows) / len(rows)
    assert {r.phrase: (r.ticket_count, r.customer_count, r.escalated_count, round(r.expected_count, 6)) for r in found.collect()} == {
        p: (len(x), len({c for c, _ in x if c}), sum(y for _, y in x), round(len(x) * share, 6)) for p, x in want.items()}


def test_narratives_survive_a_bad_generator(spark):
    """Answers are short, missing or no text at all; every prompt keeps its own."""
    def generator(prompts):
        if len(prompts) > 1:
            return prompts[:-1]
        if "broken" in prompts[0]:
            raise OSError
        return [None if "silent" in prompts[0] else f"about {prompts[0]}"]

    rows = [(1, "ticket one", "Age (3) increases risk"), (2, "ticket two", "Age (3) decreases risk"), (3, "broken", "Age (3) increases risk"),
            (4, "silent", "Age (3) decreases risk"), (5, "ticket five", narratives.NO_FACTORS)]
    df = spark.createDataFrame(rows, "ticket_id long, prompt string, feature_summary string").coalesce(1)
    found = {r.ticket_id: (r.narrative, r.method) for r in narratives.generate_narratives(df.drop("feature_summary"), df.drop("prompt"), generator).collect()}
    assert found == {1: ("About ticket one.", "generated"), 2: ("About ticket two.", "generated"), 3: (narratives.RULE_RISK + "Age (3) increases risk.", "rule"),
                     4: (narratives.RULE_MONITOR, "rule"), 5: (narratives.INSUFFICIENT, "none")}
    offline = narratives.generate_narratives(df.drop("feature_summary"), df.drop("prompt"))
    assert "age (3) increases risk" in offline.where("ticket_id = 3").first().narrative

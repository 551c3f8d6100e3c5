"""Cleaners, checks and text features against their reference SQL on the odd tables."""

import random
import re

import pyarrow as pa
import pytest
from conftest import duck, same_rows

from escalade.operators import text as tx
from escalade.plans import etl
from escalade.plans import text as tp
from escalade.plans.common import Tables

CASES = [
    ("clean_customers", etl.CLEAN_CUSTOMERS_SQL),
    ("clean_agents", etl.CLEAN_AGENTS_SQL),
    ("clean_tickets", etl.CLEAN_TICKETS_SQL),
    ("clean_ticket_events", etl.CLEAN_TICKET_EVENTS_SQL),
    ("key_violations", etl.KEY_VIOLATIONS_SQL),
    ("raw_missing_profile", etl.RAW_MISSING_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_cleaning_matches_sql(spark, data_dir, name, sql):
    src = f"{data_dir}/odd"
    assert same_rows(getattr(etl, name)(spark, src).collect(), duck(src, sql))


@pytest.mark.parametrize("block", [2, 1 << 20])
def test_documents_and_sentiment_hold_for_any_block(spark, data_dir, block):
    src = f"{data_dir}/odd"
    t = Tables(spark, src)
    assert same_rows(tx.ticket_documents(t.ticket_events, block).collect(), duck(src, tp.TICKET_DOCUMENTS_SQL))
    assert same_rows(tx.ticket_sentiment(t.ticket_events, t.lexicon, block).collect(),
                     duck(src, tp.TICKET_SENTIMENT_SQL))


def test_sentiment_context_crosses_events(spark, data_dir):
    lex = spark.read.parquet(f"{data_dir}/odd/lexicon.parquet")
    ev = spark.createDataFrame(
        [(1, 1, "good", None), (2, 1, "not very good", None), (3, 2, "very", None), (4, 2, "bad", None),
         (5, 3, "nothing here", None), (6, 4, "not", None), (7, 4, "extremely", None), (8, 4, "awful", None)],
        "event_id long, ticket_id long, event_description string, event_time string")
    got = {r.ticket_id: r.sentiment for r in tx.ticket_sentiment(ev, lex, block=2).collect()}
    assert got[1] == pytest.approx((0.7 + 0.7 * 1.3 * -0.5) / 2)
    assert got[2] == pytest.approx(-0.91)
    assert got[3] == 0.0
    assert got[4] == pytest.approx(0.75)


def test_embeddings_are_unit_length(spark, data_dir):
    import hashlib

    ev = spark.createDataFrame([(1, 1, "alpha beta beta 42", None), (2, 2, "!!!", None)],
                               "event_id long, ticket_id long, event_description string, event_time string")
    rows = {r.ticket_id: r.embedding for r in tx.embed_documents(ev).collect()}
    assert set(rows) == {1, 2} and len(rows[1]) == 384 and not any(rows[2])
    counts = [0.0] * 384
    for tok in ["alpha", "beta", "beta", "42"]:
        counts[int(hashlib.md5(tok.encode()).hexdigest()[:8], 16) % 384] += 1
    norm = sum(c * c for c in counts) ** 0.5
    assert rows[1] == pytest.approx([c / norm for c in counts], abs=1e-6)


def test_sentiment_of_a_text_in_pieces(spark):
    """A text gives the same sentiment whole and cut into events anywhere, some of them without words or sent twice."""
    rng = random.Random(3)
    lexicon = spark.createDataFrame([("good", 0.6, None, False), ("bad", -0.7, None, False), ("very", None, 1.5, False), ("not", None, None, True)],
                                    "word string, polarity double, intensity double, is_negation boolean")
    whole, cut = [], []
    for ticket in range(60):
        words = [rng.choice(["good", "bad", "very", "not", "x", "7"]) for _ in range(12)]
        whole.append((ticket, 0, " ".join(words)))
        ends = [0, *sorted(rng.choices(range(13), k=6)), 12]
        pieces = [(ticket, i, " ".join(words[a:b]) or "!") for i, (a, b) in enumerate(zip(ends, ends[1:]))]
        cut += pieces + pieces[:2]
    schema = "ticket_id long, event_id long, event_description string"
    one, two = ({r.ticket_id: r.sentiment for r in tx.ticket_sentiment(spark.createDataFrame(rows, schema), lexicon, block=3).collect()} for rows in (whole, cut))
    assert len(one) == 60 and any(one.values()) and two == pytest.approx(one)


def test_wide_embeddings(spark):
    """Width costs no columns: a vector may have many more places than a table can have columns."""
    events = spark.createDataFrame([(1, 1, "late late refund"), (2, 1, "late"), (3, 2, "?")], "event_id long, ticket_id long, event_description string")
    found = {r.ticket_id: r.embedding for r in tx.embed_documents(events, dim=50_000).collect()}
    assert sorted(x for x in found[1] if x) == pytest.approx([1 / 10 ** 0.5, 3 / 10 ** 0.5])
    assert len(found[1]) == 50_000 and not any(found[2])


def test_texts_are_down_to_tokens_before_copies_are_dropped(spark):
    rows = [(1, 7, "made up words"), (1, 7, "made up words"), (2, 7, "up")]
    counts = tx.token_counts(spark.createDataFrame(rows, "event_id long, ticket_id long, event_description string"))
    (found,) = counts.collect()
    assert sum(n // tx.EMBEDDING_DIM for n in found.counts) == 4
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    # The plan prints what runs earlier further down.
    assert "Aggregate" not in plan[plan.index("MapInArrow read("):]


def test_texts_read_together_or_alone_give_the_same_sentiment(spark):
    """Nothing of a text reaches its neighbours in a batch, also where texts are empty of words, end in a word or hold symbols."""
    rng = random.Random(5)
    lexicon = spark.createDataFrame([("good", 0.6, None, False), ("bad", -0.7, None, False), ("very", None, 1.5, False), ("not", None, None, True)],
                                    "word string, polarity double, intensity double, is_negation boolean")
    sentiment = tx._Sentiment(lexicon)
    texts = ["".join(rng.choice(["Good", "bad", "very", "not", "x", " ", " ", "-", "7", "'"]) for _ in range(rng.randrange(12))) for _ in range(500)]
    together = list(zip(*(c.to_pylist() for c in sentiment.pieces(pa.array(texts)))))
    assert together == [tuple(c[0].as_py() for c in sentiment.pieces(pa.array([t]))) for t in texts]
    for text, (head, tail, _, n) in zip(texts, together):
        words = [w if w in sentiment.known else "-" for w in re.findall("[a-z]+", re.sub("[-']", "", text.lower()))]
        assert (head, tail, n) == (" ".join(words[:2]), " ".join(words[-2:]), sum(w in ("good", "bad") for w in words[2:])), text

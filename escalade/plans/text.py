"""Per-ticket text features from event descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from escalade.operators import text
from escalade.plans.common import Tables, warehouse_for


def ticket_documents(spark: SparkSession, source: str) -> DataFrame:
    """Each ticket's normalised event texts joined in insertion order."""
    return text.ticket_documents(Tables(spark, source).ticket_events)


def ticket_sentiment(spark: SparkSession, source: str) -> DataFrame:
    """Lexicon sentiment of each ticket's document."""
    t = Tables(spark, source)
    return text.ticket_sentiment(t.ticket_events, t.lexicon)


def embed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Hashed 384-wide unit term-count vector of each ticket's document."""
    return text.embed_documents(Tables(spark, source).ticket_events)


def build_text_features(spark: SparkSession, source: str, warehouse=None, wide: bool = False) -> DataFrame:
    """Sentiment and embedding per ticket; replaces table ``features_text``.

    With ``wide`` the stored table spreads the embedding over ``emb_<i>``
    columns; the returned rows keep the array.
    """
    t = Tables(spark, source)
    feats = text.features_text(t.ticket_events, t.lexicon)
    wh = warehouse_for(spark, warehouse)
    if wide:
        wh.replace("features_text", text.widen_embedding(feats))
        return text.features_text(t.ticket_events, t.lexicon)
    return wh.replace("features_text", feats)


_WS = r"\s\x{0B}\x{85}\p{Z}"
_BOUND = r"[^\p{L}\p{N}_]"


def _phone_sql(e: str, digits: str) -> str:
    pat = f"'(^|{_BOUND})(\\p{{Nd}}{{{digits}}})($|{_BOUND})'"
    once = f"regexp_replace({e}, {pat}, '\\1[PHONE]\\3', 'g')"
    return f"regexp_replace({once}, {pat}, '\\1[PHONE]\\3', 'g')"


_EMAIL = f"regexp_replace(event_description, '[^{_WS}]*@[^{_WS}]*', '[EMAIL]', 'g')"
_NORMALIZED = (f"regexp_replace(lower(regexp_replace({_phone_sql(_EMAIL, '10,15')}, "
               f"'[^A-Za-z0-9{_WS}.,!?]', '', 'g')), '^[{_WS}]+|[{_WS}]+$', '', 'g')")

# Reference statement of the ticket documents (DuckDB dialect), for tests.
TICKET_DOCUMENTS_SQL = f"""
SELECT ticket_id, string_agg(text, ' ' ORDER BY event_id) AS document FROM (
  SELECT ticket_id, event_id, {_NORMALIZED} AS text FROM (
    SELECT DISTINCT event_id, ticket_id, event_description FROM ticket_events
    WHERE ticket_id IS NOT NULL AND event_description IS NOT NULL))
WHERE text <> '' GROUP BY ticket_id
"""

# Reference statement of the lexicon sentiment, for tests.
TICKET_SENTIMENT_SQL = f"""
WITH docs AS ({TICKET_DOCUMENTS_SQL}),
pos AS (SELECT ticket_id, t, generate_subscripts(t, 1) AS i
        FROM (SELECT ticket_id, regexp_extract_all(document, '[a-z]+') AS t FROM docs)),
vals AS (
  SELECT p.ticket_id,
         least(greatest(lp.polarity * coalesce(li.intensity, 1.0) *
           CASE WHEN coalesce(CASE WHEN li.intensity IS NOT NULL THEN n2.is_negation ELSE n1.is_negation END, false)
                THEN -0.5 ELSE 1.0 END, -1.0), 1.0) AS v
  FROM pos p
  JOIN lexicon lp ON lp.word = p.t[p.i] AND lp.polarity IS NOT NULL
  LEFT JOIN lexicon li ON p.i > 1 AND li.word = p.t[p.i - 1] AND li.intensity IS NOT NULL
  LEFT JOIN lexicon n1 ON p.i > 1 AND n1.word = p.t[p.i - 1]
  LEFT JOIN lexicon n2 ON p.i > 2 AND n2.word = p.t[p.i - 2])
SELECT d.ticket_id, coalesce(avg(v), 0.0) AS sentiment FROM docs d LEFT JOIN vals USING (ticket_id)
GROUP BY d.ticket_id
"""

"""Lenient parsing of timestamps stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from escalade.functions.text import strip_text

# YYYY-MM-DD HH:MM:SS, 'T' allowed for the space, optional 1-6 digit fraction.
TEXT_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parse_text_time(c) -> Column:
    """Parse a text time to ``timestamp_ntz``; null when the text is not a real time.

    The stripped text must match the layout exactly (so ``31/02/2024 25:61``
    and ``yesterday`` are rejected) and name a real calendar time (so
    ``2024-13-45 99:00:00`` and ``0000-00-00 00:00:00`` are rejected; year 0
    does not exist).
    """
    text = F.col(c) if isinstance(c, str) else c
    # Most texts have no white space around them, and looking for it takes longer than reading the time.
    return F.coalesce(_read(text), _read(strip_text(text)))


def _read(s: Column) -> Column:
    ok = s.rlike(TEXT_TIME) & ~s.startswith("0000")
    return F.when(ok, F.replace(s, F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz"))

"""Column expressions shared by the jobs; all run inside the JVM."""

from escalade.functions.text import (
    collapse_whitespace,
    mask_contacts,
    normalize_text,
    redact_pii,
    strip_text,
    text_snippet,
    tidy_narrative,
    title_case,
)
from escalade.functions.times import parse_text_time

__all__ = [
    "collapse_whitespace",
    "mask_contacts",
    "normalize_text",
    "parse_text_time",
    "redact_pii",
    "strip_text",
    "text_snippet",
    "tidy_narrative",
    "title_case",
]

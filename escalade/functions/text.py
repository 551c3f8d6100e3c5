"""Text expressions: stripping, title case, masking and snippets.

Patterns use ``(?U)`` so ``\\s`` and friends follow Unicode, as the cleaning
rules are stated over Unicode whitespace, letters and digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters that Unicode calls white space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
# A run of exactly ten digits with no letter, digit or underscore on either side.
PHONE_10 = r"(?<![\p{L}\p{N}_])\p{Nd}{10}(?![\p{L}\p{N}_])"
# A run of ten to fifteen digits, bounded the same way.
# The look ahead comes first, as it fails soonest.
PHONE_10_15 = r"(?=\p{Nd}{10})(?<![\p{L}\p{N}_])\p{Nd}{10,15}(?![\p{L}\p{N}_])"
# A maximal run of non-whitespace that contains '@'.  Anchored at the start of
# the run, so a long run without '@' is scanned once, not from every position.
EMAIL_RUN = r"(?U)(?<!\S)[^\s@]*+@\S*"
# Everything a normalised document may not contain.
NOT_DOC_CHAR = r"(?U)[^A-Za-z0-9\s.,!?]"
# Everything a snippet may not contain.
NOT_SNIPPET_CHAR = r"(?U)[^\p{L}\p{N}_\s.,!?\-]"

# Filler phrases removed from generated narratives, in removal order.
FILLER_PHRASES = (
    "the text says",
    "according to the conversation",
    "based on the provided information",
    "the prompt states",
)
SNIPPET_PLACEHOLDER = "no conversation text available"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def collapse_whitespace(c) -> Column:
    """Replace each run of Unicode whitespace with one space."""
    return F.regexp_replace(_col(c), r"(?U)\s+", " ")


def title_case(c) -> Column:
    """Lower-case, then upper-case each letter not preceded by a letter.

    ``north-east`` becomes ``North-East`` and ``2h`` becomes ``2H``, unlike
    ``initcap``.  The text is split after every non-letter, so each piece
    starts at a word boundary, and the first character of each piece is
    upper-cased.
    """
    pieces = F.split(F.lower(_col(c)), r"(?<=\P{L})")
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "",
    )


def redact_pii(c) -> Column:
    """Mask ten-digit phone numbers as ``[PHONE]``, then email-like runs as ``[EMAIL]``.

    This masks obvious contact details in stored event text; it is not a full
    anonymisation (punctuated phone numbers stay, for example).
    """
    return F.regexp_replace(F.regexp_replace(_col(c), PHONE_10, "[PHONE]"), EMAIL_RUN, "[EMAIL]")


def mask_contacts(c) -> Column:
    """Mask email-like runs, then 10-15 digit runs (the order the text features use)."""
    text = _col(c)
    no_emails = F.when(text.contains("@"), F.regexp_replace(text, EMAIL_RUN, "[EMAIL]")).otherwise(text)
    return F.regexp_replace(no_emails, PHONE_10_15, "[PHONE]")


def normalize_text(c) -> Column:
    """Normalise an event text for the text features.

    Masks contacts, keeps only ASCII letters, digits, whitespace and
    ``.,!?``, lower-cases and strips.  Inner whitespace is kept.  The masks
    end up as the words ``email`` and ``phone``.
    """
    kept = F.regexp_replace(mask_contacts(c), NOT_DOC_CHAR, "")
    return strip_text(F.lower(kept))


def readable_text(c) -> Column:
    """A text whose words are those of ``normalize_text``, if its capitals are made small and its symbols left out.

    Only texts with contacts or characters beyond ASCII are normalised; the
    others stay as they are, for readers that see each character anyway.
    """
    text = _col(c)
    plain = (F.octet_length(text) == F.length(text)) & ~text.contains("@") & ~text.rlike("[0-9]{10}")
    return F.when(plain, text).otherwise(normalize_text(text))


def leaves_text(c) -> Column:
    """Whether ``normalize_text`` leaves anything of a text, told without normalising it; false for null."""
    return F.coalesce(_col(c).rlike(rf"[A-Za-z0-9.,!?@]|{PHONE_10_15}"), F.lit(False))


def text_snippet(c, max_length: int = 100) -> Column:
    """A short cleaned snippet of a text for explanation prompts.

    Null or empty text gives a placeholder.  Otherwise the text is stripped,
    whitespace runs become one space and symbols other than ``.,!?-`` are
    deleted.  A result longer than ``max_length`` code points is cut, the
    part from its last space on is dropped and ``...`` is appended.
    """
    src = _col(c)
    cleaned = F.regexp_replace(collapse_whitespace(strip_text(src)), NOT_SNIPPET_CHAR, "")
    head = F.substring(cleaned, 1, max_length)
    cut = F.concat(F.regexp_replace(head, r" [^ ]*$", ""), F.lit("..."))
    return (
        F.when(src.isNull() | (src == ""), F.lit(SNIPPET_PLACEHOLDER))
        .when(F.length(cleaned) > max_length, cut)
        .otherwise(cleaned)
    )


def tidy_narrative(c) -> Column:
    """Tidy generated text: capitalise, end with punctuation, drop filler, collapse spaces.

    The steps run in that order, so a leading filler phrase that was
    capitalised is no longer matched and survives.
    """
    s = _col(c)
    first = F.substring(s, 1, 1)
    capital = F.when(first.rlike(r"^\p{Ll}$"), F.concat(F.upper(first), F.substring(s, 2, 1 << 30))).otherwise(s)
    ended = F.when((capital != "") & ~capital.rlike(r"[.!?]\z"), F.concat(capital, F.lit("."))).otherwise(capital)
    out = ended
    for phrase in FILLER_PHRASES:
        out = F.replace(out, F.lit(phrase), F.lit(""))
    return strip_text(collapse_whitespace(out))

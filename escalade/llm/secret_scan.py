"""Secrets in texts: known forms, and strings whose characters look random.

Everything here is an expression on the text, so a scan is one pass over the
table without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known secrets in the order in which they are listed: kind, pattern, group that is measured, its least length.
KNOWN = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Whole strings of at least 20 of the characters that keys and tokens are written with, a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{20})[A-Za-z+/_=-]*+[0-9][A-Za-z0-9+/_=-]*+"
#: Random-looking strings that are no secrets: identifiers of the UUID form, and strings that say that they are examples.
ALLOWED = (r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$", r"(?i)example|sample|dummy|placeholder|0123456789|abcdefghij")
#: Matches that are looked at together, so that texts with very many of them take little more than proportional time.
BLOCK = 64


@dataclass(frozen=True)
class Entropy:
    """Bits per character from which a window of a candidate counts as random, by the characters that it uses.

    A window of 20 holds at most 4.3 bits, of hexadecimal digits at most 4.
    Candidates need a digit and a letter.
    """

    window: int = 20
    hexadecimal: float = 3.0
    one_case: float = 3.4
    two_cases: float = 3.6


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """An array cut into arrays of at most ``BLOCK`` items."""
    return _named(items, lambda whole: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(BLOCK)), lambda i: F.slice(whole, i, BLOCK)))


def _running_sums(sizes: Column) -> Column:
    """Each number plus all before it.

    Sums are added up in blocks first, as appending to an array copies it.
    """
    def last(sums: Column) -> Column:
        return F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0))

    def add(sums: Column, n: Column) -> Column:
        return F.concat(sums, F.array(last(sums) + n))

    def shift(sums: Column) -> Column:
        totals = F.aggregate(sums, F.array().cast("array<int>"), lambda done, block: add(done, last(block)))
        return _named(totals, lambda after: F.flatten(F.transform(
            sums, lambda block, i: F.transform(block, lambda n: n + F.coalesce(F.get(after, i - 1), F.lit(0))))))

    return _named(F.transform(_blocks(sizes), lambda block: F.aggregate(block, F.array().cast("array<int>"), add)), shift)


def _matches(text: Column, pattern: str) -> Column:
    """``start, stop, found`` of the leftmost matches that do not overlap, in code points.

    The texts between the matches tell their places.
    """
    def place(found: Column) -> Column:
        sizes = F.zip_with(found, F.split(text, pattern, -1), lambda x, gap: F.coalesce(F.length(x), F.lit(0)) + F.length(gap))
        spans = F.zip_with(found, _running_sums(sizes), lambda x, stop: F.struct(
            (stop - F.length(x)).alias("start"), stop.alias("stop"), x.alias("found")))
        return F.filter(spans, lambda x: x["found"].isNotNull())

    return _named(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def _of_kind(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of one known form whose measured group is long enough."""
    found = F.filter(_matches(text, pattern), lambda x: F.length(F.regexp_extract(x["found"], pattern, group)) >= least)
    return F.transform(found, lambda x: F.struct(
        x["start"].alias("start"), F.lit(rank).alias("rank"), x["stop"].alias("stop"), F.lit(kind).alias("kind")))


def _known(text: Column) -> Column:
    """Known secrets as ``start, rank, stop, kind``; ``rank`` orders kinds that start together."""
    return F.concat(*[_of_kind(text, rank, *form) for rank, form in enumerate(KNOWN)])


def _most_random_window(codes: Column, alphabet: Column, w: int) -> Column:
    """Largest Shannon entropy of a window of ``w`` characters that slides over ``codes``.

    The state holds the count of each character of the alphabet in the window
    and the sum of ``n * log2(n)`` over the counts.  A step changes the counts
    of the character that enters and of the one that leaves.
    """
    terms = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(w + 2)])

    def step(s: Column, i: Column) -> Column:
        enters, leaves = F.get(codes, i), F.get(codes, i - w)
        up, down = F.get(s["counts"], enters), F.get(s["counts"], leaves)
        change = F.get(terms, up + 1) - F.get(terms, up) + F.coalesce(F.get(terms, down - 1) - F.get(terms, down), F.lit(0.0))
        total = s["total"] + F.when(enters.eqNullSafe(leaves), 0.0).otherwise(change)
        counts = F.transform(s["counts"], lambda n, k: n + (k == enters).cast("int") - k.eqNullSafe(leaves).cast("int"))
        least = F.when(i >= w - 1, F.least(s["least"], total)).otherwise(s["least"])
        return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"))

    start = F.struct(F.transform(alphabet, lambda _: F.lit(0)).alias("counts"), F.lit(0.0).alias("total"), F.lit(float(w * w)).alias("least"))
    return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda s: F.lit(log2(w)) - s["least"] / w)


def find_secrets(docs: DataFrame, entropy: Entropy = Entropy(), allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``doc_id, secrets`` for each row: an array of ``start, rank, stop, kind`` in order of place.

    Reads ``doc_id`` and the whole ``text`` (null counts as empty).  Places
    count code points, ``stop`` excluded.  Kinds are those of ``KNOWN`` and
    ``random`` for candidates with a random window that match no pattern of
    ``allowed`` and overlap no known secret.  The allow-list never removes a
    known form.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Generated rows are a border for the optimiser, which would otherwise search the text anew for each candidate.
    rows = rows.select("doc_id", F.inline(F.array(F.struct(
        _known(F.col("text")).alias("known"), _matches(F.col("text"), CANDIDATE).alias("found")))))
    areas = F.transform(_blocks(F.col("known")), lambda block: F.struct(
        F.array_min(block["start"]).alias("start"), F.array_max(block["stop"]).alias("stop"), block.alias("spans")))
    rows = rows.select("doc_id", F.inline(F.array(F.struct("known", "found", areas.alias("areas")))))

    def overlap(one: Column, other: Column) -> Column:
        return (one["start"] < other["stop"]) & (other["start"] < one["stop"])

    def worth_a_look(x: Column) -> Column:
        ok = x["found"].rlike("[A-Za-z]")
        for pattern in allowed:
            ok &= ~x["found"].rlike(pattern)
        return ok & ~F.exists("areas", lambda area: overlap(area, x) & F.exists(area["spans"], lambda known: overlap(known, x)))

    rows = rows.withColumn("found", F.filter("found", worth_a_look))
    rows = rows.withColumn("found", F.transform("found", lambda x: F.struct(
        x["start"].alias("start"), x["stop"].alias("stop"), x["found"].alias("found"),
        F.regexp_extract_all(x["found"], F.lit("."), F.lit(0)).alias("chars"))))
    rows = rows.withColumn("found", F.transform("found", lambda x: x.withField("alphabet", F.array_distinct(x["chars"]))))
    rows = rows.withColumn("found", F.transform("found", lambda x: x.withField(
        "codes", F.transform(x["chars"], lambda c: (F.array_position(x["alphabet"], c) - 1).cast("int")))))

    def random(x: Column) -> Column:
        least = (F.when(x["found"].rlike("^([0-9a-f]+|[0-9A-F]+)$"), entropy.hexadecimal)
                 .when(x["found"].rlike("[a-z]") & x["found"].rlike("[A-Z]"), entropy.two_cases).otherwise(entropy.one_case))
        return _most_random_window(x["codes"], x["alphabet"], entropy.window) >= least

    added = F.transform(F.filter("found", random), lambda x: F.struct(
        x["start"].alias("start"), F.lit(len(KNOWN)).alias("rank"), x["stop"].alias("stop"), F.lit("random").alias("kind")))
    return rows.select("doc_id", F.array_sort(F.concat("known", added)).alias("secrets"))

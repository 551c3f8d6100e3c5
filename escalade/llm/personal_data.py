"""Personal data in texts, found by expanding anchors.

One Aho-Corasick automaton finds all anchors of a text in a single pass: at
signs, plus signs, digits, the ``://`` of a scheme, and words that announce an
account.  At each anchor a local parser of the anchor's kind reads the
characters around it, settles where the item begins and ends, and checks it.
A parser reads a character at most a few times, however long the text is.
"""

from __future__ import annotations

import functools
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which they are listed; the last two need a scheme or a word before them.
KINDS = ("email", "ip", "card", "phone", "login", "account")
#: Words that announce an account number; they count as written here, capitalised, and in capitals.
CUES = ("account", "acct", "iban", "passport", "member id", "customer id")

MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
DIGITS = re.compile(r"[0-9]++")
ADDRESS = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:?#]++:[^\s/@?#]++(?=@)")
ACCOUNT = re.compile(r"(?: ?(?:number|no\.?|nr\.?))?[ :#=]{1,3}([A-Z]{0,2}[0-9](?:[ -]?[0-9A-Z])+)(?![0-9A-Za-z])")


def passes_luhn(digits: str) -> bool:
    """The check of card numbers: every second digit from the right is doubled, the digits add up to tens."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def passes_iban(code: str) -> bool:
    """The check of international account numbers: letters count from 10, the first four characters go last."""
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


class Scanner:
    """The automaton with its parsers."""

    def __init__(self):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        anchors = {"@": self._email, "+": self._phone, "://": self._login, **{str(d): self._number for d in range(10)}}
        anchors |= {form: self._account for cue in CUES for form in (cue, cue.capitalize(), cue.upper())}
        for anchor, parser in anchors.items():
            self.automaton.add_word(anchor, (len(anchor), parser))
        self.automaton.make_automaton()

    def scan(self, text: str) -> list[tuple[int, int, int]]:
        """``kind, start, stop`` of all items in order; ``kind`` is a place in ``KINDS``."""
        self.found, self.done = [], dict.fromkeys(KINDS, 0)
        for last, (size, parser) in self.automaton.iter(text):
            parser(text, last + 1 - size, last + 1)
        return sorted(self.found)

    def _add(self, kind: str, start: int, stop: int) -> None:
        self.found.append((KINDS.index(kind), start, stop))

    def _email(self, text: str, start: int, stop: int) -> None:
        if not (domain := DOMAIN.match(text, stop)):
            return
        at, least = start, self.done["email"]
        while start > least and text[start - 1] in MAILBOX:
            start -= 1
        if start < at:
            self.done["email"] = domain.end()
            self._add("email", start, domain.end())

    def _phone(self, text: str, start: int, stop: int) -> None:
        if start >= self.done["phone"] and (m := PHONE.match(text, start)):
            self.done["phone"] = m.end()
            if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                self._add("phone", start, m.end())

    def _number(self, text: str, start: int, stop: int) -> None:
        if start >= self.done["ip"]:
            if m := ADDRESS.match(text, start):
                self.done["ip"] = m.end()
                if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                    self._add("ip", start, m.end())
            else:
                self.done["ip"] = DIGITS.match(text, start).end()
        if start >= self.done["card"] and (m := CARD.match(text, start)):
            self.done["card"] = m.end()
            if m.end() - start <= 37 and 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and passes_luhn(digits):
                self._add("card", start, m.end())

    def _login(self, text: str, start: int, stop: int) -> None:
        if start >= self.done["login"] and (m := LOGIN.match(text, stop)):
            self.done["login"] = m.end()
            self._add("login", stop, m.end())

    def _account(self, text: str, start: int, stop: int) -> None:
        if start < self.done["account"] or start and text[start - 1].isalnum() or not (m := ACCOUNT.match(text, stop)):
            return
        self.done["account"] = m.end()
        code = re.sub("[ -]", "", m[1])
        if passes_iban(code) if code[:2].isalpha() else code.isdigit() and 6 <= len(code) <= 20:
            self._add("account", m.start(1), m.end())


@functools.lru_cache(maxsize=1)
def scanner() -> Scanner:
    return Scanner()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, items`` for each row: an array of ``kind, start, stop``, by kind as in ``KINDS``, then by place.

    Reads ``doc_id`` and the whole ``text``; a null or empty text has no
    items.  Places count code points, ``stop`` excluded.  Items of one kind
    don't overlap; those of different kinds may.

    email: a mailbox and a host name with a dot.  ip: four numbers of up to 255.  card: 16 to 19 digits that pass
    the Luhn check.  phone: a plus sign and 8 to 15 digits.  login: user and password in an address with a scheme.
    account: after a word of ``CUES``, an international account number that passes its check, or 6 to 20 digits.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def run(batches):
        scan = scanner().scan
        for batch in batches:
            items = [[{"kind": KINDS[k], "start": a, "stop": b} for k, a, b in scan(text)] if text else []
                     for text in map(pa.StringScalar.as_py, batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(items, kind)], ["doc_id", "items"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, items array<struct<kind:string,start:int,stop:int>>")

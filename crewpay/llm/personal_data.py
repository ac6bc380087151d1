"""Personal data in texts, found from anchors.

One pass of an Aho-Corasick automaton finds the places where personal data can
begin: at-signs, plus signs, digits, schemes of addresses and words that announce an
account. From each, a small parser goes as far as the data reaches and checks it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What plain patterns find, in the order of results, and what only anchors find:
# names and passwords in addresses, and bank accounts after a word for them.
PLAIN = ("email", "ip", "card", "phone")
ANNOUNCED = ("login", "account")
SPANS = "array<struct<kind: string, start: int, end: int>>"

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@:\[\]<>\"']+:[^\s/?#@<>\"']+(?=@[A-Za-z0-9\[])")
_ACCOUNT = re.compile(r"[ :#.]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_SCHEMES = ("://",)
_CUES = ("IBAN", "iban", "Iban", "BBAN", "Account", "account", "Konto", "konto", "Compte", "compte", "Cuenta", "cuenta")


@lru_cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, signs in (("email", "@"), ("phone", "+"), ("number", "0123456789"), ("login", _SCHEMES), ("account", _CUES)):
        for sign in signs:
            found.add_word(sign, kind)
    found.make_automaton()
    return found


def _only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def is_ip_address(text: str) -> bool:
    """Whether no number between the dots is over 255."""
    parts = [part.lstrip("0") or "0" for part in text.split(".")]
    return all(len(part) < 4 and int(part) < 256 for part in parts)


def is_card_number(digits: str) -> bool:
    """Whether 16 to 19 digits have a right check digit (Luhn)."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return 16 <= len(digits) <= 19 and (sum(twice) + sum(map(int, digits[::-2]))) % 10 == 0


def is_account_number(text: str) -> bool:
    """Whether an international account number has right check digits."""
    number = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data in a text, in characters, the
    end exclusive; by kind, then by start. Those of one kind never overlap."""
    if not text:
        return []
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in (*PLAIN, *ANNOUNCED)}
    # Where the last match of each kind ended, whether it was valid or not.
    done = dict.fromkeys(found, 0)

    def take(kind: str, match: re.Match | None, valid: bool, start: int | None = None) -> None:
        if match:
            done[kind] = match.end()
            if valid:
                found[kind].append((match.start() if start is None else start, match.end()))

    for at, anchor in _anchors().iter(text):
        if anchor == "number":
            if at >= done["ip"] and not (at and "0" <= text[at - 1] <= "9"):
                match = _IP.match(text, at)
                take("ip", match, bool(match) and is_ip_address(match[0]))
            if at >= done["card"]:
                match = _DIGITS.match(text, at)
                take("card", match, bool(match) and is_card_number(_only_digits(match[0])))
        elif anchor == "email":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                take("email", _DOMAIN.match(text, at), True, start)
        elif anchor == "phone" and at >= done["phone"]:
            match = _PHONE.match(text, at)
            take("phone", match, bool(match) and 8 <= len(_only_digits(match[0])) <= 15)
        elif anchor == "login":
            take("login", _LOGIN.match(text, at + 1), True)
        elif anchor == "account" and at >= done["account"]:
            match = _ACCOUNT.match(text, at + 1)
            if match and is_account_number(match[1]):
                take("account", match, True, match.start(1))
    return [(kind, *span) for kind, spans in found.items() for span in spans]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, all personal data in the whole texts of
    ``docs(doc_id, text)``: an array of ``kind``, ``start`` and ``end`` in characters,
    by kind, then by start. Kinds are e-mail addresses, IP addresses, card and phone
    numbers, names with passwords in addresses, and bank accounts. Null and empty
    texts have none. One row for each input row."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [dict(zip(("kind", "start", "end"), span, strict=True)) for span in personal_spans(text.as_py())]
                for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, spans {SPANS}")


def count_of(kind: str) -> Column:
    """How many of the ``spans`` are of a kind."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

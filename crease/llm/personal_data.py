"""Personal data found by anchor expansion.

One pass of an Aho-Corasick automaton finds the characters and words that any
finding must contain: at-signs, plus signs, digits, link schemes and the names
of identifiers.  From each anchor a small parser finds the boundaries and checks
what it found.  Text without anchors is never looked at twice.

Kinds, in the order in which spans are listed:

* ``email``, ``ip`` (four numbers up to 255), ``card`` (13 to 19 digits that pass
  the Luhn check) and ``phone`` (plus sign, 9 to 15 digits);
* ``login``: user name and password in a link, as in ``scheme://name:word@host``;
* ``account``: an IBAN that passes its check digits, or a number of 6 or more
  digits right after ``account``, ``passport`` or ``SSN``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]*[A-Za-z0-9]")
_IBAN = re.compile(r"\W{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b")
_NUMBER = re.compile(r"(?: (?:number|no\.?))?\s?[:=#]?\s?([A-Z]{0,2}[0-9](?:[ -]?[0-9]){5,})\b")

_CUES = {"IBAN": "iban", "account": "number", "Account": "number", "passport": "number", "Passport": "number", "SSN": "number"}


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor, kind in {"@": "@", "+": "+", "://": "scheme", **dict.fromkeys("0123456789", "digit"), **_CUES}.items():
        automaton.add_word(anchor, kind)
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_iban(iban: str) -> bool:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all findings, in the order of ``KINDS``, then by start.

    Spans of one kind never overlap: a parser starts where the last match of its
    kind ended, whether or not that match passed its check.
    """
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    after = dict.fromkeys(KINDS, 0)

    for last, anchor in _anchors().iter(text):
        if anchor == "digit":
            if last >= after["ip"]:
                if m := _IP.match(text, last):
                    if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                        found["ip"].append(m.span())
                    after["ip"] = m.end()
                else:
                    after["ip"] = _DIGITS.match(text, last).end()
            if last >= after["card"] and (m := _CARD.match(text, last)):
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    found["card"].append(m.span())
                after["card"] = m.end()
        elif anchor == "@":
            start = last
            while start > after["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, last + 1)):
                found["email"].append((start, m.end()))
                after["email"] = m.end()
        elif anchor == "+":
            if last >= after["phone"] and (m := _PHONE.match(text, last)):
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found["phone"].append(m.span())
                after["phone"] = m.end()
        elif anchor == "scheme":
            if m := _LOGIN.match(text, last + 1):
                found["login"].append(m.span())
        elif last >= after["account"] and (m := (_IBAN if anchor == "iban" else _NUMBER).match(text, last + 1)):
            if anchor != "iban" or passes_iban(m[1].replace(" ", "")):
                found["account"].append(m.span(1))
                after["account"] = m.end()
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every text, as code-point spans with exclusive ends.

    Returns one row per input row: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``, ``base_sha256`` (of the joined spans of those four kinds) and
    ``spans`` (all spans, ``kind:start:end`` joined by commas).  A null or empty
    text has no spans.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [find_spans(t) if t else [] for t in batch.column("text").to_pylist()]
            base = [[s for s in found if s[0] in BASE_KINDS] for found in spans]
            counts = [pa.array([sum(s[0] == kind for s in found) for found in base], pa.int64()) for kind in BASE_KINDS]
            digests = [hashlib.sha256(_joined(found).encode()).hexdigest() for found in base]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array(digests, pa.string()), pa.array(map(_joined, spans), pa.string())],
                names=["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    )


def find_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in all ``documents``."""
    return personal_data(read_table(spark, tables, "documents"))

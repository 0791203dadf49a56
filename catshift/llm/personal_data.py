"""Personal data in texts by anchor expansion.

One Aho-Corasick pass finds anchors: at-signs, digits, plus signs, URL schemes and cue words.  A
small parser for each kind then reads the text around its anchor and validates what it found, so
text without anchors costs nothing beyond that pass.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from catshift.llm.storage import read_columns, store

#: Kinds in the order in which spans are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "login")

#: Words before an identifier, in lower case.
ACCOUNT_CUES = ("account no", "account number", "iban", "passport no", "passport number", "social security number",
                "ssn")
#: Characters of an IBAN by country.
IBAN_LENGTHS = {entry[:2]: int(entry[2:]) for entry in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
    "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 "
    "LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 "
    "PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 "
    "YE30").split()}
SCHEMES = ("ftp://", "http://", "https://")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]++)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"[\x20:#.=]{1,3}([A-Za-z]{0,2}[0-9][A-Za-z0-9]*+(?:[\x20-][A-Z0-9]*[0-9][A-Z0-9]*+){0,8})(?![A-Za-z0-9])")
_IBAN = re.compile(r"[\x20:#.=]{1,3}([A-Za-z]{2}[0-9]{2}(?:[\x20-]?[A-Za-z0-9]){11,29})")
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@(?=[^\s/@])")


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word in ("@", "+", *"0123456789", *SCHEMES, *ACCOUNT_CUES):
        automaton.add_word(word, word)
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """Whether a digit string carries a right check digit."""
    doubled = (int(digit) * (1 + place % 2) for place, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def _lower(text: str) -> str:
    """``text`` in lower case with every character in its place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(low if len(low := char.lower()) == 1 else char for char in text)


def find_iban(text: str, start: int) -> tuple[int, int] | None:
    """Bounds of the IBAN behind a cue that ends at ``start``, if its length and check digits are right."""
    if not (found := _IBAN.match(text, start)):
        return None
    first = end = found.start(1)
    left, value = IBAN_LENGTHS.get(text[first:first + 2].upper(), 0), ""
    while len(value) < left and end < found.end():
        value += text[end].strip(" -")
        end += 1
    if not value or len(value) < left or text[end:end + 1].isalnum():
        return None
    return (first, end) if int("".join(str(int(char, 36)) for char in value[4:] + value[:4])) % 97 == 1 else None


def find_personal_data(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(index in KINDS, start, end)`` in code points, end exclusive, in that order.

    Spans of one kind never overlap: each parser goes on behind what it last read, valid or not.
    """
    behind = [0] * len(KINDS)
    spans = []

    def read(kind: str, start: int, end: int, valid: bool) -> None:
        place = KINDS.index(kind)
        behind[place] = end
        if valid:
            spans.append((place, start, end))

    for last, anchor in _anchors().iter(_lower(text)):
        if anchor == "@":
            start, least = last, behind[0]
            while start > least and _LOCAL.match(text, start - 1):
                start -= 1
            if start < last and (found := _DOMAIN.match(text, last)):
                read("email", start, found.end(), True)
        elif anchor == "+":
            if last >= behind[3] and (found := _PHONE.match(text, last)):
                digits = sum(char.isdigit() for char in found[0])
                read("phone", last, found.end(), 8 <= digits <= 15)
        elif len(anchor) == 1:
            if last and text[last - 1] in "0123456789":
                continue
            if last >= behind[1] and (found := _IP.match(text, last)):
                read("ip", last, found.end(), all(
                    len(part) <= 3 and int(part or 0) <= 255
                    for part in (part.lstrip("0") for part in found.groups())))
            if last >= behind[2] and (found := _CARD.match(text, last)):
                digits = found[0].replace(" ", "").replace("-", "")
                read("card", last, found.end(), 16 <= len(digits) <= 19 and passes_luhn(digits))
        elif anchor in SCHEMES:
            if found := _LOGIN.match(text, last + 1):
                read("login", last + 1, found.end() - 1, True)
        else:
            start = last + 1 - len(anchor)
            if start < behind[4] or text[max(start - 1, 0):start].isalnum():
                continue
            if iban := find_iban(text, last + 1):
                read("account", *iban, True)
            elif found := _ACCOUNT.match(text, last + 1):
                digits = sum(char.isdigit() for char in found[1])
                read("account", found.start(1), found.end(1), 6 <= digits <= 30)
    return sorted(spans)


_COUNTS = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)


def mark_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs`` (doc_id, text), null texts counting as empty.

    Returns ``doc_id``, a count for each base kind, ``base_sha256`` of the base spans, and
    ``spans``: ``kind:start:end`` of all spans by kind, then start, joined by commas; empty if
    there are none.  Repeated rows are judged alike; other columns are ignored.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                spans = find_personal_data(text or "")
                told = [f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans]
                counts = [sum(kind == base for kind, _, _ in spans) for base in range(len(BASE_KINDS))]
                digest = hashlib.sha256(",".join(told[:sum(counts)]).encode()).hexdigest()
                rows.append((doc_id, *counts, digest, ",".join(told)))
            names = ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"]
            types = [pa.int64()] * (1 + len(BASE_KINDS)) + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 7, types)], names)

    return docs.select("doc_id", "text").mapInArrow(
        mark, f"doc_id long, {_COUNTS}, base_sha256 string, spans string")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents of an export folder."""
    return store(mark_personal_data(read_columns(spark, tables_dir, "documents", "doc_id", "text")),
                 "personal-data")

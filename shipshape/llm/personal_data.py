"""Personal data in text, also where it is disguised.

Identifiers are first sought in the text as it stands. Then a transducer rewrites look-alike
letters, spelled-out digits and at/dot disguises, keeping for every rewritten piece where it
came from; identifiers found only in the rewritten text are mapped back to source characters.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm.staging import read_corpus

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit before the match can only mean that the same run of digits has failed already.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones, and the Latin ones.
LOOKALIKES = dict(zip("аеорсухіѕјԁһАВЕКМНОРСТУХІЅЈαονρτυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxisjdhABEKMHOPCTYXISJaovptuABEZHIKMNOPTYX"))
LOOKALIKES |= {chr(0xFF01 + i): chr(0x21 + i) for i in range(94)}  # full-width forms of ASCII
# Digits by name in English, Spanish, French and German.
SPELLED = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
    "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
}
_spelled = "|".join(sorted(SPELLED, key=len, reverse=True))
LOOKALIKE_RUN = re.compile("[" + re.escape("".join(LOOKALIKES)) + "]")
# Groups of digits and spelled digits in any mix, with an optional leading plus; commas only before single digits.
SPELLED_RUN = re.compile(rf"(?<!\w)(?:\+|plus )?\x20?(?:{_spelled}|[0-9]++)(?:[\x20-]{{1,2}}(?:{_spelled}|[0-9]++)|[\x20,-]{{1,2}}(?:{_spelled}|[0-9](?![0-9])))*(?!\w)", re.IGNORECASE)
SPELLED_DIGIT = re.compile(rf"(?<!\w)(?:{_spelled})(?!\w)", re.IGNORECASE)
SPELLED_WORD = re.compile(r"plus |[^\W\d_]+|[\x20,]+", re.IGNORECASE)
# "name (at) host [dot] org", and "name at host dot org" in plain words.
BRACKETED = re.compile(r"\x20?[\[({<]\x20?(at|dot|punkt|point|punto|arroba)\x20?[\])}>]\x20?", re.IGNORECASE)
PLAIN = re.compile(r"(?<=[A-Za-z0-9])(\x20at\x20)[A-Za-z0-9-]+(?:\x20dot\x20[A-Za-z0-9-]+)+", re.IGNORECASE)
PLAIN_DOT = re.compile(r"\x20dot\x20", re.IGNORECASE)


class Span(NamedTuple):
    start: int
    rank: int  # position of the kind in KINDS
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.rank]}:{self.start}:{self.end}"


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards, so that long runs of letters are not searched again and again."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (found := DOMAIN.match(text, at)):
            yield start, found.end()
            free = found.end()
        at = text.find("@", max(at + 1, free))


def identifiers(text: str) -> list[Span]:
    """Email addresses, IPv4 addresses, card and phone numbers, sorted by start and kind."""
    found = [Span(s, 0, e) for s, e in emails(text)]
    found += [Span(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(Span(m.start(), 2, m.end()))
    found += [Span(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


class Rewritten(NamedTuple):
    """A text after rewriting, with the pieces it is made of: starts here, and spans in the source."""

    text: str
    starts: list[int]
    sources: list[tuple[int, int, bool]]

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source characters of the non-empty span [start, end)."""
        def at(i: int) -> tuple[int, int]:
            k = bisect_right(self.starts, i) - 1
            low, high, copied = self.sources[k]
            return (low + i - self.starts[k],) * 2 if copied else (low, high - 1)

        return at(start)[0], at(end - 1)[1] + 1


def rewrite(text: str, edits: list[tuple[int, int, str]]) -> Rewritten:
    """Apply sorted edits (start, end, replacement) that don't overlap."""
    parts, starts, sources, at, length = [], [], [], 0, 0
    for start, end, new in [*edits, (len(text), len(text), "")]:
        for piece, source in ((text[at:start], (at, start, True)), (new, (start, end, False))):
            if piece:
                parts.append(piece)
                starts.append(length)
                sources.append(source)
                length += len(piece)
        at = end
    return Rewritten("".join(parts), starts, sources)


def lookalike_edits(text: str) -> list[tuple[int, int, str]]:
    return [] if text.isascii() else [(m.start(), m.end(), LOOKALIKES[m[0]]) for m in LOOKALIKE_RUN.finditer(text)]


def digit_edits(text: str) -> list[tuple[int, int, str]]:
    edits = []
    for run in SPELLED_RUN.finditer(text):
        if not SPELLED_DIGIT.search(run[0]):
            continue
        for m in SPELLED_WORD.finditer(text, run.start(), run.end()):
            word = m[0].lower()
            edits.append((m.start(), m.end(), "+" if word == "plus " else SPELLED.get(word, "")))
    return edits


def address_edits(text: str) -> list[tuple[int, int, str]]:
    edits = []
    if any(c in text for c in "[({<"):
        edits = [(m.start(), m.end(), "@" if m[1].lower() in ("at", "arroba") else ".") for m in BRACKETED.finditer(text)]
    if " dot " in text.lower():
        for m in PLAIN.finditer(text):
            edits.append((*m.span(1), "@"))
            edits += [(*d.span(), ".") for d in PLAIN_DOT.finditer(text, m.end(1), m.end())]
    return sorted(edits)


TRANSDUCERS: tuple[Callable[[str], list[tuple[int, int, str]]], ...] = (lookalike_edits, digit_edits, address_edits)


def disguised(text: str, known: list[Span]) -> list[Span]:
    """Identifiers that show only after rewriting, as source spans that overlap no known one of their kind."""
    layers: list[Rewritten] = []
    for edits_of in TRANSDUCERS:
        now = layers[-1].text if layers else text
        if edits := edits_of(now):
            layers.append(rewrite(now, edits))
    found, taken = [], {rank: [(s.start, s.end) for s in known if s.rank == rank] for rank in range(len(KINDS))}
    for span in identifiers(layers[-1].text) if layers else []:
        start, end = span.start, span.end
        for layer in reversed(layers):
            start, end = layer.source(start, end)
        spans = taken[span.rank]
        at = bisect_right(spans, (start, end))
        if not (at and spans[at - 1][1] > start or at < len(spans) and spans[at][0] < end):
            spans.insert(at, (start, end))
            found.append(Span(start, span.rank, end))
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text.

    Returns, for each row of ``docs`` (doc_id, text), doc_id and two arrays of (kind, start,
    end): ``plain`` for what stands openly and ``disguised`` for what only rewriting shows.
    Offsets count code points and ends are exclusive. A null text counts as empty; repeated
    rows keep their rows; other columns are ignored.
    """
    kind = "array<struct<kind:string,start:int,end:int>>"

    def searched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        told = lambda spans: [{"kind": KINDS[s.rank], "start": s.start, "end": s.end} for s in sorted(spans)]
        for frame in frames:
            plain = [identifiers(t or "") for t in frame["text"]]
            hidden = [disguised(t or "", known) for t, known in zip(frame["text"], plain)]
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None),
                                "plain": [*map(told, plain)], "disguised": [*map(told, hidden)]})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        searched, f"doc_id long, plain {kind}, disguised {kind}")


def span_text(spans: str) -> str:
    """SQL for an array of (kind, start, end) as kind:start:end, comma-joined."""
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and spans of personal data for every document in ``folder``."""
    order = f"(x, y) -> CASE WHEN (x.start, array_position(array{KINDS}, x.kind)) < (y.start, array_position(array{KINDS}, y.kind)) THEN -1 ELSE 1 END"
    return find_personal_data(read_corpus(spark, folder, "documents")).selectExpr(
        "doc_id", *(f"CAST(size(filter(plain, s -> s.kind = '{k}')) AS BIGINT) AS n_{k}" for k in KINDS),
        f"sha2({span_text('plain')}, 256) AS base_sha256",
        f"{span_text(f'array_sort(concat(plain, disguised), {order})')} AS spans",
        "CAST(size(disguised) AS BIGINT) AS n_disguised")

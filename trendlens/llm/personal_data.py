"""Find personal data in texts: patterns propose, checksums confirm, context words weigh.

Regular expressions propose spans. Cards must pass the Luhn checksum and bank accounts the
mod-97 one; addresses and phone numbers have bounds on their numbers. Words shortly before a
span raise or lower its score. Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# In this order where spans start together.
KINDS = ["email", "ip", "card", "phone", "iban", "secret", "key_id"]
# A doubtful span (not one of the plain patterns) counts from this score on.
MIN_SCORE = 0.5
# Characters before a span in which context words are looked for.
CONTEXT = 40

SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "secret": 0.3, "key_id": 0.9}

# Words that make a kind more or less likely where they stand shortly before a span.
HINTS = {
    "email": (r"e-?mail|contact|write to", None),
    "ip": (r"ip|host|server|address|client", r"version|release|section|chapter"),
    "card": (r"card|visa|mastercard|amex|credit|payment|karte|tarjeta|carte", r"order|invoice|serial|isbn|tracking"),
    "phone": (r"phone|tel|call|mobile|fax|whatsapp|handy|m[oó]vil", None),
    "iban": (r"iban|account|bank|konto|cuenta|compte", None),
    "secret": (r"token|secret|password|passwd|api[_ -]?key|access[_ -]?key|credential", r"commit|sha-?1|sha-?256|md5|checksum|digest"),
    "key_id": (r"key|aws", None),
}
_HINTS = {kind: [h and re.compile(rf"(?<!\w)(?:{h})s?(?!\w)", re.IGNORECASE) for h in hints] for kind, hints in HINTS.items()}

# Length of an IBAN by country, as the registry of account numbers gives it.
IBAN_LENGTHS = {
    "AE": 23, "AT": 20, "BE": 16, "BG": 22, "BR": 29, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18,
    "EE": 20, "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IL": 23,
    "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15,
    "PL": 28, "PT": 25, "RO": 24, "SA": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TR": 26,
}

# The patterns never start within a run that an earlier start has failed on, so their time is
# linear in the text, however long a run of digits or letters gets.
_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CHAIN = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Groups of four also occur in lists of years, so those must begin like a card.
_LONG_NUMBER = re.compile(r"[0-9]{14,19}(?![0-9])|[3-6][0-9]{3}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])")
_IBAN_HEAD = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}")
_IBAN_TAILS = {n: re.compile(rf"(?:\x20?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in set(IBAN_LENGTHS.values())}
_HEX = re.compile(r"(?<![A-Za-z0-9])(?:[0-9a-f]{16,128}|[0-9A-F]{16,128})(?![A-Za-z0-9])")
# Ids of cloud access keys have a fixed form.
_KEY_ID = re.compile(r"(?<![A-Za-z0-9])A[KS]IA[0-9A-Z]{16}(?![A-Za-z0-9])")


class Span(NamedTuple):
    """``plain`` spans match a kind's pattern and checks; the others need a high enough score."""

    start: int
    end: int
    kind: str
    plain: bool


def luhn(digits: str) -> bool:
    """The check digit of card numbers: every second digit from the right counts double."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(account: str) -> bool:
    """The check of an IBAN: moved to the end and with letters as numbers, its head leaves 1."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[Span]:
    """From each ``@`` with a domain, leftwards over the characters of a local part."""
    free = 0  # nothing before this is part of a later address
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        domain = _AT.match(text, at) if local else None
        if domain:
            yield Span(at - local, domain.end(), "email", True)
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _ips(text: str) -> Iterator[Span]:
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups()):
            yield Span(*m.span(), "ip", True)


def _cards(text: str) -> Iterator[Span]:
    """Whole chains of digits; within a chain that is no card, numbers that stand by themselves."""
    for chain in _CHAIN.finditer(text):
        digits = _digits(chain[0]) if len(chain[0]) >= 14 else ""
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield Span(*chain.span(), "card", True)
        elif len(digits) > 14:
            at = chain.start()
            while at < chain.end():
                m = _LONG_NUMBER.match(text, at, chain.end())
                if m and luhn(_digits(m[0])):
                    yield Span(*m.span(), "card", False)
                    at = m.end()
                # On to the digit after the next separator.
                at = next((i for i in range(at, chain.end()) if text[i] in " -"), chain.end()) + 1


def _phones(text: str) -> Iterator[Span]:
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            yield Span(*m.span(), "phone", True)


def _ibans(text: str) -> Iterator[Span]:
    for head in _IBAN_HEAD.finditer(text):
        length = IBAN_LENGTHS.get(head[1])
        tail = length and _IBAN_TAILS[length].match(text, head.end())
        if tail and mod97((head[0] + tail[0]).replace(" ", "")):
            yield Span(head.start(), tail.end(), "iban", False)


def _secrets(text: str) -> Iterator[Span]:
    """Long hexadecimal numbers; only their context tells keys from checksums."""
    for m in _HEX.finditer(text):
        if not m[0].isdigit() and not m[0].isalpha():
            yield Span(*m.span(), "secret", False)
    for m in _KEY_ID.finditer(text):
        yield Span(*m.span(), "key_id", False)


FINDERS: list[Callable[[str], Iterator[Span]]] = [_emails, _ips, _cards, _phones, _ibans, _secrets]


def score(text: str, span: Span) -> float:
    """How sure a span is, from 0 to 1: its kind's score, moved by words shortly before it."""
    before = text[max(0, span.start - CONTEXT):span.start]
    more, less = _HINTS[span.kind]
    return min(1.0, max(0.0, SCORES[span.kind] + 0.3 * bool(more.search(before)) - 0.3 * bool(less and less.search(before))))


def find_spans(text: str) -> list[tuple[Span, float]]:
    """All spans of a text with their scores, by start and then in the order of ``KINDS``."""
    found = [(span, score(text, span)) for find in FINDERS for span in find(text)]
    return sorted(((s, x) for s, x in found if s.plain or x >= MIN_SCORE), key=lambda f: (f[0].start, KINDS.index(f[0].kind)))


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, end = [], 0
    for span in spans:
        if span.start >= end:
            parts += [text[end:span.start], f"<{span.kind}>"]
        end = max(end, span.end)
    return "".join([*parts, text[end:]])


def find_personal_data(docs: DataFrame, masked: bool = False) -> DataFrame:
    """Per document: doc_id and spans, an array of (kind, start, end, score, plain).

    ``masked`` adds the text with its spans replaced. Whole texts are searched, one at a time,
    so a task's memory is bounded by its longest text. A null text counts as empty and has no
    spans; every row is searched for itself, so repeated rows and null ids stay; other columns
    are ignored.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("plain", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, texts = [], []
            for value in batch.column("text"):
                text = value.as_py()
                found = find_spans(text)
                spans.append([{"kind": s.kind, "start": s.start, "end": s.end, "score": x, "plain": s.plain} for s, x in found])
                if masked:
                    texts.append(mask(text, [s for s, _ in found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, pa.list_(kind)), *([pa.array(texts, pa.string())] if masked else [])],
                names=["doc_id", "spans", *(["text"] if masked else [])])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_kind}, spans array<struct<kind: string, start: int, end: int, score: double, plain: boolean>>"
                           + (", text string" if masked else ""))


def span_list(spans: str) -> str:
    """SQL for the spans of an array as text: kind:start:end, joined by commas."""
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

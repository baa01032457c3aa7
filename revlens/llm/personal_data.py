"""Personal data in texts: patterns propose spans, checksums and context words decide.

Four kinds are taken on their form and checksum alone: email addresses, IP addresses,
payment card numbers (Luhn) and international phone numbers. Further kinds start from a
score for their form, which a checksum (mod 97 for bank accounts) or a telling word nearby
raises; they are reported from ``THRESHOLD`` on and never displace one of the four.

Each text is read once, whole, and every pattern runs in time proportional to its length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import map_batches, table

THRESHOLD = 0.6
#: Characters before and after a span in which a context word counts.
CONTEXT = 40


class Span(NamedTuple):
    kind: str
    start: int
    end: int


_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
# A match that could begin inside a run of digits would also begin at its start.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def luhn(digits: str) -> bool:
    """Whether a payment card number's check digit is right."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number's check digits are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Only the characters around an @ can belong to an address.
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[Span]:
    """Email, IP, card and phone spans by start, then by kind in this order."""
    found = [Span("email", *s) for s in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append(Span("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = _digits(m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(Span("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                found.append(Span("phone", *m.span()))
    return sorted(found, key=lambda s: s.start)  # stable: equal starts stay in the order above


@dataclass(frozen=True)
class Rule:
    """A kind that needs more than its form. ``check`` returns the confirmed length, 0 for none."""

    kind: str
    pattern: re.Pattern[str]
    score: float
    context: re.Pattern[str]
    context_score: float
    check: Callable[[str], int] = len


def _account_length(text: str) -> int:
    # In the spaced form a capitalised word may follow the number: try without the last groups.
    while len(text) >= 15:
        if mod97(text.replace(" ", "")):
            return len(text)
        text = text.rpartition(" ")[0]
    return 0


RULES = (
    Rule(
        "bank_account",
        re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])"),
        0.8,
        re.compile(r"\b(?:iban|account|konto|compte|cuenta)\b", re.I),
        0.2,
        _account_length,
    ),
    Rule(
        "national_phone",
        re.compile(r"(?<![0-9+.-])(?:\([0-9]{2,5}\) ?|0?[0-9]{2,4}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9.-]*[0-9])"),
        0.3,
        re.compile(r"\b(?:phone|tel|telephone|mobile|cell|call|fax|telefon|téléphone|teléfono)\b", re.I),
        0.4,
    ),
    Rule(
        "social_security",
        re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"),
        0.4,
        re.compile(r"\b(?:ssn|social security)\b", re.I),
        0.5,
    ),
)


def all_spans(text: str, base: list[Span]) -> list[Span]:
    """``base`` and the spans that ``RULES`` confirm outside of it, by start."""
    if not _DIGIT.search(text):
        return base
    found = list(base)
    for rule in RULES:
        for m in rule.pattern.finditer(text):
            length = rule.check(m[0])
            start, end = m.start(), m.start() + length
            near = text[max(0, start - CONTEXT) : start] + " " + text[end : end + CONTEXT]
            score = rule.score + (rule.context_score if rule.context.search(near) else 0)
            if length and score >= THRESHOLD and not any(s.start < end and start < s.end for s in found):
                found.append(Span(rule.kind, start, end))
    return sorted(found, key=lambda s: s.start)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, base, spans)`` per row, both lists as ``kind:start:end`` joined by commas.

    Positions count code points, the end excluded. A null text is empty. Each row is judged
    on its own: repeated rows and null ids give as many rows. Other columns are ignored.
    """

    def scan(batch: dict[str, list]) -> dict[str, list]:
        texts = [t or "" for t in batch["text"]]
        base = [base_spans(t) for t in texts]
        return {
            "id": batch["id"],
            "base": [_listed(b) for b in base],
            "spans": [_listed(all_spans(t, b)) for t, b in zip(texts, base)],
        }

    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(named, "id long, base string, spans string", scan)


def masked(text: str | None) -> str | None:
    """The text with every span replaced by its kind, as in ``[EMAIL]``."""
    if text is None:
        return None
    parts, done = [], 0
    for span in all_spans(text, base_spans(text)):
        if span.start >= done:
            parts += [text[done : span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data masked in the text; null stays null, all else as it was."""
    return map_batches(docs, docs.schema, lambda b: b | {text_col: [masked(t) for t in b[text_col]]})


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts and a digest of the four plain kinds, all spans."""
    found = personal_data(table(spark, folder, "documents"))
    counts = [
        F.size(F.filter(F.split("base", ","), lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    ]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2("base", 256).alias("base_sha256"), "spans")

"""Personal data spans. All addresses, numbers and accounts here are made up for the test."""

import re
import time

import pytest

from revlens.llm import personal_data as pd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _slow(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(part) <= 255 for part in m[0].split("."))
                or kind == "card" and 12 <= len(digits) <= 19 and pd.luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15
            ):
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: s[1])


@pytest.mark.parametrize(
    "text",
    ["", "a@b.c", "@@a@b.c.d@e.f", "a@b@c.de", "x a@b. y@z", "1.2.3.4.5.6.7.8", "300.1.1.1 001.2.3.255", "4111 1111-1111 1111",
     "4111111111111112", "+1 (917) 555-2670, +12", "é 4111111111111111é a.b+c%@x-y.co.uk.", "+4111111111111111", "1.2.3.4@x.yz"],
)
def test_plain_kinds_as_their_patterns_say(text):
    assert [tuple(s) for s in pd.base_spans(text)] == _slow(text)


def test_generated_texts():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=400, deadline=None)
    @given(st.text("a.@+-1 5(0%é", max_size=40))
    def same(text):
        assert [tuple(s) for s in pd.base_spans(text)] == _slow(text)

    same()


def test_checksums_and_context_add_spans():
    kinds = lambda text: [(s.kind, text[s.start : s.end]) for s in pd.all_spans(text, pd.base_spans(text))]
    assert kinds("pay to DE89 3704 0044 0532 0130 00 NOW") == [("bank_account", "DE89 3704 0044 0532 0130 00")]
    assert kinds("pay to DE88370400440532013000") == []
    assert kinds("phone: (917) 555-2670") == [("national_phone", "(917) 555-2670")]
    assert kinds("order (917) 555-2670") == []


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a." * 150_000 + "@", "+1" * 150_000, "1." * 150_000, "@" * 300_000):
        started = time.process_time()
        pd.all_spans(text, pd.base_spans(text))
        assert time.process_time() - started < 10


def test_rows_and_masking(spark):
    docs = spark.createDataFrame([(1, "mail a@b.cd now", "x"), (1, None, None), (None, "", "y")], "doc_id long, text string, spans string")
    got = sorted((tuple(r) for r in pd.personal_data(docs).collect()), key=str)
    assert got == [(1, "", ""), (1, "email:5:11", "email:5:11"), (None, "", "")]
    masked = pd.mask_personal_data(docs)
    assert masked.schema == docs.schema
    assert sorted((tuple(r) for r in masked.collect()), key=str) == [(1, "mail [EMAIL] now", "x"), (1, None, None), (None, "", "y")]

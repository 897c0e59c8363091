"""All identifiers here are made up for the tests."""

import re

from tokenferry.llm.personal_data import personal_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def _luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _by_hand(text):
    spans = []
    for number, (kind, form) in enumerate(PLAIN.items()):
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) < 256 for p in m[0].split(".") if kind == "ip"),
                "card": 12 <= len(digits) <= 19 and _luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if good[kind]:
                spans.append((m.start(), number, kind, m.end()))
    return sorted(spans)


def _spans(frame, plain=True):
    return [(r["doc_id"], [tuple(s)[:4] for s in r["spans"] if s["plain"] == plain]) for r in personal_spans(frame).collect()]


def test_plain_forms_against_search_by_hand(frame):
    texts = [
        "a@b.c_d@e.f..g@h.i.@x.y a@b @c.d é🙂x%y@z-1.example;",
        "1.2.3.4.5.6.7.8 0255.1.1.1 256.1.1.1 1.2.3 99.1.2.3",
        "4111 1111 1111 1111 4111-1111-1111-1112 0000000000000000 12 34",
        "+49 (0171) 234-5678, +1 2, +1234567890123456 +1 555 0100 4111111111111111",
        "🙂 漢字 +1 (555) 555-0100\n+1 (555) 555-0101 x@y.z",
        "a" * 200_000 + "@x.example " + "1 " * 50_000 + "1.1.1.1 " * 3000,
        "",
    ]
    assert dict(_spans(frame(texts))) == {i: _by_hand(t) for i, t in enumerate(texts)}


def test_words_around_known_numbers_lead_to_others(frame):
    known = [f"Please call me at +1 (555) 555-01{i:02} today" for i in range(12)]
    mixed = [f"order of {x} items" for x in ("a@b.example", "1.2.3.4", "+1 555 555 0100", "4111111111111111", "c@d.example", "9.9.9.9")]
    others = ["Please call me at 0171 2345678 today", "order of 5550123456 items", "It says 0171 2345678 here", "call me at 12345678x"]
    got = dict(_spans(frame(known + mixed + others), plain=False))
    assert {i: s for i, s in got.items() if s} == {18: [(18, 3, "phone", 30)], 20: [(8, 3, "phone", 20)]}


def test_odd_rows(spark, odd_texts, no_texts):
    assert personal_spans(no_texts).count() == 0
    assert [s for _, s in _spans(odd_texts)] == [[]] * odd_texts.count()
    rows = [(None, "x@y.example"), (None, "é x@y.example"), (1, "x@y.example"), (1, "x@y.example"), (2, None)]
    got = _spans(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, `a.b` int"))
    assert sorted(map(str, got)) == sorted(str((i, _by_hand(t or ""))) for i, t in rows)

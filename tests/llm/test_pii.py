import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from rillflow.llm import pii

#: The formats as plain patterns.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def plain(text):
    return [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if passes(k, m[0])]


PARTS = ["a", "x.y", "@", "b@c.de", ".", "-", " ", "1", "25", "255.", "1.2.3.4", "+49 (30) 1234-567", "4111 1111 1111 1111", "é"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_formats_equal_plain_patterns(text):
    assert pii.known_formats(text) == plain(text)


def test_long_runs_take_linear_time():
    assert pii.known_formats("a" * 1_000_000 + " " + "1" * 1_000_000) == []


def test_contexts_find_identifiers_without_a_known_format(documents):
    # Personal data made up for the test.
    rows = [(i, f"Please write me at person{i}@mail.example or stay.") for i in range(12)]
    rows += [(100 + i, f"Please write me at handle_{i}77 some day.") for i in range(4)]
    rows += [(200, "The part number was AB-12345 here."), (201, None), (202, ""), (None, "me at xyz_99x"), (100, "write me at handle_077")]
    found = pii.find_personal_data(documents(rows, known="clash", new="clash")).collect()
    assert {(r.known, r.new) for r in found} == {("clash", "clash")}
    kinds = sorted((str(r.doc_id), [s.kind for s in r.personal]) for r in found)
    expected = [(str(i), ["email"]) for i in range(12)] + [(str(100 + i), ["identifier"]) for i in range(4)]
    expected += [("200", []), ("201", []), ("202", []), ("None", ["identifier"]), ("100", ["identifier"])]
    assert kinds == sorted(expected)
    assert pii.find_personal_data(documents([])).count() == 0


def test_hidden_identifiers_are_found_again(documents):
    # Personal data made up for the test. Every other address is hidden: written as a bare handle.
    sentences = ["Just write me at {}.", "{} is my address.", "Our order {} came with part AB-{}77 today.", "Ask {} for more, said no. {}"]
    rows, hidden = [], set()
    for i in range(400):
        kind = i % 4
        who = f"person{i}@mail.example" if i // 4 % 2 else f"person_{i}"
        rows.append((i, sentences[kind].format(f"X-{i}00" if kind == 2 else who, i)))
        if i // 4 % 2 == 0 and kind != 2:
            hidden.add(i)
    found = {r.doc_id for r in pii.find_personal_data(documents(rows)).collect() if any(s.kind == "identifier" for s in r.personal)}
    assert len(found & hidden) >= 0.9 * len(hidden) and not found - hidden


def test_report_over_tables(spark, tables):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/sf0.01/documents.parquet").collect()}
    for row in pii.personal_data_report(spark, f"{tables}/sf0.01").collect():
        expected = [f"{k}:{a}:{b}" for k, a, b in plain(docs[row.doc_id])]
        assert row.spans.split(",")[: len(expected)] == (expected or [row.spans.split(",")[0]][: len(expected)])
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        for kind in PLAIN:
            assert row[f"n_{kind}"] == sum(e.startswith(kind) for e in expected)


def test_long_identifiers_and_far_contexts_count():
    # Made up for the test.
    long = "x" * 50 + "_" + "7" * 60
    text = "write" + " " * 500 + "me" + "." * 400 + " at " + long
    (found,) = pii.mentions(text, [])
    assert (found["pattern"], found["value"]) == ("me at _", long)
    patterns = [m["pattern"] for m in pii.mentions(long + "." * 400 + " Is" + " " * 500 + "mine", [])]
    assert patterns == ["_ is mine"]
    assert pii.mentions("a" * 1_000_000 + "=" + "b=" * 300_000, []) == []

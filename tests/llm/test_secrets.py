import re

from rillflow.llm import secrets

#: Credentials made up for the test.
KEY = "AKIA" + "Q7" * 9
TEXTS = [
    f'Password = "abc123xyz" and {KEY}; é token:short token: longer-one',
    "0" * 30 + "g" + "a" * 23 + " api_key==abcdef",
    "-----BEGIN RSA PRIVATE KEY-----",
    None,
    "",
    "nothing here " * 10000,
    f"ſecret=abcdefg {KEY}",
]


def plain(text):
    """Leftmost matches of each kind, the short ones dropped, without any shortcut."""
    found = []
    kinds = [
        (r"([pP][aA][sS][sS][wW][oO][rR][dD]|passwd|[sS]ecret|[tT]oken|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6),
        (r"(AKIA[A-Z0-9]+)", 20),
        (r"([0-9a-f]+)", 24),
    ]
    for order, (pattern, least) in enumerate(kinds):
        for m in re.finditer(pattern, text or ""):
            if len(m[m.lastindex]) >= least:
                found.append((m.start(), order, m.end()))
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


def spans(row, base=True):
    return [(s.kind, s.start, s.end) for s in row.secrets if not base or s.kind in ("assign", "access", "hex")]


def test_finds_what_plain_patterns_find(documents, scratch):
    found = secrets.scan_secrets(documents(list(enumerate(TEXTS)), secrets="clash"), scratch).collect()
    assert {r.doc_id: spans(r) for r in found} == {i: plain(t) for i, t in enumerate(TEXTS)}
    assert any(s[0] == "private_key" for r in found for s in spans(r, base=False))


def test_each_content_is_scanned_once(spark, documents, scratch):
    copies = documents([(1, TEXTS[0]), (2, TEXTS[0]), (None, TEXTS[0]), (3, None), (4, "")])
    found = secrets.scan_secrets(copies, scratch).collect()
    assert sorted(len(r.secrets) for r in found) == [0, 0, 3, 3, 3]
    ledger = spark.read.parquet(scratch)
    assert ledger.count() == 2
    more = documents([(5, TEXTS[0]), (6, TEXTS[1])])
    assert {r.doc_id: spans(r) for r in secrets.scan_secrets(more, scratch).collect()} == {5: plain(TEXTS[0]), 6: plain(TEXTS[1])}
    assert spark.read.parquet(scratch).count() == 3


def test_new_rules_scan_again(spark, documents, scratch, monkeypatch):
    docs = documents([(1, "badge 12345678")])
    assert secrets.scan_secrets(docs, scratch).first().secrets == []
    monkeypatch.setitem(secrets.RULES, "access", (r"(AKIA[0-9]+)", 4))
    secrets.scan_secrets(docs, scratch).collect()
    assert spark.read.parquet(scratch).count() == 2


def test_masking_and_empty_tables(documents, scratch):
    docs = documents([(1, TEXTS[0]), (2, None), (3, "clean")])
    texts = {r.doc_id: r.text for r in secrets.without_secrets(docs, scratch).collect()}
    assert texts == {1: '<assign>" and <access>; é token:short <assign>', 2: None, 3: "clean"}
    assert secrets.scan_secrets(documents([]), scratch).count() == 0


def test_no_part_of_a_private_key_is_left(documents, scratch):
    # Key material made up for the test.
    lines = [f"{n}Qx+/aZ" * 8 for n in range(5)] + ["Zm9v+w=="]
    head, tail = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    info = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00AA", ""]
    whole = ["\n".join([head, *lines, tail]), "\r\n".join([head, *info, *lines, tail]), "\\n".join([head, *lines, tail])]
    whole += ["\n    ".join([head, *lines, tail]), " ".join([head, *lines, tail]), "\n".join([head, *info, *lines])]
    whole += ["\\n".join([head, *lines]), "\n".join([head, *lines[:2], lines[2][:5]]), head]
    whole += ["\n".join([head, *lines, tail]).replace("RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK")]
    texts = [f'before "{key}"\nand after' for key in whole] + [f"{whole[0]}\n{whole[5]}\n\n{whole[0]}"]
    masked = secrets.without_secrets(documents(list(enumerate(texts))), scratch).collect()
    expected = ['before "<private_key>"\nand after'] * len(whole) + ["<private_key>\n<private_key>\n\n<private_key>"]
    assert [r.text for r in sorted(masked, key=lambda r: r.doc_id)] == expected


def test_many_headings_take_linear_time():
    assert len(secrets.find_secrets("-----BEGIN PRIVATE KEY----- - " * 50_000)) == 50_000


def test_a_content_added_twice_to_the_ledger_repeats_no_row(spark, documents, scratch):
    docs = documents([(1, TEXTS[0]), (2, TEXTS[1])])
    secrets.scan_secrets(docs, scratch).collect()
    spark.createDataFrame(spark.read.parquet(scratch).collect(), secrets._LEDGER).write.mode("append").parquet(scratch)
    found = secrets.scan_secrets(docs, scratch).collect()
    assert {r.doc_id: spans(r) for r in found} == {1: plain(TEXTS[0]), 2: plain(TEXTS[1])} and len(found) == 2


def test_masking_keeps_a_column_named_secrets(documents, scratch):
    row = secrets.without_secrets(documents([(1, TEXTS[0])], secrets="mine"), scratch).first()
    assert row.secrets == "mine" and row.text.startswith("<assign>")


def test_report_over_tables(spark, tables):
    import hashlib

    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/sf0.01/documents.parquet").collect()}
    rows = secrets.secrets_report(spark, f"{tables}/sf0.01").collect()
    assert len(rows) == len(docs)
    for row in rows:
        base = plain(docs[row.doc_id])
        count = lambda kind: sum(k == kind for k, _, _ in base)
        assert (row.n_assign, row.n_access, row.n_hex) == (count("assign"), count("access"), count("hex"))
        assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in base).encode()).hexdigest()

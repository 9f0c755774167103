import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rillflow.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="no tokenizer files here")

#: Texts made up for the test.
TEXTS = [
    "It's a small step; we'll   see.\n\n  Done ",
    "",
    None,
    "naïve café 東京 🙂🙃 ՘ \x00\x1f",
    "before<|endoftext|>after <|endoftext|><|endoftext|>",
    "a" * 5000 + " " + "-=" * 3000,
    "the other there then theme them " * 900,
    "the other there then theme them " * 900,
    "\t   　x  y",
]


@pytest.fixture(scope="module")
def codecs():
    with open(PATH) as f:
        return bpe.Codec(f.read()), Tokenizer.from_file(PATH)


PARTS = st.sampled_from(["th", "e", "ing", " ", "  ", "'s", "é", "語", "12", "...", "\n", "<|endoftext|>", "aa", "a"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(PARTS, st.text(max_size=4))).map("".join))
def test_encodes_as_the_library(codecs, text):
    codec, library = codecs
    ids = library.encode(text, add_special_tokens=False).ids
    assert memoryview(codec.encode([text])[0]).cast("i").tolist() == ids
    assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_segments_do_not_change_the_result(codecs, monkeypatch):
    monkeypatch.setattr(bpe, "_SEGMENT", 50)
    codec, library = codecs
    for text in filter(None, TEXTS):
        ids = library.encode(text, add_special_tokens=False).ids
        assert memoryview(codec.encode([text])[0]).cast("i").tolist() == ids


def test_tables(spark, documents, codecs):
    docs = documents(list(enumerate(TEXTS)), ids="clash")
    rows = sorted(bpe.decode(bpe.encode(docs, PATH), PATH).collect())
    assert [r.decoded for r in rows] == [t or "" for t in TEXTS]
    assert [r.ids for r in rows] == [codecs[1].encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert bpe.decode(bpe.encode(documents([]), PATH), PATH).count() == 0


def test_digests(spark, tables, codecs):
    rows = {r.doc_id: r for r in bpe.round_trip_digests(spark, f"{tables}/sf0.001", PATH).collect()}
    for doc in spark.read.parquet(f"{tables}/sf0.001/documents.parquet").collect():
        ids = codecs[1].encode(doc.text, add_special_tokens=False).ids
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        row = rows[doc.doc_id]
        assert (row.n_tokens, row.ids_sha256) == (len(ids), digest(",".join(map(str, ids))))
        assert row.decoded_sha256 == digest(doc.text)

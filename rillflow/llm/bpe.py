"""Byte-level BPE encoding through a trie of words, and decoding.

The encoding of a word is known once the last token of each of its prefixes is: following
last tokens back from the end gives them all. Distinct words are put into a trie and walked
depth first, so prefixes that words share are encoded once. A token can end a prefix if it
ends it literally and no merge would reach across its left edge.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillflow.llm.columns import add_columns
from rillflow.sources.tables import read_table

#: How byte-level BPE cuts text before merging: contractions, words, numbers, other marks and
#: white space, each with at most one leading space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A single space between two other characters always begins a piece.
_CUT = regex.compile(r"(?<=\S) (?=\S)")
_BEYOND_LATIN = re.compile("[\u0530-\U0010FFFF]")
_SEGMENT = 1 << 20
_WORDS_KEPT = 250_000


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes: themselves if printable, else from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def depth_first(words: Iterable[str]) -> Iterator[tuple[str, bytes, int]]:
    """The trie of distinct words, walked depth first: each word, its bytes, and how many of them
    lie on the path of the word before.

    In sorted order a word comes right after those it shares most with, so the sorted words with
    their shared lengths are the whole trie, without an object for each node.
    """
    before = b""
    for word in sorted(words):
        path = word.encode()
        least = min(len(before), len(path))
        differ = int.from_bytes(before[:least]) ^ int.from_bytes(path[:least])
        yield word, path, least - (differ.bit_length() + 7) // 8
        before = path


class Vocabulary:
    """The tokens of a byte-level BPE tokenizer, from its JSON definition. Enough to decode."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("only byte-level BPE tokenizers are supported")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        self.bytes = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


class Codec(Vocabulary):
    """A vocabulary with its merges, which encoding needs."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        model, letters = json.loads(definition)["model"], _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        self.ids = {raw(token): i for token, i in model["vocab"].items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            pair = self.ids[raw(a)], self.ids[raw(b)]
            self.merges[pair] = rank
            self.halves.setdefault(self.ids[raw(a + b)], pair)
        by_end = defaultdict(set)
        for token in self.ids:
            by_end[token[-4:]].add(len(token))
        self.lengths = {end: sorted(sizes, reverse=True) for end, sizes in by_end.items()}
        self.endings: dict[bytes, tuple[list[int], list[tuple[int, int]]]] = {}
        self.widths = {i: len(token) for token, i in self.ids.items()}
        self.borders: dict[tuple[int, int], bool] = {}
        self.encoded: dict[str, bytes] = {}
        self.forget()
        self.markers = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.library = Tokenizer.from_str(definition).pre_tokenizer
        # Letters newer than the tokenizer library may be cut differently: it cuts those texts.
        every = "".join(map(chr, [*range(0x0530, 0xD800), *range(0xE000, 0x110000)]))
        self.recent = {c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn"}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at one end of a token while it is merged: each part, and the merge that ends it."""
        parts, until = [], float("inf")
        while True:
            parts.append((token, until))
            if token not in self.halves:
                return parts
            until = self.merges[self.halves[token]]
            token = self.halves[token][side]

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins the end of one token to the start of the next."""
        known = self.borders.get((left, right))
        if known is None:
            if len(self.borders) > _WORDS_KEPT:
                self.borders.clear()
            starts = self._edge(right, 0)
            # Of equal merges the leftmost goes first.
            known = self.borders[left, right] = not any(
                (rank := self.merges.get((a, b))) is not None and rank < a_until and rank <= b_until
                for a, a_until in self._edge(left, 1)
                for b, b_until in starts
            )
        return known

    def _endings(self, tail: bytes) -> tuple[list[int], list[tuple[int, int]]]:
        """Sizes of longer tokens that may end in these four bytes, and the tokens among their ends."""
        longer = [n for n in self.lengths.get(tail, ()) if n > 4]
        return longer, [(n, self.ids[tail[-n:]]) for n in range(len(tail), 0, -1) if tail[-n:] in self.ids]

    def _last_token(self, path: bytes, last: list[int | None], end: int) -> int:
        """The last token of the path's first ``end`` bytes; settles earlier ends where it needs them."""
        tail = path[end - 4 if end > 4 else 0 : end]
        known = self.endings.get(tail)
        if known is None:
            known = self.endings[tail] = self._endings(tail)
        for size in known[0]:
            if size <= end and (token := self.ids.get(path[end - size : end])) is not None:
                if size == end or self._follows(path, last, end - size, token):
                    last[end] = token
                    return token
        for size, token in known[1]:
            if size == end or self._follows(path, last, end - size, token):
                last[end] = token
                return token
        raise ValueError("the vocabulary lacks single bytes")

    def _follows(self, path: bytes, last: list[int | None], at: int, token: int) -> bool:
        before = last[at]
        if before is None:
            before = self._last_token(path, last, at)
        apart = self.borders.get((before, token))
        return self.stays_apart(before, token) if apart is None else apart

    def walk(self, words: Iterable[str]) -> Iterator[tuple[str, array]]:
        """Distinct words with their tokens; what words share at the start is settled once."""
        last = [-1]  # last[n]: the last token of the path's first n bytes, None if not needed so far
        widths = self.widths
        for word, path, shared in depth_first(words):
            end = len(path)
            last[shared + 1 :] = [None] * (end - shared)
            for early in range(shared + 1, end - 64):  # all but the last ones, so recursion stays flat
                if last[early] is None:
                    self._last_token(path, last, early)
            tokens = array("i")
            while end:
                token = last[end]
                if token is None:
                    token = self._last_token(path, last, end)
                tokens.append(token)
                end -= widths[token]
            tokens.reverse()
            yield word, tokens

    def pieces(self, text: str) -> Iterator[list[str]]:
        """The pieces of a text, some at a time; a marker is a piece of its own."""
        at = 0
        for marker in self.markers.finditer(text):
            yield from self._between(text[at : marker.start()])
            yield [marker[0]]
            at = marker.end()
        yield from self._between(text[at:] if at else text)

    def _between(self, text: str) -> Iterator[list[str]]:
        if _BEYOND_LATIN.search(text) and not self.recent.isdisjoint(text):
            yield [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]
            return
        start = 0
        while start < len(text):
            cut = _CUT.search(text, start + _SEGMENT) if len(text) - start > _SEGMENT else None
            stop = cut.start() if cut else len(text)
            yield PIECES.findall(text[start:stop])
            start = stop

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode the pieces not met before."""
        for word, tokens in self.walk(set(pieces).difference(self.encoded)):
            self.encoded[word] = tokens.tobytes()

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The token ids of each text, as the bytes of 32-bit integers."""
        if len(self.encoded) > _WORDS_KEPT:
            self.forget()
        if len(texts) == 1:  # possibly a long one: a segment at a time
            return [b"".join(map(self._learned, self.pieces(texts[0])))]
        cut = [list(chain.from_iterable(self.pieces(text))) for text in texts]
        self.learn(chain.from_iterable(cut))
        return [b"".join(map(self.encoded.__getitem__, pieces)) for pieces in cut]

    def _learned(self, pieces: list[str]) -> bytes:
        self.learn(pieces)
        return b"".join(map(self.encoded.__getitem__, pieces))

    def forget(self) -> None:
        """Drop the encodings kept from earlier texts."""
        self.encoded = {marker: np.int32(i).tobytes() for marker, i in self.special.items()}
        self.endings.clear()


@lru_cache(maxsize=1)
def _built(kind: type[Vocabulary], definition: str) -> Vocabulary:
    """A vocabulary, built once for each Python worker."""
    return kind(definition)


def _encoder(definition: Broadcast) -> Callable[[pa.Array], list]:
    def compute(texts: pa.Array) -> list:
        codec = _built(Codec, definition.value)
        ids = codec.encode(texts.fill_null("").to_pylist())
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(ids), np.int32))]

    return compute


def _definition(spark: SparkSession, tokenizer: str | None) -> Broadcast:
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, tokenizer: str | None = None, *, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of every whole text.

    ``tokenizer`` is the path of a byte-level BPE definition (JSON; by default the 50k one in
    the folder ``TOKENIZER_DIR``), read once here and sent to the tasks. Markers such as an end-of-text token are found in the text. A null or empty
    text has no ids.
    """
    return add_columns(docs, "ids array<int>", _encoder(_definition(docs.sparkSession, tokenizer)), text)


def decode(tokens: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of the column ``ids``; bytes that form no character become U+FFFD.

    Null ids give an empty text.
    """
    definition = _definition(tokens.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def to_text(ids: pa.Array) -> pa.Array:
        codec = _built(Vocabulary, definition.value)
        flat, ends = ids.flatten().to_numpy(), np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
        return pa.array([codec.decode(flat[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())

    return tokens.withColumn("decoded", to_text("ids"))


def round_trip_digests(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = decode(encode(docs, tokenizer), tokenizer)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

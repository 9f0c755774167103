"""Find personal data: known formats, and identifiers that appear in the same contexts.

E-mail addresses, IP addresses, card and phone numbers are found by their format. They seed a
bootstrap: the words before and those after them are patterns, other identifier-like words in the
same patterns are candidates, and patterns and candidates score each other in rounds. What
good patterns extract is reported as ``identifier``.
"""

from __future__ import annotations

import re
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.columns import add_columns
from rillflow.session import saved
from rillflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
_SPANS = "array<struct<kind:string,start:int,end:int>>"
_MENTIONS = "array<struct<pattern:string,value:string,seed:boolean,start:int,end:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A word that holds a digit and at least five letters, digits or joining marks.
_IDENTIFIER = re.compile(r"(?<![^\s(\"'<=:])(?=[A-Za-z_./#@-]*+\d)[A-Za-z0-9][A-Za-z0-9_./#@-]{3,}[A-Za-z0-9](?![^\s.,;:!?)\"'>])")
_CONTEXT = re.compile(r"\w+")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def known_formats(text: str) -> list[tuple[str, int, int]]:
    """Formatted personal data as (kind, start, end), by kind and position."""
    found, done = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            done = m.end()
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0]) if m.end() - m.start() >= 13 else ""
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _words_before(text: str, end: int) -> list[str]:
    """The two words before a place, or fewer at the start of the text."""
    size = 80
    while True:
        found = _CONTEXT.findall(text, max(0, end - size), end)
        if len(found) > 2 or size >= end:  # the first one may be cut
            return found[-2:]
        size *= 4


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The two words before a span, and the two after it, with ``_`` in its place."""
    before = _words_before(text, start)
    after = [m[0] for m in islice(_CONTEXT.finditer(text, end), 2)]
    pairs = [[*before, "_"], ["_", *after]]
    return [" ".join(words).lower() for words in pairs if len(words) == 3]


def mentions(text: str, known: list[tuple[str, int, int]]) -> list[dict]:
    """Known data and identifier-like words, once for each pattern around them."""
    spans = [(start, end, True) for _, start, end in known]
    covered = sorted(spans)
    at = 0
    for m in _IDENTIFIER.finditer(text):
        while at < len(covered) and covered[at][1] <= m.start():
            at += 1
        if at == len(covered) or covered[at][0] >= m.end():
            spans.append((*m.span(), False))
    result = []
    for start, end, seed in spans:
        for pattern in _patterns(text, start, end):
            result.append({"pattern": pattern, "value": text[start:end], "seed": seed, "start": start, "end": end})
    return result


def _scan(texts: pa.Array) -> list:
    spans, contexts = [], []
    for text in texts.to_pylist():
        known = known_formats(text or "")
        spans.append([{"kind": kind, "start": start, "end": end} for kind, start, end in known])
        contexts.append(mentions(text or "", known))
    return [spans, contexts]


def score_patterns(edges: DataFrame, *, rounds: int = 3, support: int = 3, confidence: float = 0.5) -> DataFrame:
    """Patterns that mostly extract personal data, from the graph of patterns and values.

    ``edges`` has one row for each pair (``pattern``, ``value``) and whether the value is a
    ``seed``. A pattern's score is the mean score of its values; a value's is 1 for a seed,
    else that of its best accepted pattern. A pattern is accepted if at least ``support`` of
    its values are scored and its score reaches ``confidence``.
    """
    accepted = None
    for _ in range(rounds):
        scored = edges.withColumn("score", F.when(F.col("seed"), 1.0))
        if accepted is not None:
            best = edges.join(accepted, "pattern").groupBy("value").agg(F.max("confidence").alias("reached"))
            scored = scored.join(best, "value", "left").withColumn("score", F.coalesce("score", "reached"))
        patterns = scored.groupBy("pattern").agg(
            (F.sum(F.coalesce("score", F.lit(0.0))) / F.count("*")).alias("confidence"), F.count("score").alias("n")
        )
        accepted = saved(
            patterns.where((F.col("n") >= support) & (F.col("confidence") >= confidence)).drop("n"), "pii-patterns"
        )
    return accepted


def find_personal_data(docs: DataFrame, *, text: str = "text", **bootstrap: float) -> DataFrame:
    """Replace the text by ``personal``: kind, start and end (in characters) of all personal data.

    Known formats come first, in the order of ``KINDS``, then ``identifier`` spans found
    through context. A null or empty text has none; repeated rows count once in the scores.
    Only spans and contexts are kept between steps, never whole texts.
    """
    others = [c for c in docs.columns if c.lower() not in (text.lower(), "personal")]
    packed = docs.select(F.struct(F.lit(0), *others).alias("row"), F.col(text).alias("text"))
    found = add_columns(packed, f"known {_SPANS}, mentions {_MENTIONS}", _scan).drop("text")
    found = saved(found.withColumn("number", F.monotonically_increasing_id()), "pii-mentions")
    each = found.select("number", F.inline("mentions"))
    edges = saved(each.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "pii-edges")
    accepted = score_patterns(edges, **bootstrap)
    span = F.struct(F.lit("identifier").alias("kind"), "start", "end")
    new = each.where("NOT seed").join(accepted, "pattern").groupBy("number")
    new = new.agg(F.array_sort(F.collect_set(span)).alias("new"))
    every = F.concat("known", F.coalesce("new", F.array().cast(_SPANS)))
    rows = found.join(new, "number", "left")
    return rows.select(*(F.col("row")[c].alias(c) for c in others), every.alias("personal"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind, positions, and a digest to compare runs by."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_joined(F.filter("personal", lambda s: s["kind"].isin(*KINDS))), 256).alias("base_sha256"),
        _joined(F.col("personal")).alias("spans"),
    )

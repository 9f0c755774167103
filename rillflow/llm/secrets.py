"""Find secrets in every version of every file, scanning each distinct content once.

A ledger remembers, for each content hash and version of the rules, what was found. A run
scans only the contents the ledger lacks under its rules, appends them, and joins the
findings back to every path that holds the content.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.columns import add_columns
from rillflow.session import new_work_dir
from rillflow.sources.tables import read_table

_BREAK = r"(?:[\"'+,;\x20\t]*+(?:[\r\n]|\\+[rn])[\s\"'#>*|]*+)++"
#: A private key from its heading to its END line. If that is missing, to the last line of
#: base64: long lines, then a short one and a checksum. Line breaks may be escaped, as in JSON.
_PRIVATE_KEY = (
    r"(-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----(?:"
    r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:{_BREAK}[A-Za-z-]+:\x20[^\r\n\\]*+)*+(?:(?:{_BREAK}|\x20+)[A-Za-z0-9+/=]{{16,}}+)*+"
    rf"(?:{_BREAK}[A-Za-z0-9+/=]++(?=[\"'\x20\t]*+(?:[\r\n\\]|\Z))){{0,2}}))"
)
#: Kinds of secrets in order of precedence: a pattern and the least length of its last group.
RULES = {
    "assign": (r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
    "private_key": (_PRIVATE_KEY, 1),
}
#: A text without any of these (in lower case) has no match of the rule.
_NEEDED = {
    "assign": ("passw", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "private_key": ("private key",),
}
_BASE = ("assign", "access", "hex")
_FINDINGS = "array<struct<kind:string,start:int,end:int>>"
_LEDGER = f"blob string, rules string, findings {_FINDINGS}"


def rules_version() -> str:
    """Changes whenever a rule does."""
    return hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]


def find_secrets(text: str) -> list[dict]:
    """Matches of all rules by position; per rule leftmost, not overlapping, too short ones dropped."""
    lower, found = text.lower(), []
    for order, (kind, (pattern, least)) in enumerate(RULES.items()):
        if kind not in _NEEDED or any(word in lower for word in _NEEDED[kind]):
            for m in re.finditer(pattern, text):
                if len(m[m.lastindex]) >= least:
                    found.append((m.start(), order, kind, m.end()))
    return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]


def _scan(texts: pa.Array) -> list:
    return [[find_secrets(text) for text in texts.to_pylist()]]


def update_ledger(contents: DataFrame, ledger: str) -> DataFrame:
    """Scan the contents (``blob``, ``text``) that ``ledger`` lacks under the current rules.

    ``ledger`` is a folder on shared storage, made on first use. A scan that fails adds
    nothing, and the next run scans what is missing. Returns the ledger under these rules, with
    one row for each content, even if runs at the same time have added it twice.
    """
    spark, version = contents.sparkSession, rules_version()
    spark.createDataFrame([], _LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(_LEDGER).parquet(ledger).where(F.col("rules") == version)
    # Copies are dropped before the shuffle, so a content that many paths hold costs no more.
    unseen = contents.dropDuplicates(["blob"]).join(known.select("blob"), "blob", "left_anti")
    scanned = add_columns(unseen, f"findings {_FINDINGS}", _scan)
    scanned.select("blob", F.lit(version).alias("rules"), "findings").write.mode("append").parquet(ledger)
    return spark.read.schema(_LEDGER).parquet(ledger).where(F.col("rules") == version).dropDuplicates(["blob"])


def scan_secrets(docs: DataFrame, ledger: str, *, text: str = "text") -> DataFrame:
    """Add ``secrets`` (kind, start and end in characters) to every row of ``docs``.

    A null text counts as empty and has no secrets; repeated rows get the same findings. A
    column named ``secrets`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    blob = F.sha2(body, 256)
    found = update_ledger(docs.select(blob.alias("blob"), body.alias("text")), ledger)
    found = found.where(F.size("findings") > 0).select(F.col("blob").alias("_blob"), "findings")
    kept = [c for c in docs.columns if c.lower() != "secrets"]
    rows = docs.select(F.struct(*kept).alias("_row"), blob.alias("_blob")).join(found, "_blob", "left")
    none = F.array().cast(_FINDINGS)
    return rows.select("_row.*", F.coalesce("findings", none).alias("secrets"))


def without_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """``docs`` with every secret in ``text`` masked by its kind; all other columns stay."""
    found = scan_secrets(docs.select(F.struct(*docs.columns).alias("row"), "text"), ledger)
    masked = F.aggregate(
        F.array_sort("secrets", lambda a, b: b["end"] - a["end"]),
        F.struct(F.col("text").alias("text"), F.lit(2**31 - 1).alias("from")),
        # From the end to the start, so that positions stay right; of overlapping ones the last to end.
        lambda done, s: F.when(s["end"] > done["from"], done).otherwise(
            F.struct(
                F.concat(
                    F.substring(done["text"], F.lit(1), s["start"]),
                    F.concat(F.lit("<"), s["kind"], F.lit(">")),
                    F.substring(done["text"], s["end"] + 1, F.length(done["text"])),
                ).alias("text"),
                s["start"].alias("from"),
            )
        ),
        lambda done: done["text"],
    )
    text = F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))
    return found.select(*(text.alias(c) if c.lower() == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def _joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def secrets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts by kind, their positions, and a digest to compare runs by."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs, new_work_dir(spark, "secrets-ledger"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin(*_BASE))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in _BASE),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )

"""Near-duplicate documents through an inverted join of MinHash signatures.

Documents are posted under every (coordinate, value) pair of their signature. Two documents
similar enough agree in at least ``MATCHES`` coordinates, so a document that shares fewer of
its pairs with others has no partner, and the others need to meet only under the rarest of
their pairs: what very many documents share (a common passage) is skipped. Documents that
meet form families. Large families, which weak likeness has chained together, are split by their
members' rarest shingles. Within a family, coordinates are compared first, and pairs that agree
in enough of them are confirmed on their full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rillflow.llm.columns import add_columns
from rillflow.llm.components import connected_components
from rillflow.llm.words import WHITESPACE, Words, chunks, mix, shingle_hashes, split_words
from rillflow.session import saved
from rillflow.sources.tables import read_table

COORDINATES = 32
#: Of two documents with a similarity of 0.8, all but one pair in 100,000 agree in as many.
MATCHES = 15
#: Shingles compared in one task, about; larger families are compared in blocks.
BLOCK_SHINGLES = 1 << 22
#: Families with more shingles are split before any of their members are compared.
SPLIT_SHINGLES = 1 << 18
#: Size of the filter that tells which documents belong to any family.
FILTER_BITS = 1 << 26

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(texts: pa.Array, size: int) -> tuple[Words, np.ndarray]:
    """Every text's set of shingles, and 16 bytes that identify the set."""
    sets = shingle_hashes(split_words(texts, WHITESPACE), size)
    twin = np.zeros((len(texts), 2), np.uint64)
    for column, salt in enumerate((0, 0x5BD1E995)):
        sums = np.zeros(len(sets.hashes) + 1, np.uint64)
        np.cumsum(mix(sets.hashes + np.uint64(salt)), out=sums[1:])
        twin[:, column] = mix(sums[sets.first[1:]] - sums[sets.first[:-1]])
    return sets, twin


def _binary(rows: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(rows).tobytes()
    width = len(data) // max(len(rows), 1)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width or 1), len(rows), [None, pa.py_buffer(data)]).cast(pa.binary())


def signatures(sets: Words) -> np.ndarray:
    """The least value of each of ``COORDINATES`` hashes over every set (0 for an empty set)."""
    some = np.flatnonzero(np.diff(sets.first))
    result = np.zeros((len(sets.first) - 1, COORDINATES), np.uint64)
    if len(some):
        for k, factor in enumerate(_FACTORS):
            result[some, k] = mix(np.minimum.reduceat(sets.hashes * factor, sets.first[some]) + np.uint64(k))
    return result


def _fingerprints(docs: DataFrame, size: int) -> DataFrame:
    def compute(texts: pa.Array) -> list:
        sets, twin = _shingles(texts, size)
        lists = np.arange(len(texts) + 1) * COORDINATES
        values = signatures(sets).astype(np.int64).ravel()
        return [np.diff(sets.first), _binary(twin), pa.ListArray.from_arrays(pa.array(lists, pa.int32()), values)]

    return add_columns(docs, "n_shingles long, twin binary, signature array<long>", compute)


def _families(nodes: DataFrame) -> DataFrame:
    """``node`` and ``root`` of the families of documents that may be similar."""
    postings = nodes.select("node", F.explode("signature").alias("key"))
    shared = postings.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    posted = postings.join(shared, "key")
    # Counted from the most common pair: the last MATCHES - 1 can't be all that two have in common.
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("n"), "key"))
    rare = saved(posted.withColumn("place", place).where(F.col("place") >= MATCHES).select("node", "key"), "rare-pairs")
    first = rare.groupBy("key").agg(F.min("node").alias("first"))
    return connected_components(rare.join(first, "key").select(F.col("node").alias("a"), F.col("first").alias("b")))


def _bit(twin: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(twin[:, :1]).view(">u4")[:, 0] % np.uint32(FILTER_BITS)


def _filter(members: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the members' bits set."""
    start = F.conv(F.hex(F.substring("twin", 1, 4)), 16, 10).cast("long") % FILTER_BITS
    words = members.select(F.floor(start / 32).alias("word"), F.expr("1L").alias("one"), (start % 32).cast("int").alias("at"))
    words = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, at)")).alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 32, np.uint32)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def _sets(docs: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """``members`` with their ``shingles`` and ``coordinates``, computed from the texts again.

    Sets take more room than texts, and most documents have no possible partner: a filter
    leaves out nearly all of those before anything is shuffled.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(_filter(members))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in chunks(batch.column(0)):
                sets, twin = _shingles(texts, size)
                bit = _bit(twin)
                keep = np.flatnonzero((bitmap.value[bit // 32] >> (bit % 32)) & 1)
                rows = [sets.hashes[sets.first[i] : sets.first[i + 1]].tobytes() for i in keep]
                parts = [_binary(twin[keep]), pa.array(rows, pa.binary()), _binary(signatures(sets)[keep])]
                yield pa.RecordBatch.from_arrays(parts, ["twin", "shingles", "coordinates"])

    sets = docs.select("text").mapInArrow(run, "twin binary, shingles binary, coordinates binary")
    return members.join(sets.dropDuplicates(["twin"]), "twin").drop("twin")


def _exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every shingle of every ``node``, with the ``size`` of its set."""
    for batch in batches:
        for node, data in zip(batch.column(0).to_pylist(), batch.column(1)):
            shingles = pa.array(np.frombuffer(data.as_buffer(), np.int64))
            same = [pa.repeat(pa.scalar(x, pa.int64()), len(shingles)) for x in (node, len(shingles))]
            yield pa.RecordBatch.from_arrays([*same, shingles], ["node", "size", "shingle"])


def _split(members: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root`` of smaller families that hold every link between ``members``.

    Similar documents share at least ``percent`` of the larger set, so with all shingles in one
    order, rarest first, they share one of those that come before the last ``percent`` of either
    set. Members that share none of these with others have no partner and are left out.
    """
    shingles = members.select("node", "shingles").mapInArrow(_exploded, "node long, size long, shingle long")
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.coalesce("n", F.lit(1)), "shingle"))
    ranked = shingles.join(shared, "shingle", "left").withColumn("place", place)
    rare = ranked.where(F.col("n").isNotNull() & (100 * (F.col("place") - 1) <= (100 - percent) * F.col("size")))
    rare = saved(rare.select("node", "shingle"), "rare-shingles")
    first = rare.groupBy("shingle").agg(F.min("node").alias("first"))
    return connected_components(rare.join(first, "shingle").select(F.col("node").alias("a"), F.col("first").alias("b")))


def connect(
    first: np.ndarray, hashes: np.ndarray, signature: np.ndarray, label: np.ndarray, percent: int
) -> np.ndarray:
    """Labels of some documents that are equal for those connected by similarity.

    Documents most like the others go first, so that most are connected after few comparisons.
    Pairs with equal labels are connected already and skipped; all others that agree in enough
    coordinates are compared in full.
    """
    agree = np.zeros((len(label), len(label)), np.uint8)
    for column in signature.T:
        agree += column[:, None] == column
    order = np.argsort(-agree.sum(1, dtype=np.int64), kind="stable")
    close = agree >= MATCHES
    _, codes = np.unique(hashes, return_inverse=True)
    sizes, label = np.diff(first), label.copy()
    marked = np.zeros(codes.max(initial=0) + 1, bool)
    for i in order:
        if not (close[i] & (label != label[i])).any():
            continue
        own = codes[first[i] : first[i + 1]]
        marked[own] = True
        common = np.add.reduceat(marked[codes], first[:-1], dtype=np.int64)
        marked[own] = False
        similar = close[i] & (100 * common >= percent * (sizes + sizes[i] - common))
        for j in np.flatnonzero(similar):
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
    return label


def _compare(members: DataFrame, percent: int, *groups: str) -> DataFrame:
    """Ties ``a``, ``b`` of connected members to the smallest, for each family (``root``) in each group."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, family in group.groupby("root", sort=False):
            sets = [np.frombuffer(s, np.uint64) for s in family["shingles"]]
            signature = np.stack([np.frombuffer(s, np.uint64) for s in family["coordinates"]])
            first = np.append(0, np.cumsum([len(s) for s in sets]))
            node = family["node"].to_numpy()
            label = connect(first, np.concatenate(sets), signature, family["label"].to_numpy(), percent)
            least = pd.Series(node).groupby(label).transform("min")
            out.append(pd.DataFrame({"a": node, "b": least})[node != least])
        return pd.concat(out)

    return members.groupBy(*groups).applyInPandas(run, "a long, b long")


def _compare_large(members: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """The links that comparing families block by block has missed.

    Most members of a large family are connected by then; only the others are left to compare,
    with each other and with the connected ones.
    """
    roots = connected_components(found).withColumnRenamed("root", "label")
    members = members.drop("label").join(roots, "node", "left").withColumn("label", F.coalesce("label", "node"))
    sizes = members.groupBy("root", "label").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
    sizes = sizes.groupBy("root").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"),
        F.max_by("weight", F.struct("n", "label")).alias("most"),
        F.sum("weight").alias("all"),
    )
    blocks = lambda weight: F.ceil(weight / BLOCK_SHINGLES).cast("int")
    members = members.join(sizes, "root").withColumn("rest", F.col("label") != F.col("main"))
    members = members.withColumn("rests", blocks(F.col("all") - F.col("most"))).withColumn("mains", blocks(F.col("most")))
    at = F.pmod(F.xxhash64("node"), F.when(F.col("rest"), F.col("rests")).otherwise(F.col("mains"))).cast("int")
    with_rest = F.transform(
        F.sequence(F.lit(0), F.col("rests") - 1), lambda k: F.struct(F.least("at", k).alias("i"), F.greatest("at", k).alias("j"))
    )
    with_main = F.transform(F.sequence(F.lit(-1), -F.col("mains"), F.lit(-1)), lambda k: F.struct(F.col("at").alias("i"), k.alias("j")))
    as_main = F.transform(F.sequence(F.lit(0), F.col("rests") - 1), lambda k: F.struct(k.alias("i"), (-1 - F.col("at")).alias("j")))
    pairs = F.when(F.col("rest"), F.concat(with_rest, with_main)).otherwise(as_main)
    spread = members.where("rests > 0").withColumn("at", at).withColumn("pair", F.explode(pairs))
    return _compare(spread.select("root", "node", "label", "shingles", "coordinates", "pair"), percent, "root", "pair")


def _weighed(members: DataFrame) -> tuple[DataFrame, int, int]:
    """``members`` with the ``total`` weight of their family; the weight of all families and of the largest."""
    weights = members.groupBy("root").agg(F.sum("weight").alias("total"))
    every, most = weights.agg(F.sum("total"), F.max("total")).first()
    return members.join(weights, "root"), every or 0, most or 0


def similar_groups(docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """``node`` and ``root`` of the groups of similar documents among ``nodes``."""
    families = saved(_families(nodes).join(nodes, "node").select("node", "root", "twin", "n_shingles"), "families")
    members = families.withColumn("weight", F.col("n_shingles") + 512)
    members, every, most = _weighed(members)
    members = _sets(docs, members, size)
    if most > SPLIT_SHINGLES:
        members = saved(members, "family-sets")
        large = members.where(F.col("total") > SPLIT_SHINGLES)
        parts = large.drop("root").join(_split(large, percent), "node").select(*members.columns)
        members, every, most = _weighed(members.where(F.col("total") <= SPLIT_SHINGLES).union(parts).drop("total"))
    # Small families share tasks, large ones are dealt out in blocks.
    shared = F.pmod(F.xxhash64("root"), F.lit(every // BLOCK_SHINGLES + 1))
    own = F.pmod(F.xxhash64("node"), F.ceil(F.col("total") / BLOCK_SHINGLES))
    large = F.col("total") > BLOCK_SHINGLES
    members = members.withColumn("label", F.col("node"))
    members = members.withColumn("family", F.when(large, F.col("root"))).withColumn("block", F.when(large, own).otherwise(shared))
    found = saved(_compare(members, percent, "family", "block"), "links")
    if most > BLOCK_SHINGLES:
        return connected_components(found.union(_compare_large(members.where(large), found, percent)))
    return found.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``content`` (a hash of the text) and the group of every row of ``docs``."""
    content = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    rows = _fingerprints(content, size).drop("text").withColumn("row", F.monotonically_increasing_id())
    rows = saved(rows, "fingerprints")
    nodes = rows.where("n_shingles > 0").groupBy("twin").agg(
        F.min("row").alias("node"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("least"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"),
    )
    nodes = saved(nodes, "distinct-documents")
    groups = saved(similar_groups(docs, nodes, size, percent), "similar-documents")
    joined = nodes.select("twin", "node", "least").join(groups, "node", "left")
    joined = joined.withColumn("root", F.coalesce("root", "node"))
    least = joined.groupBy("root").agg(F.min("least").alias("least"))
    by_twin = joined.select("twin", "root").join(least, "root").select("twin", "least")
    alone = F.col("n_shingles") == 0
    return (
        rows.drop("signature")
        .join(by_twin, "twin", "left")
        .select(
            "doc_id",
            "content",
            "n_shingles",
            F.when(alone, F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
            (alone | (F.col("row") == F.col("least.row"))).alias("first"),
        )
    )


def find_near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """The id of every document with ``n_shingles``, ``component_id`` and ``first``.

    Documents are linked if their sets of ``size``-word shingles have a similarity (shared
    part of the union) of at least ``percent``. ``component_id`` is the smallest id a document
    is linked with, directly or through others; exactly one row of each component is its
    ``first``. Words are runs without white space, A-Z lower-cased; a text with fewer words is
    one shingle.

    A document without words is linked with nothing. Repeated rows are equal documents; a
    null id is never the smallest unless there is no other. Only ids and fingerprints are
    kept between steps.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return _grouped(source, size, percent).drop("content").withColumnRenamed("doc_id", doc_id)


def distinct_documents(docs: DataFrame, *, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, with its columns.

    Documents without words stay; equal rows with one id stay once.
    """
    groups = _grouped(docs.select("doc_id", "text"), size, percent)
    # Inside a struct equal nulls match.
    kept = groups.where("first").select(F.struct("doc_id", "content").alias("_key"))
    rows = docs.select(F.struct("doc_id", F.xxhash64("text").alias("content")).alias("_key"), F.struct("*").alias("_row"))
    return rows.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select("_row.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-duplicates by 4-word shingles; the smallest id is kept."""
    found = find_near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"), size=4)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))

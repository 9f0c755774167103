"""Folders of text files as one row per physical line, with file name and line number.

Lines end at LF, CR LF or a lone CR (Hadoop's line reader), none of which is kept. Large
files are split and read in parallel; line numbers are rebuilt without reading any file
whole and without shuffling the lines:

1. each line carries its file, its split start (``_metadata.file_block_start``) and a row id
   (``monotonically_increasing_id``). A split is read by one task from start to end, so the
   ids of its lines are consecutive, and a line's place in its split is its id minus the
   split's first id;
2. lines per split are counted with their first id (one row per split, partial aggregates);
3. a running sum over each file's splits gives every split's count of earlier lines;
4. the per-split table is joined back on (file, split). It has at most one row per input
   split, a number bounded before the job runs by the files and their total size, and names
   files by 128 bits of hashes, so its rows have a fixed size however long the paths are. It
   is broadcast when that bound is small enough and joined normally otherwise.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Largest number of input splits whose per-split table is broadcast (100 bytes each, about 100 MB).
MAX_BROADCAST_SPLITS = 1_000_000

_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30,
          "t": 1 << 40, "tb": 1 << 40}


def _bytes(text: str) -> int:
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]*)\s*", text)
    if not m or m.group(2).lower() not in _UNITS:
        raise ValueError(f"not a byte size: {text!r}")
    return int(m.group(1)) * _UNITS[m.group(2).lower()]


def split_bound(spark: SparkSession, path: str) -> int:
    """An upper bound on the number of input splits Spark makes for the files under
    ``path``, from the file count, the total size and the file-source split settings."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    summary = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(hadoop_path)
    files, length = summary.getFileCount(), summary.getLength()
    max_part = _bytes(spark.conf.get("spark.sql.files.maxPartitionBytes", "128MB"))
    open_cost = _bytes(spark.conf.get("spark.sql.files.openCostInBytes", "4MB"))
    min_parts = spark.conf.get("spark.sql.files.minPartitionNum", None)
    cores = int(min_parts) if min_parts else spark.sparkContext.defaultParallelism
    per_core = (length + files * open_cost) / max(1, cores)
    split = max(1, min(max_part, max(open_cost, int(per_core))))
    return files + math.ceil(length / split)


def read_text_folder(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Rows ``file_name`` (path relative to ``path``), ``line_no`` (1-based) and ``value``."""
    root = path.rstrip("/")
    raw = spark.read.option("recursiveFileLookup", str(recursive).lower()).text(root)
    path_column = F.col("_metadata.file_path")
    lines = raw.select(
        path_column.alias("_file"),
        F.xxhash64(path_column).alias("_h1"),
        F.xxhash64(F.lit(1), path_column).alias("_h2"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
        "value",
    )
    blocks = lines.groupBy("_h1", "_h2", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    earlier = Window.partitionBy("_h1", "_h2").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        "_h1", "_h2", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    if split_bound(spark, root) <= MAX_BROADCAST_SPLITS:
        starts = F.broadcast(starts)
    numbered = lines.join(starts, ["_h1", "_h2", "_block"])
    return numbered.select(
        _relative(F.col("_file"), root).alias("file_name"),
        (F.col("_before") + F.col("_rid") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "value",
    )


def _root_pattern(root: str) -> str:
    return re.escape(root.split("://", 1)[-1])


def _relative(file_uri, root: str):
    """The part of a file URI after the folder ``root`` (which may lack the URI scheme),
    percent-decoded. A literal ``+`` is kept: URL decoding alone would make it a space."""
    path = F.url_decode(F.regexp_replace(file_uri, r"\+", "%2B"))
    pattern = r"^.*?" + _root_pattern(root) + r"/"
    return F.regexp_replace(path, pattern, "")

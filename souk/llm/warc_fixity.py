"""WARC archives and an audit that finds where two replicas differ.

Every record is hashed, and the hashes of records in the same offset range of
a file are hashed again, range by wider range, up to one root per file. Files
with equal roots are equal. Under different roots only differing branches are
followed, down to the records, so an audit moves few rows when little is
damaged.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.components import saved

# Width of the lowest offset ranges in bytes, and how many ranges make the next wider one.
RANGE = 1 << 16
FANOUT = 16

LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)\r\n", re.IGNORECASE)
NAME = re.compile(rb"\r\nWARC-Record-ID: *([^\r\n]*)\r\n", re.IGNORECASE)
VERSION = b"WARC/1.0\r\n"
END = b"\r\n\r\n"


def write_warc(resources: DataFrame, path: str, date: str, records_per_file: int = 5000) -> None:
    """Write rows (``record_id``, ``url``, ``body``) as WARC resource records.

    ``date`` is the capture time as ``YYYY-MM-DDThh:mm:ssZ``. Nulls count as
    empty. Files are gzip-compressed and hold ``records_per_file`` records at
    most. ``path`` must not exist.
    """
    head = ["WARC/1.0", "WARC-Type: resource", f"WARC-Date: {date}", "WARC-Target-URI: %s", "WARC-Record-ID: <%s>", "Content-Type: text/html", "Content-Length: %d"]
    body = F.coalesce("body", F.lit(""))
    record = F.format_string("\r\n".join(head), F.coalesce("url", F.lit("")), F.coalesce(F.col("record_id").cast("string"), F.lit("")), F.octet_length(body))
    # The writer ends each row with the line feed that is missing here.
    rows = resources.select(F.concat(record, F.lit("\r\n\r\n"), body, F.lit("\r\n\r")).alias("value"))
    rows.write.option("maxRecordsPerFile", records_per_file).option("compression", "gzip").text(path)


def split_records(data: bytes) -> Iterator[tuple[int, int, str]]:
    """Offset, length and id of each record of a file.

    Records follow from their stated lengths. Where a length does not lead to
    the next record, as in a damaged file, the next record start is searched.
    """
    at = 0
    while at < len(data):
        head = data.find(END, at)
        found = LENGTH.search(data, at, head + 2) if head >= 0 else None
        end = head + len(END) + int(found[1]) + len(END) if found else -1
        if not (found and end <= len(data) and data[end - len(END) : end] == END and (end == len(data) or data.startswith(VERSION, end))):
            following = data.find(END + VERSION, at + 1)
            end = following + len(END) if following >= 0 else len(data)
        name = NAME.search(data, at, min(end, head + 2) if head >= 0 else end)
        yield at, end - at, name[1].decode("utf-8", "replace").strip("<>") if name else ""
        at = end


def record_hashes(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``offset``, ``length``, ``record_id`` and ``hash`` of every record under ``path``.

    ``file`` is the part and chunk number of the file, which replicas share;
    offsets count uncompressed bytes. One task holds one file at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("file").to_pylist(), batch.column("content"), strict=True):
                data = gzip.decompress(content.as_py())
                rows = [(file, at, size, name, hashlib.sha256(data[at : at + size]).hexdigest()) for at, size, name in split_records(data)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], ["file", "offset", "length", "record_id", "hash"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    name = F.regexp_replace(F.regexp_extract("path", r"([^/]*)$", 1), r"^part-(\d+)-.*-(c\d+)\..*$", "$1-$2")
    return files.select(name.alias("file"), "content").mapInArrow(run, "file string, offset long, length long, record_id string, hash string")


def _ranges(nodes: DataFrame, order: str, width: int) -> DataFrame:
    """Hash the nodes of each offset range, in order, into one node."""
    children = F.array_sort(F.collect_list(F.struct(F.col(order).alias("at"), "hash")))
    grouped = nodes.groupBy("file", F.floor(F.col(order) / width).alias("node")).agg(F.sha2(F.array_join(children["hash"], ""), 256).alias("hash"))
    return grouped


def merkle_levels(records: DataFrame) -> list[DataFrame]:
    """Range hashes from the narrowest ranges up to one root per file."""
    last = records.agg(F.max("offset")).first()[0] or 0
    levels, count = [saved(_ranges(records, "offset", RANGE))], last // RANGE + 1
    while count > 1:
        levels.append(saved(_ranges(levels[-1], "node", FANOUT)))
        count = -(-count // FANOUT)
    return levels


def _differing(one: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows that only one side has or whose hashes differ."""
    a, b = one.alias("a"), other.alias("b")
    joined = a.join(b, (F.col("a.file") == F.col("b.file")) & (F.col(f"a.{key}") == F.col(f"b.{key}")), "full_outer")
    return joined.filter(~F.col("a.hash").eqNullSafe(F.col("b.hash")))


def _paired(rows: DataFrame, key: str) -> DataFrame:
    """Pair records of the two sides ``a`` and ``b`` that agree in ``key``, in the order of their offsets."""
    sides = [F.array_sort(F.collect_list(side)).alias(side) for side in ("a", "b")]
    return rows.groupBy("file", F.coalesce(f"a.{key}", f"b.{key}").alias("key")).agg(*sides).select("file", F.inline(F.arrays_zip("a", "b")))


def compare_replicas(one: DataFrame, other: DataFrame) -> DataFrame:
    """Records in which two replicas differ, from their ``record_hashes``.

    Returns ``file``, ``offset``, ``record_id``, ``length`` and ``status``:
    ``changed``, or ``missing`` and ``added`` where only the first or only the
    second replica has the record. ``offset`` and ``length`` are those in the
    first replica if it has the record. Sound records that only moved, because
    an earlier one is lost or has another length, are not reported. Equal and
    empty replicas give no rows.
    """
    one, other = saved(one), saved(other)
    trees = [merkle_levels(one), merkle_levels(other)]
    while len(trees[0]) != len(trees[1]):  # a longer file has a higher tree
        shorter = min(trees, key=len)
        shorter.append(saved(_ranges(shorter[-1], "node", FANOUT)))
    bad = None
    for level in range(len(trees[0]) - 1, -1, -1):
        sides = [tree[level] for tree in trees]
        if bad is not None:
            inside = bad.select("file", F.col("node").alias("above"))
            sides = [s.withColumn("above", F.floor(F.col("node") / FANOUT)).join(inside, ["file", "above"], "left_semi") for s in sides]
        bad = _differing(*sides, "node").select(F.coalesce("a.file", "b.file").alias("file"), F.coalesce("a.node", "b.node").alias("node"))
    leaves = [r.withColumn("node", F.floor(F.col("offset") / RANGE)).join(bad, ["file", "node"], "left_semi") for r in (one, other)]
    record, none = F.struct("offset", "length", "record_id", "hash"), F.lit(None)
    kind = "struct<offset:bigint,length:bigint,record_id:string,hash:string>"
    rows = leaves[0].select("file", record.cast(kind).alias("a"), none.cast(kind).alias("b")).union(leaves[1].select("file", none.cast(kind), record.cast(kind)))
    alone = F.col("a").isNull() | F.col("b").isNull()
    # Equal records cancel out wherever they stand; the others belong together by id, or by place if the id itself is damaged.
    by_id = saved(_paired(_paired(rows, "hash").filter(alone), "record_id"))
    found = by_id.filter(~alone).union(_paired(by_id.filter(alone), "offset"))
    status = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "added").otherwise("changed")
    return found.select("file", *[F.coalesce(f"a.{c}", f"b.{c}").alias(c) for c in ("offset", "record_id", "length")], status.alias("status"))

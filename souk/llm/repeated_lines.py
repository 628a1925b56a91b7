"""Repeated lines: which lines of each document to keep, as compressed bitmaps.

Line hashes are range-partitioned together with document and position and
sorted inside the partitions, so a very common line spreads over as many
partitions as it fills. Each partition is streamed once: the first occurrence
of a line, in its largest document, stays and later ones go. What a partition
must know of its neighbours is two small records per partition.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.llm.ascii_words import lower_ascii
from souk.llm.components import saved
from souk.sources.tables import read_table

WHITE_SPACE = " \t\n\u000b\f\r"

ORDER = ["key", "check", "doc", "position"]


def line_key(line: Column) -> Column:
    """What makes two lines equal: outer ASCII white space and A-Z case are ignored."""
    return lower_ascii(F.btrim(line, F.lit(WHITE_SPACE)))


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """A 96-bit hash of each long enough line; ``doc`` is negated to sort the largest first."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    keys = lines.select("doc_id", "position", line_key(F.col("line")).alias("line")).filter(F.length("line") >= min_chars)
    return keys.select(F.xxhash64("line").alias("key"), F.hash("line").alias("check"), (-F.col("doc_id")).alias("doc"), "position")


def _numbered(batch: pa.RecordBatch, last: tuple | None, seen: int) -> tuple[np.ndarray, np.ndarray]:
    """For each sorted row: does a new line start here, and the ordinal of its document in the line.

    ``last`` is the (key, check, doc) before the first row and ``seen`` the
    number of documents that the line had up to there.
    """
    key, check, doc = (batch.column(c).to_numpy() for c in ORDER[:3])
    new_line = np.concatenate(([last is None or (key[0], check[0]) != last[:2]], (key[1:] != key[:-1]) | (check[1:] != check[:-1])))
    new_doc = new_line | np.concatenate(([last is None or doc[0] != last[2]], doc[1:] != doc[:-1]))
    count = np.cumsum(new_doc)
    at = np.flatnonzero(new_line)
    base = np.zeros(len(key), np.int64)
    base[: at[0] if len(at) else len(key)] = -seen
    if len(at):
        base[at[0] :] = np.repeat(count[at] - 1, np.diff(np.append(at, len(key))))
    return new_line, count - base


def _doc_at(batch: pa.RecordBatch, k: int) -> tuple:
    return tuple(batch.column(c)[k].as_py() for c in ORDER[:3])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last line of a partition: documents in it, first and last document."""
    first = current = last = None
    seen = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        new_line, ordinal = _numbered(batch, last, seen)
        # Lines of this batch as (start, end) rows; the first may go on from the batch before.
        ends = np.flatnonzero(np.append(new_line[1:], True))
        for start, end in {(0, int(ends[0])), (int(ends[-2]) + 1 if len(ends) > 1 else 0, int(ends[-1]))}:
            line = [*_doc_at(batch, start), _doc_at(batch, end)[2], int(ordinal[end])]
            if start == 0 and not new_line[0]:
                line[2] = current[2]
            if start == 0 and (first is None or not new_line[0] and first[:2] == line[:2]):
                first = line
            if end == batch.num_rows - 1:
                following = line
        current = following
        last, seen = _doc_at(batch, batch.num_rows - 1), int(ordinal[-1])
    rows = [] if first is None else [first] if first[:2] == current[:2] else [first, current]
    part = TaskContext.get().partitionId()
    columns = zip(*([part, k, *row] for k, row in enumerate(rows)), strict=True)
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "slot", "key", "check", "first_doc", "last_doc", "docs"])


def _carried(edges: list) -> dict[int, tuple]:
    """What each partition must know: the row before it, that line's documents so far, all documents of its last line."""
    runs: list[list] = []  # edges of the same line in consecutive partitions
    for edge in sorted(edges):
        if runs and (runs[-1][-1].key, runs[-1][-1].check) == (edge.key, edge.check):
            runs[-1].append(edge)
        else:
            runs.append([edge])
    before, total = {}, {}
    for run in runs:
        seen, last = 0, None
        for edge in run:
            before.setdefault(edge.part, (last, seen))
            seen += edge.docs - (last is not None and last[2] == edge.first_doc)
            last = (edge.key, edge.check, edge.last_doc)
        total |= {edge.part: seen for edge in run}
    return {part: (*before[part], total[part]) for part in before}


def _dropped(rows: DataFrame, min_docs: int) -> DataFrame:
    """Rows (``doc_id``, ``position``) of the lines that go."""
    carried = _carried(rows.mapInArrow(_edges, "part long, slot long, key long, check long, first_doc long, last_doc long, docs long").collect())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen, total = carried.get(TaskContext.get().partitionId(), (None, 0, 0))
        waiting: list[pa.RecordBatch] = []  # later occurrences of a line in too few documents so far
        for batch in batches:
            if not batch.num_rows:
                continue
            new_line, ordinal = _numbered(batch, last, seen)
            ends = np.flatnonzero(np.append(new_line[1:], True))
            most = np.repeat(ordinal[ends], np.diff(np.concatenate(([-1], ends))))
            picked = batch.select(["doc", "position"])
            if not new_line[0] and most[0] >= min_docs:
                yield from waiting
            if new_line[0] or most[0] >= min_docs or len(ends) > 1:
                waiting = []
            yield picked.filter(pa.array((ordinal > 1) & (most >= min_docs)))
            if ordinal[-1] < min_docs:
                in_last_line = np.arange(batch.num_rows) > (ends[-2] if len(ends) > 1 else -1)
                waiting.append(picked.filter(pa.array(in_last_line & (ordinal > 1))))
            last, seen = _doc_at(batch, batch.num_rows - 1), int(ordinal[-1])
        if total >= min_docs:
            yield from waiting

    return rows.mapInArrow(run, "doc long, position int").select((-F.col("doc")).alias("doc_id"), "position")


@F.pandas_udf(T.BinaryType())
def _bitmap(positions: pd.Series) -> pd.Series:
    def pack(dropped: np.ndarray) -> bytes:
        keep = np.ones((dropped.max() // 8 + 1) * 8, bool)
        keep[dropped] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return positions.map(pack)


def line_keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Which lines stay when lines found in ``min_docs`` documents stay in one only.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are
    ignored. Lines of ``min_chars`` code points or more count, without outer
    ASCII white space and with A-Z lower-cased; all of them go except in the
    largest ``doc_id`` that holds the line.

    Returns ``doc_id``, ``n_dropped`` and ``keep_bitmap`` (zlib-compressed
    bits, one per line, 1 for a line that stays; lines after the last bit
    stay) for the documents that lose a line. Null and empty texts lose none.
    Rows that repeat an id count as one document; rows without an id are left
    out, as is any line of theirs.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).filter("doc_id IS NOT NULL")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = saved(_line_hashes(docs, min_chars).repartitionByRange(parts, *ORDER).sortWithinPartitions(*ORDER))
    grouped = _dropped(rows, min_docs).groupBy("doc_id").agg(F.collect_set("position").alias("dropped"))
    return grouped.select("doc_id", F.size("dropped").cast("long").alias("n_dropped"), _bitmap("dropped").alias("keep_bitmap"))


@F.pandas_udf(T.StringType())
def _kept_text(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
    def keep(text: str | None, bitmap: bytes | None) -> str | None:
        if bitmap is None or text is None:
            return text
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        lines = text.split("\n")
        return "\n".join([line for k, line in enumerate(lines) if k >= len(bits) or bits[k]])

    return pd.Series([keep(t, b) for t, b in zip(texts, bitmaps, strict=True)], dtype=object)


def kept_text(text: str, bitmap: str) -> Column:
    """The text without the lines that its bitmap drops; without a bitmap, the text."""
    # Else a filter on the result would run it a second time, in workers of its own.
    return _kept_text.asNondeterministic()(text, bitmap)


def kept_lines_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Line counts and the digest of what stays of every stored document."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    joined = docs.join(line_keep_bitmaps(docs), "doc_id", "left")
    return joined.select(
        "doc_id",
        F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(kept_text("text", "keep_bitmap"), 256).alias("kept_sha256"),
    )

"""Near-duplicate documents: MinHash bands, exact verification, components.

Each document becomes its set of distinct word shingles. Documents with equal
sets form one class at once, so exact copies cost one row however many there
are. The classes get the minima of many universal hash functions, cut into
bands; classes that agree in a whole band meet in a bucket.

Inside a bucket no list of all pairs is made. First every member is compared
with the bucket's least member, and links join classes into components. In a
bucket of two, that was the only pair. Only larger buckets that still hold
several components are looked at again: there the members outside the leading
component are compared with the others, in blocks of bounded size, and a member
stops at its first link with each component. A pair is linked only if its full
shingle sets are similar enough; signatures merely spare hopeless comparisons.

With 32 bands of 5 rows, a pair at similarity 0.8 shares no bucket with a
probability of about 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from souk.llm.components import connected_components, saved
from souk.llm.shingles import mix, shingle_sets, slices
from souk.sources.tables import read_table

BANDS, ROWS = 32, 5
MULTIPLIERS, OFFSETS = (np.random.default_rng(5).integers(0, 1 << 63, (2, BANDS * ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1))

# Members of a bucket that one task compares with each other at a time.
BLOCK = 2000


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function ``(a * x + b) mod 2**64 >> 32``."""
    low = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), 4096):
        part = MULTIPLIERS[:, None] * shingles[None, start : start + 4096] + OFFSETS[:, None]
        low = np.minimum(low, (part.min(axis=1) >> np.uint64(32)).astype(np.uint32))
    return low


def band_numbers(signature: np.ndarray) -> np.ndarray:
    """One number per band, equal for signatures that agree in the whole band."""
    rows = signature.astype(np.uint64).reshape(BANDS, ROWS)
    number = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        number = mix(number * np.uint64(3) + rows[:, k])
    return number.view(np.int64)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """``n_shingles``, ``digest`` of the set and band numbers of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), words)
                bands = [band_numbers(minima(s)) if len(s) else [] for s in sets]
                digests = [xxh3_128_digest(s.tobytes()) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "digest", "bands"],
                )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """Signature (16 bits of each minimum), band numbers and whole shingle set of the documents named in ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), words)
                lows = [minima(s) for s in sets]
                columns = [[low.astype(np.uint16).tobytes() for low in lows], [band_numbers(low).tobytes() for low in lows], [s.tobytes() for s in sets]]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, pa.binary()) for c in columns)], ["id", "signature", "bands", "shingles"])

    return docs.join(ids, docs["doc_id"] == ids["id"], "left_semi").mapInArrow(run, "id long, signature binary, bands binary, shingles binary")


def _similar(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether ``one`` and each of ``others`` reach the similarity, exactly."""
    sizes = np.array([len(s) for s in others])
    every = np.concatenate(others)
    at = np.minimum(np.searchsorted(one, every), len(one) - 1)
    common = np.add.reduceat(one[at] == every, np.cumsum(sizes) - sizes)
    return 100 * common >= percent * (len(one) + sizes - common)


def _worth_comparing(agreeing: np.ndarray, percent: int) -> np.ndarray:
    """Whether so many equal minima leave the similarity possible.

    The limit lies over five standard deviations below the expected count.
    """
    n, p = BANDS * ROWS, percent / 100
    return agreeing >= n * p - 5.5 * (n * p * (1 - p)) ** 0.5


def _links_with_least(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of bucket members with the least member of their bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.to_pydict()
            keep = []
            for sa, sb, a, b in zip(columns["sa"], columns["sb"], columns["xa"], columns["xb"], strict=True):
                agreeing = (np.frombuffer(sa, np.uint16) == np.frombuffer(sb, np.uint16)).sum()
                keep.append(bool(_worth_comparing(agreeing, percent)) and bool(_similar(np.frombuffer(a, np.uint64), [np.frombuffer(b, np.uint64)], percent)[0]))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = members.filter("id <> least").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct()
    left = sets.select(F.col("id").alias("a"), F.col("signature").alias("sa"), F.col("shingles").alias("xa"))
    right = sets.select(F.col("id").alias("b"), F.col("signature").alias("sb"), F.col("shingles").alias("xb"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "sa", "sb", "xa", "xb").mapInArrow(run, "a long, b long")


def _links_between_components(members: DataFrame, components: DataFrame, sets: DataFrame, percent: int, smallest: int = 2) -> DataFrame:
    """Links between members of different components, in buckets of at least ``smallest`` members."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        signatures = np.frombuffer(b"".join(rows["signature"]), np.uint16).reshape(len(rows), -1)
        bands = np.frombuffer(b"".join(rows["bands"]), np.int64).reshape(len(rows), -1)
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        ids, components, asks = rows["id"].to_numpy(), rows["component"].to_numpy(), rows["asks"].to_numpy()
        band = int(rows["band"].iloc[0])
        found = []
        for q in np.flatnonzero(asks):
            agreeing = (signatures == signatures[q]).sum(axis=1)
            earlier = (bands[:, :band] == bands[q, :band]).any(axis=1)  # met in another bucket already
            open_ = ~asks & (components != components[q]) & ~earlier & _worth_comparing(agreeing, percent)
            partners = np.flatnonzero(open_)
            if len(partners):
                linked = partners[_similar(sets[q], [sets[k] for k in partners], percent)]
                _, first = np.unique(components[linked], return_index=True)
                found += [(ids[q], ids[k]) for k in linked[first]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    known = components.select("id", F.col("component").alias("known"))
    placed = members.join(known, "id", "left").select("bucket", "band", "id", F.coalesce("known", "id").alias("component"))
    buckets = placed.groupBy("bucket", "band").agg(
        F.count("*").alias("n"), F.min("component").alias("leading"), F.max("component").alias("last"), F.min(F.struct("id", "component"))["component"].alias("main")
    )
    buckets = buckets.filter((F.col("leading") != F.col("last")) & (F.col("n") >= smallest)).select("bucket", "band", "main", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    placed = placed.join(buckets, ["bucket", "band"]).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # Each row answers in its own block; rows outside the main component also ask, block by block.
    asked = placed.filter("component <> main").select("*", every_block.alias("other"))
    asking_blocks = asked.select("bucket", "band", F.col("own").alias("asking")).distinct()
    answers = placed.join(asking_blocks, ["bucket", "band"]).select("bucket", "band", "id", "component", "asking", F.col("own").alias("answering"), F.lit(False).alias("asks"))
    asks = asked.select("bucket", "band", "id", "component", F.col("own").alias("asking"), F.col("other").alias("answering"), F.lit(True).alias("asks"))
    return asks.union(answers).join(sets, "id").groupBy("bucket", "band", "asking", "answering").applyInPandas(run, "a long, b long")


def near_duplicate_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` %.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are
    ignored. A shingle is ``words`` consecutive words (runs of bytes other than
    ASCII white space, A-Z lower-cased); a shorter text is one shingle.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the least id that links lead to) and ``kept`` (whether
    that is the row's own id). A text that is null, empty or without words has
    no shingle and is linked with nothing. Rows that repeat an id with the same
    text repeat its result. Rows without an id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL")
    sketches = saved(_sketches(docs, words))
    filled = sketches.filter("n_shingles > 0")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("id"))
    first = filled.join(classes, filled["doc_id"] == classes["id"], "left_semi")
    bands = first.select(F.col("doc_id").alias("id"), F.posexplode("bands").alias("band", "bucket")).distinct()
    buckets = bands.groupBy("bucket", "band").agg(F.count("*").alias("n"), F.min("id").alias("least")).filter("n > 1")
    members = saved(bands.join(buckets.drop("n"), ["bucket", "band"]))
    sets = saved(_full_sets(docs, members.select("id").distinct(), words).dropDuplicates(["id"]))

    links = saved(_links_with_least(members, sets, percent))
    components = connected_components(links)
    more = saved(_links_between_components(members, components, sets, percent, smallest=3))
    if not more.isEmpty():
        components = connected_components(links.union(more))

    grouped = classes.join(components, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return (
        sketches.join(grouped, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def duplicate_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored documents on four-word shingles."""
    return near_duplicate_components(read_table(spark, table_dir, "documents"), words=4)

"""Benchmark passages in documents: a prefix-filtered set join on word shingles.

A window is a fixed number of consecutive words of a benchmark item (a shorter
item is one window). A document holds a window only if it holds all of the
window's shingles, so one necessary shingle is enough to find it: the one that
is rarest in the corpus. Steps:

1. Each document finds the places of its shingles that some item has, by a
   bitmap of bounded size.
2. Counts over the corpus order the shingles by rarity and give each window
   its rarest one.
3. Places join the windows on that shingle alone. Position and length bounds
   discard windows that would leave the document; then all shingles of the
   window must follow each other without a gap.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.ascii_words import words_of
from souk.llm.components import saved
from souk.sources.tables import read_table

# Words of a shingle; a shorter window uses the largest of these that fits.
SHINGLE_SIZES = [8, 4, 2, 1]

# The bitmap of all item shingles: at most 1 MB.
BITS_PER_SHINGLE = 32
MOST_LONGS = 1 << 17


def with_shingles(texts: DataFrame) -> DataFrame:
    """Add the hashes of all shingles of ``words``: arrays ``of_1``, ``of_2``, ``of_4`` and ``of_8``.

    Each comes from the one before, so a word is hashed once. Hashes past the
    last whole shingle are of no use.
    """
    texts = texts.withColumn("of_1", F.transform("words", lambda word: F.xxhash64(word)))
    for size in (1, 2, 4):
        later = F.slice(f"of_{size}", F.lit(size + 1), F.greatest(F.size("words"), F.lit(1)))
        texts = texts.withColumn(f"of_{2 * size}", F.zip_with(f"of_{size}", later, lambda a, b: F.xxhash64(a, b)))
    return texts


def _size_for(n_words: Column) -> Column:
    """The shingle size for a window of so many words."""
    return F.coalesce(*[F.when(n_words >= size, size) for size in SHINGLE_SIZES])


def _windows(items: DataFrame, window: int) -> DataFrame:
    """The distinct windows: ``window_id``, their words and their number."""
    texts = items.select("item_id", words_of(F.col("text")).alias("words")).filter("size(words) > 0")
    last = F.greatest(F.size("words") - window, F.lit(0))
    return texts.select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("at")).select(
        "item_id", F.slice("words", F.col("at") + 1, F.lit(window)).alias("window")
    )


def _window_shingles(windows: DataFrame) -> DataFrame:
    """Windows as the arrays of their shingles (``wanted``), with owner and shingle size."""
    sized = with_shingles(windows.select("item_id", F.col("window").alias("words"))).withColumn("size", _size_for(F.size("words")))
    hashes = F.coalesce(*[F.when(F.col("size") == size, F.col(f"of_{size}")) for size in SHINGLE_SIZES])
    return sized.select("item_id", "size", F.slice(hashes, F.lit(1), F.size("words") - F.col("size") + 1).alias("wanted"))


def _bitmap(shingles: DataFrame) -> tuple[Column, int]:
    """A constant array of longs in which the bit of every given shingle is set.

    About ``BITS_PER_SHINGLE`` bits per shingle, within fixed bounds: a
    benchmark beyond them makes the bitmap less selective, never wrong.
    """
    n = shingles.select("shingle").distinct().count()
    longs = min(MOST_LONGS, max(64, 1 << (n * BITS_PER_SHINGLE // 64).bit_length()))
    bits = shingles.groupBy(_long_of(F.col("shingle"), longs).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(shingle & 63 AS int))")).alias("bits"))
    row = [0] * longs
    for at, value in bits.collect():
        row[at] = value
    return F.split(F.lit(",".join(map(str, row))), ",").cast("array<bigint>"), longs


def _long_of(shingle: Column, longs: int) -> Column:
    return F.shiftright(shingle, 6).bitwiseAND(longs - 1).cast("int")


def _known(shingles: DataFrame) -> Callable[[Column], Column]:
    """A test whether a shingle may be among the given ones; it never misses one."""
    bits, longs = _bitmap(shingles)
    return lambda shingle: F.getbit(F.get(bits, _long_of(shingle, longs)), shingle.bitwiseAND(63).cast("int")) == 1


def _places(texts: DataFrame, shingles: DataFrame, sizes: list[int]) -> DataFrame:
    """Per document the places of shingles that items have, by size and position."""
    known = _known(shingles)

    def found(size: int) -> Column:
        hashes = F.col(f"of_{size}")
        kept = F.filter(F.sequence(F.lit(0), F.col("n_words") - size), lambda at: known(F.get(hashes, at)))
        places = F.transform(kept, lambda at: F.struct(F.lit(size).alias("size"), at.alias("at"), F.get(hashes, at).alias("shingle")))
        return F.when(F.col("n_words") >= size, places).otherwise(F.array().cast("array<struct<size:int,at:int,shingle:bigint>>"))

    return with_shingles(texts).select("doc_id", "n_words", F.concat(*[found(size) for size in sizes]).alias("places"))


def _candidates(places: DataFrame, anchors: DataFrame, reach: int) -> DataFrame:
    """Places of anchor shingles, with up to ``reach`` places on either side."""
    known = _known(anchors)
    kept = F.filter(F.sequence(F.lit(0), F.size("places") - 1), lambda k: known(F.get("places", k)["shingle"]))
    context = F.transform(
        kept,
        lambda k: F.struct(
            F.get("places", k)["size"].alias("size"),
            F.get("places", k)["at"].alias("at"),
            F.get("places", k)["shingle"].alias("shingle"),
            F.least(k, F.lit(reach)).alias("before"),
            F.slice("places", F.greatest(k - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)).alias("around"),
        ),
    )
    return places.filter("size(places) > 0").select("doc_id", "n_words", F.inline(context))


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """Count the words of each document that lie in passages of benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. A window is ``window`` consecutive
    words of an item, or the whole of a shorter item.

    Returns per document ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``item_ids`` (items with such windows, as sorted
    strings) and ``contaminated``: at least one hit word in ``one_in`` words.
    Null and empty texts have no words; items without words match nothing. A
    window of an item without an id hits words but names no item; repeated
    ids are named once. Rows that repeat a ``doc_id`` count as one document
    with the words of its longest row; rows without an id are left out.
    """
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", words_of(F.coalesce("text", F.lit(""))).alias("words"))
    texts = texts.select("doc_id", "words", F.size("words").alias("n_words"))
    windows = saved(_window_shingles(_windows(items, window)))
    shingles = windows.select("wanted", "size").distinct().select("wanted", "size", F.posexplode("wanted").alias("offset", "shingle"))
    sizes = [row["size"] for row in windows.select("size").distinct().collect()]  # four values at most

    places = saved(_places(texts, shingles, sorted(sizes) or [1]))
    counts = places.select(F.explode("places.shingle").alias("shingle")).groupBy("shingle").count()
    ranked = shingles.join(counts, "shingle").groupBy("wanted", "size")
    rarest = ranked.agg(F.count("*").alias("present"), F.min(F.struct("count", "shingle", "offset")).alias("rarest"))
    owners = windows.groupBy("wanted", "size").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("owners"))
    # A window of which some shingle stands in no document is out.
    anchors = rarest.filter("present = size(wanted)").join(owners, ["wanted", "size"]).select("wanted", "size", "owners", "rarest.shingle", "rarest.offset")
    anchors = saved(anchors)

    joined = _candidates(places, anchors, window - 1).join(anchors, ["shingle", "size"])
    start, length = F.col("at") - F.col("offset"), F.size("wanted") + F.col("size") - 1
    inside = joined.filter((start >= 0) & (start + length <= F.col("n_words")) & (F.col("before") >= F.col("offset")))
    here = inside.withColumn("here", F.slice("around", F.col("before") - F.col("offset") + 1, F.size("wanted")))
    without_gap = (F.get("here.at", F.lit(0)) == start) & (F.element_at("here.at", -1) == start + F.size("wanted") - 1)
    exact = here.filter((F.col("here.shingle") == F.col("wanted")) & without_gap)
    hits = exact.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct(start.alias("start"), (start + length).alias("end")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("owners")))).alias("item_ids"),
    )
    # Spans in order; each adds the words after the furthest end so far.
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda seen, span: F.struct(
            (seen["n"] + F.greatest(span["end"] - F.greatest(span["start"], seen["end"]), F.lit(0))).alias("n"), F.greatest(span["end"], seen["end"]).alias("end")
        ),
        lambda seen: seen["n"],
    )
    every = places.groupBy("doc_id").agg(F.max("n_words").cast("long").alias("n_words"))
    result = every.join(hits.select("doc_id", covered.alias("n_hit"), "item_ids"), "doc_id", "left")
    result = result.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
    return result.withColumn("contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words")))


def contamination_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Overlap of every stored document with the stored benchmark."""
    overlap = benchmark_overlap(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )

"""Document fingerprints from the content words that follow common words.

Common words of a language ("anchors") stand all over running text but seldom
in menus and adverts. Each anchor and the next content words form a spot
signature; the set of them is the fingerprint. Small edits leave most spots
alone, and two texts are as alike as the Jaccard similarity of their sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.shingles import IS_PUNCTUATION, Words, mix, slices
from souk.sources.tables import read_table

# Articles, prepositions and auxiliaries of English, German, French and Spanish.
ANCHORS = (
    "a an the is are was were be been to of in on for with that this it and or "
    "der die das ein eine ist sind war zu von im mit für auf und nicht den dem des sich "
    "le la les un une est sont de du des et à en dans pour que qui avec sur pas "
    "el los las una es son del y con por para como se no al"
).split()

CHAIN = 2  # content words of a signature


def spot_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted 32-bit signatures of each text.

    The start of a text counts as an anchor, so every text with a word has a
    signature. Chains at the end of a text are shorter.
    """
    words = Words(texts, IS_PUNCTUATION)
    numbers = words.numbers()
    anchors = np.isin(numbers, Words(pa.array(ANCHORS), IS_PUNCTUATION).numbers())
    counts = np.diff(np.concatenate(([0], words.text_ends)))
    text_of = np.repeat(np.arange(len(texts)), counts)
    content = np.append(np.flatnonzero(~anchors), [len(numbers)] * CHAIN)
    padded, texts_padded = np.append(numbers, np.uint64(0)), np.append(text_of, -1)

    def signatures(at: np.ndarray, start: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Chains of the content words from ``start`` on, begun by the values ``at``."""
        nth = np.searchsorted(content, start)
        for k in range(CHAIN):
            word = content[np.minimum(nth + k, len(content) - 1)]
            at = mix(at + np.where(texts_padded[word] == of, padded[word], np.uint64(0)) + np.uint64(k + 1))
        return at

    spots = np.flatnonzero(anchors)
    first = np.flatnonzero(counts)
    values = np.concatenate((signatures(numbers[spots], spots + 1, text_of[spots]), signatures(np.full(len(first), 7, np.uint64), (words.text_ends - counts)[first], first)))
    owners = np.concatenate((text_of[spots], first))
    order = np.argsort(owners, kind="stable")
    short = (values[order] >> np.uint64(32)).astype(np.uint32)
    return [np.unique(part) for part in np.split(short, np.searchsorted(owners[order], np.arange(1, len(texts))))]


def likeness(one: np.ndarray, other: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; two empty sets are equal.

    The sizes alone bound the similarity. If the bound is below ``at_least``,
    the sets are not compared and the answer is 0.
    """
    small, large = sorted((len(one), len(other)))
    if not large:
        return 1.0
    if not small or small / large < at_least:
        return 0.0
    common = len(np.intersect1d(one, other, assume_unique=True))
    return common / (small + large - common)


def _hex(signatures: np.ndarray) -> str:
    return signatures.astype(">u4").tobytes().hex()


def fingerprints(docs: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Fingerprints of several text columns, and how alike the others are to the first.

    Returns the columns named in ``keep``, ``<column>_spots`` (hex of the sorted signatures, 8
    digits each; empty for a text without words) for each column and
    ``<column>_likeness`` (0 to 1) for each but the first. A null text counts
    as empty. Repeated rows repeat their result.
    """
    names = [f"{c}_spots" for c in columns] + [f"{c}_likeness" for c in columns[1:]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, columns[0]):
                sets = [spot_sets(part.column(c)) for c in columns]
                alike = [pa.array((likeness(a, b) for a, b in zip(sets[0], other, strict=True)), pa.float64()) for other in sets[1:]]
                spots = [pa.array(map(_hex, s), pa.string()) for s in sets]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *spots, *alike], [*keep, *names])

    schema = ", ".join([*(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep), *(f"{n} {'string' if n.endswith('_spots') else 'double'}" for n in names)])
    return docs.select(*keep, *columns).mapInArrow(run, schema)


def similar_fingerprints(prints: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs (``a`` < ``b``) of rows whose signature sets reach a similarity.

    ``prints`` has ``doc_id`` and ``spots`` (hex, as ``fingerprints`` gives
    them). Equal fingerprints must have been reduced to one row. Sets meet
    only in partitions of similar length and on a signature among the first
    ones of both, which any similar pair must share; lengths are compared
    again before the sets are.
    """
    sets = prints.filter("spots <> ''").select("doc_id", F.expr("transform(sequence(0, length(spots) DIV 8 - 1), k -> substring(spots, 8 * k + 1, 8))").alias("spots"))
    sets = sets.withColumn("n", F.size("spots")).withColumn("part", F.floor(F.log("n") / float(-np.log(percent / 100))))
    needed = F.slice("spots", F.lit(1), F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1)
    keys = sets.select("doc_id", "n", "part", F.explode(needed).alias("spot"))
    others = keys.select(F.col("doc_id").alias("b"), F.col("n").alias("m"), F.explode(F.array("part", F.col("part") + 1)).alias("part"), "spot")
    near = keys.withColumnRenamed("doc_id", "a").join(others, ["part", "spot"]).filter((F.col("a") != F.col("b")) & (100 * F.least("n", "m") >= percent * F.greatest("n", "m")))
    pairs = near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("spots").alias("x")), "a").join(sets.select(F.col("doc_id").alias("b"), F.col("spots").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.filter(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``: the text of the next ``doc_id``, after the last that of the first.

    Ids are cut into ranges at stored values, and the first row of each range
    is also sent to the range before it, so no task sees more than its range.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 10_000)).first()
    cuts = sorted({found[0], *(found[1] or [])}) if found[0] is not None else [0]
    limits = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")
    part = F.size(F.filter(limits, lambda cut: cut <= F.col("doc_id"))) - 1
    guest = F.when(F.array_contains(limits, F.col("doc_id")), F.struct(F.pmod(part - 1, F.lit(len(cuts))).alias("part"), F.lit(True).alias("guest")))
    rows = docs.select("doc_id", "text", F.inline(F.array_compact(F.array(F.struct(part.alias("part"), F.lit(False).alias("guest")), guest))))
    order = Window.partitionBy("part").orderBy("guest", "doc_id")
    return rows.withColumn("next_text", F.lead("text").over(order)).filter("NOT guest").select("doc_id", "text", "next_text")


def edit_robustness(spark: SparkSession, table_dir: str) -> DataFrame:
    """How well fingerprints survive an edit: each stored document against itself edited.

    The last quarter of a text gives way to the beginning of the next
    document. A good fingerprint stays near the edited text and far from the
    next one.
    """
    docs = read_table(spark, table_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.length("text")
    tail = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - tail), F.substring("next_text", F.lit(1), tail))
    rows = with_next_text(docs).select("doc_id", n.cast("long").alias("n_chars"), "text", edited.alias("edited"), "next_text")
    rows = rows.withColumn("edited_sha256", F.sha2("edited", 256))
    prints = fingerprints(rows, ["text", "edited", "next_text"], ["doc_id", "n_chars", "edited_sha256"])
    return prints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.col("text_spots").alias("fingerprint"),
        F.col("edited_spots").alias("edited_fingerprint"),
        F.col("edited_likeness").alias("near_edited"),
        F.col("next_text_likeness").alias("near_next"),
    )

"""Phrases whose words belong together, mined with a word-level FM-index per shard.

Each shard of documents becomes a sequence of word numbers with a break between
pieces. Two indexes, over the sequence and over its mirror image, keep the
occurrences of a phrase as one interval each; the words before an interval
extend the phrase to the left, those of the other index to the right. Shards
send each phrase once with its count, the counts are summed, and only phrases
that are frequent overall are scored. A small filter of the frequent words keeps
phrases with a rare word from being sent at all.

A word travels as a 64-bit number of its language and bytes, a phrase as its
last word behind the number of what stands before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.components import saved
from souk.llm.shingles import Words, mix, slices
from souk.session import bound_text_batches
from souk.sources.tables import read_table

BREAKS = b".,;:!?\n\v\f\r"
IS_BREAK = np.isin(np.arange(256), np.frombuffer(BREAKS, np.uint8))
IS_GAP = IS_BREAK | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))

# Text of one index, about; a single text may be longer.
SHARD_BYTES = 20_000_000

# Bits of the filter of frequent words, 8 MB whatever the vocabulary.
FILTER_BITS = 26

# Parts of a language that are ranked side by side.
RANKING_PARTS = 16

SCORE = "CAST(1000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0)) DIV (CAST({l} AS DECIMAL(18,0)) * CAST({r} AS DECIMAL(18,0)))"


def pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number for two, in order."""
    return mix(mix(left) + right)


class WordIndex:
    """Two FM-indexes of a word sequence, exact for phrases of up to three words.

    ``words`` holds numbers from 1; 0 is a break and stands at both ends. A set
    of phrases is four arrays: start of the interval in the index and in the
    mirrored one, size, and the phrase's number among those it was extended from.
    """

    def __init__(self, words: np.ndarray):
        self.bits = int(words.max()).bit_length()
        self.before, self.step = self._index(words)
        self.after, self.mirrored_step = self._index(words[::-1])

    def _index(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The word before each sorted suffix, and where the suffix that starts there is sorted."""
        second, third = np.append(words[1:], 0), np.append(words[2:], [0, 0])[: len(words)]
        if 3 * self.bits < 64:
            order = np.argsort((words << 2 * self.bits) | (second << self.bits) | third, kind="stable")
        else:
            order = np.lexsort((third, second, words))
        before = words[order - 1]
        step = np.empty(len(words), np.int64)
        step[np.argsort(before, kind="stable")] = np.arange(len(words))
        return before, step

    def single_words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        counts = np.bincount(self.before)
        starts = np.cumsum(counts) - counts
        return starts[1:], starts[1:], counts[1:], np.arange(1, len(counts))

    def extend(self, phrases: tuple, to_left: bool) -> tuple[np.ndarray, tuple]:
        """All phrases with one more word: the words added, and the longer phrases."""
        neighbours, step = (self.before, self.step) if to_left else (self.after, self.mirrored_step)
        starts, others, sizes, _ = phrases if to_left else (phrases[1], phrases[0], *phrases[2:])
        of = np.repeat(np.arange(len(starts)), sizes)
        rows = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(len(of))
        keys, first, counts = np.unique((of << self.bits) | neighbours[rows], return_index=True, return_counts=True)
        of, added = keys >> self.bits, keys & ((1 << self.bits) - 1)
        # In the other index, the longer phrases share the interval in the order of their new words.
        passed = np.cumsum(counts) - counts
        others = others[of] + passed - passed[np.searchsorted(of, of)]
        real = added > 0
        longer = step[rows[first]][real], others[real], counts[real], of[real]
        return added[real], longer if to_left else (longer[1], longer[0], *longer[2:])


def _numbered(shard: pa.RecordBatch, texts: list | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of each word, whether a piece ends after it, and the row that it stands in.

    ``texts`` takes the words themselves.
    """
    numbers, last, rows, row = [], [], [], 0
    for part in slices(shard):
        words = Words(part.column("text"), IS_GAP)
        counts = np.diff(np.concatenate(([0], words.text_ends)))
        of = np.repeat(np.arange(len(counts)), counts)
        salts = part.column("salt").to_numpy().view(np.uint64)
        numbers.append(mix(words.numbers() + salts[of]))
        piece = np.cumsum(IS_BREAK[words.data])[words.starts] if len(words.starts) else np.zeros(0, np.int64)
        last.append(np.append((piece[1:] != piece[:-1]) | (of[1:] != of[:-1]), True)[: len(of)])
        rows.append(of + row)
        row += part.num_rows
        if texts is not None:
            data = words.data.tobytes().lower()
            texts += [data[s:e] for s, e in zip(words.starts.tolist(), words.ends.tolist(), strict=True)]
    return np.concatenate(numbers), np.concatenate(last), np.concatenate(rows)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of a few documents with counts; a null word counts all of a language."""
    for batch in batches:
        for part in slices(batch):
            texts: list[bytes] = []
            numbers, _, rows = _numbered(part, texts)
            keys, first, counts = np.unique(numbers, return_index=True, return_counts=True)
            langs = part.column("lang")
            words = pa.array([texts[i] for i in first.tolist()], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(rows[first])), pa.array(keys.view(np.int64)), words, pa.array(counts)], ["lang", "word_key", "word", "f"])
            of_row = np.bincount(rows, minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays([langs, pa.nulls(len(langs), pa.int64()), pa.nulls(len(langs), pa.string()), pa.array(of_row)], ["lang", "word_key", "word", "f"])


def _frequent_words(words: DataFrame) -> np.ndarray:
    """A bit for each word in ``words``; others may share it, which costs time but changes nothing."""
    place = F.col("word_key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bit = F.expr("shiftleft(1L, CAST(place & 63 AS INT))")
    cells = words.dropna().select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    return bits


def _is_frequent(numbers: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    places = (numbers & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return (frequent[places >> 6] >> (places & 63)) & 1 == 1


def _phrases(frequent: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Phrases of two and three frequent words of each shard with counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            yield from _phrases_of(shard, frequent.value)

    return run


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring documents together, as larger indexes send fewer phrases twice."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        for part in slices(batch, limit=SHARD_BYTES):
            waiting.append(part)
            if sum(w.nbytes for w in waiting) >= SHARD_BYTES:
                yield pa.concat_batches(waiting)
                waiting = []
    if waiting:
        yield pa.concat_batches(waiting)


def _phrases_of(shard: pa.RecordBatch, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    numbers, last, _ = _numbered(shard)
    # No frequent phrase holds a rare word, so each one is as good as a break.
    kept = _is_frequent(numbers, frequent)
    if not kept.any():
        return
    keys, ids = np.unique(numbers[kept], return_inverse=True)
    sequence = np.zeros(len(numbers) + int(last.sum()) + 1, np.int64)
    sequence[(np.arange(1, len(numbers) + 1) + np.cumsum(last) - last)[kept]] = ids + 1
    index = WordIndex(sequence)
    single = index.single_words()
    added, pairs = index.extend(single, to_left=True)
    left, right = keys[added - 1], keys[single[3][pairs[3]] - 1]
    yield from _rows(2, left, right, pairs[2])
    added, triples = index.extend(pairs, to_left=False)
    yield from _rows(3, pair_key(left, right)[triples[3]], keys[added - 1], triples[2])


def _rows(size: int, before: np.ndarray, last: np.ndarray, counts: np.ndarray, limit: int = 100_000) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(counts), limit):
        columns = [before[k : k + limit].view(np.int64), last[k : k + limit].view(np.int64), counts[k : k + limit]]
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), size, np.int32)), *map(pa.array, columns)], ["size", "before", "last", "a"])


def _with_pair_key(pairs: DataFrame, left: str, right: str, name: str) -> DataFrame:
    """Add the number of the pair of two columns."""

    @F.pandas_udf("long")
    def key(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(pair_key(a.to_numpy().view(np.uint64), b.to_numpy().view(np.uint64)).view(np.int64))

    return pairs.withColumn(name, key(left, right))


def collocations(docs: DataFrame, min_count: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The best phrases of two and three words of every language.

    ``docs`` has ``text`` and ``lang``; other columns are ignored. A null text has
    no words, a null language is ``und``, and repeated rows count again. With A-Z
    lower-cased, texts break at ``. , ; : ! ?`` and line ends into pieces, and
    those at spaces and tabs into words. Phrases found ``min_count`` times or more
    are scored by ``floor(1000000 * a * a / (l * r))``: ``a`` is their count and
    ``l`` and ``r`` the counts of the two parts at the cut that scores lowest, the
    first of equals. A phrase goes if a longer one around it has ``covered``
    percent of its count or more.

    Returns ``lang``, ``rank`` (1 to ``top``: by score, count, then the phrase in
    byte order), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language)
    and ``score``.
    """
    bound_text_batches(docs.sparkSession)
    lang = F.coalesce("lang", F.lit("und"))
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("salt"))
    words = docs.mapInArrow(_words, "lang string, word_key long, word string, f long")
    words = saved(words.groupBy("lang", "word_key", "word").agg(F.sum("f").alias("f")).filter((F.col("f") >= min_count) | F.col("word").isNull()))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_words(words))
    phrases = docs.select("text", "salt").mapInArrow(_phrases(frequent), "size int, before long, last long, a long")
    # Shards send each phrase once, so there is nothing to sum before the shuffle.
    phrases = phrases.repartition("size", "before", "last")
    phrases = saved(phrases.groupBy("size", "before", "last").agg(F.sum("a").alias("a")).filter(F.col("a") >= min_count))

    def word(k: int) -> DataFrame:
        extra = [F.col("lang")] if k == 1 else []
        return words.dropna().select(F.col("word_key").alias(f"k{k}"), F.col("word").alias(f"w{k}"), F.col("f").alias(f"f{k}"), *extra)

    pairs = saved(_with_pair_key(phrases.filter("size = 2").select(F.col("before").alias("k1"), F.col("last").alias("k2"), "a"), "k1", "k2", "pair"))
    triples = phrases.filter("size = 3").select(F.col("before").alias("pair"), F.col("last").alias("k3"), "a").join(pairs.withColumnRenamed("a", "f12"), "pair")
    triples = _with_pair_key(triples, "k2", "k3", "pair23").join(pairs.select(F.col("pair").alias("pair23"), F.col("a").alias("f23")), "pair23")
    triples = saved(triples)

    around = triples.select("pair", "a").union(triples.select("pair23", "a")).groupBy("pair").agg(F.max("a").alias("longer"))
    free = pairs.join(around, "pair", "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    of_two = free.join(word(1), "k1").join(word(2), "k2").select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", *_cut("f1", "f2"))
    of_three = triples.join(word(1), "k1").join(word(2), "k2").join(word(3), "k3")
    first, second = F.expr(SCORE.format(l="f1", r="f23")), F.expr(SCORE.format(l="f12", r="f3"))
    later = second < first
    cut = [F.when(later, b).otherwise(a).alias(name) for a, b, name in ((F.col("f1"), F.col("f12"), "l"), (F.col("f23"), F.col("f3"), "r"), (first, second, "score"))]
    of_three = of_three.select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "a", *cut)

    # First the best of each part of a language, then the best of those.
    ranked = of_two.union(of_three).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        best = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
        ranked = ranked.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    totals = words.filter("word IS NULL").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _cut(left: str, right: str) -> list[Column]:
    return [F.col(left).alias("l"), F.col(right).alias("r"), F.expr(SCORE.format(l=left, r=right)).alias("score")]


def document_collocations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The best 2000 phrases of every language of the stored documents."""
    return collocations(read_table(spark, table_dir, "documents"))

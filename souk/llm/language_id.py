"""Language of every word and text by a linear-chain conditional random field.

A word's features are its whole form (the lexicon), prefixes, suffixes and
byte trigrams, hashed into one weight table. Learned transitions carry the
language from word to word, so a word that fits two languages takes that of
its surroundings, and a text may switch. Forward-backward gives each word's
language probabilities; a text gets the language with the largest share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.shingles import Words, slices
from souk.session import bound_text_batches
from souk.sources.tables import read_table

UNDETERMINED = "und"
TABLE = 1 << 17

# Texts per language that the model is fitted on, about, and lines of each and
# characters of a line at most; the choice is by hash.
TRAINING_TEXTS, TRAINING_LINES, TRAINING_CHARS = 250, 200, 2000

TOLD = "struct<lang_pred: string, score: double, runs: array<struct<lang: string, first_word: int, n_words: int>>>"


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table rows of each word's affixes and form, and of every byte's trigram with the byte's word."""
    starts, ends = words.starts, words.ends
    fixed = [words.numbers()]
    for size in (1, 2, 3, 4):
        fixed.append(words.numbers(starts, np.minimum(starts + size, ends)) + np.uint64(size))
        fixed.append(words.numbers(np.maximum(ends - size, starts), ends) + np.uint64(size + 4))
    first = np.repeat(starts, np.maximum(ends - starts - 2, 0))
    of_word = np.repeat(np.arange(len(starts)), np.maximum(ends - starts - 2, 0))
    runs = np.arange(len(first)) - np.searchsorted(of_word, of_word)
    grams = words.numbers(first + runs, first + runs + 3)
    mask = np.uint64(TABLE - 1)
    return (np.stack(fixed, axis=1) & mask).astype(np.int64), (grams & mask).astype(np.int64), of_word


class LanguageField:
    """The field: ``weights`` of features and ``transitions`` between languages."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((TABLE, len(languages)), np.float32)
        self.transitions = np.zeros((len(languages), len(languages)), np.float32)

    def scores(self, features: tuple) -> np.ndarray:
        fixed, grams, of_word = features
        total = np.stack([np.bincount(of_word, self.weights[grams, k], len(fixed)) for k in range(len(self.languages))], axis=1)
        for column in fixed.T:
            total += self.weights[column]
        return total

    def marginals(self, scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each word's languages, and expected transitions.

        ``first`` marks the first word of each text. The words are cut into
        equal chunks that are passed side by side: once for the matrix of each
        whole chunk, once with the messages that enter it.
        """
        n, k = scores.shape
        length = max(1, int(np.sqrt(n)))
        chunks = -(-n // length)
        step = np.exp(np.clip(scores - scores.max(axis=1, keepdims=True), -30, 0))
        matrices = np.tile(np.eye(k), (chunks * length, 1, 1))
        moves = np.where(first[:, None, None], 1.0 / k, np.exp(self.transitions - self.transitions.max())[None])
        matrices[:n] = moves * step[:, None, :]
        matrices = matrices.reshape(chunks, length, k, k)

        whole = np.tile(np.eye(k), (chunks, 1, 1))
        for t in range(length):
            whole = whole @ matrices[:, t]
            whole /= whole.sum(axis=(1, 2), keepdims=True)
        enter, leave = np.ones((chunks, k)), np.ones((chunks, k))
        for c in range(1, chunks):
            enter[c] = enter[c - 1] @ whole[c - 1]
            enter[c] /= enter[c].sum()
        for c in range(chunks - 2, -1, -1):
            leave[c] = whole[c + 1] @ leave[c + 1]
            leave[c] /= leave[c].sum()

        forward, backward = np.empty((chunks, length + 1, k)), np.empty((chunks, length, k))
        forward[:, 0] = enter
        for t in range(length):
            message = np.einsum("ci,cij->cj", forward[:, t], matrices[:, t])
            forward[:, t + 1] = message / message.sum(axis=1, keepdims=True)
        backward[:, -1] = leave
        for t in range(length - 1, 0, -1):
            message = np.einsum("cij,cj->ci", matrices[:, t], backward[:, t])
            backward[:, t - 1] = message / message.sum(axis=1, keepdims=True)
        both = (forward[:, 1:] * backward).reshape(-1, k)[:n]
        pairs = (forward[:, :-1, :, None] * matrices * backward[:, :, None, :]).reshape(-1, k, k)[:n][~first]
        return both / both.sum(axis=1, keepdims=True), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)

    def fit(self, pieces: list[tuple[str, str]], rounds: int = 4, rate: float = 0.5, group_chars: int = 250_000) -> None:
        """Learn from (text, language) pieces, read one after another as code-switched text.

        The weights move after every group of pieces, which also bounds the
        memory that fitting takes.
        """
        groups = np.cumsum([len(text) for text, _ in pieces]) // group_chars
        squares, square_moves = np.full(self.weights.shape, 1e-3, np.float32), np.full(self.transitions.shape, 1e-3)
        for _ in range(rounds):
            for group in np.unique(groups):
                chosen = [pieces[k] for k in np.flatnonzero(groups == group)]
                self._learn(chosen, rate, squares, square_moves)

    def _learn(self, pieces: list[tuple[str, str]], rate: float, squares: np.ndarray, square_moves: np.ndarray) -> None:
        """One gradient step; the squares of all gradients so far set its size."""
        words = Words(pa.array([text for text, _ in pieces], pa.string()))
        if not len(words.starts):
            return
        truth = np.repeat([self.languages.index(language) for _, language in pieces], np.diff(np.concatenate(([0], words.text_ends))))
        fixed, grams, of_word = features = word_features(words)
        first = np.zeros(len(truth), bool)
        first[0] = True
        observed = np.zeros(self.transitions.shape)
        np.add.at(observed, (truth[:-1], truth[1:]), 1)
        likely, moves = self.marginals(self.scores(features), first)
        for k in range(len(self.languages)):
            error = (truth == k) - likely[:, k]
            gradient = np.bincount(grams, error[of_word], TABLE)
            for column in fixed.T:
                gradient += np.bincount(column, error, TABLE)
            squares[:, k] += gradient**2
            self.weights[:, k] += rate * gradient / np.sqrt(squares[:, k])
        change = observed - moves
        square_moves += change**2
        self.transitions += rate * change / np.sqrt(square_moves)

    def word_languages(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each word's languages, and the number of words up to the end of each text."""
        words = Words(texts)
        counts = np.diff(np.concatenate(([0], words.text_ends)))
        if not len(words.starts) or not self.languages:
            return np.zeros((len(words.starts), len(self.languages))), words.text_ends
        first = np.zeros(len(words.starts), bool)
        first[(words.text_ends - counts)[counts > 0]] = True
        return self.marginals(self.scores(word_features(words)), first)[0], words.text_ends

    def tell(self, texts: pa.Array, has_letter: np.ndarray) -> pa.StructArray:
        """Language, score and runs of equal language of each text, as ``TOLD`` has them."""
        likely, ends = self.word_languages(texts)
        starts = np.concatenate(([0], ends[:-1]))
        sums = np.concatenate((np.zeros((1, likely.shape[1])), np.cumsum(likely, axis=0)))
        shares = (sums[ends] - sums[starts]) / np.maximum(ends - starts, 1)[:, None]
        known = has_letter & (shares.sum(axis=1) > 0)
        names = np.array([*self.languages, UNDETERMINED], dtype=object)
        best = np.where(known, shares.argmax(axis=1) if self.languages else -1, -1)
        score = np.clip(np.where(known, shares.max(axis=1, initial=0), 0.0), 0, 1)

        # A run ends where the text or the likeliest language does.
        of = np.repeat(np.arange(len(ends)), ends - starts)
        words = np.flatnonzero(known[of])
        language = likely[words].argmax(axis=1) if len(words) else np.zeros(0, np.int64)
        at = np.flatnonzero(np.diff(of[words], prepend=-1) | np.diff(language, prepend=-1))
        lengths = np.diff(np.append(at, len(words)))
        first_word = words[at] - starts[of[words[at]]]
        fields = [pa.array(names[language[at]], pa.string()), pa.array(first_word, pa.int32()), pa.array(lengths, pa.int32())]
        offsets = np.searchsorted(of[words[at]], np.arange(len(ends) + 1))
        runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["lang", "first_word", "n_words"]))
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), runs], ["lang_pred", "score", "runs"])


def train_language_field(labelled: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> LanguageField:
    """Fit the field on about ``texts_per_language`` texts of every value of ``lang``.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``. Rows with a null are
    passed over; without any other row the field knows no language. The sample
    is the only part of the table that is gathered; its size grows neither with
    the table nor with its texts. Its lines are mixed, so that the transitions
    learn from changes of language.
    """
    labelled = labelled.select("doc_id", "text", "lang").dropna()
    share = labelled.groupBy("lang").count().select("lang", (F.lit(float(texts_per_language)) / F.col("count")).alias("share"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) / 1_000_000
    mixed = F.array_sort(F.transform(F.split("text", "\n"), lambda line: F.struct(F.xxhash64(line).alias("place"), F.left(line, F.lit(TRAINING_CHARS)).alias("line"))))
    lines = F.slice(mixed, 1, TRAINING_LINES)["line"].alias("lines")
    sample = labelled.join(F.broadcast(share), "lang").filter(chance < F.col("share")).select("doc_id", "lang", lines).toPandas().sort_values(["doc_id", "lang"])
    field = LanguageField(sorted(sample["lang"].unique()))
    pieces = [(line, lang) for lines, lang in zip(sample["lines"], sample["lang"], strict=True) for line in lines]
    np.random.default_rng(7).shuffle(pieces := np.array(pieces, dtype=object).reshape(-1, 2))
    field.fit([tuple(piece) for piece in pieces])
    return field


def told_language(text: Column, field: Broadcast) -> Column:
    """The language of a text as a column of type ``TOLD``; only the text enters the Python workers.

    A null text, or one without a letter, is ``und`` with score 0 and no runs,
    as is any text if the field knows no language.
    """

    bound_text_batches(SparkSession.active())

    @F.arrow_udf(TOLD)
    def tell(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, has_letter in columns:
            batch = pa.RecordBatch.from_arrays([texts, has_letter], ["text", "has_letter"])
            told = [field.value.tell(part.column("text"), np.array(part.column("has_letter").to_pylist(), bool)) for part in slices(batch, limit=250_000)]
            yield pa.concat_arrays(told) if told else pa.nulls(0, pa.string())

    # Else a filter on the result would run the field a second time.
    return tell.asNondeterministic()(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def predict_language(docs: DataFrame, field: LanguageField, keep: str = "doc_id") -> DataFrame:
    """The column ``keep``, ``lang_pred``, ``score`` (0 to 1) and ``runs`` for every row of ``docs``.

    Only the text counts, all of it. ``runs`` lists neighbouring words of one
    language: where it starts and how many words it has. The text gets the
    language with the largest share of its words. Repeated rows repeat their
    result; see :func:`told_language` for texts without one.
    """
    model = docs.sparkSession.sparkContext.broadcast(field)
    return docs.select(keep, told_language(F.col("text"), model).alias("told")).select(keep, "told.*")


def fold(doc_id: Column, folds: int) -> Column:
    """A stable part of the documents for each id, from 0 to ``folds - 1``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Language of every stored document, learned from three quarters of them."""
    docs = read_table(spark, table_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    field = train_language_field(docs.filter(~held_out))
    return predict_language(docs, field).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "runs")

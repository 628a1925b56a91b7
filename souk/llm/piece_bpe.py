"""SentencePiece BPE encoding and decoding by a table of last tokens.

Whatever the length of a text, each of its prefixes has exactly one encoding,
so one token per prefix describes them all: the last one. An automaton over the
vocabulary finds the tokens that end at a character; the right one is that
which fits the last token of the prefix before it, and two tokens fit if
merging their joint text gives the same two again. The ids of the whole text
are then read from the table backwards.

Texts are cut where no token of the vocabulary can reach across, and the parts
seen before are remembered up to a fixed size. The work is row-local: no
shuffle, and a lost task is simply run again.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from itertools import islice
from uuid import uuid4

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.shingles import slices
from souk.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space inside pieces

# Spaces with the letters or the other characters after them.
PARTS = rf"{SPACE}*\p{{L}}+|{SPACE}*[^{SPACE}\p{{L}}]+|{SPACE}+"
WHOLE = r"(?s:.+)"

NEVER = float("-inf")

# What a worker remembers: characters of text parts, the longest part worth it, and tested pairs of tokens.
MEMORY_CHARS, LONGEST_PART, MEMORY_PAIRS = 6_000_000, 64, 500_000

ID = struct.Struct("<I")


class PieceVocabulary:
    """Pieces, their merge priorities and the ids of single bytes, as a model file names them."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        probe = " ﬁ  A\t "
        if model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError("only models that keep texts as they are, with a space before them, are supported")
        ids = range(model.vocab_size())
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.pieces = {model.id_to_piece(i): i for i in ids if i not in special}
        self.scores = {piece: model.get_score(i) for piece, i in self.pieces.items()}
        if len(self.bytes) != 256 or not set().union(*self.pieces) <= self.pieces.keys():
            raise ValueError("the model must hold all bytes and every single character of its pieces")
        of_byte = {i: bytes([byte]) for byte, i in self.bytes.items()}
        of_piece = {i: piece.replace(SPACE, " ").encode() for piece, i in self.pieces.items()}
        self.surfaces = [of_byte.get(i, of_piece.get(i, b"")) for i in ids]


class PrefixTable:
    """Encodes text by the last token of each prefix."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.packed = {i: ID.pack(i) for i in range(len(vocabulary.surfaces))}
        self.matches = ahocorasick.Automaton()
        for piece, i in vocabulary.pieces.items():
            if self._merged(piece) == [piece]:  # else no text is ever merged to this piece
                self.matches.add_word(piece, (piece, len(piece), i))
        self.matches.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}
        split = regex.compile(PARTS).findall
        self.split = split if all(len(split(piece)) == 1 for piece in vocabulary.pieces) else regex.compile(WHOLE).findall
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _merged(self, text: str) -> list[str]:
        """The definition: join the two neighbours of best score, the first of equals, until none can be joined."""
        scores, tokens = self.vocabulary.scores, list(text)
        while True:
            joint = [scores.get(a + b, NEVER) for a, b in zip(tokens, tokens[1:])]
            best = max(joint, default=NEVER)
            if best == NEVER:
                return tokens
            at = joint.index(best)
            tokens[at : at + 2] = [tokens[at] + tokens[at + 1]]

    def _fit(self, left: str, right: str) -> bool:
        if len(self.fits) > MEMORY_PAIRS:
            self.fits.clear()
        fit = self.fits[left, right] = self._merged(left + right) == [left, right]
        return fit

    def encode_part(self, text: str) -> bytes:
        """Packed ids of one part of a text."""
        if text in self.matches:
            return self.packed[self.matches.get(text)[2]]
        pieces, fits = self.vocabulary.pieces, self.fits
        last: list[tuple | None] = [None] * (len(text) + 1)
        for end, match in self.matches.iter(text):
            piece, size, _ = match
            if last[end + 1]:
                continue  # only one token can be right
            before = last[end + 1 - size]
            if before:
                fit = fits.get((before[0], piece))
                if fit or fit is None and self._fit(before[0], piece):
                    last[end + 1] = match
            elif end + 1 == size or text[end - size] not in pieces:  # the start, or a character that no piece holds
                last[end + 1] = match
        ids, at = [], len(text)
        while at:
            if last[at]:
                _, size, i = last[at]
                ids.append(self.packed[i])
                at -= size
            else:
                at -= 1
                ids += [self.packed[self.vocabulary.bytes[byte]] for byte in reversed(text[at].encode())]
        return b"".join(reversed(ids))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text with begin and end, as little-endian unsigned 32-bit integers."""
        parts = [self.split(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        known, long = self.known, {}
        for part in set().union(*parts).difference(known):
            if len(part) > LONGEST_PART:
                long[part] = self.encode_part(part)
            else:
                known[part] = self.encode_part(part)
                self.size += len(part)
        find = known.__getitem__ if not long else (known | long).__getitem__
        begin, end = self.packed[self.vocabulary.begin], self.packed[self.vocabulary.end]
        ids = [b"".join([begin, *map(find, of_text), end]) for of_text in parts]
        if self.size > MEMORY_CHARS:  # forget the older half
            for part in list(islice(known, len(known) // 2)):
                self.size -= len(part)
                del known[part]
        return ids

    def decode(self, ids: bytes) -> str:
        """The text that packed ids stand for; bytes that are no UTF-8 become replacement characters."""
        surfaces = self.vocabulary.surfaces
        text = b"".join([surfaces[i] for i in np.frombuffer(ids, "<u4").tolist()])
        return text.removeprefix(b" ").decode("utf-8", "replace")


# The table of the vocabulary that this worker used last, kept from task to task.
_last_table: dict[str, PrefixTable] = {}


def _table_of_worker(name: str, vocabulary: Broadcast) -> PrefixTable:
    if name not in _last_table:
        _last_table.clear()
        _last_table[name] = PrefixTable(vocabulary.value)
    return _last_table[name]


def encode_pieces(texts: DataFrame, model_file: str, keep: str = "doc_id") -> DataFrame:
    """Encode ``text`` of each row and decode the ids again.

    Returns the column ``keep``, ``n_tokens``, ``token_ids`` (binary: little-endian
    unsigned 32-bit integers, begin and end included, as training shards hold
    them) and ``decoded``. A null text counts as an empty one, which has the begin
    and the end only. Characters that the vocabulary lacks become bytes. Repeated
    rows give repeated results; other columns are ignored. ``model_file`` is read
    where the job starts, so executors need no copy of it.
    """
    vocabulary = texts.sparkSession.sparkContext.broadcast(PieceVocabulary(model_file))
    name = uuid4().hex
    kept_type = texts.schema[keep].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table_of_worker(name, vocabulary)
        for batch in batches:
            for part in slices(batch):
                ids = table.encode(part.column("text").to_pylist())
                counts = pa.array([len(i) // 4 for i in ids], pa.int64())
                decoded = pa.array(map(table.decode, ids), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(keep), counts, pa.array(ids, pa.binary()), decoded], [keep, "n_tokens", "token_ids", "decoded"])

    rows = texts.select(keep, F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"{keep} {kept_type}, n_tokens long, token_ids binary, decoded string")


def piece_digests(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document.

    Lets two systems compare how they tokenize a corpus without moving it.
    ``tokenizer_dir`` defaults to the folder that ``TOKENIZER_DIR`` names.
    """
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    coded = encode_pieces(read_table(spark, table_dir, "documents"), model_file)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

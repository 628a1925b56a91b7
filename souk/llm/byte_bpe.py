"""Byte-level BPE encoding and decoding by replaying merges over a vocabulary.

Texts are cut into pieces by the split pattern of the tokenizer. The distinct
pieces of a batch form a small corpus that is encoded together: an inverted
index leads from each possible merge to the positions where its two tokens
stand side by side, and the merges are applied in rank order, touching only
those positions and their neighbours. Pieces already encoded are remembered
up to a fixed number of bytes, so memory stays bounded whatever the input.

The work is row-local: no shuffle, and a lost task is simply run again.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections.abc import Iterable, Iterator
from itertools import islice
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.shingles import slices
from souk.session import bound_text_batches
from souk.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

# How an id is packed.
ID = struct.Struct("<I")

# The single bytes, and the empty cell at 256.
BYTES = [bytes([k]) for k in range(256)] + [b""]

# Characters of pieces that a worker remembers before it forgets the older half;
# a million takes some 25 MB. More saves time where workers do nothing else.
MEMORY_CHARS = 2_000_000
LARGE_MEMORY_CHARS = 9_000_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class MergeReplay:
    """Encodes many byte strings at once by replaying merges in rank order."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.by_rank = pa.array([self.tokens.get(k, b"") for k in range(max(ranks.values(), default=-1) + 1)], pa.binary())
        self.first_merges = np.full((257, 257), -1, dtype=np.int32)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.first_merges[token[0], token[1]] = rank

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as greedy lowest-rank merging gives them.

        The ids of a piece come as packed 32-bit integers, which cost a
        worker far less memory than lists.
        """
        ranks = self.ranks
        out = [ID.pack(ranks[p]) if p in ranks else b"" for p in pieces]
        todo = [i for i, ids in enumerate(out) if not ids and pieces[i]]
        # One row of cells for all pieces; an empty cell separates two pieces.
        sizes = np.array([len(pieces[i]) for i in todo], dtype=np.int64)
        starts = np.cumsum(sizes + 1) - sizes
        row = np.full(int(sizes.sum()) + len(todo) + 1, 256, dtype=np.int32)
        row[np.delete(np.arange(len(row)), np.append(starts - 1, len(row) - 1))] = np.frombuffer(b"".join([pieces[i] for i in todo]), np.uint8)
        cells = [BYTES[k] for k in row.tolist()]
        after = list(range(1, len(cells) + 1))
        before = list(range(-1, len(cells) - 1))

        # The inverted index: merge rank -> positions of its left token.
        first = self.first_merges[row[:-1], row[1:]]
        found = np.flatnonzero(first >= 0)
        found = found[np.argsort(first[found], kind="stable")]
        queue, cuts = np.unique(first[found], return_index=True)
        queue = queue.tolist()
        places = dict(zip(queue, (x.tolist() for x in np.split(found, cuts[1:])), strict=False))

        def note(rank: int, at: int) -> None:
            if rank not in places:
                places[rank] = []
                heapq.heappush(queue, rank)
            places[rank].append(at)

        while queue:
            current = heapq.heappop(queue)
            for at in sorted(places.pop(current)):
                rank, token = current, self.tokens[current]
                while True:
                    right = after[at]
                    if not cells[at] or not cells[right] or cells[at] + cells[right] != token:
                        break  # an earlier merge took one of the two tokens
                    cells[at], cells[right] = token, b""
                    after[at] = after[right]
                    before[after[at]] = at
                    # Only the pairs with the two neighbours are new.
                    left, right = before[at], after[at]
                    with_left = ranks.get(cells[left] + token) if cells[left] else None
                    with_right = ranks.get(token + cells[right]) if cells[right] else None
                    if with_left is not None:
                        note(with_left, left)
                    if with_right is not None:
                        note(with_right, at)
                    lowest = rank
                    if with_right is not None and with_right < lowest:
                        lowest = with_right
                    if with_left is not None and with_left <= lowest:
                        lowest, at = with_left, left
                    if lowest == rank:
                        break
                    rank = lowest  # this piece now has a merge of lower rank, which goes first
                    token = self.tokens[rank]
        for i, start in zip(todo, starts.tolist(), strict=True):
            at, ids = start, []
            while cells[at]:
                ids.append(ID.pack(ranks[cells[at]]))
                at = after[at]
            out[i] = b"".join(ids)
        return out

    def decode(self, ids: Iterable[int]) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[i] for i in ids])

    def decode_all(self, ids: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """The bytes of several texts whose ids stand one after another; ``ends`` starts with 0."""
        tokens = self.by_rank.take(pa.array(ids))
        byte_ends = np.concatenate(([0], np.cumsum(pc.binary_length(tokens).to_numpy(zero_copy_only=False)))).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(byte_ends[ends]), tokens.buffers()[2] or pa.py_buffer(b"")])


class TextCoder:
    """Encodes whole texts; remembers pieces between batches up to ``memory_chars``."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, memory_chars: int = MEMORY_CHARS):
        self.memory_chars = memory_chars
        self.replay = MergeReplay(ranks)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.size = 0

    def pieces(self, texts: list[str]) -> list[list[str]]:
        """The pieces of each text, all of them known from then on."""
        pieces = [self.split(text) for text in texts]
        wanted = set().union(*pieces)
        if self.size > self.memory_chars:
            for piece in list(islice(self.known, len(self.known) // 2)):
                self.size -= len(piece)
                del self.known[piece]
        fresh = list(wanted.difference(self.known))
        self.known.update(zip(fresh, self.replay.encode([p.encode() for p in fresh]), strict=True))
        self.size += sum(map(len, fresh))
        return pieces

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        return [np.frombuffer(ids, "<u4").tolist() for ids in self.packed(texts)]

    def packed(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as packed 32-bit integers."""
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in self.pieces(texts)]


# The coder that this worker used last, kept from task to task.
_last_coder: dict[str, TextCoder] = {}


def _coder_of_worker(name: str, ranks: Broadcast, pattern: str, memory_chars: int) -> TextCoder:
    if name not in _last_coder:
        _last_coder.clear()
        _last_coder[name] = TextCoder(ranks.value, pattern, memory_chars)
    return _last_coder[name]


def coded_text(text: Column, rank_file: str, pattern: str = SPLIT_PATTERN, memory_chars: int = MEMORY_CHARS) -> Column:
    """Token ids of a text and the bytes that they stand for, as ``token_ids`` and ``decoded`` of one column.

    A null text counts as an empty one: no ids, no bytes. Only the text enters
    the Python workers. ``rank_file`` is read where the job starts and its
    content sent to the tasks, so executors need no copy of the file.
    """
    spark = SparkSession.active()
    bound_text_batches(spark)
    ranks = spark.sparkContext.broadcast(load_ranks(rank_file))
    name = uuid4().hex

    @F.arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def code(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder_of_worker(name, ranks, pattern, memory_chars)
        for texts in columns:
            coded = [_coded(part.column("text"), coder) for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]))]
            yield pa.concat_arrays(coded) if coded else pa.nulls(0, pa.string())
        pa.default_memory_pool().release_unused()  # other stages run in the same worker

    return code(F.coalesce(text, F.lit("")))


def _coded(texts: pa.Array, coder: TextCoder) -> pa.StructArray:
    packed = coder.packed(texts.to_pylist())
    ends = np.cumsum([0, *map(len, packed)]) // ID.size
    ids = np.frombuffer(b"".join(packed), "<i4")
    token_ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
    return pa.StructArray.from_arrays([token_ids, coder.replay.decode_all(ids, ends)], ["token_ids", "decoded"])


def encode_texts(texts: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN, keep: str = "doc_id", memory_chars: int = MEMORY_CHARS) -> DataFrame:
    """The column ``keep``, ``token_ids`` and ``decoded`` of each row, as :func:`coded_text` has them.

    Repeated rows give repeated results; other columns are ignored.
    """
    return texts.select(keep, coded_text(F.col("text"), rank_file, pattern, memory_chars).alias("coded")).select(keep, "coded.*")


def token_digests(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded bytes for every document.

    Lets two systems compare how they tokenize a corpus without moving it.
    ``tokenizer_dir`` defaults to the folder that ``TOKENIZER_DIR`` names.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    coded = encode_texts(read_table(spark, table_dir, "documents"), rank_file, memory_chars=LARGE_MEMORY_CHARS)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

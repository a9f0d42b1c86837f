"""Pack tokenised documents into training sequences of a fixed length.

Documents are tokenised in place; only one small row per piece is shuffled.
Pieces are then placed by online best-fit over a bounded number of open
sequences, which a bitset indexes by free space: the tightest open sequence
that still has room takes the next piece, and when too many are open, the
fullest closes first.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END_OF_DOCUMENT = 0
_MARK = " ~ "  # one token, which few words have
_ENTRY_BYTES = 120  # what a remembered word takes besides its letters and ids
_PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordTokenizer:
    """Token ids of whole texts, with the ids of words seen before kept in memory.

    Fits tokenizers that lower-case, drop white space and never join
    characters across it, so that a text's ids are those of its words in turn.
    Memory is bounded by about ``max_bytes`` and one batch of words, however long the words are.
    """

    def __init__(self, path: str, max_bytes: int = 200 << 20):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.max_bytes, self.known, self.size = Tokenizer.from_file(path), max_bytes, {b"": b""}, 0
        self.mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, np.uint32).tobytes()
                for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, found in one text of all of them with a mark in between."""
        ids = np.frombuffer(self._encode([_MARK.join(words)])[0], np.uint32)
        marks = np.flatnonzero(ids == self.mark) if len(self.mark) == 1 else []
        if len(marks) + 1 != len(words):  # some word has the mark in it
            return self._encode(words)
        data, edges = ids.tobytes(), [-1, *marks.tolist(), len(ids)]
        return [data[4 * a + 4:4 * b] for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def _learn(self, words: set[bytes]) -> None:
        """Add words; punctuation after a purely alphabetic word is always a token run of its own."""
        parts = {}
        for word in words:
            stem = word.rstrip(_PUNCTUATION)
            parts[word] = (stem, word[len(stem):]) if len(stem) < len(word) and stem.decode().isalpha() else (word,)
        new = list({part for both in parts.values() for part in both}.difference(self.known))
        for at in range(0, len(new), 256):
            self.known.update(zip(new[at:at + 256], self._encode_words([x.decode() for x in new[at:at + 256]]), strict=True))
        self.known.update((word, b"".join([self.known[x] for x in both])) for word, both in parts.items() if len(both) > 1)
        self.size += sum(len(x) + len(self.known[x]) + _ENTRY_BYTES for x in {*new, *words})

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers; none for null."""
        for at in range(0, len(texts), 64):
            # A text with "<|" may hold a special token, whose letter case counts.
            split = [None if text and "<|" in text else (text or "").encode().lower().replace(b"\n", b" ").split(b" ") for text in texts[at:at + 64]]
            if self.size > self.max_bytes:
                self.known, self.size = {b"": b""}, 0
            if missing := set().union(*filter(None, split)).difference(self.known):
                self._learn(missing)
            for text, words in zip(texts[at:at + 64], split, strict=True):
                yield self._encode([text])[0] if words is None else b"".join(map(self.known.__getitem__, words))


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """A tokenizer that a Python worker keeps, with the words that it knows, from one task to the next."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut what exceeds ``capacity`` tokens.

    Every document ends with the id 0, so a null or empty text is one piece of
    one token. Returns doc_id, piece, start, length, ids_crc32 and, if asked
    for, the ids themselves. Repeated rows each get their own pieces.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), tokenizer.encode(part["text"].to_pylist()), strict=True):
                    ids += END_OF_DOCUMENT.to_bytes(4, "little")
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start:start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own), own))
                columns = list(zip(*rows, strict=True))
                out = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=False)]
                if with_ids:
                    out.append(pa.array([np.frombuffer(x, np.uint32).astype(np.int32) for x in columns[5]], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(out, names[:len(out)])

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def best_fit(lengths: Iterable[int], capacity: int, max_open: int) -> tuple[list[int], list[int], int]:
    """Place each length online; returns the bin and offset of each, and the number of bins.

    Bit s of ``spaces`` is set while an open bin has exactly s tokens free.
    """
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = n_open = n_bins = 0
    bins, offsets = [], []
    for length in lengths:
        if room := spaces >> length:
            space = length + (room & -room).bit_length() - 1
            own = open_bins[space].pop()
            if not open_bins[space]:
                spaces ^= 1 << space
            n_open -= 1
        else:
            if n_open >= max_open:
                fullest = (spaces & -spaces).bit_length() - 1
                open_bins[fullest].pop()
                if not open_bins[fullest]:
                    spaces ^= 1 << fullest
                n_open -= 1
            own, space, n_bins = n_bins, capacity, n_bins + 1
        bins.append(own)
        offsets.append(capacity - space)
        if left := space - length:
            open_bins[left].append(own)
            spaces |= 1 << left
            n_open += 1
    return bins, offsets, n_bins


def pack_pieces(pieces: DataFrame, capacity: int = 2048, max_open: int = 1 << 15, block_rows: int = 1 << 19) -> DataFrame:
    """Add sequence_id and offset to pieces, so that sequences fill without gaps.

    Tasks pack blocks of pieces on their own, longest first; each leaves a few
    sequences partly filled. Ids are unique but not consecutive.
    """
    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, used, held, rows = TaskContext.get().partitionId(), 0, [], 0

        def block() -> Iterator[pa.RecordBatch]:
            nonlocal used
            table = pa.Table.from_batches(held)
            order = np.argsort(-table["length"].to_numpy(), kind="stable")
            table = table.take(order)
            bins, offsets, n = best_fit(table["length"].to_pylist(), capacity, max_open)
            ids = np.array(bins, np.int64) + (used + (task << 40))
            used += n
            yield from (table.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets, pa.int64()))
                        .to_batches(max_chunksize=10_000))

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= block_rows:
                yield from block()
                held, rows = [], 0
        if rows:
            yield from block()

    schema = pieces.schema.simpleString()[7:-1] + ",sequence_id:bigint,offset:bigint"
    # Sorting makes a repeated task pack alike; large documents spread by piece.
    spread = pieces.repartition("doc_id", "piece").sortWithinPartitions("doc_id", "piece")
    return spread.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Where every piece of every document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return pack_pieces(token_pieces(docs, tokenizer_path, capacity), capacity)


def build_sequences(docs: DataFrame, packed: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """The token ids of every packed sequence: sequence_id, ids. Document ids must be unique."""
    ids = token_pieces(docs, tokenizer_path, capacity, with_ids=True).select("doc_id", "piece", "ids")
    placed = packed.select("doc_id", "piece", "sequence_id", "offset").join(ids, ["doc_id", "piece"])
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # at most ``capacity`` tokens
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens of the lower-case word tokenizer."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

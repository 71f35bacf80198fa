"""Token files: documents as token ids in independently compressed frames.

A shard is one file, readable by any zstd tool:

* zstd frames, each holding the ids of some whole documents as little-endian
  unsigned integers (16 bits if the vocabulary allows, else 32);
* a skippable frame with the directory, an Arrow stream of ``doc_id``,
  ``n_tokens`` and ``frame``, one row per document;
* the seek table of the zstd seekable format: per frame its compressed and
  plain size and a checksum of the plain bytes.

A reader takes the two tables from the end of the file and then decompresses
only the frames that hold the documents it wants. Shards are numbered in
ascending doc_id order. A task writes its shard under a name of its own and
renames it when complete, so a retry after a lost executor leaves a whole file.

Executors write with pyarrow's file systems, so the folder must be one that
pyarrow reaches: a shared local mount, hdfs, s3 or gs.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termindex.sources.storage import child_names, make_dirs

#: A frame is closed once it holds this many ids; a longer document has a frame of its own.
FRAME_TOKENS = 1 << 16
#: Words whose ids each Python worker remembers, and their greatest length.
KNOWN_WORDS, KNOWN_LENGTH = 700_000, 64

# Magic numbers of the zstd frame format and its seekable extension.
DIRECTORY_MAGIC, SEEK_MAGIC, SEEK_END = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80


def file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The pyarrow file system of a Hadoop path, and the path within it."""
    path = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", path))
    return pa.fs.FileSystem.from_uri(path)


def _byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class BlankRun(KeyError):
    """A text holds blanks side by side, so its pieces depend on each other."""


class Encoder(dict):
    """A byte-level BPE tokenizer that remembers the ids of each word it meets.

    The tokenizer's split pattern lets a token begin with a space but never
    hold one further inside, except in runs of blanks. So the ids of a text are
    those of its pieces cut before every space; texts with runs of blanks are
    encoded whole. Likewise a word of letters is apart from a mark after it.
    """

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.packed = [number.tobytes() for number in np.arange(size, dtype=self.dtype)]
        self.letters = _byte_letters()
        self.marks = {mark: self._whole(mark) for mark in ".,;:!?"}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def __missing__(self, word: str) -> bytes:
        """Ids of a space and a word that is not known yet."""
        if word.isalpha():
            # The split pattern keeps a space and letters as one piece.
            piece = f" {word}".encode().decode("latin-1").translate(self.letters)
            ids = b"".join([self.packed[token.id] for token in self.model.tokenize(piece)])
        elif not word or word[0].isspace() or word[-1].isspace():
            raise BlankRun(word)
        elif word[-1] in self.marks and word[:-1].isalpha():
            ids = self[word[:-1]] + self.marks[word[-1]]
        else:
            ids = self._whole(f" {word}")
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if rest and first[-1:].isspace():
            return self._whole(text)
        try:
            return self._whole(first) + b"".join(map(self.__getitem__, rest))
        except BlankRun:
            return self._whole(text)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """One encoder per Python worker, which keeps its words from task to task."""
    return Encoder(tokenizer)


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


class _Shard:
    """Collects documents and writes them as frames and tables."""

    def __init__(self, out: pa.NativeFile, dtype: np.dtype) -> None:
        self.out, self.dtype = out, dtype
        self.packer = zstandard.ZstdCompressor(level=3)
        self.open: list[bytes] = []
        self.size = 0
        self.seeks: list[bytes] = []
        self.rows: tuple[list, list, list] = ([], [], [])

    def add(self, doc_id: int | None, ids: bytes) -> None:
        for column, value in zip(self.rows, (doc_id, len(ids) // self.dtype.itemsize, len(self.seeks))):
            column.append(value)
        self.open.append(ids)
        self.size += len(ids)
        if self.size >= FRAME_TOKENS * self.dtype.itemsize:
            self.flush()

    def flush(self) -> None:
        if self.open:
            plain = b"".join(self.open)
            packed = self.packer.compress(plain)
            self.out.write(packed)
            self.seeks.append(struct.pack("<III", len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
            self.open, self.size = [], 0

    def close(self) -> None:
        self.flush()
        schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("frame", pa.int32())], {"width": str(self.dtype.itemsize)})
        table = pa.BufferOutputStream()
        with pa.ipc.new_stream(table, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(pa.record_batch([pa.array(c, t) for c, t in zip(self.rows, schema.types)], schema=schema))
        directory = _skippable(DIRECTORY_MAGIC, table.getvalue().to_pybytes())
        self.out.write(directory)
        end = struct.pack("<IBI", len(self.seeks), HAS_CHECKSUMS, SEEK_END)
        self.out.write(_skippable(SEEK_MAGIC, b"".join(self.seeks) + end))


def _write(folder: str, tokenizer: str, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder = _encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        files, base = file_system(folder)
        name = f"{base}/tokens-{TaskContext.get().partitionId():06d}.zst"
        own = f"{base}/.writing-{uuid.uuid4().hex}"
        with files.open_output_stream(own, compression=None) as out:
            shard = _Shard(out, encoder.dtype)
            while first is not None:
                for doc_id, text in zip(first.column(0), first.column(1)):
                    shard.add(doc_id.as_py(), encoder.encode(text.as_py() or "") + end)
                first = next(batches, None)
            shard.close()
        files.move(own, name)
        yield pa.record_batch([[name.rpartition("/")[2]], pa.array([len(shard.rows[0])], pa.int64()), pa.array([sum(shard.rows[1])], pa.int64())], ["shard", "documents", "tokens"])

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> list[tuple[str, int, int]]:
    """Encode every whole text and write the ids in ascending doc_id order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the content of a byte-level BPE tokenizer file of the
    tokenizers library. ``end_id`` follows each document; a null text is
    encoded as an empty one. Rows without a doc_id come first; rows that share
    one are ordered by text. ``folder`` must be new. Returns name, documents
    and ids of each shard.
    """
    make_dirs(docs.sparkSession, folder)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = docs.mapInArrow(_write(folder, tokenizer, end_id), "shard string, documents long, tokens long").collect()
    return sorted(map(tuple, shards))


class TokenFile:
    """Random access to one shard."""

    def __init__(self, path: str) -> None:
        files, path = file_system(path)
        self.source = files.open_input_file(path)
        size = self.source.size()
        count, _, magic = struct.unpack("<IBI", self.source.read_at(9, size - 9))
        if magic != SEEK_END:
            raise ValueError(f"{path} does not end in a seek table")
        begin = size - 9 - 12 * count
        seeks = np.frombuffer(self.source.read_at(12 * count, begin), "<u4").reshape(-1, 3)
        self.places = np.concatenate([[0], np.cumsum(seeks[:, 0], dtype=np.int64)])
        self.checksums = seeks[:, 2]
        start = int(self.places[-1]) + 8
        self.directory = pa.ipc.open_stream(self.source.read_at(begin - 8 - start, start)).read_all()
        self.dtype = np.dtype(f"<u{self.directory.schema.metadata[b'width'].decode()}")
        self.lengths = self.directory["n_tokens"].to_numpy()
        self.frames = self.directory["frame"].to_numpy()

    def frame(self, k: int) -> np.ndarray:
        plain = zstandard.ZstdDecompressor().decompress(self.source.read_at(int(self.places[k + 1] - self.places[k]), int(self.places[k])))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self.checksums[k]:
            raise ValueError(f"frame {k} is damaged")
        return np.frombuffer(plain, self.dtype)

    def documents(self, doc_ids: set[int] | None = None) -> Iterator[tuple[int, int | None, np.ndarray]]:
        """Row number, doc_id and ids of the wanted documents (default: all)."""
        ids = self.directory["doc_id"].to_pylist()
        ends = np.cumsum(self.lengths)
        heads = ends - self.lengths
        wanted = range(len(ids)) if doc_ids is None else [k for k, x in enumerate(ids) if x in doc_ids]
        held, tokens = -1, np.zeros(0, self.dtype)
        for k in wanted:
            if self.frames[k] != held:
                held = int(self.frames[k])
                tokens, begin = self.frame(held), heads[np.searchsorted(self.frames, held)]
            yield k, ids[k], tokens[heads[k] - begin : ends[k] - begin]


def _summarise(folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                file = TokenFile(f"{folder}/{name}")
                sums = [zlib.crc32(ids.astype("<u4").tobytes()) for _, _, ids in file.documents()]
                starts = start + np.cumsum(file.lengths) - file.lengths
                columns = [file.directory["doc_id"].combine_chunks(), pa.array(starts), pa.array(file.lengths), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return run


def read_token_summary(spark: SparkSession, folder: str, shards: list[tuple[str, int, int]]) -> DataFrame:
    """Read token files back: per document its place, length and CRC-32.

    ``shards`` is what ``write_token_files`` returned. ``start`` counts the ids
    of all documents before it; ``ids_crc32`` is taken over the ids as
    little-endian unsigned 32-bit integers. Every frame is checked.
    """
    if missing := {name for name, _, _ in shards} - set(child_names(spark, folder)):
        raise FileNotFoundError(f"{folder} lacks {sorted(missing)}")
    starts, before = [], 0
    for name, _, tokens in shards:
        starts.append((name, before))
        before += tokens
    files = spark.createDataFrame(starts, "shard string, start long").repartitionByRange(max(1, len(starts)), "shard")
    return files.mapInArrow(_summarise(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")

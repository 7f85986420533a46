"""Write documents as token ids to compressed files, and read single documents back.

A file holds one Zstandard frame for each document, in ascending order of
their ids, one more frame with the document ids, and the seek table of
Zstandard's seekable format: the sizes of all frames and a checksum of each.
Readers fetch the table, then only the frames they want; any Zstandard tool
can decompress the whole file.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.pretokens import SPECIAL, spaced_pieces, string_chunks
from payrisk.llm.storage import stored

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FRAME = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])

#: Pieces of text whose ids a task remembers.
REMEMBERED = 500_000


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, as Spark writes it, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (pafs.LocalFileSystem(), path) if path.startswith("/") else pafs.FileSystem.from_uri(path)


#: Stands in the files for a missing id; no other id is as small.
NO_ID = -(1 << 63)


class PieceEncoder:
    """Texts to ids with a byte-level vocabulary of the ``tokenizers`` library.

    The library encodes each piece of text by itself, so its ids for a piece
    are kept and used again.  Texts with contractions or special tokens go to
    the library whole.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[str, bytes] = {}

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(e)}I", *e.ids) for e in found]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        odd = [bool(SPECIAL.search(t)) for t in texts]
        pieces = spaced_pieces(["" if o else t for t, o in zip(texts, odd)])
        words = pieces.distinct()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        self.known.update(zip(new, self._library(new)))
        ids = [self.known[w] for w in words]
        for i, text in enumerate(texts):
            yield self._library([text])[0] if odd[i] else b"".join([ids[p] for p in pieces.of_text(i)])


@lru_cache(maxsize=1)
def encoder_of(vocabulary: str) -> PieceEncoder:
    """An encoder that stays in the worker process, so that later tasks know the pieces of earlier ones."""
    return PieceEncoder(vocabulary)


class TokenFileWriter:
    """Writes documents one after the other; ``close`` adds their ids and the seek table."""

    def __init__(self, path: str, level: int = 1):
        system, local = file_system(path)
        system.create_dir(local.rsplit("/", 1)[0], recursive=True)
        self.stream = system.open_output_stream(local, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self.frames, self.doc_ids = [], []

    def _frame(self, data: bytes) -> None:
        compressed = self.compressor.compress(data)
        self.stream.write(compressed)
        self.frames.append((len(compressed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def write(self, doc_id: int, ids: bytes) -> None:
        self._frame(ids)
        self.doc_ids.append(doc_id)

    def close(self) -> None:
        self._frame(np.array(self.doc_ids, "<i8").tobytes())
        table = np.array(self.frames, FRAME).tobytes()
        number = lambda n: int(n).to_bytes(4, "little")
        self.stream.write(number(SKIPPABLE) + number(len(table) + 9) + table + number(len(self.frames)) + b"\x80"
                          + number(SEEKABLE))
        self.stream.close()


class TokenFile:
    """Reads documents of a file by place; a damaged frame raises an error."""

    def __init__(self, path: str):
        system, local = file_system(path)
        self.file, self.decompressor = system.open_input_file(local), zstandard.ZstdDecompressor()
        size = self.file.size()
        end = self.file.read_at(9, size - 9)
        if int.from_bytes(end[5:], "little") != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        frames = int.from_bytes(end[:4], "little")
        self.frames = np.frombuffer(self.file.read_at(frames * FRAME.itemsize, size - 9 - frames * FRAME.itemsize), FRAME)
        self.starts = np.append(0, np.cumsum(self.frames["compressed"], dtype=np.int64))
        self.doc_ids = np.frombuffer(self._read(frames - 1), "<i8")

    def _read(self, frame: int) -> bytes:
        compressed, size, checksum = self.frames[frame].tolist()
        data = self.decompressor.decompress(self.file.read_at(compressed, int(self.starts[frame])), max_output_size=size)
        if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {frame} is damaged")
        return data

    def __len__(self) -> int:
        return len(self.doc_ids)

    def tokens(self, place: int) -> np.ndarray:
        """The ids of the document at a place, the end id included."""
        return np.frombuffer(self._read(place), "<u4")

    def find(self, doc_id: int) -> np.ndarray | None:
        """The ids of a document, or None if the file doesn't have it."""
        place = int(np.searchsorted(self.doc_ids, doc_id))
        return self.tokens(place) if place < len(self) and self.doc_ids[place] == doc_id else None


def write_token_files(docs: DataFrame, folder: str, vocabulary_file: str, *, doc_id: str = "doc_id",
                      text: str = "text", end_id: int = 0) -> DataFrame:
    """Encode all texts, write them under ``folder`` and return the files' table.

    Documents are in ascending order of ``doc_id``, a whole number, within and
    across files; ``end_id`` follows each.  Null and empty texts consist of the
    end id.  Rows that repeat an id are written each, in the order of their
    texts; rows without id come first.  The table has ``path``, ``first_doc``,
    ``last_doc``, ``n_docs``, ``n_tokens`` and ``start``, the tokens in all
    files before.  A task that runs again writes a file of another name, and
    the table lists only the files of tasks that ended well.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def write(batches):
        encoder = writer = None
        tokens, path = 0, f"{folder.rstrip('/')}/{uuid.uuid4().hex}.tokens.zst"
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, texts in string_chunks(batch.column(1)):
                encoder = encoder or encoder_of(shared.value)
                writer = writer or TokenFileWriter(path)
                for place, data in enumerate(encoder.encode(texts), first):
                    writer.write(NO_ID if ids[place] is None else ids[place], data + end)
                    tokens += len(data) // 4 + 1
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "first_doc": writer.doc_ids[0],
                                               "last_doc": writer.doc_ids[-1], "n_docs": len(writer.doc_ids),
                                               "n_tokens": tokens}])

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), text)
    files = (rows.repartitionByRange("id").sortWithinPartitions("id", text)
             .mapInArrow(write, "path string, first_doc long, last_doc long, n_docs long, n_tokens long"))
    before = Window.orderBy("first_doc", "last_doc").rowsBetween(Window.unboundedPreceding, -1)
    return stored(files, "token-files").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (tokens before it), ``n_tokens`` and ``ids_crc32``."""
    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                sizes, sums = np.zeros(len(file), np.int64), np.zeros(len(file), np.int64)
                for place in range(len(file)):
                    ids = file.tokens(place)
                    sizes[place], sums[place] = len(ids), zlib.crc32(ids.tobytes())
                starts = start + np.cumsum(sizes) - sizes
                ids = pa.array(file.doc_ids, pa.int64(), mask=file.doc_ids == NO_ID)
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, pa.int64()) for x in (starts, sizes, sums))],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_documents(files: DataFrame, doc_ids: Sequence[int]) -> dict[int, np.ndarray]:
    """The ids of a few documents, from only the files and frames that hold them."""
    wanted = sorted(set(doc_ids))
    held = F.exists(F.array(*map(F.lit, wanted)), lambda d: d.between(F.col("first_doc"), F.col("last_doc")))
    out = {}
    for row in files.where(held).select("path").collect() if wanted else []:
        file = TokenFile(row["path"])
        out.update({d: ids for d in wanted if (ids := file.find(d)) is not None})
    return out

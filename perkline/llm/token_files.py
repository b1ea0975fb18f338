"""Token files: one zstandard frame per document, with a seek table at the end.

A file is a plain zstandard file in the public seekable format: independent frames, then a skippable frame that lists
each frame's compressed and decompressed size and a checksum of its content.  Before it, another skippable frame holds
the width of an id in bytes and the documents' ids.  A reader fetches the two tables and then only the frames of the
documents that it wants; ordinary tools can decompress the whole file.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.storage import in_id_order, read_documents, scratch_path, stored
from perkline.llm.tokens import ENCODED_BYTES, TOKENIZER_FILE, encoder
from perkline.llm.words import PIECE_BYTES, pieces

END_ID = 2
#: Magic numbers of the seekable format: skippable frames for own use and for the seek table, and the file's last bytes.
OWN_FRAME, SEEK_FRAME, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_CHECKSUMS = 0x80
_NO_ID = np.iinfo(np.int64).min

FILES_SCHEMA = "part int, path string, n_docs long, n_tokens long"
TOKENS_SCHEMA = "doc_id long, start long, ids binary"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path in it."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


class TokenFileWriter:
    """Writes documents one by one; the seek table follows on ``close``."""

    def __init__(self, sink, width: int):
        self.sink, self.width = sink, width
        self.packer = zstandard.ZstdCompressor(level=3)
        self.doc_ids: list[int] = []
        self.table: list[tuple[int, int, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        raw = ids.astype(f"<u{self.width}").tobytes()
        frame = self.packer.compress(raw)
        self.sink.write(frame)
        self.doc_ids.append(_NO_ID if doc_id is None else doc_id)
        self.table.append((len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))

    def close(self) -> None:
        own = struct.pack("<B", self.width) + np.array(self.doc_ids, "<i8").tobytes()
        self.sink.write(struct.pack("<II", OWN_FRAME, len(own)) + own)
        rows = self.table + [(len(own) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)]
        self.sink.write(struct.pack("<II", SEEK_FRAME, 12 * len(rows) + 9) + np.array(rows, "<u4").tobytes()
                        + struct.pack("<IBI", len(rows), _CHECKSUMS, SEEKABLE))


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        n, flags, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
        if magic != SEEKABLE or not flags & _CHECKSUMS:
            raise ValueError("not a token file")
        table = np.frombuffer(source.read_at(12 * n, size - 9 - 12 * n), "<u4").reshape(n, 3).astype(np.int64)
        self.sizes, self.checksums = table[:-1, :2], table[:-1, 2]
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes[:, 0])])
        own = source.read_at(int(table[-1, 0]) - 8, int(self.offsets[-1]) + 8)
        self.width, self.doc_ids = own[0], np.frombuffer(own, "<i8", offset=1)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes[:, 1])]) // self.width
        self.unpacker = zstandard.ZstdDecompressor()

    def read(self, row: int, stop: int | None = None) -> list[np.ndarray]:
        """The ids of the documents in places ``row`` to ``stop``, fetched at once and checked."""
        stop = row + 1 if stop is None else stop
        data = self.source.read_at(int(self.offsets[stop] - self.offsets[row]), int(self.offsets[row]))
        out = []
        for i in range(row, stop):
            at = int(self.offsets[i] - self.offsets[row])
            raw = self.unpacker.decompress(data[at:at + int(self.sizes[i, 0])], max_output_size=int(self.sizes[i, 1]))
            if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.checksums[i]:
                raise ValueError(f"document {self.doc_ids[i]}: wrong checksum")
            out.append(np.frombuffer(raw, f"<u{self.width}"))
        return out


def write_token_files(docs: DataFrame, folder: str, tokenizer: str = TOKENIZER_FILE, end_id: int = END_ID) -> DataFrame:
    """Encode all documents and write them in ascending ``doc_id`` order, one file per range of ids.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A NULL or empty text gives the end id alone; repeated
    rows are all written; documents without an id come first.  ``folder`` has to be on shared storage.  Returns the list
    of files (``part`` in id order).  A task that runs twice writes a second file, and the list names one of the two.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        width = 2 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        writer, part, n_tokens = None, None, 0
        system, top = open_folder(folder)
        path = f"{top}/{uuid.uuid4().hex}.tokens.zst"
        for batch in batches:
            for row, stop in pieces(batch["text"], ENCODED_BYTES):
                some = batch.slice(row, stop - row)
                if writer is None:
                    system.create_dir(top, recursive=True)
                    sink, part = system.open_output_stream(path, compression=None), some["part"][0].as_py()
                    writer = TokenFileWriter(sink, width)
                ids, bounds = encode.encode(some["text"])
                for doc_id, begin, end in zip(some["doc_id"].to_pylist(), bounds, bounds[1:]):
                    writer.add(doc_id, np.append(ids[begin:end], end_id))
                n_tokens += len(ids) + len(some)
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path.rpartition("/")[2]],
                                              "n_docs": [len(writer.doc_ids)], "n_tokens": [n_tokens]})

    return stored(in_id_order(docs).mapInArrow(write, FILES_SCHEMA), "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """All documents of the listed files: ``doc_id``, ``start`` (ids before it in all files), ``ids`` (32 bits each)."""
    spark = files.sparkSession
    listed, start = [], 0
    for i, f in enumerate(files.orderBy("part").collect()):
        listed.append((i, f.path, start))
        start += f.n_tokens
    if not listed:
        return spark.createDataFrame([], TOKENS_SCHEMA)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = open_folder(folder)
        for batch in batches:
            for path, base in zip(batch["path"].to_pylist(), batch["base"].to_pylist()):
                with system.open_input_file(f"{top}/{path}") as source:
                    tokens = TokenFile(source)
                    row = 0
                    while row < len(tokens.doc_ids):
                        limit = tokens.starts[row] + PIECE_BYTES // 4
                        stop = max(row + 1, int(np.searchsorted(tokens.starts, limit, side="right")) - 1)
                        doc_ids = tokens.doc_ids[row:stop]
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": pa.array(doc_ids, pa.int64(), mask=doc_ids == _NO_ID),
                            "start": base + tokens.starts[row:stop],
                            "ids": [ids.astype("<u4").tobytes() for ids in tokens.read(row, stop)]})
                        row = stop

    return (spark.createDataFrame(listed, "part int, path string, base long").repartitionById(len(listed), "part")
            .mapInArrow(read, TOKENS_SCHEMA))


def tokenized_documents(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents as token files and return, from those files, where each lies and a checksum of its ids."""
    folder = scratch_path(spark, "tokens")
    files = write_token_files(read_documents(spark, location), folder)
    return read_token_files(files, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

"""Token ids of a corpus in Arrow stream files of equal-length sequences.

The ids of all documents follow one another in ascending ``doc_id`` order, each document closed by
an end id, and are cut into sequences of one length.  A file holds one stretch of that order:

* ``ids``: fixed-size lists of 16-bit ids, or of 32-bit ids for vocabularies that need them;
* ``mask``: fixed-size lists of booleans, true for ids and false for the zeros that fill up the
  last sequence of a file.

Every record batch but a file's last has equally many sequences, hence the same number of bytes.
The place of any sequence follows by multiplication, and a mapped file gives it without a copy.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.rows import row_key

BATCH_SEQUENCES = 256
WORDS_KEPT = 800_000  # of which a worker remembers the ids, some 200 MB
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTER = r"0-9A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
#: White space with the word after it; a punctuation mark after a letter or digit begins a new piece.
PIECE = re.compile(f"[{SPACE}]*+(?:[{LETTER}]++(?![^{SPACE}.,;:!?])|[^{SPACE}]++)|[{SPACE}]++")

_INDEX = "file string, part int, doc_id long, first long, n_tokens long"
_INDEX_ARROW = pa.schema([
    ("file", pa.string()), ("part", pa.int32()), ("doc_id", pa.int64()), ("first", pa.int64()), ("n_tokens", pa.int64())
])


class Encoder:
    """Encodes whole texts; strings that look like special tokens are ordinary text.

    A byte-level tokenizer never merges across the pieces of ``PIECE``.  For such a tokenizer the
    ids of frequent pieces are remembered, and only the others are encoded anew.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.type = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        rule = str(self.tokenizer.pre_tokenizer)
        self.by_piece = (
            rule.startswith("ByteLevel(") and "add_prefix_space=False" in rule and "use_regex=True" in rule
            and self.tokenizer.normalizer is None
        )
        self.known: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        """The ids of a text as consecutive integers of ``type``."""
        if not self.by_piece:
            return self._encoded([text])[0]
        pieces = PIECE.findall(text)
        ids = list(map(self.known.get, pieces))
        if None in ids:
            new = list({piece for piece, known in zip(pieces, ids) if known is None})
            fresh = dict(zip(new, self._encoded(new)))
            if len(self.known) < WORDS_KEPT:
                self.known.update(fresh)
            ids = [fresh[piece] if known is None else known for piece, known in zip(pieces, ids)]
        return b"".join(ids)

    def _encoded(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.type, x.ids).tobytes() for x in found]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    return Encoder(definition)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, sequence_ids: int = 2048
) -> DataFrame:
    """Write the ids of every text of ``docs`` and return the index of documents.

    ``tokenizer`` is the path of a definition file that the Spark driver can read.  A null text has no
    ids but the end id.  Null ids of documents come first, and repeated ids follow a hash of the
    text.  Other columns are ignored.

    The index, one row per row of ``docs``, is stored as Parquet in ``folder``/documents: file,
    part (the files' order), doc_id, first (place in the file) and n_tokens.  Only files that it
    names count: an attempt that was lost may leave others in ``folder``/sequences.
    """
    text = F.col("text").cast("binary").alias("text")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), text)
    ordered = rows.repartitionByRange("doc_id", "row_key").sortWithinPartitions("doc_id", "row_key")
    definition = Path(tokenizer).read_text(encoding="utf-8")
    index = ordered.drop("row_key").mapInArrow(_writer(definition, f"{folder}/sequences", end_id, sequence_ids), _INDEX)
    index.write.parquet(f"{folder}/documents")
    return docs.sparkSession.read.schema(_INDEX).parquet(f"{folder}/documents")


def token_digests(index: DataFrame) -> DataFrame:
    """What the files of an index hold for each document.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32, the checksum of
    its ids as little-endian unsigned 32-bit integers.
    """
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n_part"))
    before = F.coalesce(F.sum("n_part").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("part", before.alias("before"))  # a row per file
    read = index.mapInArrow(_digests, f"{_INDEX}, ids_crc32 long")
    return read.join(starts, "part").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"
    )


def _file_system(address: str) -> tuple[fs.FileSystem, str]:
    system, path = fs.FileSystem.from_uri(address)
    return fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system, path


class SequenceFile:
    """Random access to the sequences of one file."""

    def __init__(self, address: str):
        system, path = _file_system(address)
        self.source = system.open_input_file(path)
        self.schema = pa.ipc.read_schema(pa.ipc.read_message(self.source))
        self.begin = self.source.tell()
        self.batch_sequences = int(self.schema.metadata[b"batch_sequences"])
        self.length = self.schema.field("ids").type.list_size
        first = pa.ipc.read_message(self.source)
        self.batch_bytes = self.source.tell() - self.begin
        self.at, self.batch = 0, pa.ipc.read_record_batch(first, self.schema)

    def _batch(self, k: int) -> pa.RecordBatch:
        if k != self.at:
            self.source.seek(self.begin + k * self.batch_bytes)
            self.at, self.batch = k, pa.ipc.read_record_batch(pa.ipc.read_message(self.source), self.schema)
        return self.batch

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """The ids and the mask of sequence ``i``, as views of the file where it is mapped."""
        k, row = divmod(i, self.batch_sequences)
        batch = self._batch(k)
        part = slice(row * self.length, (row + 1) * self.length)
        return batch["ids"].values.to_numpy()[part], batch["mask"].values[part]

    def ids(self, first: int, n: int) -> Iterator[np.ndarray]:
        """The ``n`` ids from place ``first`` of the file on, in one array per record batch."""
        width = self.batch_sequences * self.length
        while n:
            k, at = divmod(first, width)
            found = self._batch(k)["ids"].values.to_numpy()[at : at + n]
            yield found
            first, n = first + len(found), n - len(found)

    def close(self) -> None:
        self.source.close()


class _Sequences:
    """Cuts a run of ids into sequences and writes them in batches."""

    def __init__(self, address: str, kind: str, length: int):
        system, path = _file_system(address)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.dtype, self.length, self.waiting = np.dtype(f"<u{array(kind).itemsize}"), length, bytearray()
        ids, mask = (pa.list_(pa.field("item", t, nullable=False), length) for t in (pa.from_numpy_dtype(self.dtype), pa.bool_()))
        fields = [pa.field("ids", ids, nullable=False), pa.field("mask", mask, nullable=False)]
        self.schema = pa.schema(fields, metadata={"batch_sequences": str(BATCH_SEQUENCES)})
        self.sink = system.open_output_stream(path)
        self.writer = pa.ipc.new_stream(self.sink, self.schema)

    def add(self, ids: bytes) -> None:
        self.waiting += ids
        full = BATCH_SEQUENCES * self.length * self.dtype.itemsize
        done = len(self.waiting) // full * full
        for i in range(0, done, full):
            self._write(bytes(self.waiting[i : i + full]))
        if done:
            del self.waiting[:done]

    def _write(self, content: bytes) -> None:
        n = len(content) // self.dtype.itemsize
        size = -(-n // self.length) * self.length
        ids = np.zeros(size, self.dtype)
        ids[:n] = np.frombuffer(content, self.dtype)
        lists = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), type=field.type)
            for values, field in zip((ids, np.arange(size) < n), self.schema)
        ]
        self.writer.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            self._write(bytes(self.waiting))
        self.writer.close()
        self.sink.close()


def _writer(definition: str, folder: str, end_id: int, length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = _encoder(definition), TaskContext.get().partitionId()
        end = array(encode.type, [end_id]).tobytes()
        address, out, first = f"{folder}/{part:06d}-{uuid.uuid4().hex[:12]}.arrow", None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            out = out or _Sequences(address, encode.type, length)
            sizes = []
            for text in batch.column("text"):
                ids = encode((text.as_py() or b"").decode("utf-8", "replace")) + end
                out.add(ids)
                sizes.append(len(ids) // len(end))
            n = np.array(sizes, np.int64)
            columns = [address] * len(n), [part] * len(n), batch.column("doc_id"), first + np.cumsum(n) - n, n
            yield pa.record_batch([pa.array(c, f.type) if not isinstance(c, pa.Array) else c for c, f in zip(columns, _INDEX_ARROW)], schema=_INDEX_ARROW)
            first += int(n.sum())
        if out:
            out.close()

    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's checksum; an index file lists the documents of one file in their order."""
    address, file = None, None
    for batch in batches:
        sums = []
        for name, first, n in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens"))):
            if name != address:
                if file:
                    file.close()
                address, file = name, SequenceFile(name)
            crc = 0
            for ids in file.ids(first, n):
                crc = zlib.crc32(ids.astype("<u4"), crc)
            sums.append(crc)
        yield batch.append_column("ids_crc32", pa.array(sums, pa.int64()))
    if file:
        file.close()

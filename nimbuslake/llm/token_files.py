"""Token ids of a corpus as compressed files that can be read from any place.

Ids are stored in blocks of 128 by patched frames of reference: a block keeps
its smallest id and, for each id, the difference in as many bits as most of them
need. The few differences that need more stand in a list behind the block.
Where each block starts is stored beside the blocks, so a reader that wants
some ids decodes only the blocks around them.

Files are Parquet: a row, called a segment, holds the blocks of some whole
documents in a binary column, with the documents' ids and lengths. So Spark
commits, lists and prunes them, on whatever storage the cluster has."""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nimbuslake.llm.arrow import documents, pieces
from nimbuslake.llm.chunks import ChunkCache
from nimbuslake.sources.storage import new_work_dir

BLOCK = 128  #: ids in a block
SHARE = 0.9  #: of a block's ids that its bit width suits; the others are exceptions
HEAD = np.dtype([("low", "<u4"), ("width", "u1"), ("odd", "u1")])
SEGMENT_IDS = 1_000_000
SEGMENTS = "part int, segment int, first bigint, n_ids bigint, lengths array<bigint>, block_starts array<bigint>, blocks binary"


def pack_ids(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids, below 2**32, as blocks, and where each block starts, the end included.

    A block is its ``HEAD``, the packed differences, then the place and the
    difference of each exception. The last block is filled up with its last id."""
    n = -(-len(ids) // BLOCK)
    rows = np.zeros(n * BLOCK, np.uint32)
    rows[:len(ids)], rows[len(ids):] = ids, ids[-1] if len(ids) else 0
    rows = rows.reshape(n, BLOCK)
    head = np.zeros(n, HEAD)
    head["low"] = rows.min(axis=1, initial=2 ** 32 - 1)
    rows = rows - head["low"][:, None]
    rank = int(SHARE * (BLOCK - 1))
    head["width"] = width = np.frexp(np.partition(rows, rank, axis=1)[:, rank].astype(float))[1]
    block, place = np.nonzero(rows > (2 ** width.astype(np.int64) - 1).astype(np.uint32)[:, None])
    head["odd"] = odd = np.bincount(block, minlength=n)
    behind = HEAD.itemsize + BLOCK // 8 * width
    start = np.r_[0, np.cumsum(behind + 5 * odd)].astype(np.int64)
    out = np.zeros(start[-1], np.uint8)
    out[start[:-1, None] + np.arange(HEAD.itemsize)] = head.view(np.uint8).reshape(n, HEAD.itemsize)
    for w in np.unique(width[width > 0]).tolist():
        of, size = np.flatnonzero(width == w), 2 if w <= 16 else 4
        bits = np.unpackbits(rows[of].astype(f">u{size}").view(np.uint8).reshape(len(of), BLOCK, size), axis=2)[:, :, 8 * size - w:]
        out[start[of, None] + HEAD.itemsize + np.arange(BLOCK // 8 * w)] = np.packbits(bits.reshape(len(of), -1), axis=1)
    nth = np.arange(len(block)) - (np.cumsum(odd) - odd)[block]
    at = start[block] + behind[block]
    out[at + nth] = place
    value = rows[block, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    out[(at + odd[block] + 4 * nth)[:, None] + np.arange(4)] = value
    return out.tobytes(), start


def unpack_ids(blocks: bytes, start: np.ndarray, begin: int, end: int) -> np.ndarray:
    """The ids from place ``begin`` to ``end``, decoding only the blocks that hold them."""
    if begin >= end:
        return np.zeros(0, np.uint32)
    a, b = begin // BLOCK, -(-end // BLOCK)
    data, start, n = np.frombuffer(blocks, np.uint8), np.asarray(start)[a:b], b - a
    head = data[start[:, None] + np.arange(HEAD.itemsize)].view(HEAD)[:, 0]
    width, odd = head["width"].astype(np.int64), head["odd"].astype(np.int64)
    rows = np.zeros((n, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        of, size = np.flatnonzero(width == w), 2 if w <= 16 else 4
        bits = np.zeros((len(of), BLOCK, 8 * size), np.uint8)
        packed = data[start[of, None] + HEAD.itemsize + np.arange(BLOCK // 8 * w)]
        bits[:, :, 8 * size - w:] = np.unpackbits(packed, axis=1).reshape(len(of), BLOCK, w)
        rows[of] = np.packbits(bits, axis=2).view(f">u{size}")[:, :, 0]
    block = np.repeat(np.arange(n), odd)
    nth = np.arange(len(block)) - (np.cumsum(odd) - odd)[block]
    at = (start + HEAD.itemsize + BLOCK // 8 * width)[block]
    value = np.ascontiguousarray(data[(at + odd[block] + 4 * nth)[:, None] + np.arange(4)]).view("<u4")[:, 0]
    rows[block, data[at + nth]] = value
    return (rows + head["low"][:, None]).ravel()[begin - a * BLOCK:end - a * BLOCK]


class _Ids:
    """Token ids of texts, each distinct chunk encoded once."""

    def __init__(self, tokenizer_json: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.cache = ChunkCache(self._encode)

    def _encode(self, chunks: list[str]) -> list[bytes]:
        if not chunks:
            return []
        found = self.tokenizer.encode(chunks, is_pretokenized=True, add_special_tokens=False)
        cuts = np.searchsorted(np.array(found.word_ids), np.arange(len(chunks) + 1)).tolist()
        raw = np.array(found.ids, "<u4").tobytes()
        return [raw[4 * a:4 * b] for a, b in pairwise(cuts)]

    def of(self, texts: list[str]) -> list[bytes]:
        return list(map(b"".join, self.cache.of(texts)))


@lru_cache(maxsize=1)
def _ids(tokenizer_json: bytes) -> _Ids:
    return _Ids(tokenizer_json)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0, doc_id: str = "doc_id",
                      text: str = "text", segment_ids: int = SEGMENT_IDS) -> None:
    """Write the ids of all documents to ``path``, in ascending order of ``doc_id``,
    each document followed by ``end_id``.

    Null and empty texts are the end id alone. Rows with equal ids stand in the
    order of their texts' hashes, each as a document. A segment is closed at
    ``segment_ids`` ids; a longer document has one of its own."""
    with open(tokenizer_file, "rb") as f:
        tokenizer = f.read()
    kind, end = docs.schema[doc_id].dataType.simpleString(), np.array([end_id], "<u4").tobytes()
    names = [*(c.split()[0] for c in SEGMENTS.split(", ")), "doc_ids"]

    def run(batches):
        ids, part, first, segment = _ids(tokenizer), TaskContext.get().partitionId(), 0, 0
        owners, encoded, size = [], [], 0

        def closed() -> pa.RecordBatch:
            flat = np.frombuffer(b"".join(encoded), "<u4")
            blocks, starts = pack_ids(flat)
            values = [part, segment, first, len(flat), np.array([len(e) // 4 for e in encoded]), starts, blocks]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            owner = pa.concat_arrays(owners)
            offsets = pa.array([0, len(owner)], pa.int32())
            return pa.RecordBatch.from_arrays([*(pa.array([v], t) for v, t in zip(values, types, strict=True)),
                                               pa.ListArray.from_arrays(offsets, owner)], names=names)

        for rows in pieces(batches, text):
            for k, e in enumerate(ids.of([t or "" for t in rows.column(text).to_pylist()])):
                if size and size + len(e) // 4 >= segment_ids:
                    yield closed()
                    first, segment, owners, encoded, size = first + size, segment + 1, [], [], 0
                owners.append(rows.column(doc_id).slice(k, 1))
                encoded.append(e + end)
                size += len(e) // 4 + 1
        if size:
            yield closed()

    order = [F.col("doc_id"), F.xxhash64("text")]
    (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumnsRenamed({"doc_id": doc_id, "text": text})
     .mapInArrow(run, f"{SEGMENTS}, doc_ids array<{kind}>").write.parquet(path))


def _offsets(segments: DataFrame) -> dict[int, int]:
    """How many ids stand before each part; there is one part for each task that wrote."""
    sizes = sorted(segments.groupBy("part").agg(F.sum("n_ids")).collect())
    return dict(zip((p for p, _ in sizes), np.cumsum([0, *(n for _, n in sizes)]).tolist()))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """The documents in token files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` of its ids as little-endian 32-bit
    integers, and ``ids`` themselves if asked for."""
    segments = spark.read.parquet(path)
    before, kind = _offsets(segments), segments.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids

    def run(batches):
        for rows in batches:
            for k in range(rows.num_rows):
                row = {c: rows.column(c)[k] for c in rows.schema.names}
                lengths, starts = row["lengths"].values.to_numpy(), row["block_starts"].values.to_numpy()
                ends = np.cumsum(lengths)
                ids = unpack_ids(row["blocks"].as_buffer(), starts, 0, int(ends[-1])).astype("<u4")
                begin, raw = ends - lengths, memoryview(ids.tobytes())
                crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begin.tolist(), ends.tolist(), strict=True)]
                columns = [row["doc_ids"].values, pa.array(begin + (before[row["part"].as_py()] + row["first"].as_py())), pa.array(lengths),
                           pa.array(crc, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    return segments.select("part", "first", "doc_ids", "lengths", "block_starts", "blocks").mapInArrow(run, schema)


def read_ids(spark: SparkSession, path: str, start: int, length: int) -> np.ndarray:
    """``length`` ids from place ``start`` of the corpus on, for a training loader.
    Only segments that hold some of them are read, and only their blocks there decoded."""
    segments = spark.read.parquet(path)
    stop, out = start + length, []
    before = sorted(_offsets(segments).items())
    for k, (part, offset) in enumerate(before):
        if offset < stop and (k + 1 == len(before) or before[k + 1][1] > start):
            place = F.col("first") + offset
            held = segments.where((F.col("part") == part) & (place < stop) & (place + F.col("n_ids") > start))
            for r in held.select(place.alias("at"), "n_ids", "block_starts", "blocks").orderBy("at").toLocalIterator():
                out.append(unpack_ids(r["blocks"], r.block_starts, max(0, start - r["at"]), min(r.n_ids, stop - r["at"])))
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' token ids written to files and read back."""
    path = new_work_dir(spark, "token-files")
    write_token_files(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_token_files(spark, path)

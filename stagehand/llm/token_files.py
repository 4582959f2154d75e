"""Token ids of a corpus as compact binary files, and back.

A file holds the ids of consecutive documents in ascending id order. The id stream is cut into blocks of
4,096; a block stores its smallest id, the differences to it packed at the bit width of one of their
percentiles, and larger ones as exceptions (position and full difference). A table of block starts lets a reader
decode any part of a file without the blocks before it.

Layout, little-endian::

    header      4s magic, 4 x u64: documents, ids, blocks, bytes of packed data
    documents   i64 id x documents, u64 number of ids x documents
    blocks      u64 start x blocks, u32 smallest id x blocks, u8 width x blocks, u16 exceptions x blocks
    data        per block: packed differences, u16 positions of exceptions, u32 their differences
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagehand.llm.encode import encoder, portions
from stagehand.llm.store import stored
from stagehand.workspace import run_folder

BLOCK = 4096
PERCENTILES = (0.75, 0.9, 0.95, 0.98, 1.0)
FILE_IDS = 4_000_000
_HEADER = struct.Struct("<4s4Q")
_MAGIC = b"SHT1"
# Stands for a document without an id, which sorts first.
_NO_ID = np.iinfo(np.int64).min


def _steps(width: int) -> Iterator[tuple[int, int, int]]:
    """(row of ids, word, shift): where each of 32 rows of ids begins in ``width`` words."""
    return ((row, row * width // 32, row * width % 32) for row in range(32))


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of each value, 32 rows of a block packed into ``width`` rows of words."""
    rows = (values & np.uint32((1 << width) - 1)).reshape(len(values), 32, -1)
    words = np.zeros((len(values), width, rows.shape[2]), np.uint32)
    for row, word, shift in _steps(width) if width else ():
        words[:, word] |= rows[:, row] << np.uint32(shift)
        if shift + width > 32:
            words[:, word + 1] |= rows[:, row] >> np.uint32(32 - shift)
    return words.reshape(len(values), -1)


def _unpacked(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``_packed``."""
    words = words.reshape(len(words), width, -1)
    rows = np.zeros((len(words), 32, BLOCK // 32), np.uint32)
    for row, word, shift in _steps(width) if width else ():
        rows[:, row] = words[:, word] >> np.uint32(shift)
        if shift + width > 32:
            rows[:, row] |= words[:, word + 1] << np.uint32(32 - shift)
    return (rows & np.uint32((1 << width) - 1)).reshape(len(words), BLOCK)


def _widths(deltas: np.ndarray) -> np.ndarray:
    """For each block, the bit width of the percentile that makes it smallest; an exception takes 48 bits."""
    ranks = [min(BLOCK - 1, int(BLOCK * p)) for p in PERCENTILES]
    at = np.sort(deltas, axis=1)[:, ranks].astype(np.float64)
    widths = np.ceil(np.log2(at + 1))
    cheapest = np.argmin(widths + 48 * (1 - np.array(PERCENTILES)), axis=1)
    return widths[np.arange(len(deltas)), cheapest].astype(np.uint8)


def encode_file(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of a file with these documents; ``ids`` holds their ids end to end."""
    n_blocks = -(-len(ids) // BLOCK)
    deltas = np.full(n_blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    deltas[: len(ids)] = ids
    deltas = deltas.reshape(n_blocks, BLOCK)
    least = deltas.min(axis=1)
    deltas -= least[:, None]
    widths = np.concatenate([_widths(part) for part in np.array_split(deltas, n_blocks // 64 + 1)])
    data: list[bytes] = [b""] * n_blocks
    exceptions = np.zeros(n_blocks, np.uint16)
    for width in np.unique(widths):
        chosen = np.flatnonzero(widths == width)
        for part in np.array_split(chosen, -(-len(chosen) // 64)):
            packed = _packed(deltas[part], int(width)).astype("<u4")
            for k, block in enumerate(part):
                over = np.flatnonzero(deltas[block] > np.uint32((1 << int(width)) - 1))
                exceptions[block] = len(over)
                data[block] = packed[k].tobytes() + over.astype("<u2").tobytes() + deltas[block][over].astype("<u4").tobytes()
    sizes = np.array([len(x) for x in data], np.uint64)
    starts = np.cumsum(sizes) - sizes
    return b"".join(
        [
            _HEADER.pack(_MAGIC, len(doc_ids), len(ids), n_blocks, int(sizes.sum())),
            doc_ids.astype("<i8").tobytes(),
            lengths.astype("<u8").tobytes(),
            starts.astype("<u8").tobytes(),
            least.astype("<u4").tobytes(),
            widths.tobytes(),
            exceptions.astype("<u2").tobytes(),
            *data,
        ]
    )


def decode_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document ids, numbers of ids, ids end to end) of a file's bytes."""
    magic, n_docs, n_ids, n_blocks, _ = _HEADER.unpack_from(content)
    if magic != _MAGIC:
        raise ValueError("not a token file")
    at = _HEADER.size
    tables = []
    for kind, n in (("<i8", n_docs), ("<u8", n_docs), ("<u8", n_blocks), ("<u4", n_blocks), ("u1", n_blocks), ("<u2", n_blocks)):
        tables.append(np.frombuffer(content, kind, n, at))
        at += tables[-1].nbytes
    doc_ids, lengths, starts, least, widths, exceptions = tables
    raw = np.frombuffer(content, np.uint8, offset=at)
    ids = np.empty((n_blocks, BLOCK), np.uint32)
    for width in np.unique(widths):
        size = BLOCK // 8 * int(width)
        chosen = np.flatnonzero(widths == width)
        for part in np.array_split(chosen, -(-len(chosen) // 64)):
            words = np.stack([raw[int(starts[b]) : int(starts[b]) + size] for b in part]).view("<u4")
            ids[part] = _unpacked(words, int(width)) if width else 0
    for block in np.flatnonzero(exceptions):
        n, begin = int(exceptions[block]), at + int(starts[block]) + BLOCK // 8 * int(widths[block])
        ids[block, np.frombuffer(content, "<u2", n, begin)] = np.frombuffer(content, "<u4", n, begin + 2 * n)
    ids += least[:, None]
    return doc_ids, lengths, ids.reshape(-1)[:n_ids]


def _write(folder: str, name: str, content: bytes) -> str:
    """Put a file in place whole: a task that runs twice replaces its file with the same bytes."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    attempt = f"{path}/_{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(attempt) as out:
        out.write(content)
    system.move(attempt, f"{path}/{name}")
    return name


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> tuple[str, DataFrame]:
    """Write the ids of every text, each followed by ``end_id``; return the folder and its file list.

    ``docs`` has ``doc_id`` (whole numbers) and ``text``. Tasks sort ranges of document ids and write files of about
    four million ids, so names in ascending order hold documents in ascending order. A NULL text counts
    as empty; documents without an id come first; documents that share an id are all written. The file
    list has ``file``, ``n_ids`` and ``start``, the number of ids in the files before it.
    """
    folder = folder or f"{run_folder(docs.sparkSession, 'token_files')}/files"
    target = folder if "://" in folder else f"file://{folder}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer).encode, np.uint32(end_id).tobytes()
        part, number, held, n_held = TaskContext.get().partitionId(), 0, [], 0

        def flush() -> pd.DataFrame:
            doc_ids, lengths = np.array([i for i, _ in held], np.int64), np.array([len(x) // 4 for _, x in held])
            ids = np.frombuffer(b"".join([x for _, x in held]), "<u4")
            held.clear()
            content = encode_file(doc_ids, lengths, ids)
            name = _write(target, f"part-{part:06d}-{number:06d}.ids", content)
            return pd.DataFrame({"file": [name], "n_ids": [len(ids)]})

        for batch in batches:
            for rows in portions(batch):
                for doc_id, ids in zip(rows["doc_id"], encode(rows["text"].tolist()), strict=True):
                    held.append((doc_id, ids + end))
                    n_held += len(ids) // 4 + 1
                    if n_held >= FILE_IDS:
                        yield flush()
                        number, n_held = number + 1, 0
        if held:
            yield flush()

    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_NO_ID))).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    files = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(write, "file string, n_ids long")
    files = stored(files, "token_file_list")
    before = F.sum("n_ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    return target, files.withColumn("start", F.coalesce(before, F.lit(0)))


def read_token_files(docs_folder: str, files: DataFrame) -> DataFrame:
    """Decode token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` is binary, little-endian unsigned 32-bit. ``files`` is the list that the writer returned.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"], strict=True):
                doc_ids, lengths, ids = decode_file(content)
                ends = np.cumsum(lengths.astype(np.int64))
                starts = ends - lengths.astype(np.int64)
                for at in range(0, len(doc_ids), 1000):
                    s, e = starts[at : at + 1000], ends[at : at + 1000]
                    yield pd.DataFrame(
                        {
                            "file": file,
                            "doc_id": pd.array(doc_ids[at : at + 1000], dtype="Int64"),
                            "start_in_file": s,
                            "ids": [ids[a:b].astype("<u4").tobytes() for a, b in zip(s, e, strict=True)],
                        }
                    )

    spark = files.sparkSession
    if files.isEmpty():
        content = spark.createDataFrame([], "file string, content binary")
    else:
        content = spark.read.format("binaryFile").option("pathGlobFilter", "*.ids").load(docs_folder)
        content = content.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    decoded = content.mapInPandas(decode, "file string, doc_id long, start_in_file long, ids binary")
    return decoded.join(files, "file").select(
        F.nullif("doc_id", F.lit(int(_NO_ID))).alias("doc_id"),
        (F.col("start") + F.col("start_in_file")).alias("start"),
        F.expr("CAST(octet_length(ids) DIV 4 AS BIGINT)").alias("n_tokens"),
        "ids",
    )

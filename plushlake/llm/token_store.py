"""Token ids of documents in files of compressed byte planes.

Documents are encoded and laid out in ascending doc_id order.  A chunk holds whole documents;
its ids, as little-endian 32-bit integers, are cut into blocks of fixed size, each block is
transposed into four byte planes, and each plane is compressed with zstandard: the high planes
are almost constant and the low ones compress better apart.  A chunk carries its own index:
the documents in it, their lengths and where it starts within its part of the table.  Chunks
are rows of a Parquet table, so Spark writes them to any store and commits them as a whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Collection, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plushlake.llm.segments import ColumnCache, text_groups

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
CHUNKS = "part int, chunk int, start long, n_ids long, doc_ids array<long>, lengths array<int>, planes array<binary>"

TEXT_CHARS = 1 << 22  # characters cut and looked up at once
TOGETHER = 10_000  # new words encoded at once; the tokenizer holds some hundred bytes for each token


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    return np.array([any(a <= byte <= b for a, b in ranges) for byte in range(256)])


SPACE = _bytes_in((10, 10), (32, 32))
SHOWN = _bytes_in((33, 126))
# Special tokens may begin with these; white space before one is no longer before a word.
OPENS = _bytes_in((60, 60), (91, 91))
# Other first bytes of characters that are not white space; some with 0xC2 and 0xE1 to 0xE3 are.
BEGINS = _bytes_in((33, 126), (0xC3, 0xDF), (0xE4, 0xF4)) & ~OPENS
# Marks after a letter are tokens of their own; brackets could end a special token.
STOPPED = re.compile("(.*[A-Za-zÀ-ÖØ-öø-ɏ])([!-/:;?]+)", re.DOTALL)
# Segments with white space at the start only: just their first token begins with a space or line feed.
PLAIN = re.compile(r"[ \n]\S+")


def text_segments(text: str) -> pa.Array:
    """Cut a text where tokens always begin: before the last space or line feed ahead of a word."""
    data = text.encode()
    raw = np.frombuffer(data, np.uint8)
    at = np.flatnonzero(SPACE[raw[1:-1]]) + 1
    after = raw[at + 1]
    at = at[BEGINS[after] | OPENS[after] & SHOWN[raw[at - 1]]]
    bounds = np.concatenate([[0], at, [len(raw)]]) if len(raw) else np.zeros(1, np.int64)
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> ColumnCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    vocabulary = tokenizer.get_vocab()
    begins = np.zeros(max(vocabulary.values()) + 1, bool)
    # The vocabulary writes a space as Ġ and a line feed as Ċ.
    begins[[i for token, i in vocabulary.items() if token[:1] in ("Ġ", "Ċ")]] = True

    def ids_of(segments: Collection[str]) -> dict[str, bytes]:
        # Plain segments are encoded as one text, which takes much less time than one by one.
        plain = [s for s in segments if PLAIN.fullmatch(s)]
        others = list(set(segments).difference(plain))
        found = {s: np.array(e.ids, "<u4").tobytes() for s, e in zip(others, tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True)}
        for first in range(0, len(plain), TOGETHER):
            own = plain[first : first + TOGETHER]
            [together] = tokenizer.encode_batch_fast(["".join(own)], add_special_tokens=False)
            ids = np.array(together.ids, "<u4")
            bounds = (4 * np.append(np.flatnonzero(begins[ids]), len(ids))).tolist()
            data = ids.tobytes()
            found.update((s, data[a:b]) for s, a, b in zip(own, bounds[:-1], bounds[1:], strict=True))
        return found

    def encode(new: Collection[str], known: dict[str, bytes]) -> dict[str, bytes]:
        stopped = {s: m.groups() for s in new if not s[-1].isalpha() and (m := STOPPED.fullmatch(s))}
        parts = dict.fromkeys(part for s in new for part in stopped.get(s, (s,)) if part not in known)
        found = ids_of(parts)
        return found | {s: b"".join(found.get(part) or known[part] for part in both) for s, both in stopped.items()}

    return ColumnCache(encode)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Four compressed byte planes for each block of ``BLOCK_IDS`` ids."""
    pack = zstandard.ZstdCompressor(level=1).compress
    blocks = [ids[i : i + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4) for i in range(0, len(ids), BLOCK_IDS)]
    return [pack(np.ascontiguousarray(block[:, k]).tobytes()) for block in blocks for k in range(4)]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    columns = [np.frombuffer(unpack(p), np.uint8) for p in planes]
    blocks = [np.stack(columns[i : i + 4], axis=1).reshape(-1).view("<u4") for i in range(0, len(columns), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text of ``documents`` (doc_id, text) and write the chunks to ``path``.

    ``end_id`` follows each document.  NULL counts as an empty text; repeated ids stay, in the
    order of their text's hash; documents without an id come first.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        part, chunk, start, size = TaskContext.get().partitionId(), 0, 0, 0
        held: list[bytes] = []
        doc_ids: list[int | None] = []

        def flush() -> pa.RecordBatch:
            nonlocal chunk, start
            ids = np.frombuffer(b"".join(held), "<u4")
            row = [part, chunk, start, len(ids), doc_ids[:], [len(x) // 4 for x in held], to_planes(ids)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.binary())]
            names = ["part", "chunk", "start", "n_ids", "doc_ids", "lengths", "planes"]
            chunk, start = chunk + 1, start + len(ids)
            held.clear()
            doc_ids.clear()
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            own = iter(batch.column(0).to_pylist())
            for texts in text_groups(batch.column(1).to_pylist(), TEXT_CHARS):
                for ids in encoder.ids([text_segments(t) for t in texts]):
                    held.append(ids + end)
                    doc_ids.append(next(own))
                    size += len(held[-1])
                    if size >= 4 * CHUNK_IDS:
                        yield flush()
                        size = 0
        if held:
            yield flush()

    tie = F.xxhash64("text")
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    ordered.mapInArrow(encode, CHUNKS).write.option("compression", "none").parquet(path)


def read_tokens(chunks: DataFrame) -> DataFrame:
    """doc_id, part, start within the part, and ids (little-endian 32-bit) of each document."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = from_planes(row["planes"]), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                each = [ids[e - n : e].tobytes() for n, e in zip(lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(each), pa.int32()),
                        pa.array(row["start"] + ends - lengths), pa.array(each, pa.binary()),
                    ],
                    ["doc_id", "part", "start", "ids"],
                )

    return chunks.mapInArrow(decode, "doc_id long, part int, start long, ids binary")


def token_index(chunks: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, read back from its chunks.

    ``start`` counts the ids of all documents before it.  Only the parts' totals, one row for
    each task that wrote, are summed in order.
    """
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    offsets = parts.select("part", before.alias("before"))
    return read_tokens(chunks).select(
        "doc_id", "part", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    ).join(offsets, "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")

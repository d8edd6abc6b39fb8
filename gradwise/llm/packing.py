"""Packing of tokenized documents into training sequences of fixed length.

Documents are cut into full sequences and one rest. A histogram of the rests is matched
with combinations of up to three lengths that fill a sequence, by non-negative least
squares; the repeat counts are rounded and what is left over is packed greedily.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.sql import functions as F

from gradwise.llm.storage import saved

LENGTH = 2048
END_OF_DOCUMENT = 1
UNIT = 8  # rests are binned by this many tokens for the solver
SHARD = 50_000  # pieces that one task places
VOCABULARY = "byte_bpe_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"  # the same vocabulary; slower, but it takes white space of any length
#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
_encodings: dict[int, object] = {}


def _encoding(ranks_file: bytes, tokenizer_file: bytes) -> Callable[[str], np.ndarray]:
    """Text to ids by the files of one vocabulary, loaded once for each Python worker."""
    key = zlib.crc32(ranks_file)
    if key not in _encodings:
        import tiktoken
        from tokenizers import Tokenizer

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        _encodings[key] = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL), Tokenizer.from_buffer(tokenizer_file)
    fast, patient = _encodings[key]

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern gives up on hundreds of thousands of white-space characters in a row
            return np.array(patient.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def _pieces(files, length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(*files.value)
        for batch in batches:
            for low in range(0, len(batch), 256):
                part, rows = batch.slice(low, 256), []
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = np.append(encode(text or ""), END_OF_DOCUMENT).astype("<u4")
                    rows += [(doc, at, min(length, len(ids) - at), len(ids), ids[at : at + length].tobytes()) for at in range(0, len(ids), length)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), [pa.int64()] * 4 + [pa.binary()], strict=True)], ["doc_id", "start", "length", "doc_tokens", "ids"])

    return run


def token_pieces(docs: DataFrame, tokenizer_dir: str, length: int = LENGTH) -> DataFrame:
    """Token ids of every document in pieces of at most `length`.

    docs needs doc_id and text; a null text is empty. Every document ends with the id
    END_OF_DOCUMENT, so an empty one has one token. Returns doc_id, start, length,
    doc_tokens and ids (little-endian unsigned 32-bit integers).
    """
    files = []
    for name in (VOCABULARY, TOKENIZER):
        with open(os.path.join(tokenizer_dir, name), "rb") as file:
            files.append(file.read())
    files = docs.sparkSession.sparkContext.broadcast(tuple(files))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_pieces(files, length), "doc_id long, start long, length long, doc_tokens long, ids binary")


def combinations(bins: int) -> np.ndarray:
    """All ways to fill `bins` units with one, two or three lengths, as rows padded with 0."""
    two = [(a, bins - a, 0) for a in range(1, bins // 2 + 1)]
    three = [(a, b, bins - a - b) for a in range(1, bins // 3 + 1) for b in range(a, (bins - a) // 2 + 1)]
    return np.array([(bins, 0, 0), *two, *three])


def repeat_counts(histogram: np.ndarray, ways: np.ndarray, rounds: int = 1500) -> np.ndarray:
    """x >= 0 that minimises |A x - histogram|, column j of A counting the lengths of way j.

    Multiplicative updates keep x non-negative; A is applied through the ways' indices.
    """
    target = np.append(0.0, histogram[1:]).astype(float)
    gather = lambda v: v[ways].sum(1)  # v[0] stays 0: the padding of ways
    spread = lambda x: np.bincount(ways.ravel(), np.repeat(x, 3), len(target)) * (np.arange(len(target)) > 0)
    x, pull = np.full(len(ways), target.sum() / len(ways) / 2 + 1e-9), gather(target)
    for _ in range(rounds):
        x = x * pull / np.maximum(gather(spread(x)), 1e-12)
    return x


def place(lengths: np.ndarray, mix: np.ndarray, ways: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece: rounded repeats of the ways first, the rest by best fit."""
    bin_of = -(-lengths // UNIT)
    order = np.lexsort((-lengths, bin_of))
    bounds = np.searchsorted(bin_of[order], np.arange(length // UNIT + 2))
    next_, end = bounds[:-1].copy(), bounds[1:]
    sequence, offset, used = np.full(len(lengths), -1), np.zeros(len(lengths), np.int64), 0
    for j in np.argsort(-mix, kind="stable").tolist():
        parts = [b for b in ways[j].tolist() if b]
        repeats = min(round(float(mix[j])), *((int(end[b] - next_[b])) // parts.count(b) for b in parts))
        if repeats <= 0:
            continue
        at = np.zeros(repeats, np.int64)
        for b in parts:
            chosen = order[next_[b] : next_[b] + repeats]
            next_[b] += repeats
            sequence[chosen], offset[chosen] = np.arange(used, used + repeats), at
            at += lengths[chosen]
        used += repeats
    left = np.flatnonzero(sequence < 0)
    room: list[tuple[int, int]] = []  # free tokens and number of each open sequence, ascending
    for i in left[np.argsort(-lengths[left], kind="stable")].tolist():
        k = bisect_left(room, (int(lengths[i]), -1))
        free, s = room.pop(k) if k < len(room) else (length, used)
        used = max(used, s + 1)
        sequence[i], offset[i] = s, length - free
        if free > lengths[i]:
            insort(room, (free - int(lengths[i]), s))
    return sequence, offset


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Adds sequence_id and offset to pieces with a column `length` of 1 to `length` tokens.

    Pieces of a sequence follow each other without gaps from offset 0. Tasks place about
    SHARD pieces each, all by the same solution, so any number of pieces can be packed.
    Further columns pass through; the same pieces always get the same places.
    """
    pieces = saved(pieces, "pieces")
    unit = F.ceil(F.col("length") / UNIT).cast("int")
    counts = pieces.groupBy(unit.alias("bin")).count().collect()  # at most length / UNIT rows
    histogram = np.zeros(length // UNIT + 1)
    for row in counts:
        histogram[row.bin] = row["count"]
    ways = combinations(length // UNIT)
    total = histogram.sum()
    solved = repeat_counts(histogram, ways) / max(total, 1)
    shards = int(total // SHARD) + 1
    schema = T.StructType([*pieces.schema, T.StructField("shard", T.LongType()), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("doc_id", "start") if c in table.column_names])
        sequence, offset = place(table.column("length").to_numpy(), solved * len(table), ways, length)
        first = table.column("shard")[0].as_py() << 40
        return table.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))

    keyed = pieces.withColumn("shard", F.pmod(F.xxhash64(*pieces.columns), F.lit(shards)))
    return keyed.groupBy("shard").applyInArrow(run, schema).drop("shard")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])


def pack_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    pieces = token_pieces(docs, tokenizer_dir)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")

"""Packing documents into token sequences of a fixed length, by best fit."""

from __future__ import annotations

import base64
import functools
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.stored import stored

#: How byte-level BPE vocabularies of this family cut a text before merging.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


#: The one token that is no piece of text but is read where a text spells it; its id follows the last rank.
END_OF_TEXT = "<|endoftext|>"


@functools.lru_cache(1)
def encoder(ranks: str) -> tiktoken.Encoding:
    """The byte-level BPE encoder of a rank file (lines of base64 token and id)."""
    with open(ranks, "rb") as lines:
        found = {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=found, special_tokens={END_OF_TEXT: len(found)})


def _pieces(batches: Iterator[pa.RecordBatch], ranks: str, capacity: int, end: int) -> Iterator[pa.RecordBatch]:
    encode = functools.partial(encoder(ranks).encode, allowed_special="all")
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = np.array(encode(text.as_py() or "") + [end], "<u4")
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                     for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
        names = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
                 "ids_crc32": pa.int64()}
        yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), names.values())] if rows else
                              [pa.array([], t) for t in names.values()], names=list(names))


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, number, first sequence, offset).

    Longest first, a piece goes to the smallest gap that holds it.  Pieces of one length, and gaps of one size,
    are interchangeable, so a sweep places as many as both have left, by rank, and what is left over sweeps on.
    There are at most ``capacity`` lengths and gap sizes, whatever the number of documents.
    """
    runs, gaps, sizes, opened = [], {}, [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                new = -(-left // (capacity // length))
                gaps[capacity] = [(opened, new)]
                sizes.append(capacity)
                opened += new
            size = sizes[at]
            first, free = gaps[size].pop()
            n = min(left, free)
            runs.append((length, rank, n, first, capacity - size))
            if n < free:
                gaps[size].append((first + n, free - n))
            if not gaps[size]:
                del gaps[size], sizes[at]
            if size > length:
                if size - length not in gaps:
                    gaps[size - length] = []
                    insort(sizes, size - length)
                gaps[size - length].append((first, n))
            rank, left = rank + n, left - n
    return runs


def pack_documents(docs: DataFrame, ranks: str, capacity: int = 1024, end: int = 2) -> DataFrame:
    """Documents as token ids, placed in as few sequences of at most ``capacity`` ids as best fit finds.

    ``ranks`` names a BPE rank file that every executor can open.  A document is its ids and the id ``end``;
    only one longer than a sequence is cut, into full sequences after a first piece with the rest.  Returns per
    piece: ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit numbers), ``sequence_id`` and ``offset``.

    Pieces are range-sorted by length, which gives each a rank among those of its length; the sweeps then say
    which ranks go to which sequences.  Null and empty texts are the id ``end`` alone.  Other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda b: _pieces(b, ranks, capacity, end),
        "doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    order = ["length", "doc_id", "piece"]
    placed = stored(pieces.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()), "sorted-pieces")
    # One row for each length, and one more for each partition border.
    part = F.shiftright("at", 33).alias("part")
    groups = sorted(tuple(r) for r in placed.groupBy("length", part).agg(F.min("at"), F.count("*")).collect())
    counts: dict[int, int] = {}
    heads = []
    for length, of, first, n in groups:
        heads.append((length, of, first - counts.get(length, 0)))
        counts[length] = counts.get(length, 0) + n
    heads = spark.createDataFrame(heads, "length long, part long, head long")
    runs = spark.createDataFrame(best_fit(counts, capacity),
                                 "length long, rank long, n long, first long, offset long")
    ranked = placed.withColumn("part", part).join(heads, ["length", "part"]).withColumn("own", F.expr("at - head"))
    return (ranked.join(runs, "length").where("own >= rank and own < rank + n")
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    F.expr("first + own - rank").alias("sequence_id"), "offset"))

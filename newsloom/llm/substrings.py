"""Passages that repeat across documents: seed on winnowed anchors, extend, keep what reaches the threshold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.spans import Texts, covered, joined_words, sliced, span_hashes
from newsloom.llm.stored import stored

LAST = (1 << 63) - 1


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """Place of the least of the ``size`` values from each place on (the last of equal ones)."""
    place, have = np.arange(len(values)), 1
    while have < size and len(place) > 0:
        step = min(have, size - have)
        left, right = place[:len(place) - step], place[step:]
        place = np.where(values[right] <= values[left], right, left)
        have += step
    return place


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Windows of ``length`` words grouped into runs that choose the same anchor.

    The anchor is the least seed (half a window of words) within the window, so equal windows choose equal
    anchors wherever they stand.
    """
    seed = (length + 1) // 2
    for batch in sliced(batches):
        texts = Texts(batch.column("text"))
        window = texts.windows(length)
        if not len(window):
            continue
        words = texts.hashes()
        at = np.arange(len(words) - seed + 1)
        seeds = span_hashes(words, at, at + seed)
        anchor = _lowest(seeds, length - seed + 1)[window]
        heads = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        n = np.diff(np.concatenate([heads, [len(window)]]))
        start = window[heads]
        text = np.searchsorted(texts.first, start, "right") - 1
        yield pa.record_batch({
            "anchor": seeds[anchor[heads]].view(np.int64),
            "block": span_hashes(words, start, start + n - 1 + length).view(np.int64),
            "key": batch.column("key").take(pa.array(text)),
            "mark": batch.column("mark").take(pa.array(text)),
            "start": (start - texts.first[text]).astype(np.int32),
            "n": n.astype(np.int32)})


def _ranges(texts: Texts, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of windows of every listed run, as places in the slice."""
    flat = spans.flatten()
    count = np.diff(np.asarray(spans.offsets)) if not spans.null_count else np.array(
        [len(x) if x.is_valid else 0 for x in spans])
    start = flat.field("start").to_numpy(zero_copy_only=False).astype(np.int64)
    return start + np.repeat(texts.first[:-1], count), flat.field("n").to_numpy(zero_copy_only=False).astype(np.int64)


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """One hash for each window of the listed runs."""
    for batch in sliced(batches):
        texts = Texts(batch.column("text"))
        start, n = _ranges(texts, batch.column("spans"))
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = np.sort(np.repeat(start, n) + inside)
        text = np.searchsorted(texts.first, start, "right") - 1
        yield pa.record_batch({
            "window": span_hashes(texts.hashes(), start, start + length).view(np.int64),
            "key": batch.column("key").take(pa.array(text)),
            "mark": batch.column("mark").take(pa.array(text)),
            "start": (start - texts.first[text]).astype(np.int32)})


def _without(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        texts = Texts(batch.column("text"))
        start, n = _ranges(texts, batch.column("spans"))
        words = len(texts.starts)
        gone = covered(words, start, n + length - 1) if len(start) else np.zeros(words, bool)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_words": np.diff(texts.first),
            "n_removed": texts.word_total(gone), "text": joined_words(texts, ~gone)})


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Documents without the passages that an earlier document already has.

    Every run of ``length`` words that also stands in a document with a smaller ``doc_id`` goes; later
    documents are compared with the given texts, not with what is left of them.  Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``text`` (the kept words, one space between them), one row per given row.

    Seeds: equal windows choose equal anchors, so only documents that share an anchor are looked at further.
    Extension: the run of windows round a shared anchor is compared as a whole first.  Where documents that
    share the anchor differ in that run, one document per distinct run is extended word by word.  No pairs of
    documents are formed, so thousands of copies cost no more than their words.

    A null text has no words.  A null ``doc_id`` counts as later than all others.  Rows with the same
    ``doc_id`` are not earlier than each other, so repeated rows keep their text.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("doc_id", F.lit(LAST)).cast("long").alias("key"),
                       F.xxhash64("text").alias("mark"), F.coalesce("text", F.lit("")).alias("text"))
    run = "start int, n int"
    blocks = docs.select("key", "mark", "text").mapInArrow(
        lambda b: _blocks(b, length), f"anchor long, block long, key long, mark long, {run}")
    # The small sides are stored so that each join has exchanges of its own, whose hot keys Spark can split.
    shared = stored(blocks.groupBy("anchor")
                    .agg(F.min("key").alias("first"), F.max("key").alias("last"),
                         (F.min("block") != F.max("block")).alias("mixed"))
                    .where("first < last").drop("last"), "anchors")
    hits = stored(blocks.join(shared, "anchor"), "shared-anchors")
    firsts = stored(hits.where("mixed").groupBy("anchor", "block").agg(F.min("key").alias("block_first")), "firsts")
    judged = (hits.where("mixed").join(firsts, ["anchor", "block"])
              .select("key", "mark", "start", "n", (F.col("block_first") < F.col("key")).alias("whole")))
    spans = F.collect_list(F.struct("start", "n")).alias("spans")
    unsure = judged.where("not whole").groupBy("key", "mark").agg(spans)
    windows = stored(docs.join(unsure, ["key", "mark"]).select("key", "mark", "text", "spans").mapInArrow(
        lambda b: _windows(b, length), "window long, key long, mark long, start int"), "open-windows")
    seen = stored(windows.groupBy("window").agg(F.min("key").alias("first"), F.max("key").alias("last"))
                  .where("first < last").drop("last"), "seen")
    repeats = (hits.where("not mixed and first < key").select("key", "mark", "start", "n")
               .unionByName(judged.where("whole").drop("whole"))
               .unionByName(windows.join(seen, "window").where("first < key")
                            .select("key", "mark", "start", F.lit(1).alias("n")))
               .groupBy("key", "mark").agg(spans))
    return (docs.join(repeats, ["key", "mark"], "left").select("doc_id", "text", "spans")
            .mapInArrow(lambda b: _without(b, length), "doc_id long, n_words long, n_removed long, text string"))

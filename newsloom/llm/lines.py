"""Repeated lines across documents, equal ones and those one word apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.spans import Texts, scramble, sliced, span_hashes
from newsloom.llm.stored import stored

LAST = (1 << 63) - 1
_SUFFIX = np.uint64(0x5851F42D4C957F2D)


def _line_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, line number, first word and end of the words of every line."""
    text, number, start, end = texts.lines()
    return text, number, np.searchsorted(texts.starts, start), np.searchsorted(texts.starts, end)


def _placed(batch: pa.RecordBatch, line: np.ndarray, text: np.ndarray, number: np.ndarray) -> dict:
    """Columns of lines: hash, document and line number."""
    return {"line": line.view(np.int64), "key": batch.column("key").take(pa.array(text)),
            "mark": batch.column("mark").take(pa.array(text)), "number": number.astype(np.int32)}


def _whole_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of each line that has a word."""
    for batch in sliced(batches):
        texts = Texts(batch.column("text"))
        text, number, a, b = _line_words(texts)
        full = b > a
        yield pa.record_batch(_placed(batch, span_hashes(texts.hashes(), a[full], b[full]), text[full], number[full]))


def _lines(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Hashes of each line and of its halves.

    Lines one word apart agree in a first or last half of the shorter one, so a line that shares no half with
    another line has no near copy.  Lines of fewer than ``min_words`` words have no halves: they are compared whole.
    """
    for batch in sliced(batches):
        texts = Texts(batch.column("text"))
        text, number, a, b = _line_words(texts)
        full = b > a
        text, number, a, b = text[full], number[full], a[full], b[full]
        words = texts.hashes()
        placed = _placed(batch, span_hashes(words, a, b), text, number)
        long = b - a >= min_words
        cut = np.concatenate([[0], np.cumsum(4 * long)]).astype(np.int32)
        a, b, halves = a[long], b[long], []
        for n in ((b - a) // 2, (b - a - 1) // 2):
            halves += [span_hashes(words, a, a + n), span_hashes(words, b - n, b) ^ _SUFFIX]
        halves = np.stack(halves, 1).view(np.int64)
        yield pa.record_batch(placed | {"halves": pa.ListArray.from_arrays(cut, halves.ravel())})


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every listed line with one word left out, and with a gap where another line may have one more.

    The hash joins what stands before the place with what stands after it, so it also fixes the place: two
    lines with an equal variant differ by one substituted, inserted or deleted word there and nowhere else.
    """
    for batch in sliced(batches):
        texts = Texts(batch.column("text"))
        words = texts.hashes()
        text, number, first, end = _line_words(texts)
        opens = np.searchsorted(text, np.arange(len(texts)))
        lists = batch.column("numbers")
        at = np.sort(np.repeat(opens, np.diff(np.asarray(lists.offsets)))
                     + lists.flatten().to_numpy(zero_copy_only=False))
        a, b = first[at], end[at]
        out = []
        for skip in (1, 0):
            n = b - a + 1 - skip
            line = np.repeat(np.arange(len(at)), n)
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + a[line]
            before, after = span_hashes(words, a[line], place), span_hashes(words, place + skip, b[line])
            out.append((scramble(before * _SUFFIX + after).view(np.int64), line))
        variant, line = (np.concatenate(x) for x in zip(*out))
        of = pa.array(text[at][line])
        yield pa.record_batch({
            "variant": variant, "key": batch.column("key").take(of), "mark": batch.column("mark").take(of),
            "number": number[at][line].astype(np.int32)})


def remove_repeated_lines(docs: DataFrame, min_words: int = 5, count: str | None = None) -> DataFrame:
    """Documents without lines that stand earlier, in the same document or in one with a smaller ``doc_id``.

    A line goes if an earlier line has the same words, or the same but for one word substituted, inserted or
    deleted.  Earlier means a smaller (``doc_id``, line number); lines are compared as given, whether or not
    the earlier one goes itself.  A line of fewer than ``min_words`` words is compared with equal lines only, for one
    word is too much of it: it neither goes nor makes a line go for being one word apart.  Lines without a word stay.

    Returns the given columns and rows with ``text`` cut; ``count`` names an extra column for the number of
    lines taken out.  A null text stays null, and a text whose lines all went is empty.  A null ``doc_id``
    comes after all others.  Rows that repeat a ``doc_id`` and its text keep the same lines.

    Equal lines are first reduced to one.  Deletion variants are emitted for those lines only that share half
    their words, in place, with another line; each group of equal variants needs its earliest line alone, so no pairs are
    formed.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(LAST)).cast("long").alias("key"),
                        F.xxhash64("text").alias("mark"))
    texts = keyed.select("key", "mark", F.coalesce("row.text", F.lit("")).alias("text"))
    place = F.struct("key", "number", "mark")
    halved = texts.mapInArrow(lambda b: _lines(b, min_words),
                              "line long, key long, mark long, number int, halves array<long>")
    distinct = stored(halved.groupBy("line").agg(F.min(place).alias("first"), F.min("halves").alias("halves"),
                                                 F.count("*").alias("copies")).select("line", "first.*", "halves", "copies"),
                      "distinct-lines")
    halves = distinct.select("line", "key", "number", "mark", F.explode(F.array_distinct("halves")).alias("half"))
    common = stored(halves.groupBy("half").agg(F.min("line").alias("low"), F.max("line").alias("high"))
                    .where("low != high").select("half"), "common-halves")
    near = (halves.drop("line").join(common, "half")
            .groupBy("key", "mark").agg(F.collect_set("number").alias("numbers")))
    variants = stored(texts.join(near, ["key", "mark"]).mapInArrow(
        _variants, "variant long, key long, mark long, number int"), "line-variants")
    order = F.struct("key", "number")
    earliest = stored(variants.groupBy("variant").agg(F.min(order).alias("low"), F.max(order).alias("high"))
                      .where("low < high").select("variant", "low"), "variant-firsts")
    late = (variants.join(earliest, "variant").where(F.col("low") < order).select("key", "number", "mark").distinct()
            .withColumn("late", F.lit(True)))
    known = stored(distinct.drop("halves").join(late, ["key", "number", "mark"], "left")
                   .where("late or copies > 1")
                   .select("line", place.alias("first"), F.coalesce("late", F.lit(False)).alias("late")), "repeated-lines")
    lines = texts.mapInArrow(_whole_lines, "line long, key long, mark long, number int")
    gone = (lines.join(known, "line").where(F.col("late") | (place != F.col("first")))
            .groupBy("key", "mark").agg(F.collect_set("number").alias("gone")))
    split = F.split("row.text", "\n", -1)
    stay = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), "gone")
    text = (F.when(F.col("gone").isNull(), F.col("row.text"))
            .otherwise(F.array_join(F.transform(stay, lambda i: split[i]), "\n")).alias("text"))
    columns = [text if name == "text" else F.col("row").getField(name).alias(name) for name in docs.columns]
    if count:
        columns.append(F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias(count))
    return keyed.join(gone, ["key", "mark"], "left").select(*columns)

"""Near-duplicate documents: an n-gram Jaccard join by banded MinHash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.components import components
from newsloom.llm.spans import Texts, scramble, sliced, span_hashes
from newsloom.llm.stored import stored

LAST = (1 << 63) - 1
#: About so many texts of a class are compared with so many others at a time.
BLOCK = 256
#: So many times 64 parities stand for a set of shingles when two sets are first compared.
PARITIES = 8


def choose_bands(similarity: float, recall: float, rows: int = 6) -> int:
    """Least number of bands of ``rows`` hashes that meet in one band at least with probability ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity ** rows)))


def _shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every run of ``size`` words; a text with fewer words is one run."""
    words = texts.hashes()
    n = np.diff(texts.first)
    short = np.flatnonzero((n > 0) & (n < size))
    at = np.sort(np.concatenate([texts.windows(size), texts.first[short]]))
    text = np.searchsorted(texts.first, at, "right") - 1
    return span_hashes(words, at, np.minimum(at + size, texts.first[text + 1])), text


def _signatures(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Band hashes and the number of distinct shingles of every text that has a word."""
    seeds = scramble(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in sliced(batches):
        shingle, text = _shingles(Texts(batch.column("text")), size)
        if not len(text):
            continue
        heads = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
        found = text[heads]
        _, once = np.unique(shingle ^ scramble(text.astype(np.uint64)), return_index=True)
        out = np.zeros((bands, len(heads)), np.uint64)
        for i, seed in enumerate(seeds):
            least = np.minimum.reduceat(shingle * seed, heads)
            out[i // rows] = scramble(out[i // rows] + least)
        out = scramble(out + np.arange(bands, dtype=np.uint64)[:, None]).T.view(np.int64)
        yield pa.record_batch({
            "mark": batch.column("mark").take(pa.array(found)), "key": batch.column("key").take(pa.array(found)),
            "size": np.bincount(text[once], minlength=len(batch))[found],
            "bands": pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * bands, out.ravel())})


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Each distinct shingle of each text."""
    for batch in sliced(batches):
        shingle, text = _shingles(Texts(batch.column("text")), size)
        _, once = np.unique(shingle ^ scramble(text.astype(np.uint64)), return_index=True)
        yield pa.record_batch({"mark": batch.column("mark").take(pa.array(text[once])),
                               "shingle": shingle[once].view(np.int64)})


def _verify(batches: Iterator[pa.RecordBatch], size: int, similarity: float) -> Iterator[pa.RecordBatch]:
    """The pairs whose whole shingle sets are similar enough."""
    for batch in sliced(batches):
        sets = []
        for name in ("text", "other"):
            shingle, text = _shingles(Texts(batch.column(name)), size)
            cut = np.searchsorted(text, np.arange(len(batch) + 1))
            sets.append([np.unique(shingle[a:b]) for a, b in zip(cut[:-1], cut[1:])])
        shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)])
        total = np.array([len(x) + len(y) for x, y in zip(*sets)]) - shared
        yield batch.select(["a", "b"]).filter(pa.array(shared >= similarity * total))


def _partners(table: pa.Table, size: int, similarity: float) -> pa.Table:
    """How many similar texts each text of two blocks has in the other block, or within one block compared with itself."""
    mark, once = np.unique(table.column("mark").to_numpy(), return_index=True)
    table = table.take(pa.array(once))
    block = table.column("block").to_numpy()
    shingle, text = _shingles(Texts(table.column("text").combine_chunks()), size)
    _, once = np.unique(shingle ^ scramble(text.astype(np.uint64)), return_index=True)
    shingle, text = shingle[once], text[once]
    n = np.bincount(text, minlength=len(mark))
    _, column, copies = np.unique(shingle, return_inverse=True, return_counts=True)
    common = copies[column] > 1
    column, text = (np.cumsum(copies > 1) - 1)[column[common]], text[common]
    order = np.argsort(column, kind="stable")
    column, text = column[order], text[order]
    shared = np.zeros((len(mark), len(mark)))
    for low in range(0, int((copies > 1).sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        has = np.zeros((len(mark), 4096), np.float32)
        has[text[a:b], column[a:b] - low] = 1
        shared += has @ has.T
    linked = shared >= similarity * (n[:, None] + n - shared)
    np.fill_diagonal(linked, False)
    if table.column("low")[0] != table.column("high")[0]:
        linked &= block[:, None] != block
    return pa.table({"mark": mark, "n": linked.sum(1)})


def _link_counts(texts: DataFrame, classes: DataFrame, similarity: float, size: int) -> DataFrame:
    """``mark`` and ``n_links`` of every text whose class has others; each pair of blocks returns counts alone."""
    blocks = (classes.groupBy("class").agg(F.count("*").alias("n")).where("n > 1")
              .select("class", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    members = (classes.join(blocks, "class").withColumn("block", F.expr("pmod(xxhash64(mark), blocks)"))
               .select("class", "mark", "key", "block", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other")))
    return (texts.select("mark", "key", "text").join(members, ["mark", "key"])
            .select("class", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "mark", "block", "text")
            .groupBy("class", "low", "high").applyInArrow(lambda t: _partners(t, size, similarity), "mark long, n long")
            .groupBy("mark").agg(F.sum("n").alias("n_links")))


def _parities(part: int) -> Column:
    """For 64 groups of shingle hashes, whether a set has an odd number of them."""
    return F.expr(f"bit_xor(if((shingle & {PARITIES - 1}) = {part}, "
                  "shiftleft(1L, cast((shiftright(shingle, 3) & 63) as int)), 0L))")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("doc_id", F.lit(LAST)).cast("long").alias("key"),
                       F.xxhash64("text").alias("mark"), F.coalesce("text", F.lit("")).alias("text"))


def _classes(texts: DataFrame, similarity: float, size: int, recall: float) -> DataFrame:
    """Every distinct text that has a word: ``mark``, its first document ``key``, ``class`` and ``first``.

    ``first`` says whether the document is the one that stands for its class.
    """
    rows = 6
    bands = choose_bands(similarity, recall, rows)
    signed = stored(texts.select("key", "mark", "text").mapInArrow(
        lambda b: _signatures(b, size, bands, rows), "mark long, key long, size long, bands array<long>"), "signatures")
    # One document stands for all its exact copies.
    nodes = stored(signed.groupBy("mark").agg(F.min("key").alias("key"), F.min("size").alias("size"),
                                              F.min("bands").alias("bands")), "distinct-texts")
    buckets = nodes.select(F.struct("mark", "key", "size").alias("node"), F.explode("bands").alias("band"))
    hubs = stored(buckets.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
                  .where("hub != last").drop("last"), "hubs")
    full = stored(buckets.join(hubs, "band"), "buckets")

    def verified(pairs: DataFrame) -> DataFrame:
        close = (F.least("x.size", "y.size") >= similarity * F.greatest("x.size", "y.size"))
        pairs = stored(pairs.where(close).select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
                       .distinct(), "pairs")
        # Repeated rows give a pair twice; links are made distinct below.
        text = texts.select("mark", "key", "text")
        one = (pairs.select(F.col("x.mark").alias("mark"), F.col("x.key").alias("key"), "y")
               .join(text, ["mark", "key"]).select(F.col("mark").alias("a"), "y", F.col("text").alias("other")))
        two = (one.select("a", "other", F.col("y.mark").alias("mark"), F.col("y.key").alias("key"))
               .join(text, ["mark", "key"]).select("a", F.col("mark").alias("b"), "text", "other"))
        return stored(two.mapInArrow(lambda b: _verify(b, size, similarity), "a long, b long").distinct(), "links")

    links = verified(full.where("node != hub").select(F.col("node").alias("x"), F.col("hub").alias("y")))
    roots = components(links)
    placed = stored(full.select("band", "node").join(roots.withColumnRenamed("node", "mark"),
                                                     F.col("node.mark") == F.col("mark"), "left")
                    .select("band", "node", F.coalesce("root", "node.mark").alias("root")), "placed")
    main = (placed.groupBy("band", "root").count().groupBy("band")
            .agg(F.max(F.struct("count", "root")).alias("main"), F.count("*").alias("parts")).where("parts > 1"))
    members = placed.join(main, "band")
    apart = members.where("root != main.root").select("node.mark").distinct().withColumn("apart", F.lit(True))
    open_nodes = stored(members.select("node", "root").distinct()
                        .join(apart, F.col("node.mark") == F.col("mark"), "left").drop("mark"), "open-nodes")
    # Similar sets share one of their rarest shingles: as many as a set can miss in the other, and one more.
    shingles = stored(texts.join(open_nodes.select("node.mark", "node.key"), ["mark", "key"]).select("mark", "text")
                      .mapInArrow(lambda b: _sets(b, size), "mark long, shingle long").distinct(), "shingles")
    common = stored(shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "common-shingles")
    rarest = (shingles.join(common, "shingle").groupBy("mark")
              .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("ranked"),
                   F.array(*map(_parities, range(PARITIES))).alias("bits")))
    missing = F.col("node.size") - F.ceil(similarity * F.col("node.size") - 1e-9) + 1
    own = F.col("node.size") - F.size("ranked")
    keys = stored(open_nodes.join(rarest, F.col("node.mark") == F.col("mark")).where(missing > own)
                  .select("node", "root", "apart", "bits", own.alias("own"),
                          F.posexplode(F.slice("ranked.shingle", F.lit(1), (missing - own).cast("int")))
                          .alias("place", "shingle"))
                  .select("node", "root", "apart", "bits", "own", "shingle", (F.col("node.size") - F.col("own") - F.col("place"))
                          .alias("rest")), "rarest-shingles")
    # Sets whose first common shingle is this one have no more in common than what follows it in either.
    both = F.col("x.size") + F.col("node.size")
    enough = F.least("x_rest", "rest") * (1 + similarity) >= similarity * both - 1e-6
    # Each parity that differs stands for a shingle at least that only one of the two sets has.
    differ = sum(F.bit_count(F.col("x_bits")[i].bitwiseXOR(F.col("bits")[i])) for i in range(PARITIES))
    enough &= (F.col("x_own") + F.col("own") + differ) * (1 + similarity) <= (1 - similarity) * both + 1e-6
    more = verified(keys.where("apart").select("shingle", F.col("node").alias("x"), F.col("root").alias("x_root"),
                                               F.col("rest").alias("x_rest"), F.col("own").alias("x_own"),
                                               F.col("bits").alias("x_bits"))
                    .join(keys, "shingle").where("x_root != root").where(enough)
                    .select("x", F.col("node").alias("y")))
    if not more.isEmpty():
        links = stored(links.union(more), "links")
        roots = components(links)

    known = stored(nodes.select("mark", "key").join(roots.withColumnRenamed("node", "mark"), "mark", "left")
                   .select("mark", "key", F.coalesce("root", "mark").alias("root")), "classes")
    first = stored(known.groupBy("root").agg(F.min(F.struct("key", "mark")).alias("head")), "first-documents")
    return stored(known.join(first, "root").select("mark", "key", F.col("head.key").alias("class"),
                                                   (F.col("head.mark") == F.col("mark")).alias("first")),
                  "classes")


def similar_documents(docs: DataFrame, similarity: float = 0.8, size: int = 5, recall: float = 0.995) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links``, one row per given row.

    Two texts are linked if the Jaccard similarity of their sets of ``size``-word shingles reaches
    ``similarity``.  Documents connected by links, and exact copies, share a class; ``class_id`` is its smallest
    ``doc_id``.  ``n_links`` counts all other texts of the class that the document's text is linked to; exact copies
    are one text.

    Texts that agree in one of the MinHash bands meet in a bucket; ``recall`` is the chance that a pair just at
    the threshold does.  Each text in a bucket is verified against the bucket's first one, which keeps large
    groups linear.  Where texts of a bucket are still apart after that, those that share one of their rarest
    shingles are verified too: no pair can reach the threshold without one, so no link between classes is lost.

    A null ``doc_id`` counts as larger than any other.  Texts without a word are in no class but their own:
    their ``class_id`` is their ``doc_id``.  Other columns are ignored.
    """
    texts = _texts(docs)
    classes = _classes(texts, similarity, size, recall)
    links = stored(_link_counts(texts, classes, similarity, size), "link-counts")
    return (texts.select("doc_id", "key", "mark").join(classes.select("mark", "class"), "mark", "left")
            .join(links, "mark", "left")
            .select("doc_id", F.nullif(F.coalesce("class", "key"), F.lit(LAST)).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def distinct_documents(docs: DataFrame, similarity: float = 0.8, size: int = 5, recall: float = 0.995) -> DataFrame:
    """The given documents with all their columns, one of each class of :func:`similar_documents`: the first.

    Texts without a word all stay; rows that repeat a ``doc_id`` and its text are reduced to one.
    """
    classes = _classes(_texts(docs), similarity, size, recall).select("mark", F.col("key").alias("head"), "first")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(LAST)).cast("long").alias("key"),
                       F.xxhash64("text").alias("mark"))
    return (rows.join(classes, "mark", "left").where("first is null or (first and key = head)")
            .dropDuplicates(["mark", "key"]).select("row.*"))

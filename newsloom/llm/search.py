"""Ranked word search for many queries at once: sums that several queries share are computed once per document."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.spans import Texts, sliced
from newsloom.llm.stored import stored
from newsloom.operators.browse import top_n_per_group

#: Queries are answered in blocks of about so many distinct (query, term) pairs, which bounds what is broadcast.
BLOCK = 1 << 18
#: So many sums are held at once: a slice of documents times the nodes of the plan.
CELLS = 1 << 23
#: Terms are paired with so many neighbours, in order of how many queries hold them.
REACH = 24
LAST = (1 << 63) - 1


def _fold() -> np.ndarray:
    """Byte -> the byte to read: capitals as small letters, ASCII other than letters and digits as a space."""
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    fold[[i for i in range(128) if not chr(i).isalnum()]] = 32
    return fold


_FOLD = _fold()


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each query with the hash of each of its terms."""
    for batch in sliced(batches):
        texts = Texts(batch.column("text"), _FOLD)
        owner = np.repeat(np.arange(len(texts)), np.diff(texts.first))
        yield pa.record_batch({"item_id": batch.column("item_id").take(pa.array(owner)),
                               "term": texts.hashes().view(np.int64)})


def share_sums(query: np.ndarray, node: np.ndarray, size: int) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """A plan that adds up every query's terms with few additions.

    ``query`` and ``node`` list the terms (numbered from 0 to ``size``) of every query, each once.  As long as two
    nodes stand together in two or more queries, the pairs that most queries share become nodes of their own, and
    replace their two parts there.  Returns the two parts of each new node (numbered from ``size``), which may be
    new nodes themselves, and what the queries consist of in the end.
    """
    sums: list[tuple[int, int]] = []
    while len(query):
        total = size + len(sums)
        order = np.lexsort((node, -np.bincount(node, minlength=total)[node], query))
        query, node = query[order], node[order]
        pairs = []
        for step in range(1, min(REACH, len(query) - 1) + 1):
            at = np.flatnonzero(query[step:] == query[:-step])
            a, b = node[at], node[at + step]
            pairs.append(np.minimum(a, b) * total + np.maximum(a, b))
        code, n = np.unique(np.concatenate(pairs or [node[:0]]), return_counts=True)
        code = code[n > 1][np.argsort(-n[n > 1], kind="stable")]
        if not len(code):
            break
        partner, fresh = np.full(total, -1), np.full(total, -1)
        for a, b in zip((code // total).tolist(), (code % total).tolist()):
            if partner[a] < 0 and partner[b] < 0:  # a node joins one pair a round
                partner[a], partner[b] = b, a
                fresh[a] = fresh[b] = size + len(sums)
                sums.append((a, b))
        both = (partner[node] >= 0) & np.isin(query * total + partner[node], query * total + node)
        gone = both & (node > partner[node])
        node = np.where(both, fresh[node], node)[~gone]
        query = query[~gone]
    return sums, query, node


class _Plan:
    """The terms of a block of queries and how their sums are shared."""

    def __init__(self, pairs: pa.Table):
        queries = pairs.column("item_id").combine_chunks().dictionary_encode("encode")
        self.terms, node = np.unique(pairs.column("term").to_numpy(), return_inverse=True)
        self.item_ids = queries.dictionary
        self.sums, query, node = share_sums(queries.indices.to_numpy().astype(np.int64), node, len(self.terms))
        order = np.argsort(query, kind="stable")
        self.nodes = np.split(node[order], np.cumsum(np.bincount(query, minlength=len(self.item_ids)))[:-1])


def _term_counts(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents with a term: how many, and which of ``terms`` how often."""
    for batch in sliced(batches):
        texts = Texts(batch.column("text"), _FOLD)
        hashes = texts.hashes().view(np.int64)
        place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        known = terms[place] == hashes
        owner = np.repeat(np.arange(len(texts)), np.diff(texts.first))[known]
        code, tf = np.unique(owner * len(terms) + place[known], return_counts=True)
        opens = np.searchsorted(code, np.arange(len(texts) + 1) * len(terms)).astype(np.int32)
        n = np.diff(texts.first)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n": n,
            "terms": pa.ListArray.from_arrays(opens, (code % len(terms)).astype(np.int32)),
            "counts": pa.ListArray.from_arrays(opens, tf.astype(np.int32))}).filter(pa.array(n > 0))


def _totals(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Documents that hold each term; then the number of documents, and of all their terms."""
    total = np.zeros(size + 2, np.int64)
    for batch in batches:
        total[:size] += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        total[size:] += batch.num_rows, batch.column("n").to_numpy().sum()
    yield pa.record_batch({"term": np.arange(size + 2), "df": total})


def _best(batches: Iterator[pa.RecordBatch], plan: _Plan, weights: np.ndarray, n_docs: int, length: int,
          limit: int) -> Iterator[pa.RecordBatch]:
    """The ``limit`` best documents of a partition for each query."""
    size = len(plan.terms) + len(plan.sums)
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(plan.nodes)
    least = np.ones(len(plan.nodes), np.int64)
    step = max(1, CELLS // size)
    for whole in batches:
        for at in range(0, whole.num_rows, step):
            batch = whole.slice(at, step)
            doc, n = batch.column("doc_id").to_numpy(), batch.column("n").to_numpy()
            term, tf = (batch.column(x).flatten().to_numpy().astype(np.int64) for x in ("terms", "counts"))
            owner = np.repeat(np.arange(len(doc)), np.diff(batch.column("terms").offsets.to_numpy()))
            m = 50 + 50 * n * n_docs // length
            part = np.zeros((size, len(doc)), np.int64)
            part[term, owner] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[owner]))
            for i, (a, b) in enumerate(plan.sums, len(plan.terms)):
                np.add(part[a], part[b], out=part[i])
            for i, nodes in enumerate(plan.nodes):
                score = part[nodes].sum(0)
                good = np.flatnonzero(score >= least[i])
                if len(good):
                    score, found = np.append(best[i][0], score[good]), np.append(best[i][1], doc[good])
                    order = np.lexsort((found, -score))[:limit]
                    best[i] = score[order], found[order]
                    least[i] = score[order[-1]] if len(order) == limit else 1
    if len(best):
        owner = np.repeat(np.arange(len(best)), [len(x[0]) for x in best])
        yield pa.record_batch({"item_id": plan.item_ids.take(pa.array(owner)),
                               "doc_id": np.concatenate([x[1] for x in best]),
                               "score": np.concatenate([x[0] for x in best])})


def _answer(docs: DataFrame, pairs: pa.Table, limit: int) -> DataFrame:
    """The best documents of every partition for one block of queries."""
    spark, plan = docs.sparkSession, _Plan(pairs)
    shared = spark.sparkContext.broadcast(plan)
    size = len(plan.terms)
    counts = stored(docs.mapInArrow(lambda b: _term_counts(b, shared.value.terms),
                                    "doc_id long, n long, terms array<int>, counts array<int>"), "term-counts")
    totals = (counts.mapInArrow(lambda b: _totals(b, size), "term long, df long")
              .groupBy("term").agg(F.sum("df").alias("df")).orderBy("term").toArrow().column("df").to_pylist())
    n_docs, length = totals[size:] or (0, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in totals[:size]], np.int64)
    kind = pairs.schema.field("item_id").type
    item = "string" if pa.types.is_string(kind) or pa.types.is_large_string(kind) else "long"
    return counts.mapInArrow(lambda b: _best(b, shared.value, weights, n_docs, length, limit),
                             f"item_id {item}, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, limit: int = 50, block: int = BLOCK) -> DataFrame:
    """The ``limit`` best documents (``doc_id``, ``text``) for every query (``item_id``, ``text``).

    Terms are runs of letters, digits and characters beyond ASCII, with capitals A-Z read as small ones.  A rare term
    weighs more, a repeated one counts ever less, and long documents need more of it.  All scores are whole numbers.
    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores go by ascending ``doc_id``.

    Documents with no term in common with a query are not returned for it, so null and empty texts, on either side,
    give no rows.  A null ``doc_id`` comes after all others.  Rows that repeat a ``doc_id`` are documents of their own;
    query rows that repeat an ``item_id`` are one query with the terms of all of them.

    Each document is reduced once to the counts of terms that any query of a block holds.  The sums that queries
    share are then computed once per document, and each task returns its best documents only.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(LAST)).cast("long").alias("doc_id"), "text")
    kind = queries.schema["item_id"].dataType.simpleString()
    queries = queries.select(F.col("item_id").cast("string" if kind == "string" else "long").alias("item_id"), "text")
    pairs = stored(queries.mapInArrow(_query_terms, queries.select("item_id", F.lit(0).cast("long").alias("term")).schema)
                   .distinct(), "query-terms")
    blocks = -(-pairs.count() // block)
    number = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_answer(rows, pairs.where(number == i).toArrow(), limit) for i in range(blocks)]
    found = [reduce(DataFrame.unionByName, found)] if found else [
        pairs.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))]
    best = top_n_per_group(found[0], ["item_id"], [F.desc("score"), F.asc("doc_id")], limit)
    return best.select("item_id", F.col("rank").cast("int").alias("rank"),
                       F.nullif("doc_id", F.lit(LAST)).alias("doc_id"), "score")

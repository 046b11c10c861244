"""Log probabilities of whole texts under a causal self-attention model over subword ids."""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.packing import encoder
from newsloom.llm.spans import Texts, joined_words, scramble, sliced, span_hashes
from newsloom.llm.stored import stored

#: At most this many of the commonest words are broadcast; all others are joined.
FREQUENT = 1 << 19
#: Taken off each known word's count and left to words that are spelled out.
DISCOUNT = 0.8
WIDTH, WINDOW, OVERLAP, INPUTS, CLASSES = 16, 32, 4, 1024, 64
#: The ids of a class are told apart by the id before them, reduced to so many remainders.
BEFORE = 128
SHAPES = {"embed": (INPUTS + 1, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
          "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES), "bias": (CLASSES,)}
SIZES = {name: math.prod(shape) for name, shape in SHAPES.items()}
#: Windows that go through the network at once: their arrays fit a core's cache.
TOGETHER = 64
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32
_BEHIND = np.tril(np.ones((WINDOW, WINDOW), np.float32))
_SCALE = np.float32(WIDTH ** -0.5)
#: Sums along the last axis are products with ones, which are several times faster.
_ONES = np.ones((max(WINDOW, CLASSES), 1), np.float32)
#: Where the numbers of each input's row stand in the flat embedding.
_ROWS = np.arange(SIZES["embed"]).reshape(SHAPES["embed"])


def _encode(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    """Lower-case words, each after one space, as 16-bit subword ids."""
    encode = functools.partial(encoder(ranks).encode_to_numpy, disallowed_special=())
    for batch in sliced(batches):
        texts = Texts(batch.column("text"), _SMALL)
        plain = joined_words(texts, np.ones(len(texts.starts), bool))
        ids = [encode(" " + t).astype("<u2").tobytes() if t else b"" for t in plain.to_pylist()]
        held = [zlib.crc32(str(i).encode()) % 5 == 1 for i in batch.column("doc_id").to_pylist()]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "row": batch.column("row"), "held_out": held,
                               "n_tokens": np.diff(texts.first) + 1, "ids": pa.array(ids, pa.binary())})


class _Ids:
    """Flat subword ids of a batch, with the words they make."""

    def __init__(self, column: pa.Array, opens: np.ndarray):
        parts = [np.frombuffer(x.as_py(), "<u2") for x in column]
        self.offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int64)
        self.ids = np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64)
        self.starts = np.flatnonzero(opens[self.ids])
        self.first = np.searchsorted(self.starts, self.offsets)

    def pairs(self, size: int) -> np.ndarray:
        """The place of every id in a table of remainders of the id before (0 where a text starts) by ids."""
        before = np.concatenate([[0], self.ids[:-1] % BEFORE])[:len(self.ids)]
        before[self.offsets[:-1][np.diff(self.offsets) > 0]] = 0
        return before * size + self.ids

    def words(self) -> np.ndarray:
        ends = np.concatenate([self.starts[1:], [len(self.ids)]])[:len(self.starts)]
        return span_hashes(scramble(self.ids.astype(np.uint64) + np.uint64(1)), self.starts, ends).view(np.int64)


@functools.lru_cache(1)
def _openers(ranks: str) -> np.ndarray:
    """Which ids begin with a space, and so begin a word."""
    vocabulary = encoder(ranks)
    return np.array([vocabulary.decode_single_token_bytes(i)[:1] == b" " for i in range(vocabulary.n_vocab)])


def _count(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    """How often each word, and each subword after each remainder, stands in a partition."""
    opens = _openers(ranks)
    subwords, words, heads, counts = np.zeros(BEFORE * len(opens), np.int64), [], [], []
    for batch in sliced(batches, "ids"):
        found = _Ids(batch.column("ids"), opens)
        subwords += np.bincount(found.pairs(len(opens)), minlength=len(subwords))
        word, at, n = np.unique(found.words(), return_index=True, return_counts=True)
        words.append(word)
        heads.append(found.ids[found.starts[at]])
        counts.append(n)
    if words:
        word, at, place = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
        some = np.flatnonzero(subwords)
        yield pa.record_batch({"subword": np.zeros(len(word), bool), "item": word, "head": np.concatenate(heads)[at],
                               "n": np.bincount(place, np.concatenate(counts), len(word)).astype(np.int64)})
        yield pa.record_batch({"subword": np.ones(len(some), bool), "item": some, "head": some, "n": subwords[some]})


def _windows(found: _Ids) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the ids of overlapping windows, which of them to score, and which windows open a text.

    The first ids of every window but a text's first are context: the window before has scored them.
    """
    size = np.diff(found.offsets)
    n = np.where(size > 0, np.maximum(-(-(size - OVERLAP) // (WINDOW - OVERLAP)), 1), 0)
    text = np.repeat(np.arange(len(size)), n)
    number = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    place = (found.offsets[text] + number * (WINDOW - OVERLAP))[:, None] + np.arange(WINDOW)
    score = (place < found.offsets[text + 1][:, None]) & ((number == 0)[:, None] | (np.arange(WINDOW) >= OVERLAP))
    return np.minimum(place, len(found.ids) - 1), score, number == 0


def unpack(weights: np.ndarray) -> dict[str, np.ndarray]:
    """The named matrices of one flat parameter vector (views of it)."""
    out, at = {}, 0
    for name, shape in SHAPES.items():
        out[name] = weights[at:at + SIZES[name]].reshape(shape)
        at += SIZES[name]
    return out


def forward(p: dict[str, np.ndarray], inputs: np.ndarray):
    """Class weights for every place of every window, each from the ids before it; divided by their sum, chances.

    Products are taken window by window: those of a whole batch would wake the threads of the linear-algebra
    library, which then burn the cores that other tasks need.
    """
    x = np.take(p["embed"], inputs, 0)
    x += p["place"]
    q, k, v = (x @ p[name] for name in ("query", "key", "value"))
    # The bounds keep every exponent within range.
    np.clip(q, -4, 4, out=q)
    np.clip(k, -4, 4, out=k)
    q *= _SCALE
    attention = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
    np.exp(attention, out=attention)
    attention *= _BEHIND
    total = attention @ _ONES[:WINDOW]
    h = attention @ v
    h /= total
    h += x
    out = h @ p["out"]
    out += p["bias"]
    # The largest exponent that could arise is quickly told from the factors; most batches stay far below the bound.
    if not np.abs(h).max(initial=0) * np.abs(p["out"]).sum(0).max() + np.abs(p["bias"]).max() < 60:
        np.minimum(out, 60, out=out)
    np.exp(out, out=out)
    return out, (x, q, k, v, attention, total, h)


def gradient(p: dict[str, np.ndarray], inputs: np.ndarray, classes: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Gradient of the mean cross-entropy over the scored places, as a flat vector."""
    out, (x, q, k, v, attention, total, h) = forward(p, inputs)
    part = (score / max(1, score.sum())).astype(np.float32)[..., None]
    out *= part / (out @ _ONES[:CLASSES])
    out.reshape(-1)[np.arange(0, out.size, CLASSES) + classes.ravel()] -= part.ravel()
    grad = np.zeros(sum(SIZES.values()), np.float32)
    g = unpack(grad)
    product = lambda a, b: (a.transpose(0, 2, 1) @ b).sum(0)
    g["out"][:], g["bias"][:] = product(h, out), (_ONES[:WINDOW].T @ out).sum((0, 1))
    dx = out @ np.ascontiguousarray(p["out"].T)
    # ``attention`` is not divided by its sums: what it is multiplied with is.
    dh = dx / total
    ds = dh @ np.ascontiguousarray(v.transpose(0, 2, 1))
    ds -= (dh * (h - x)) @ _ONES[:WIDTH]
    ds *= attention
    dq = ds @ k
    dq *= _SCALE
    for name, d in (("query", dq), ("key", ds.transpose(0, 2, 1) @ q), ("value", attention.transpose(0, 2, 1) @ dh)):
        g[name][:] = product(x, d)
        dx += d @ np.ascontiguousarray(p[name].T)
    g["place"][:] = dx.sum(0)
    np.add.at(grad[:SIZES["embed"]], _ROWS[inputs].ravel(), dx.ravel())
    return grad


def _inputs(rank: np.ndarray, found: _Ids, place: np.ndarray, opening: np.ndarray) -> np.ndarray:
    """The id before each place, or the mark for the start of a text."""
    before = np.minimum(rank[found.ids[np.maximum(place - 1, 0)]], INPUTS - 1)
    before[opening, 0] = INPUTS
    return before


def _told_apart(pairs: np.ndarray, group: np.ndarray, prior: float = 10) -> np.ndarray:
    """Log chance of every id within its class, after every remainder; ``prior`` counts stand for what all have."""
    seen = pairs.sum(0) + 0.5
    inner = (seen / np.bincount(group, seen, CLASSES)[group]).astype(np.float32)
    of_class = np.stack([np.bincount(group, row, CLASSES) for row in pairs]).astype(np.float32)
    return np.log((pairs + prior * inner) / (of_class[:, group] + prior)).ravel()


def _classes(pairs: np.ndarray, opens: np.ndarray, sweeps: int = 20) -> np.ndarray:
    """The class of every id: ids that follow the same ids share one.  Half the classes open words."""
    group, half = np.zeros(len(opens), np.int64), CLASSES // 2
    for side, first in ((opens, 0), (~opens, half)):
        ids = np.flatnonzero(side)
        follows = pairs[:, ids].T
        own = np.empty(len(ids), np.int64)
        own[np.argsort(-follows.sum(1), kind="stable")] = np.arange(len(ids)) % half
        for _ in range(sweeps):
            centre = np.stack([np.bincount(own, column, half) for column in follows.T], 1) + 0.1
            own = (follows @ np.log(centre / centre.sum(1, keepdims=True)).T.astype(np.float32)).argmax(1)
        group[ids] = first + own
    return group


def _train(batches: Iterator[pa.RecordBatch], ranks: str, model, turn: int, every: int) -> Iterator[pa.RecordBatch]:
    """Weights after one pass over a partition's windows of this turn, with the number of windows."""
    opens, (rank, group, weights) = _openers(ranks), model.value
    # A broadcast array comes with a copy of its type; only with the type itself is ``np.add.at`` fast.
    weights = weights.astype(np.float32)
    mean, square, steps, seen = np.zeros_like(weights), np.zeros_like(weights), 0, 0
    for batch in sliced(batches, "ids"):
        found = _Ids(batch.column("ids"), opens)
        if not len(found.ids):
            continue
        place, score, opening = _windows(found)
        mine = scramble(found.ids[place[:, 0]].astype(np.uint64) + place[:, 0].astype(np.uint64)) % every == turn
        place, score = place[mine], score[mine]
        inputs, classes = _inputs(rank, found, place, opening[mine]), group[found.ids[place]]
        for a in range(0, len(place), TOGETHER):
            b = a + TOGETHER
            grad = gradient(unpack(weights), inputs[a:b], classes[a:b], score[a:b])
            steps += 1
            mean += (grad - mean) * 0.1
            square += (grad ** 2 - square) * 0.01
            weights -= 0.01 * (mean / (1 - 0.9 ** steps)) / (np.sqrt(square / (1 - 0.99 ** steps)) + 1e-8)
        seen += len(place)
    if seen:
        yield pa.record_batch({"place": np.arange(len(weights)), "weight": weights.astype(float),
                               "n": np.full(len(weights), seen)})


def _spell(p: dict[str, np.ndarray], rank: np.ndarray, group: np.ndarray, found: _Ids) -> tuple[np.ndarray, np.ndarray]:
    """Log chances, for every id, of its class and of a word's start at its place, given the ids before it."""
    chosen, starts = np.zeros((2, len(found.ids)))
    if not len(found.ids):
        return chosen, starts
    place, score, opening = _windows(found)
    inputs, classes = _inputs(rank, found, place, opening), group[found.ids[place]]
    sides = np.zeros((CLASSES, 2), np.float32)
    sides[:, 0], sides[:CLASSES // 2, 1] = 1, 1
    for a in range(0, len(place), TOGETHER):
        b = a + TOGETHER
        out, mine = forward(p, inputs[a:b])[0], score[a:b]
        total, start = np.moveaxis(np.log(out @ sides + np.float32(1e-30)), -1, 0)
        at = place[a:b][mine]
        one = np.take_along_axis(out, classes[a:b, :, None], -1)[..., 0]
        chosen[at] = np.log(one[mine] + np.float32(1e-30)) - total[mine]
        starts[at] = start[mine] - total[mine]
    return chosen, starts


def _score(batches: Iterator[pa.RecordBatch], ranks: str, model) -> Iterator[pa.RecordBatch]:
    """The frequent words' part of both scores of every text, and what its other words need to add theirs."""
    opens = _openers(ranks)
    rank, group, weights, inner, words, counts, share, spare, smooth = model.value
    p = unpack(weights)
    for batch in sliced(batches, "ids", 1 << 20):
        found = _Ids(batch.column("ids"), opens)
        chosen, starts = _spell(p, rank, group, found)
        word, first = found.words(), found.starts
        at = np.minimum(np.searchsorted(words, word), max(0, len(words) - 1))
        frequent = words[at] == word if len(words) else np.zeros(len(word), bool)
        c = np.where(frequent, counts[at], 0) if len(words) else np.zeros(len(word))
        # A word opens with a class of subwords.  Within it, the word is a known one by its own count, or is
        # spelled out until the next word starts.
        ends = np.concatenate([first[1:], [len(found.ids)]])[:len(word)]
        spelled = np.concatenate([[0], np.cumsum(np.where(opens[found.ids], 0, chosen) + inner[found.pairs(len(opens))])])
        last = np.isin(ends, found.offsets)
        close = np.where(last, 0, np.append(starts, 0)[ends])
        kind = group[found.ids[first]]
        spelled = spare[kind] + spelled[ends] - spelled[first] + close
        p_word = chosen[first] - starts[first] + np.where(
            frequent, np.logaddexp(np.log(np.maximum(c - DISCOUNT, 0) * share[kind] + 1e-300), spelled), 0)
        add = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[found.first])
        text = np.repeat(np.arange(len(batch)), np.diff(found.first))
        rare = pa.StructArray.from_arrays([word[~frequent], share[kind][~frequent], spelled[~frequent]],
                                          ["item", "share", "spelled"])
        cut = np.concatenate([[0], np.cumsum(np.bincount(text[~frequent], minlength=len(batch)))]).astype(np.int32)
        yield pa.record_batch({
            "row": batch.column("row"), "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
            "n_tokens": batch.column("n_tokens"), "frequent": add(frequent.astype(np.int64)),
            "base": add(np.where(frequent, np.log10((c + 0.5) / smooth), 0)), "score": add(p_word / np.log(10)),
            "rare": pa.ListArray.from_arrays(cut, rare)})


def score_texts(docs: DataFrame, ranks: str, rounds: int = 2, every: int = 2) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` per row.

    Texts whose crc32 of ``doc_id`` leaves 1 on division by 5 are held out; the model learns from all others.
    Tokens are lower-case words and one end.  ``base_score`` sums log10((c + 0.5) / (N + 0.5 (V + 1))) over
    them.  ``score`` is the log10 probability under a causal self-attention model: from the ids before a word it
    tells which class of subwords opens the word; within the class, a known word has its share of the training
    tokens, and any word can be spelled in subwords.  The end has its share of the training tokens.  Windows of 32 ids overlap by 4 and score each id once.

    Counts cover the whole training part.  The network trains in rounds: every task goes through one in ``every``
    windows of its partition, others each time, and the weights are averaged.  With as many rounds as ``every``, each
    window is learned from once.  Words too rare to broadcast are joined.

    Null and empty texts are an end alone.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ids = stored(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                             F.monotonically_increasing_id().alias("row"))
                 .mapInArrow(lambda b: _encode(b, ranks),
                             "doc_id long, row long, held_out boolean, n_tokens long, ids binary"), "subwords")
    train = ids.where("not held_out")
    counts = stored(train.select("ids").mapInArrow(lambda b: _count(b, ranks), "subword boolean, item long, head long, n long")
                    .groupBy("subword", "item").agg(F.min("head").alias("head"), F.sum("n").alias("n")), "token-counts")
    words = counts.where("not subword")
    texts, distinct, total = train.count(), *words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, distinct = total + texts, distinct + (texts > 0)
    smooth = total + 0.5 * (distinct + 1)
    # How many words have counts of so many binary digits: one row for each number of digits.
    least, room = 1 << 62, FREQUENT
    for digits, found in words.groupBy(F.length(F.bin("n"))).count().orderBy(F.desc("length(bin(n))")).toLocalIterator():
        room -= found
        if room < 0:
            break
        least = 1 << (digits - 1)
    frequent = words.where(F.col("n") >= least).select("item", "n").toArrow().sort_by("item")
    items, n = (frequent.column(c).to_numpy() for c in ("item", "n"))

    subwords = counts.where("subword").select("item", "n").toArrow()
    size = encoder(ranks).n_vocab
    pairs = np.zeros(BEFORE * size, np.float32)
    pairs[subwords.column("item").to_numpy()] = subwords.column("n").to_numpy()
    pairs = pairs.reshape(BEFORE, size)
    seen = pairs.sum(0, dtype=float) + 0.5
    rank = np.empty(size, np.int64)
    rank[np.argsort(-seen, kind="stable")] = np.arange(size)
    group = _classes(pairs, _openers(ranks))
    within = np.maximum(np.bincount(group, seen, CLASSES), 0.5)
    inner = _told_apart(pairs, group)
    known = words.groupBy("head").agg(F.sum(F.col("n") - DISCOUNT).alias("n")).toArrow()
    spare = np.log(1 - np.bincount(group[known.column("head").to_numpy()], known.column("n").to_numpy(), CLASSES) / within)

    random = np.random.default_rng(1)
    weights = np.concatenate([random.normal(0, 0.1, int(np.prod(s))) for s in SHAPES.values()]).astype(np.float32)
    for turn in range(rounds):
        model = spark.sparkContext.broadcast((rank, group, weights))
        mean = (train.select("ids").mapInArrow(lambda b, m=model, t=turn: _train(b, ranks, m, t, every),
                                               "place long, weight double, n long")
                .groupBy("place").agg((F.sum(F.col("weight") * F.col("n")) / F.sum("n")).alias("weight")).toArrow())
        if mean.num_rows:
            weights = mean.sort_by("place").column("weight").to_numpy().astype(np.float32)

    model = spark.sparkContext.broadcast((rank, group, weights, inner, items, n, 1 / within, spare, smooth))
    scored = stored(ids.mapInArrow(lambda b: _score(b, ranks, model),
                                   "row long, doc_id long, held_out boolean, n_tokens long, frequent long, "
                                   "base double, score double, "
                                   "rare array<struct<item: long, share: double, spelled: double>>"), "scored-texts")
    # Rare words are added up by row; a word that training texts lack counts as 0.
    own = F.log((F.col("n") - DISCOUNT) * F.col("share"))
    either = F.greatest(own, "spelled") + F.log1p(F.exp(-F.abs(own - F.col("spelled"))))
    rare = (scored.select("row", F.inline("rare"))
            .join(words.where(F.col("n") < least).select("item", "n"), "item", "left")
            .groupBy("row").agg(F.count("n").alias("more"),
                                F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / smooth)).alias("rest"),
                                (F.sum(F.coalesce(either, "spelled")) / float(np.log(10))).alias("rest_score")))
    end = float(np.log10((texts + 0.5) / smooth))
    # At every token a text either ends or goes on with a word, so that all texts together have probability 1.
    stop = (texts + 0.5) / (smooth + 0.5)
    length = float(np.log10(stop)) + (F.col("n_tokens") - 1) * float(np.log10(1 - stop))
    return (scored.drop("rare").join(rare, "row", "left")
            .select("doc_id", "held_out", "n_tokens",
                    (F.col("frequent") + F.coalesce("more", F.lit(0)) + int(texts > 0)).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("rest", F.lit(0.0)) + end).alias("base_score"),
                    (F.col("score") + F.coalesce("rest_score", F.lit(0.0)) + length).alias("score")))

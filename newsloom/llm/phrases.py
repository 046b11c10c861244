"""Word phrases that stand together more often than their parts suggest, counted with tries over a coded corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.spans import Texts, scramble, sliced
from newsloom.llm.stored import stored
from newsloom.operators.browse import top_n_per_group, with_positions

#: More frequent words than this are not broadcast; they are joined to the texts instead.
VOCABULARY = 4_000_000
#: A trie holds about so many phrases of one length; with more candidates there are several tries.
PHRASES = 1_000_000
#: Distinct phrases that a task collects before it hands them on.
HELD = 1 << 22
#: Words that a task goes through, about: every task may list the same frequent phrases, so few large ones list less.
CODES = 1 << 23
#: Buckets that phrases are first counted in, at most; there are as many as the corpus needs up to that.
BUCKETS = 1 << 24
#: Buckets that a task returns together.
SLICE = 1 << 16
#: Free places that are tried for the children of a node before new room is added for them.
TRIES = 64


def _fold() -> np.ndarray:
    """Byte -> the byte to read: capitals as small letters, tabs as spaces, every other separator as a line break."""
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    fold[9] = 32
    fold[list(b".,;:!?\n\x0b\x0c\r")] = 10
    return fold


_FOLD = _fold()


def _word_strings(texts: Texts, at: np.ndarray) -> pa.Array:
    """The words numbered ``at``, as strings."""
    size = texts.ends[at] - texts.starts[at]
    opens = np.concatenate([[0], np.cumsum(size)])
    place = np.arange(opens[-1]) + np.repeat(texts.starts[at] - opens[:-1], size)
    return pa.Array.from_buffers(pa.large_string(), len(at), [
        None, pa.py_buffer(opens), pa.py_buffer(texts.bytes[place])]).cast(pa.string())


def _language_hashes(batch: pa.RecordBatch, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word with its language, and the language's number in ``_languages``."""
    names = batch.column("lang").dictionary_encode()
    seeds = Texts(names.dictionary).fingerprints().view(np.uint64)
    lang = np.repeat(names.indices.to_numpy(), np.diff(texts.first))
    return scramble(texts.hashes() ^ seeds[lang]).view(np.int64), lang


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word stands in each slice of the texts; the null word stands for all."""
    for batch in sliced(batches, limit=1 << 24):
        texts = Texts(batch.column("text"), _FOLD)
        hashes, lang = _language_hashes(batch, texts)
        _, at, n = np.unique(hashes, return_index=True, return_counts=True)
        names = batch.column("lang").dictionary_encode().dictionary
        yield pa.record_batch({"lang": names.take(pa.array(lang[at])), "word": _word_strings(texts, at),
                               "hash": hashes[at], "n": n})
        total = np.bincount(lang, minlength=len(names))
        yield pa.record_batch({"lang": names, "word": pa.nulls(len(names), pa.string()),
                               "hash": np.zeros(len(names), np.int64), "n": total})


def _gaps(texts: Texts) -> np.ndarray:
    """Which words open a piece: a new text or a separator other than white space lies before them."""
    breaks = np.concatenate([[0], np.cumsum(texts.bytes == 10)])[texts.starts]
    opens = np.ones(len(breaks), bool)
    opens[1:] = breaks[1:] != breaks[:-1]
    opens[texts.first[:-1][np.diff(texts.first) > 0]] = True
    return opens


def _stream(codes: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Codes with a 0 before every piece; words that stand alone between zeros are left out."""
    place = np.arange(len(codes)) + np.cumsum(opens)
    out = np.zeros(len(codes) + int(opens.sum()) + 1, np.int32)
    out[place] = codes
    some = out > 0
    paired = some[1:] & some[:-1]
    keep = np.zeros(len(out), bool)
    keep[1:] |= paired
    keep[:-1] |= paired
    keep[1:] |= keep[:-1]  # one 0 behind every run
    return np.where(keep & some, out, 0)[keep]


def _encode(batches: Iterator[pa.RecordBatch], hashes: np.ndarray, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The texts as runs of the codes of frequent words; all else is 0."""
    for batch in sliced(batches):
        texts = Texts(batch.column("text"), _FOLD)
        found, _ = _language_hashes(batch, texts)
        place = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
        yield _row(_stream(np.where(hashes[place] == found, codes[place], 0), _gaps(texts)))


def _row(stream: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"codes": pa.ListArray.from_arrays(np.array([0, len(stream)], np.int32),
                                                              stream.astype(np.int32))})


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word with its text and its place there; a new piece skips a place."""
    for batch in sliced(batches, limit=1 << 20):
        texts = Texts(batch.column("text"), _FOLD)
        place = np.arange(len(texts.starts)) + np.cumsum(_gaps(texts))
        owner = np.repeat(np.arange(len(texts)), np.diff(texts.first))
        yield pa.record_batch({"row": batch.column("row").take(pa.array(owner)), "place": place,
                               "hash": _language_hashes(batch, texts)[0]})


def _regroup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of codes of texts whose words have been joined with their codes."""
    for batch in batches:
        for words in batch.column("words"):
            place, code = (words.values.field(x).to_numpy() for x in ("place", "code"))
            yield _row(_stream(code, np.diff(place, prepend=-1) != 1))


def _code_texts(texts: DataFrame, words: DataFrame, bound: int) -> DataFrame:
    """The texts as runs of word codes, through a broadcast vocabulary or, beyond its bound, a join."""
    if words.count() <= bound:
        table = words.select("hash", "code").toArrow().sort_by("hash")
        shared = texts.sparkSession.sparkContext.broadcast(tuple(table.column(x).to_numpy() for x in ("hash", "code")))
        return stored(texts.mapInArrow(lambda b: _encode(b, *shared.value), "codes array<int>"), "coded-texts")
    numbered = stored(texts.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    places = numbered.mapInArrow(_places, "row long, place long, hash long")
    joined = (places.join(words.select("hash", "code"), "hash").groupBy("row")
              .agg(F.array_sort(F.collect_list(F.struct("place", "code"))).alias("words")))
    return stored(joined.select("words").mapInArrow(_regroup, "codes array<int>"), "coded-texts")


class Trie:
    """A double-array trie over word codes that grows level by level.

    The child of state ``s`` by ``code`` is ``base[s] + code`` if ``check`` holds ``s`` there.  State 0 is the root,
    and the state of a single word is its code.
    """

    def __init__(self, codes: np.ndarray):
        self.base = np.zeros(int(codes.max(initial=0)) + 1, np.int32)
        self.check = np.full(len(self.base), -1, np.int32)
        self.check[codes] = 0

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The children of all ``states`` at once; -1 where there is none."""
        child = self.base[states] + codes
        child[(child < 0) | (child >= len(self.check))] = 0
        return np.where((self.check[child] == states) & (codes > 0), child, -1)

    def _room(self, size: int) -> None:
        """Make the arrays hold ``size`` places at least."""
        if size > len(self.check):
            more = max(size, len(self.check) * 5 // 4) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int32))
            self.check = np.append(self.check, np.full(more, -1, np.int32))

    def _free(self) -> np.ndarray:
        return np.flatnonzero(self.check[1:] < 0) + 1

    def grow(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Give ``parents``, which have no children yet, the children ``codes``; returns their states.

        Nodes with many children are placed first: at one of a few free places picked at random, or behind all others if
        none has room for them.  A single child fits any free place, so those go together.
        """
        order = np.lexsort((codes, parents))
        heads = np.flatnonzero(np.diff(parents[order], prepend=-1))
        sizes = np.diff(np.append(heads, len(order)))
        random, free, end = np.random.default_rng(0), self._free(), len(self.check)
        for i in np.argsort(-sizes, kind="stable")[:int((sizes > 1).sum())]:
            mine = order[heads[i]:heads[i] + sizes[i]]
            offsets = codes[mine] - codes[mine[0]]
            spots = free[random.integers(0, len(free), TRIES)] if len(free) else free
            spots = spots[spots + offsets[-1] < end]
            fits = np.flatnonzero((self.check[spots[:, None] + offsets] < 0).all(1))
            if len(fits):
                spot = int(spots[fits[0]])
            else:
                spot, end = end, end + int(offsets[-1]) + 1
                self._room(end)
                free = np.append(free, np.arange(spot, end))
            self.base[parents[mine[0]]] = spot - codes[mine[0]]
            self.check[spot + offsets] = parents[mine[0]]
        single = order[heads[sizes == 1]]
        self._room(len(self.check) + max(0, len(single) - len(self._free())))
        free = self._free()[:len(single)]
        self.base[parents[single]] = free - codes[single]
        self.check[free] = parents[single]
        return self.base[parents] + codes


def _advance(stream: np.ndarray, trie: Trie, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of a run of codes whose next ``depth`` words are in the trie, and the states these lead to."""
    at = np.flatnonzero(stream)
    states = np.zeros(len(at), np.int64)
    for i in range(depth):  # a 0 follows every run, so no place is left behind the last one
        states = trie.step(states, stream[at + i])
        at, states = at[states >= 0], states[states >= 0]
    return at, states


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for codes in batch.column("codes"):
            yield codes.values.to_numpy().astype(np.int64)


def _extensions(batches: Iterator[pa.RecordBatch], trie: Trie, depth: int, whole: bool) -> Iterator[np.ndarray]:
    """All places of phrases one word longer than those of the trie, as state and code in one number.

    If the trie is ``whole``, all but the first word must be a phrase of it too.
    """
    for stream in _streams(batches):
        at, states = _advance(stream, trie, depth)
        known = stream > 0
        if whole:
            known[:] = False
            known[at] = True
            at, states = at[known[at + 1]], states[known[at + 1]]
        else:
            at, states = at[known[at + depth]], states[known[at + depth]]
        yield states << 32 | stream[at + depth]


def _buckets(keys: np.ndarray, size: int) -> np.ndarray:
    """The bucket of each phrase; ``size`` is a power of two."""
    return (scramble(keys.view(np.uint64)) & np.uint64(size - 1)).view(np.int64)


def _fill(batches: Iterator[pa.RecordBatch], trie: Trie, depth: int, whole: bool, size: int,
          support: int) -> Iterator[pa.RecordBatch]:
    """How many extensions fall into each bucket in this task, up to ``support``, in slices."""
    total = np.zeros(size, np.int32)
    for keys in _extensions(batches, trie, depth, whole):
        np.add.at(total, _buckets(keys, size), 1)
    total = np.minimum(total, support).astype(np.min_scalar_type(support)).reshape(-1, min(size, SLICE))
    for i in np.flatnonzero(total.any(1)):
        yield pa.record_batch({"slice": pa.array([i], pa.int64()), "counts": [total[i].tobytes()]})


def _full(shares: pa.Table, support: int) -> pa.Table:
    """Which buckets of a slice hold ``support`` extensions, as bits."""
    total = 0
    for counts in shares.column("counts"):
        total = total + np.frombuffer(counts.as_buffer(), np.min_scalar_type(support)).astype(np.int64)
    return pa.table({"slice": shares.column("slice")[:1], "full": [np.packbits(total >= support).tobytes()]})


def _tally(batches: Iterator[pa.RecordBatch], trie: Trie, depth: int, whole: bool, full: np.ndarray,
           parts: int) -> Iterator[pa.RecordBatch]:
    """How often each extension in a full bucket stands in this task, dealt into ``parts`` by a hash of the phrase."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        return _sums(np.concatenate([k for k, _ in held]), np.concatenate([n for _, n in held]))

    def rows(key: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        part = (scramble(key.view(np.uint64)) >> np.uint64(32)).view(np.int64) % parts  # buckets go by the lower bits
        order = np.argsort(part, kind="stable")
        some, opens = np.unique(part[order], return_index=True)
        opens = np.append(opens, len(key)).astype(np.int32)
        return pa.record_batch({"part": some, "phrases": pa.ListArray.from_arrays(opens, key[order]),
                                "n": pa.ListArray.from_arrays(opens, n[order])})

    for keys in _extensions(batches, trie, depth, whole):
        bucket = _buckets(keys, 8 * len(full))
        held.append(np.unique(keys[full[bucket >> 3] >> (7 - (bucket & 7)) & 1 > 0], return_counts=True))
        if sum(len(k) for k, _ in held) > HELD:
            held = [merged()]
            if len(held[0][0]) > HELD // 2:
                yield rows(*held.pop())
    if held:
        yield rows(*merged())


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, with the sum of its counts."""
    key, place = np.unique(keys, return_inverse=True)
    return key, np.bincount(place, counts, len(key)).astype(np.int64)


def _add_up(shares: pa.Table, support: int) -> pa.Table:
    """The frequent phrases of one part, from the counts of all tasks."""
    key, n = _sums(*(np.concatenate([c.flatten().to_numpy() for c in shares.column(x).chunks]) for x in ("phrases", "n")))
    key, n = key[n >= support], n[n >= support]
    return pa.table({"state": key >> 32, "code": key & 0xFFFFFFFF, "n": n})


def _extended(coded: DataFrame, trie: Trie, depth: int, support: int, whole: bool, size: int) -> DataFrame:
    """``state``, ``code`` and count ``n`` of all frequent phrases of ``depth + 1`` words.

    Phrases are first counted in ``size`` hashed buckets: one in a bucket below ``support`` is rare for certain.  The
    others are counted one by one.
    """
    shared = coded.sparkSession.sparkContext.broadcast(trie)
    slices = (coded.mapInArrow(lambda b: _fill(b, shared.value, depth, whole, size, support),
                               "slice long, counts binary")
              .groupBy("slice").applyInArrow(lambda t: _full(t, support), "slice long, full binary").toArrow())
    full = np.zeros((-(-size // SLICE), min(size, SLICE) // 8), np.uint8)
    for i, bits in zip(slices.column("slice").to_pylist(), slices.column("full")):
        full[i] = np.frombuffer(bits.as_buffer(), np.uint8)
    kept = coded.sparkSession.sparkContext.broadcast(full.ravel())
    parts = 4 * coded.rdd.getNumPartitions()
    found = stored(coded.mapInArrow(lambda b: _tally(b, shared.value, depth, whole, kept.value, parts),
                                    "part long, phrases array<long>, n array<long>")
                   .groupBy("part").applyInArrow(lambda t: _add_up(t, support), "state long, code long, n long"),
                   "longer-phrases")
    shared.destroy()
    kept.destroy()
    return found


def _frequent(coded: DataFrame, size: int, total: int, support: int, longest: int, bound: int) -> list[DataFrame]:
    """Phrases of two and more words as arrays of codes, with their counts; ``total`` counts all coded words."""
    spark, found = coded.sparkSession, []
    coded = coded.coalesce(max(spark.sparkContext.defaultParallelism, -(-total // CODES)))
    buckets = min(BUCKETS, max(64, 1 << (8 * total // support).bit_length()))  # few are full by chance
    pairs = _extended(coded, Trie(np.arange(1, size + 1)), 1, support, True, buckets)
    tries = max(1, -(-pairs.count() // bound))
    for i in range(tries):
        first = np.arange(1, size + 1)
        first = first[first % tries == i]
        trie, states, phrases = Trie(first), first, first[:, None]
        new = pairs.where(F.col("state") % tries == i)
        for depth in range(1, longest):
            if depth > 1:
                new = _extended(coded, trie, depth, support, tries == 1, buckets)
            new = new.toArrow()
            if not new.num_rows:
                break
            parents, codes, n = (new.column(x).to_numpy() for x in ("state", "code", "n"))
            before = np.argsort(states)
            before = before[np.searchsorted(states, parents, sorter=before)]
            states, phrases = trie.grow(parents, codes), np.column_stack([phrases[before], codes])
            flat = pa.array(phrases.ravel().astype(np.int32))
            opens = np.arange(len(phrases) + 1, dtype=np.int32) * (depth + 1)
            found.append(stored(spark.createDataFrame(pa.table({
                "words": pa.ListArray.from_arrays(opens, flat), "n": n})), "phrases"))
    return found


def _scored(phrases: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two and more words by their weakest cut, without those that always stand in one longer phrase."""
    parts = phrases.select(F.col("words").alias("part"), F.col("n").cast("decimal(20,0)").alias("count"))
    long = phrases.where(F.size("words") > 1)
    inner = (long.where(F.size("words") > 2)
             .select(F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)")))
                     .alias("words"), F.col("n").alias("outer"))
             .groupBy("words").agg(F.max("outer").alias("outer")))
    alone = long.join(inner, "words", "left").where("outer is null or outer < n").select("words", F.col("n").alias("a"))
    language = words.select(F.col("code").alias("first"), "lang")
    alone = (alone.withColumn("first", F.element_at("words", 1)).join(language, "first")
             .join(F.broadcast(totals), "lang"))  # one row for each language
    cuts = alone.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
    cuts = (cuts.withColumn("part", F.expr("slice(words, 1, cut)"))
            .join(parts.withColumnRenamed("count", "l"), "part")
            .withColumn("part", F.expr("slice(words, cut + 1, size(words) - cut)"))
            .join(parts.withColumnRenamed("count", "r"), "part"))
    score = F.expr("(cast(1000 as decimal(4,0)) * cast(a as decimal(17,0)) * cast(n as decimal(17,0))) div (l * r)")
    weakest = F.min(F.struct(score.alias("score"), "cut", F.col("l").cast("long").alias("l"),
                             F.col("r").cast("long").alias("r"))).alias("weakest")
    best = cuts.groupBy("words", "lang", "a", "n").agg(weakest)
    spelled = (best.select("words", F.posexplode("words").alias("place", "code")).join(words.select("code", "word"), "code")
               .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled")))
    return best.join(spelled, "words").select("lang", F.array_join("spelled.word", " ").alias("phrase"), "a", "weakest.l",
                                              "weakest.r", "n", "weakest.score")


def mine_phrases(docs: DataFrame, support: int = 100, longest: int = 5, limit: int = 2000,
                 vocabulary: int = VOCABULARY, bound: int = PHRASES) -> DataFrame:
    """The ``limit`` phrases of each language (``lang``) whose words stand together most beyond chance.

    Words are lower-cased (A-Z) and separated by spaces and tabs; no phrase goes across a line break or one of
    ``.,;:!?``.  A phrase of two to ``longest`` words counts if it occurs ``support`` times (``a``).  Its ``score``
    is 1000 times ``a * n / (l * r)``, rounded down: ``l`` and ``r`` count its two parts, cut where that is least, and
    ``n`` counts all words of the language.  A phrase that stands in one longer phrase every time is left out.
    ``rank`` goes from 1 by falling score, then count, then the phrase in byte order.

    A null text is empty, and a null ``lang`` is ``und``.  Rows that repeat count each time.  An empty table, or one
    where nothing is frequent, gives no rows.

    Texts are stored once as runs of codes of their frequent words.  Then, for each length, a pass moves all places of
    a text at once through a double-array trie of the known phrases and counts their extensions in hashed buckets; a
    second pass counts those in full buckets exactly, and the frequent ones go into the trie.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = (texts.mapInArrow(_count_words, "lang string, word string, hash long, n long")
              .groupBy("lang", "word", "hash").agg(F.sum("n").alias("n")))
    counts = stored(counts.where((F.col("n") >= support) | F.col("word").isNull()), "frequent-words")
    totals = counts.where("word is null").select("lang", "n")
    words = stored(with_positions(counts.where("word is not null"), [F.desc("n"), F.asc("lang"), F.asc("word")], "code")
                   .withColumn("code", F.col("code").cast("int")), "word-codes")
    size, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    single = words.select(F.array("code").alias("words"), "n")
    frames = _frequent(_code_texts(texts, words, vocabulary), size, total, support, longest, bound) if size else []
    scored = _scored(reduce(DataFrame.unionByName, frames, single), words, totals)
    best = top_n_per_group(scored, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], limit)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

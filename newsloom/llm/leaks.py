"""Benchmark passages in documents, found by spaced seeds and verified word by word.  Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.stored import stored

LAST = (1 << 63) - 1
#: Where in a run of eight words a seed takes pairs of neighbours (11011011 and 11110011); it ignores the words
#: between them, so a substituted word there is no matter.
MASKS = ((0, 3, 6), (0, 2, 6))
SPAN = 8
#: More seeds than this (some 350 bytes each in memory) are joined by a shuffle instead of a broadcast.
BROADCAST_SEEDS = 200_000


def _words(text: str) -> Column:
    """One hash for each lower-case word."""
    trimmed = F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit("\t\n\x0b\f\r "))
    return F.transform(F.split(trimmed, r"[\x09-\x0D ]+"), lambda w: F.xxhash64(w))


def _seeded(df: DataFrame, words: str, keep: list[str], place: str) -> DataFrame:
    """One row for each seed of every run of eight words: first all of one mask, then all of the next."""
    runs = F.size(words) - SPAN + 1
    # Hashes of neighbouring words are made once and shared by the masks.
    pairs = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 2, F.lit(0))),
                        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1)))

    def seed(mask: tuple[int, ...]):
        return lambda i: F.xxhash64(*(F.get("pairs", i + k) for k in mask))

    seeds = F.concat(*(F.transform(F.sequence(F.lit(0), runs - 1), seed(mask)) for mask in MASKS))
    # Texts without a run give a null seed: for a filter on them, Spark would make words and seeds once more.
    return (df.select(*keep, words, pairs.alias("pairs"))
            .select(*keep, words, F.posexplode_outer(F.when(runs > 0, seeds)).alias("pos", "seed"))
            .select(*keep, words, (F.col("pos") % runs).alias(place), "seed"))


def _leaks(docs: DataFrame, benchmark: DataFrame, window: int, same: float) -> DataFrame:
    """``key``, ``mark``, ``item_id`` and the most equal words of a window, for every leak."""
    items = benchmark.select("item_id", _words("text").alias("item"))
    # The passage is what all windows that hold the seed cover together.
    reach = max(window, SPAN)
    start = F.greatest(F.lit(0), F.col("at") + SPAN - reach)
    seeds = stored(_seeded(items, "item", ["item_id"], "at")
                   .select("item_id", "seed", (start - F.col("at")).alias("shift"),
                           F.least(F.lit(window), F.size("item")).alias("size"),
                           F.slice("item", start + 1, F.col("at") + reach - start).alias("passage")).distinct(),
                   "benchmark-seeds")
    texts = docs.select(F.coalesce("doc_id", F.lit(LAST)).cast("long").alias("key"), F.xxhash64("text").alias("mark"),
                        _words("text").alias("words"))
    runs = _seeded(texts, "words", ["key", "mark"], "place")
    if seeds.count() <= BROADCAST_SEEDS:
        hits = runs.join(F.broadcast(seeds), "seed")
    else:
        found = runs.drop("words").join(seeds, "seed").drop("seed")
        hits = found.join(texts, ["key", "mark"])
    # The window slides over the places that lie within both the passage and the document.
    begin, size = F.col("place") + F.col("shift"), F.col("size")
    low = F.greatest(F.lit(0), -begin)
    high = F.least(F.size("passage"), F.size("words") - begin) - size

    def n_equal(at: Column, length: Column) -> Column:
        equal = F.zip_with(F.slice("passage", at + 1, length), F.slice("words", begin + at + 1, length), lambda a, b: a == b)
        return F.size(F.filter(equal, lambda x: x))

    # Where all these places together have too few equal words, no window has enough.
    hits = hits.where((low <= high) & (n_equal(low, high - low + size) >= same * size))
    best = F.array_max(F.transform(F.sequence(low, high), lambda at: n_equal(at, size)))
    return (hits.select("key", "mark", "item_id", "size", best.alias("n_same"))
            .where(F.col("n_same") >= same * F.col("size"))
            .groupBy("key", "mark", "item_id").agg(F.max("n_same").alias("n_same")))


def leaked_items(docs: DataFrame, benchmark: DataFrame, window: int = 20, same: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id`` and ``n_same`` for every benchmark item of which a document has a passage.

    A leak is a run of ``window`` words (or the whole item, if shorter) of which the share ``same`` stands in the
    same places in the document; case and white space don't count.  Spaced seeds find where to look: two masks of
    six words within eight, so that substituted words hide a passage only if every seed meets one: never with up to
    three in 20 words.  The window then slides over all places that hold the seed.  Items of
    fewer than eight words have no seed and are never found.

    Null texts have no words.  Repeated rows give one leak.  Other columns are ignored.
    """
    return _leaks(docs, benchmark, window, same).select(
        F.nullif("key", F.lit(LAST)).alias("doc_id"), "item_id", "n_same")


def without_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 20, same: float = 0.8) -> DataFrame:
    """The documents, with all their columns, in which :func:`leaked_items` finds nothing."""
    leaks = stored(_leaks(docs, benchmark, window, same).select("key", "mark").distinct(), "leaks")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(LAST)).cast("long").alias("key"),
                       F.xxhash64("text").alias("mark"))
    return rows.join(leaks, ["key", "mark"], "left_anti").select("row.*")

"""Quality rules: repetition and length rules, then perplexity bands of a character model for each language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.spans import Texts, covered, scramble, sliced, span_hashes
from newsloom.llm.stored import stored

LETTERS, ORDER = 32, 4
LANGUAGES = 32
PASSAGE = 256
FEATURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "language string, surprise double")


def _alphabet() -> np.ndarray:
    """Byte -> one of 32 letters: white space, a-z in either case, digits, marks, other ASCII, the rest by parity."""
    code = np.full(256, 29, np.uint32)
    code[[9, 10, 11, 12, 13, 32]] = 0
    for i in range(26):
        code[[65 + i, 97 + i]] = 1 + i
    code[48:58] = 27
    code[list(b".,;:'\"-()?!")] = 28
    code[128:] = 30 + np.arange(128) % 2
    return code


_ALPHABET = _alphabet()
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Packed letters of every run of four bytes within one text, and the text of each."""
    code = _ALPHABET[texts.bytes]
    gram = code[:max(0, len(code) - ORDER + 1)].copy()
    for i in range(1, ORDER):
        gram = gram * np.uint32(LETTERS) + code[i:len(code) - ORDER + 1 + i]
    n = np.maximum(np.diff(texts.offsets) - ORDER + 1, 0)
    text = np.repeat(np.arange(len(texts)), n)
    place = np.arange(len(text)) - np.repeat(np.cumsum(n) - n - texts.offsets[:-1], n)
    return gram[place], text


def _repeated(texts: Texts, words: np.ndarray) -> np.ndarray:
    """The number of words of each text that lie in an 8-word window it has more than once."""
    at = texts.windows(8)
    owner = np.searchsorted(texts.first, at, "right") - 1
    window = span_hashes(words, at, at + 8) ^ scramble(owner.astype(np.uint64))
    order = np.sort(window)
    twice = order[1:][order[1:] == order[:-1]]
    again = at[np.isin(window, twice)] if len(twice) else at[:0]
    return texts.word_total(covered(len(words), again, 8))


def _word_chars(texts: Texts) -> np.ndarray:
    return texts.total(texts.solid & ((texts.bytes & 0xC0) != 0x80))


def _base_failed(n_words, n_repeat_words):
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def _exemplary(texts: Texts) -> np.ndarray:
    """Which texts a model may learn from: those that pass the base rules, with under 1 % symbols."""
    good = ~_base_failed(np.diff(texts.first), _repeated(texts, texts.hashes()))
    return good & (100 * texts.total(_SYMBOL[texts.bytes]) < _word_chars(texts))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of four letters of a partition's exemplary texts, added up for each language."""
    found: dict[str, np.ndarray] = {}
    for batch in sliced(batches):
        batch = batch.filter(pa.array(_exemplary(Texts(batch.column("text")))))
        gram, text = _grams(Texts(batch.column("text")))
        languages = batch.column("language").dictionary_encode()
        code = languages.indices.to_numpy()[text]
        for i, name in enumerate(languages.dictionary.to_pylist()):
            counts = np.bincount(gram[code == i], minlength=LETTERS ** ORDER)
            found[name] = found[name] + counts if name in found else counts
    for name, counts in found.items():
        gram = np.flatnonzero(counts)
        yield pa.record_batch({"language": pa.array([name] * len(gram), pa.string()),
                               "gram": gram.astype(np.int32), "n": counts[gram]})


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """log10 probability of the last letter of every possible run, by modified Kneser-Ney smoothing."""
    level = np.zeros(LETTERS ** ORDER)
    level[grams] = counts
    levels = [level.reshape((LETTERS,) * ORDER)]
    while levels[0].ndim > 1:
        levels.insert(0, (levels[0] > 0).sum(0).astype(float))
    p = np.full(LETTERS, 1 / LETTERS)
    for level in levels:
        n = [max(1, int((level == k).sum())) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        off = np.array([0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)])
        cut = off[np.minimum(level, 3).astype(int)]
        total = level.sum(-1, keepdims=True)
        some = np.maximum(total, 1)
        p = (level - cut) / some + np.where(total > 0, cut.sum(-1, keepdims=True) / some, 1) * p
    return np.log10(p).astype(np.float32).ravel()


def _loaded(models):
    """The probabilities of every broadcast model."""
    return [kneser_ney(*model) for model in models.value.values()]


def _features(batch: pa.RecordBatch, models: list[np.ndarray]) -> dict:
    texts = Texts(batch.column("text"))

    text, _, start, end = texts.lines()
    full = np.searchsorted(texts.starts, start) < np.searchsorted(texts.starts, end)
    text, start, end = text[full], start[full], end[full]
    line = span_hashes(texts.bytes, start, end) ^ scramble(text.astype(np.uint64))
    _, kept = np.unique(line, return_index=True)

    gram, owner = _grams(texts)
    surprise = np.zeros(len(texts))
    if len(gram):
        place = np.arange(len(gram)) - np.searchsorted(owner, np.arange(len(texts)))[owner]
        heads = np.flatnonzero(place % PASSAGE == 0)
        best = np.max([np.add.reduceat(p[gram], heads, dtype=np.float64) for p in models], axis=0)
        surprise = np.bincount(owner[heads], -best, len(texts)) / np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    return {
        "n_words": np.diff(texts.first), "word_chars": _word_chars(texts), "n_symbols": texts.total(_SYMBOL[texts.bytes]),
        "n_dup_lines": np.bincount(text, minlength=len(texts)) - np.bincount(text[kept], minlength=len(texts)),
        "n_repeat_words": _repeated(texts, texts.hashes()),
        "surprise": surprise}


class QualityRules:
    """Rules fitted to a collection of documents (columns ``text`` and ``lang``).

    A document fails the base rules with fewer than 20 words, or with over 30 % of its words in repeated
    8-word windows.  The rest is held against the perplexity of a four-letter model of its language with
    modified Kneser-Ney smoothing.  The models count only documents that pass the base rules and have under 1 % symbols,
    so that junk does not make itself look normal; every document is judged.  Each passage of 256 letters takes the language
    that fits it best, so a good text in two languages is no surprise.  The accepted band reaches ``width`` times the
    quartile distance beyond the quartiles of the language's own documents, on a log scale.

    A model is a sorted array of packed letter runs with their counts.  32 letters bound it to 32**4 entries;
    the 31 most frequent languages have their own and the others share one, which bounds what is broadcast.
    """

    def __init__(self, docs: DataFrame, width: float = 3.0):
        self.width = width
        spark = docs.sparkSession
        known = [r[0] for r in docs.where("lang is not null and lang != ''").groupBy("lang").count()
                 .orderBy(F.desc("count"), "lang").limit(LANGUAGES - 1).collect()]
        self.language = F.when(F.col("lang").isin(known), F.col("lang")).otherwise("")
        counts = (docs.select("text", self.language.alias("language"))
                  .mapInArrow(_count, "language string, gram int, n long")
                  .groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow())
        # Where no document is fit to learn from, all letters are equally likely.
        models = {} if counts.num_rows else {"": (np.zeros(0, int), np.zeros(0, int))}
        for name in counts.column("language").unique().to_pylist():
            mine = counts.filter(pa.compute.equal(counts.column("language"), name)).sort_by("gram")
            models[name] = mine.column("gram").to_numpy(), mine.column("n").to_numpy()
        self.models = spark.sparkContext.broadcast(models)
        self.bands: dict[str, tuple[float, float]] = {}

    def features(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` with the counts and the mean surprise (negative log10 probability) of a letter."""
        models = self.models

        def run(batches):
            tables = _loaded(models)
            for batch in sliced(batches):
                yield pa.record_batch({"doc_id": batch.column("doc_id"), "language": batch.column("language"),
                                       **_features(batch, tables)}).select(names)

        names = ["doc_id", *(x.split()[0] for x in FEATURES.split(", "))]
        return docs.select("doc_id", "text", self.language.alias("language")).mapInArrow(run, f"doc_id long, {FEATURES}")

    def fit_bands(self, features: DataFrame) -> None:
        """Set the accepted surprise of each language from its documents that pass the base rules."""
        rows = (features.where(~_base_failed(F.col("n_words"), F.col("n_repeat_words"))).groupBy("language")
                .agg(F.percentile_approx("surprise", [0.25, 0.75], 10000).alias("q")).collect())
        for name, (low, high) in rows:
            reach = self.width * max(high - low, 0.002)
            self.bands[name] = low - reach, high + reach

    def judged(self, features: DataFrame) -> DataFrame:
        """Features with ``base_failed``, ``perplexity`` and the verdict ``kept``."""
        bands = F.lit(False)
        for name, (low, high) in self.bands.items():
            bands = bands | ((F.col("language") == name) & F.col("surprise").between(low, high))
        return (features.withColumn("base_failed", _base_failed(F.col("n_words"), F.col("n_repeat_words")))
                .withColumn("perplexity", F.pow(F.lit(10.0), "surprise"))
                .withColumn("kept", ~F.col("base_failed") & bands))

    def keep(self, docs: DataFrame) -> DataFrame:
        """The accepted documents with all their columns, in one pass and without a shuffle."""
        models, bands = self.models, self.bands

        def run(batches):
            tables = _loaded(models)
            for batch in sliced(batches):
                row = batch.column("row")
                found = _features(batch, tables)
                low, high = np.array([bands.get(x, (1, 0)) for x in batch.column("language").to_pylist()]).T
                good = ~_base_failed(found["n_words"], found["n_repeat_words"])
                good &= (found["surprise"] >= low) & (found["surprise"] <= high)
                yield pa.record_batch({"row": row}).filter(pa.array(good))

        rows = docs.select(F.struct("*").alias("row"), "text", self.language.alias("language"))
        return rows.mapInArrow(run, rows.select("row").schema).select("row.*")


def score_quality(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``perplexity`` and the verdict ``kept``.

    A null text is empty and fails; documents without a language share one model.
    """
    rules = QualityRules(docs)
    features = stored(rules.features(docs), "quality-features")
    rules.fit_bands(features)
    return rules.judged(features)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that :func:`score_quality` keeps, with all their columns."""
    rules = QualityRules(docs)
    rules.fit_bands(rules.features(docs))
    return rules.keep(docs)

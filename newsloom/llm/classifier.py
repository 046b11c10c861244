"""Chance that a text is of good quality, from a convolutional network over its bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.spans import Texts, sliced

#: Bytes in a chunk, and how many of them its neighbour has too at least.
CHUNK, OVERLAP = 512, 8
#: Bytes that a filter sees, and how far it moves at a time.
WIDTH, STRIDE = 8, 2
EMBED, FILTERS, HIDDEN = 6, 32, 16
#: Training takes at most so many labelled documents, and so many chunks, evenly spread, of each.
SAMPLE, SPREAD = 6000, 8
#: Chunks that go through the network together.
GROUP = 128
Weights = dict[str, np.ndarray]


def _chunks(texts: Texts, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places of the bytes of overlapping chunks that cover every text (-1 behind its end), and the text of each.

    With ``most``, a text of more chunks gives that many, evenly spread.
    """
    size = np.diff(texts.offsets)
    n = np.maximum(1, -(-(size - OVERLAP) // (CHUNK - OVERLAP)))
    taken = n if most is None else np.minimum(n, most)
    owner = np.repeat(np.arange(len(size)), taken)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(taken) - taken, taken)
    number = number * (n[owner] - 1) // np.maximum(taken[owner] - 1, 1)
    start = np.minimum(number * (CHUNK - OVERLAP), np.maximum(size[owner] - CHUNK, 0))
    place = start[:, None] + np.arange(CHUNK)
    return np.where(place < size[owner][:, None], place + texts.offsets[owner][:, None], -1), owner


def _bytes(texts: Texts, place: np.ndarray) -> np.ndarray:
    """The bytes at the places of chunks; 0 behind a text's end."""
    return np.append(texts.bytes, np.uint8(0))[place]


def pool(p: Weights, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strongest answer of every filter in every chunk, and the byte where it sees it.

    Windows that do not overlap are rows of one matrix, so each shift of them is one product per chunk.  Products of
    this size stay on one thread.
    """
    x = np.take(p["embed"], chunks, 0).reshape(len(chunks), -1)
    best = place = None
    for shift in range(0, WIDTH, STRIDE):
        rows = (CHUNK - shift) // WIDTH
        part = x[:, shift * EMBED:(shift + rows * WIDTH) * EMBED].reshape(len(chunks), rows, WIDTH * EMBED)
        answer = part @ p["filter"]
        at = answer.argmax(1)
        top = np.take_along_axis(answer, at[:, None], 1)[:, 0]
        at = at * WIDTH + shift
        if best is None:
            best, place = top, at
        else:
            place = np.where(top > best, at, place)
            best = np.maximum(top, best)
    return best, place


def combine(p: Weights, best: np.ndarray, owner: np.ndarray, n: int) -> dict[str, np.ndarray]:
    """One chance for each of ``n`` texts from the pooled answers of their chunks, with what led to it."""
    seen = np.maximum(best + p["bias"], 0)
    hidden = np.maximum(seen @ p["mix"] + p["shift"], 0)
    share = 1 / np.maximum(np.bincount(owner, minlength=n), 1)
    mean = np.stack([np.bincount(owner, h, n) for h in hidden.T], 1) * share[:, None]
    return {"seen": seen, "hidden": hidden, "share": share, "mean": mean,
            "chance": 1 / (1 + np.exp(-np.clip(mean @ p["out"] + p["base"], -30, 30)))}


def gradient(p: Weights, chunks: np.ndarray, owner: np.ndarray, label: np.ndarray) -> Weights:
    """The slope of the mean log loss; only the bytes that a filter answered most to pass it on."""
    best, place = pool(p, chunks)
    found = combine(p, best, owner, len(label))
    miss = (found["chance"] - label) / len(label)
    hidden = (miss * found["share"])[owner][:, None] * p["out"] * (found["hidden"] > 0)
    seen = hidden @ p["mix"].T * (found["seen"] > 0)
    window = np.take_along_axis(chunks[:, None], place[:, :, None] + np.arange(WIDTH), 2)
    inputs = np.take(p["embed"], window, 0).reshape(*place.shape, -1)
    back = (seen[:, :, None] * p["filter"].T).reshape(-1, EMBED)
    return {"embed": np.stack([np.bincount(window.ravel(), b, 256) for b in back.T], 1),
            "filter": np.einsum("cf,cfi->if", seen, inputs), "bias": seen.sum(0),
            "mix": found["seen"].T @ hidden, "shift": hidden.sum(0), "out": found["mean"].T @ miss,
            "base": miss.sum(keepdims=True)}


def train(chunks: np.ndarray, owner: np.ndarray, label: np.ndarray, rounds: int = 8, batch: int = 32,
          rate: float = 0.004) -> Weights:
    """Weights fitted to labelled texts by Adam, the same for the same input; ``owner`` must ascend."""
    random = np.random.default_rng(0)
    normal = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
    p = {"embed": normal(256, EMBED, scale=0.5), "filter": normal(WIDTH * EMBED, FILTERS, scale=0.2),
         "bias": np.zeros(FILTERS, np.float32), "mix": normal(FILTERS, HIDDEN, scale=0.2),
         "shift": np.zeros(HIDDEN, np.float32), "out": np.zeros(HIDDEN, np.float32), "base": np.zeros(1, np.float32)}
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    opens, step = np.searchsorted(owner, np.arange(len(label) + 1)), 0
    total = rounds * -(-len(label) // batch)
    for _ in range(rounds):
        order = random.permutation(len(label))
        for at in range(0, len(order), batch):
            mine, step = order[at:at + batch], step + 1
            n = opens[mine + 1] - opens[mine]
            rows = np.repeat(opens[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())
            slope = gradient(p, chunks[rows], np.repeat(np.arange(len(mine)), n), label[mine])
            for k, g in slope.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                move = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-7)
                p[k] -= (rate * (1 - step / (total + 1)) * move).astype(np.float32)
    return p


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spread chunks of labelled texts, one row for each text."""
    for batch in sliced(batches):
        texts = Texts(batch.column("text"))
        place, owner = _chunks(texts, SPREAD)
        data, opens = _bytes(texts, place), np.searchsorted(owner, np.arange(len(texts) + 1))
        yield pa.record_batch({"label": batch.column("label"), "order": batch.column("order"),
                               "chunks": pa.array([data[a:b].tobytes() for a, b in zip(opens, opens[1:])], pa.binary())})


def _score(batches: Iterator[pa.RecordBatch], weights: Weights) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, limit=1 << 20):
        texts = Texts(batch.column("text"))
        place, owner = _chunks(texts)
        best = np.concatenate([pool(weights, _bytes(texts, place[i:i + GROUP]))[0] for i in range(0, len(place), GROUP)])
        yield pa.record_batch({"row": batch.column("row"),
                               "score": combine(weights, best, owner, len(texts))["chance"].astype(float)})


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Weights:
    """A network fitted to the texts of at most ``sample`` rows of ``labels`` (``doc_id``, ``label`` 0 or 1).

    The rows are picked by a hash of ``doc_id``; null labels don't count.  Without any labelled text every score is 0.5.
    """
    order = F.xxhash64("doc_id").alias("order")
    chosen = (labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
              .select("doc_id", F.col("label").cast("double").alias("label"), order).orderBy("order", "doc_id").limit(sample))
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by the sample
    rows = known.select("label", "order", "text").mapInArrow(
        _examples, "label double, order long, chunks binary").toArrow().slice(0, 2 * sample)
    rows = rows.sort_by([("order", "ascending"), ("chunks", "ascending")]) if rows.num_rows else rows
    parts = [np.frombuffer(x.as_py(), np.uint8).reshape(-1, CHUNK) for x in rows.column("chunks")]
    owner = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
    return train(np.concatenate([np.zeros((0, CHUNK), np.uint8), *parts]), owner, rows.column("label").to_numpy())


def classify_quality(docs: DataFrame, weights: Weights, score: str = "score") -> DataFrame:
    """Every row of ``docs`` with the chance (0 to 1) that its ``text`` is labelled 1, in the column ``score``.

    The network reads the bytes of the whole text and nothing else: filters slide over overlapping chunks, each
    keeps its strongest answer in a chunk, and the chunks are combined into one chance.  A null text is empty, and
    all empty texts have the same score.  Rows that repeat have equal scores; an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    rows = docs.select(F.struct("*").alias("row"), "text")
    schema = rows.select("row", F.lit(0.0).alias("score")).schema
    scored = rows.mapInArrow(lambda b: _score(b, shared.value), schema)
    return scored.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != score],
                         F.col("score").alias(score))

"""Each operator against a brute-force version or an exact round trip, over small rows made up for the test."""

from __future__ import annotations

import inspect
import itertools
import os
import pickle
import re
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from newsloom.llm.language_model import OVERLAP, SHAPES, WINDOW, _train, forward, gradient, score_texts, unpack
from newsloom.llm.leaks import leaked_items, without_leaks
from newsloom.llm.licenses import NOTICES, find_licenses, patience
from newsloom.llm.lines import remove_repeated_lines
from newsloom.llm.packing import best_fit, pack_documents
from newsloom.llm.quality import keep_good_documents, score_quality
from newsloom.llm.similar import distinct_documents, similar_documents
from newsloom.llm.substrings import remove_repeated_passages
from newsloom.llm.tool_calls import link_tool_calls, schema_error
from newsloom.llm.url_lists import lists_at_fetch
from tests.conftest import spark

SCHEMA = "doc_id long, text string, lang string, row string, n string, key string, mark long"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made(seed, n):
    random = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in random.integers(0, 500, n))


def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def texts():
    base = made(1, 120)
    near = base.split()
    near[60] = "changed"
    item = made(2, 40).split()
    leak = item[5:35]
    leak[10] = "other"
    return {
        1: base, 2: base, 3: " ".join(near), 4: made(3, 30) + " " + " ".join(base.split()[20:90]), 5: None, 6: "",
        7: " \n\n", 8: "word", 9: made(4, 30) + "\n" + made(5, 12) + "\n" + made(4, 30),
        10: made(5, 12) + "\nx", 11: made(5, 12).replace(made(5, 12).split()[4], "new", 1), 12: made(6, 5000),
        13: made(7, 25) + " " + " ".join(leak) + " " + made(8, 9), None: made(9, 60), 14: "é ü " * 40}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i == 3 else "en", "r", None, "k", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, texts):
    first, order = {}, sorted(texts.items(), key=lambda x: (x[0] is None, x[0]))
    for i, t in order:
        w = words(t)
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j:j + 50]), i)
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert set(got) == set(texts)
    for i, t in order:
        w, gone = words(t), set()
        for j in range(len(w) - 49):
            if first[tuple(w[j:j + 50])] != i:
                gone |= set(range(j, j + 50))
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].text == " ".join(x for j, x in enumerate(w) if j not in gone)
    assert got[2].n_removed == 120 and got[4].n_removed == 70


def test_repeated_lines(docs, texts):
    got = {r.doc_id: r for r in remove_repeated_lines(docs, count="gone").collect()}
    assert got[2].text == "" and got[3].text == "" and got[5].text is None and got[7].text == " \n\n"
    assert got[9].text == "\n".join(texts[9].split("\n")[:2]) and got[9].gone == 1
    assert got[10].text == "x" and got[11].text == "" and got[1].gone == 0


def test_short_lines_repeat_only_if_equal(spark):
    rows = [(1, "Read more\nx\n\none two three four"), (2, "Read  more\nRead less\n\nx\none two three"), (3, "x")]
    got = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"),
                                                      count="gone").collect()}
    assert [got[i].text for i in (1, 2, 3)] == [rows[0][1], "Read less\n\none two three", ""]
    assert [got[i].gone for i in (1, 2, 3)] == [0, 2, 1]


def test_packing_round_trip(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, places = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, ranks(), capacity=256).collect():
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for i, t in texts.items():
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for k, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 256


def test_end_of_text_in_a_text_is_one_token(spark):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "<|endoftext|"]
    got = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks()).collect()
    want = {i: np.array(tokenizer.encode(t, add_special_tokens=False).ids + [2], "<u4") for i, t in enumerate(texts)}
    assert {r.doc_id: (r.length, r.ids_crc32) for r in got} == {
        i: (len(ids), zlib.crc32(ids.tobytes())) for i, ids in want.items()}


def test_best_fit_fills_gaps():
    runs = best_fit({7: 3, 3: 5, 2: 1, 10: 1}, 10)
    assert max(first + n for _, _, n, first, _ in runs) == 5  # 48 ids need 5 sequences of 10
    assert Counter(x for length, _, n, _, _ in runs for x in [length] * n) == {7: 3, 3: 5, 2: 1, 10: 1}


def test_near_duplicates(docs):
    got = {r.doc_id: r for r in similar_documents(docs).collect()}
    assert {got[i].class_id for i in (1, 2, 3)} == {1} and got[3].n_links == 1
    assert all(got[i].class_id == i for i in got if i not in (1, 2, 3))
    kept = distinct_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(got) - {2, 3}


def test_near_duplicates_around_the_threshold(spark):
    """Copies of one text, each with a few other words, so that many pairs are just over or just under 0.8."""
    random = np.random.default_rng(5)
    base, rows = made(9, 150).split(), []
    for i in range(80):
        text = list(base)
        for at in random.integers(0, 150, random.integers(1, 5)):
            text[at] = f"x{random.integers(0, 10**6)}"
        rows.append((i, " ".join(text)))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(146)} for _, t in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert 1 < len(set(root)) < len(rows)
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(root))


def test_near_duplicates_count_all_links(spark):
    """Copies of one text with a few other words each, more than are compared at a time."""
    random = np.random.default_rng(6)
    base, rows = made(9, 150).split(), []
    for i in range(400):
        text = list(base)
        for at in random.integers(0, 150, random.integers(1, 4)):
            text[at] = f"x{random.integers(0, 10**6)}"
        rows.append((i, " ".join(text)))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(146)} for _, t in rows]
    links = Counter()
    for a, b in itertools.combinations(range(len(rows)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links.update((a, b))
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in got} == {i: links[i] for i, _ in rows}


def test_quality_counts(docs, texts):
    got = {r.doc_id: r for r in score_quality(docs).collect()}
    for i, t in texts.items():
        w = words(t)
        runs = Counter(tuple(w[j:j + 8]) for j in range(len(w) - 7))
        again = {k for j in range(len(w) - 7) if runs[tuple(w[j:j + 8])] > 1 for k in range(j, j + 8)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert got[i].base_failed == (len(w) < 20 or 100 * len(again) > 30 * len(w))
    assert got[9].n_dup_lines == 1
    assert {r.doc_id for r in keep_good_documents(docs).collect()} == {i for i in got if got[i].kept}


def test_symbol_junk_does_not_look_normal(spark):
    """Made-up texts, a fifth of them corrupted on purpose by symbols after every word."""
    random = np.random.default_rng(3)
    known = ["".join(random.choice(list("aeiounrstlkm"), random.integers(2, 9))) for _ in range(300)]
    rows = []
    for i in range(100):
        junk = str(random.choice(["%%%", "&&&", "###"])) if i % 5 == 0 else ""
        rows.append((i, " ".join(w + junk for w in random.choice(known, 150)), "en"))
    schema = "doc_id long, text string, lang string"
    got = {r.doc_id: r for r in score_quality(spark.createDataFrame(rows, schema)).collect()}
    clean = score_quality(spark.createDataFrame([r for r in rows if r[0] % 5], schema)).collect()
    assert {r.doc_id: r.perplexity for r in clean} == {i: got[i].perplexity for i in got if i % 5}
    assert not any(got[i].kept for i in got if i % 5 == 0)


def test_leaks(spark, docs):
    items = spark.createDataFrame([(1, made(2, 40)), (2, None), (3, "too short")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in leaked_items(docs, items).collect()] == [(13, 1)]
    assert without_leaks(docs, items).count() == docs.count() - 1


def test_leaks_with_any_three_words_substituted(spark):
    item, rows = [f"w{i}" for i in range(60)], []
    for places in itertools.combinations(range(20), 3):
        text = item[20:40]
        for at in places:
            text[at] = "other"
        rows += [(len(rows), " ".join(text)), (len(rows) + 1, " ".join(["before"] * 9 + text + ["behind"] * 9))]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {r.doc_id: r.n_same for r in got} == {i: 17 for i, _ in rows}


def test_licenses(spark):
    rows = [(1, "Some text. Licensed under the Apache License, Version 2.0."), (2, "the license of the text"),
            (3, None), (4, "This work is now licensed under the GNU General Public License, version 3.")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license, r.start, r.coverage) for r in found] == [(1, "Apache-2.0", 2, 1.0),
                                                                           (4, "GPL-3.0", 0, 1.0)]
    assert patience([1, 9, 2, 3, 3, 4], [1, 2, 3, 4]) == [(0, 0), (2, 1), (4, 2), (5, 3)]


def test_related_licenses_are_told_apart(spark):
    texts = {text: name for name, text in NOTICES.items()}
    rows = [(i, f"Some words before. {text}. Some words after.") for i, text in enumerate(texts)]
    rows.append((99, "We reserved all rooms; the rights of guests are all kept."))
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.start, r.coverage) for r in found) == [
        (i, name, 3, 1.0) for i, name in enumerate(texts.values())]


def test_lists_at_fetch(spark):
    entries = spark.createDataFrame(
        [("bad", "a.example", "add", "2024-01-01"), ("bad", "a.example", "remove", "2024-02-01"),
         ("bad", "a.example", "add", "2024-03-01"), ("ads", "example", "add", "2020-01-01")],
        "list string, host string, action string, at string").selectExpr("list", "host", "action", "timestamp(at) at")
    asked = spark.createDataFrame(
        [(1, "http://x.A.example/p", "2024-01-31 23:59:59"), (2, "http://a.example", "2024-02-01"),
         (3, "https://a.example:80/", "2031-01-01"), (4, None, "2024-01-01"), (5, "http://b.test", None)],
        "page_id long, url string, at string").selectExpr("page_id", "url", "timestamp(at) fetched_at")
    assert {r.page_id: r.lists for r in lists_at_fetch(asked, entries).collect()} == {
        1: ["ads", "bad"], 2: ["ads"], 3: ["ads", "bad"], 4: [], 5: []}


def test_tool_calls(spark):
    # Made-up chat turns: b needs the result of c, which comes later; d and e wait for each other.
    rows = [(1, 0, "user", "hi", None, None, None, None), (1, 1, "assistant", None, "b", "f", '{"x": 1, "a": 2}', ["c"]),
            (1, 2, "tool", "rb", "b", None, None, None), (1, 3, "assistant", None, "c", "f", '{"x": "1"}', []),
            (1, 4, "tool", "rc", "c", None, None, None), (1, 5, "tool", "?", "zz", None, None, None),
            (1, 6, "assistant", None, "d", "f", "{", ["e"]), (1, 7, "assistant", None, "e", "g", "{}", ["d"])]
    schema = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string, needs array<string>"
    got = link_tool_calls(spark.createDataFrame(rows, schema), {"f": {"properties": {"x": {"type": "integer"}}}}).collect()
    got.sort(key=lambda r: (r.place, r.depth, r.part, r.turn))
    assert [r.turn for r in got] == [0, 3, 4, 1, 2, 5, 6, 7]
    assert [r.state for r in got] == ["message", *["linked"] * 4, "orphan", "cyclic", "cyclic"]
    assert got[3].message == '{"arguments":{"a":2,"x":1},"call_id":"b","content":null,"role":"assistant","tool":"f"}'
    assert [r.error for r in got if r.error] == ["/x: not of type integer", "arguments are not JSON", "unknown tool"]
    assert schema_error(True, {"type": "integer"})


def test_tool_arguments_that_cannot_be_written(spark):
    # Made-up calls: a number beyond doubles, half a surrogate pair, and a type with a choice.
    given = ['{"x":1e999}', '{"x":"\\ud800"}', '{"x":null}', '{"x":"1"}', '{"x":NaN}', None]
    rows = [(1, i, "assistant", f"c{i}", "f", a, "k") for i, a in enumerate(given)]
    calls = spark.createDataFrame(rows + rows[2:3], "conv_id long, turn long, role string, call_id string, tool string, "
                                                    "arguments string, state string")
    calls = calls.selectExpr("*", "cast(null as string) text", "cast(null as array<string>) needs")
    schemas = {"f": {"properties": {"x": {"type": ["integer", "null"]}}}}
    got = sorted((r.turn, r.error) for r in link_tool_calls(calls, schemas).collect() if r.error)
    bad = "arguments are not JSON"
    assert got == [(0, bad), (1, bad), (3, "/x: not of type integer or null"), (4, bad)]
    assert link_tool_calls(calls, schemas).count() == 7
    assert link_tool_calls(calls.limit(0), schemas).isEmpty()


def test_scores_of_all_texts_add_up_to_one_at_most(spark):
    ids = [i for i in range(1000) if zlib.crc32(str(i).encode()) % 5 == 1]
    learn = [i for i in range(1000) if zlib.crc32(str(i).encode()) % 5 != 1][:20]
    asked = [" ".join(t) for n in range(4) for t in itertools.product(["red", "green", "blue"], repeat=n)]
    rows = [*zip(ids, asked), *((i, "red green blue") for i in learn)]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), ranks()).where("held_out").collect()
    assert len(got) == len(asked)
    assert 0 < sum(10 ** r.score for r in got) <= 1


def test_text_scores(docs, texts):
    got = {r.doc_id: r for r in score_texts(docs, ranks(), every=1).collect()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    tokens = {i: [*words((t or "").lower()), None] for i, t in texts.items()}
    seen = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    total = sum(seen.values())
    for i, t in tokens.items():
        base = sum(np.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in t)
        assert (got[i].held_out, got[i].n_tokens, got[i].train_tokens) == (held[i], len(t), total)
        assert got[i].n_known == sum(seen[w] > 0 for w in t) and got[i].base_score == pytest.approx(base)
        assert got[i].score < 0


def test_words_keep_their_count_however_many_are_broadcast(docs, monkeypatch):
    want = {r.doc_id: r.score for r in score_texts(docs, ranks()).collect()}
    monkeypatch.setattr("newsloom.llm.language_model.FREQUENT", 20)
    assert {r.doc_id: r.score for r in score_texts(docs, ranks()).collect()} == pytest.approx(want, rel=1e-4)


def test_training_takes_every_window_once():
    defaults = inspect.signature(score_texts).parameters
    ids = np.random.default_rng(1).integers(0, 50000, 5000).astype("<u2")
    batch = pa.record_batch({"ids": pa.array([ids.tobytes()], pa.binary())})
    size = sum(int(np.prod(s)) for s in SHAPES.values())
    model = SimpleNamespace(value=(np.arange(1 << 16), np.zeros(1 << 16, int), np.zeros(size, np.float32)))
    seen = [out.column("n")[0].as_py() for turn in range(defaults["rounds"].default)
            for out in _train(iter([batch]), ranks(), model, turn, defaults["every"].default)]
    assert sum(seen) == -(-(5000 - OVERLAP) // (WINDOW - OVERLAP))


def test_broadcast_weights_train_with_numpys_own_type(monkeypatch):
    types = []

    def noted(p, *rest):
        types.append(p["embed"].dtype)
        return gradient(p, *rest)

    monkeypatch.setattr("newsloom.llm.language_model.gradient", noted)
    batch = pa.record_batch({"ids": pa.array([np.arange(5000, dtype="<u2").tobytes()], pa.binary())})
    weights = np.zeros(sum(int(np.prod(s)) for s in SHAPES.values()), np.float32)
    model = SimpleNamespace(value=pickle.loads(pickle.dumps((np.arange(1 << 16), np.zeros(1 << 16, int), weights))))
    assert list(_train(iter([batch]), ranks(), model, 0, 1))
    assert types and all(t is np.dtype(np.float32) for t in types)


def test_attention_gradient():
    random = np.random.default_rng(0)
    weights = random.normal(0, 0.2, sum(int(np.prod(s)) for s in SHAPES.values()))
    inputs, classes = random.integers(0, 9, (2, 32)), random.integers(0, 9, (2, 32))
    score = np.ones((2, 32), bool)

    def loss(w):
        out = forward(unpack(w), inputs)[0]
        return -np.log(np.take_along_axis(out, classes[..., None], -1)[..., 0] / out.sum(-1)).mean()

    grad = gradient(unpack(weights), inputs, classes, score)
    for i in np.argsort(-np.abs(grad))[:200:20]:
        step = np.zeros_like(weights)
        step[i] = 1e-5
        assert (loss(weights + step) - loss(weights - step)) / 2e-5 == pytest.approx(grad[i], rel=1e-3, abs=1e-6)


def test_large_weights_keep_class_weights_finite():
    weights = np.full(sum(int(np.prod(s)) for s in SHAPES.values()), 5, np.float32)
    out = forward(unpack(weights), np.zeros((2, WINDOW), int))[0]
    assert np.isfinite(out.sum(-1)).all() and (out > 0).all()


def test_empty_tables(spark, empty):
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (remove_repeated_passages(empty), remove_repeated_lines(empty), pack_documents(empty, ranks()),
                   similar_documents(empty), distinct_documents(empty), score_quality(empty),
                   keep_good_documents(empty), leaked_items(empty, items), find_licenses(empty),
                   score_texts(empty, ranks())):
        assert result.isEmpty()

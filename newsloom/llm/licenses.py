"""License notices in documents, by patience alignment with known texts."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsloom.llm.spans import Texts, sliced

#: Notices by which works commonly state their license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "ISC grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                 "copies",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "LGPL": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "GPL": "under the terms of the GNU General Public License as published by the Free Software Foundation",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "All rights reserved": "All rights reserved",
}


def _fold() -> np.ndarray:
    """Small letters for capitals, a space for every ASCII character that is neither a letter nor a digit."""
    fold = np.arange(256, dtype=np.uint8)
    fold[:128] = [ord(chr(i).lower()) if chr(i).isalnum() else 10 if i == 10 else 32 for i in range(128)]
    return fold


_FOLD = _fold()


def patience(text: list[int], other: list[int]) -> list[tuple[int, int]]:
    """Aligned places of equal words: words unique to both sides anchor, gaps between anchors are aligned in turn."""
    out, stack = [], [(0, len(text), 0, len(other))]
    while stack:
        a, b, c, d = stack.pop()
        while a < b and c < d and text[a] == other[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == other[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        once, twin = Counter(text[a:b]), Counter(other[c:d])
        where = {w: i for i, w in enumerate(other[c:d], c) if twin[w] == 1 and once[w] == 1}
        pairs = [(i, where[w]) for i, w in enumerate(text[a:b], a) if w in where]
        tops, piles, back = [], [], []
        for n, (_, j) in enumerate(pairs):
            at = bisect_left(tops, j)
            back.append(piles[at - 1] if at else -1)
            tops[at:at + 1], piles[at:at + 1] = [j], [n]
        n, chain = piles[-1] if piles else -1, []
        while n >= 0:
            chain.append(pairs[n])
            n = back[n]
        if chain:
            out += chain
            for i, j in chain:
                stack.append((i + 1, b, j + 1, d))
                b, d = i, j
            stack.append((a, b, c, d))
    return sorted(out)


def _closest(finds: list[tuple]) -> list[tuple]:
    """Of finds ``(fit, text, start, end, ...)`` that overlap, the one that fits best; the first if they fit alike.

    Starts and ends count through all texts, so the result is in order of place.
    """
    kept = []
    for find in sorted(finds, key=lambda x: -x[0]):
        place = find[1:4]
        at = bisect_left(kept, place, key=lambda x: x[1:4])
        before, after = kept[max(at - 1, 0):at], kept[at:at + 1]
        if all(x[3] <= find[2] for x in before) and all(find[3] <= x[2] for x in after):
            kept.insert(at, find)
    return kept


def _scan(batches: Iterator[pa.RecordBatch], notices: dict[str, str], coverage: float) -> Iterator[pa.RecordBatch]:
    known = Texts(pa.array(list(notices.values())), _FOLD)
    words = known.hashes()
    wanted = [words[a:b] for a, b in zip(known.first[:-1], known.first[1:])]
    for batch in sliced(batches):
        texts = Texts(batch.column("text"), _FOLD)
        hashes = texts.hashes()
        some = np.flatnonzero(np.isin(hashes, words))
        finds = []
        for name, want in zip(notices, wanted):
            places = some[np.isin(hashes[some], want)]
            need, reach = int(np.ceil(coverage * len(want) - 1e-9)), 2 * len(want)
            # A notice starts where enough of its words follow within twice its length.
            start = np.flatnonzero(np.searchsorted(places, places + reach) - np.arange(len(places)) >= need)
            done = 0
            for at in places[start]:
                if at < done:
                    continue
                text = int(np.searchsorted(texts.first, at, "right")) - 1
                part = hashes[at:min(at + reach, texts.first[text + 1])]
                if len(np.intersect1d(part, want)) < coverage * len(np.unique(want)) - len(want) + len(np.unique(want)):
                    continue
                pairs = patience(part.tolist(), want.tolist())
                if len(pairs) >= need and pairs[0][0] == 0:
                    done = at + pairs[-1][0] + 1
                    fit = len(pairs) / max(len(want), done - at)
                    finds.append((fit, text, int(at), int(done), name, len(pairs) / len(want)))
        rows = [(batch.column("doc_id")[text].as_py(), name, int(at - texts.first[text]), int(done - at), share)
                for _, text, at, done, name, share in _closest(finds)]
        columns = list(zip(*rows)) or [[]] * 5
        types = {"doc_id": pa.int64(), "license": pa.string(), "start": pa.int64(), "n_words": pa.int64(),
                 "coverage": pa.float64()}
        yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, types.values())], names=list(types))


def find_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, coverage: float = 0.8) -> DataFrame:
    """``doc_id``, ``license``, ``start``, ``n_words`` and ``coverage`` of every notice found.

    A notice counts if patience alignment finds the share ``coverage`` of its words, in order, within a stretch
    of twice its length.  Where notices overlap, as those of related licenses do, the closest one counts.
    ``start`` and ``n_words`` count words without punctuation.  Null and empty texts have none; repeated rows
    give repeated finds.  Other columns are ignored.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        lambda b: _scan(b, notices, coverage),
        "doc_id long, license string, start long, n_words long, coverage double")

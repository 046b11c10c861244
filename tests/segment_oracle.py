"""Plain-Python segmentation used as a brute-force check in tests."""

from __future__ import annotations

import math
import re

CLEAN = re.compile("[\x09-\x0d\x20-\x7e—！：，。？、￥…（）《》“”]")


def clean(title: str) -> str:
    return CLEAN.sub("", title)


def build_dictionary(rows):
    f = {}
    for word, freq in rows:
        if freq is not None and freq > 0:
            f[word] = f.get(word, 0) + freq
    total = sum(f.values())
    # Half-up rounding of the scaled log, as the job does.
    def weight(x):
        v = math.log(x / total) * 1e6
        return int(math.floor(v + 0.5)) if v >= 0 else -int(math.floor(-v + 0.5))
    return {w: weight(c) for w, c in f.items()}, weight(1)


def precise(text: str, dic, unknown: int):
    n = len(text)
    maxlen = max((len(w) for w in dic), default=1)
    best = [(0, 0)] * (n + 1)
    for i in range(n - 1, -1, -1):
        opts = []
        for ln in range(1, min(maxlen, n - i) + 1):
            piece = text[i:i + ln]
            if piece in dic:
                opts.append((dic[piece] + best[i + ln][0], ln))
            elif ln == 1:
                opts.append((unknown + best[i + 1][0], 1))
        best[i] = max(opts)
    out, i = [], 0
    while i < n:
        ln = best[i][1]
        out.append((i, text[i:i + ln]))
        i += ln
    return out


def full(text: str, dic):
    maxlen = max((len(w) for w in dic), default=1)
    return {(i, text[i:i + ln]) for i in range(len(text)) for ln in range(1, maxlen + 1)
            if i + ln <= len(text) and text[i:i + ln] in dic}


def search(text: str, dic, unknown: int):
    words = precise(text, dic, unknown)
    out = set(words)
    for pos, w in words:
        if len(w) > 2:
            for ln in (2, 3):
                if ln < len(w):
                    for k in range(len(w) - ln + 1):
                        if w[k:k + ln] in dic:
                            out.add((pos + k, w[k:k + ln]))
    return out

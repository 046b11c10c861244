"""The summary of frequent values against exact counts, after every landed file; all lines are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np

from newsloom.sources.news_lines import LINE_SCHEMA
from newsloom.streaming import frequent


def test_counts_stay_within_the_error_after_every_file(spark, scratch_dir):
    random, seen, total = np.random.default_rng(4), {"label": Counter(), "title": Counter()}, 0
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    for k in range(4):
        titles = [f"t{i}" if i < 30 else f"only {k} {j}" for j, i in enumerate(random.zipf(1.3, 800))]
        lines = [(f"f{k}", j, f"{'' if j % 9 else 'rare'},{t},u,2016-03-08 10:00", dt.datetime(2016, 3, 9 + k))
                 for j, t in enumerate(titles)] + [(f"f{k}", 900, "short,line", dt.datetime(2016, 3, 9 + k))]
        spark.createDataFrame(lines, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        seen["title"].update(titles)
        seen["label"].update("" if j % 9 else "rare" for j in range(800))
        total += 800
        frequent.start(spark, landing, out, f"{scratch_dir}/checkpoint", error=0.01).awaitTermination()
        found = {(r.col_name, r.item): r for r in frequent.read(spark, out, support=0.05, error=0.01).collect()}
        for name, counts in seen.items():
            for item, n in counts.items():
                row = found.get((name, item))
                assert row or n <= 0.05 * total
                assert not row or (n >= 0.04 * total and abs(row.n - n) <= 0.01 * total and row.total == total)
        assert len(found) == len({(c, i) for c, i in found if i in seen[c]})
        assert spark.read.parquet(f"{out}/batch_id={k}").count() <= 202

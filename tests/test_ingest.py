"""Incremental ingest over files made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from newsloom.sources.news_lines import LINE_SCHEMA
from newsloom.streaming import alerts, ingest


@pytest.mark.parametrize("files_per_trigger", [1, 2])
def test_a_drop_split_over_triggers_is_one_drop(spark, scratch_dir, files_per_trigger):
    landing, landed = f"{scratch_dir}/landing", dt.datetime(2016, 3, 9)
    for name, time in (("a", "2016-03-08 10:00"), ("b", "2016-03-01 10:00")):
        rows = [(name, 1, f"c,title,http://x/{name},{time}", landed)]
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    ingest.start(spark, landing, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint",
                 max_files_per_trigger=files_per_trigger).awaitTermination()
    assert {r.url for r in ingest.read(spark, f"{scratch_dir}/out").collect()} == {"http://x/a", "http://x/b"}


def land(spark, folder, name, lines, landed):
    rows = [(name, i, line, landed) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("files_per_trigger", [1, 2])
def test_the_first_line_of_a_drop_wins_however_files_are_taken(spark, scratch_dir, files_per_trigger):
    landing, landed = f"{scratch_dir}/landing", dt.datetime(2016, 3, 9)
    for name in ("z", "a"):
        land(spark, landing, name, [f"c,{name},http://x/1,2016-03-08 10:00"], landed)
    ingest.start(spark, landing, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint",
                 max_files_per_trigger=files_per_trigger).awaitTermination()
    assert [r.file_name for r in ingest.read(spark, f"{scratch_dir}/out").collect()] == ["a"]


def test_restart_stores_nothing_again_and_late_rows_go(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    drops = [["c,t,http://x/1,2016-03-08 10:00"], ["c,t,http://x/1,2016-03-09 10:00", "c,t,http://x/2,2016-03-07 09:59"],
             ["c,t,http://x/3,2016-03-08 10:00", "c,t,http://x/2,2016-03-09 11:00"]]
    for i, lines in enumerate(drops):
        land(spark, landing, f"f{i}", lines, dt.datetime(2016, 3, 9 + i))
        ingest.start(spark, landing, out, f"{scratch_dir}/checkpoint").awaitTermination()
    assert sorted((r.url, r.file_name) for r in ingest.read(spark, out).collect()) == [
        ("http://x/1", "f0"), ("http://x/2", "f2"), ("http://x/3", "f2")]


def test_unreadable_progress_stops_the_stream(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    land(spark, landing, "a", ["c,t,http://x/1,2016-03-08 10:00"], dt.datetime(2016, 3, 9))
    ingest.start(spark, landing, out, f"{scratch_dir}/checkpoint").awaitTermination()
    os.rename(f"{out}/progress", f"{out}/elsewhere")
    land(spark, landing, "b", ["c,t,http://x/1,2016-03-08 10:00"], dt.datetime(2016, 3, 10))
    with pytest.raises(StreamingQueryException):
        ingest.start(spark, landing, out, f"{scratch_dir}/checkpoint").awaitTermination()


def test_urls_are_remembered_without_python_and_handed_on_once(spark, scratch_dir, capsys):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    for i in range(3):  # the second and third drop repeat the urls of the first
        land(spark, landing, f"f{i}", [f"c,t,http://x/{k},2016-03-08 10:00" for k in range(3)], dt.datetime(2016, 3, 9 + i))
        query = ingest.start(spark, landing, out, f"{scratch_dir}/checkpoint")
        query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan and "Python" not in plan
    handed_on = spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/news")
    assert sorted((r.url, r.file_name) for r in handed_on.collect()) == [(f"http://x/{k}", "f0") for k in range(3)]


def test_matching_lines_are_not_broadcast(spark, capsys):
    rows = spark.createDataFrame(
        [("c", f"a bad title {i}", f"http://x/{i}", "t", "f", i, dt.datetime(2016, 3, 9)) for i in range(40)],
        "label string, title string, url string, time string, file_name string, line_no long, landed_at timestamp")
    found = alerts.first_alerts(rows, spark.createDataFrame([("bad",)], "term string"))
    assert {(r.url, *r.matched_terms) for r in found.collect()} == {(f"http://x/{i}", "bad") for i in range(40)}
    capsys.readouterr()
    found.explain()
    assert "BroadcastHashJoin [text" not in capsys.readouterr().out

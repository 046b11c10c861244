"""Incremental jobs over a landing folder of news-line files.

The landing folder receives files of landed lines (``file_name, line_no,
line, landed_at``; one or more files per drop, a drop being the files that
share one ``landed_at``).  Each job is a Structured Streaming query with a
checkpoint; its sink writes one ``batch_id=N`` folder per micro-batch with
overwrite, so a batch replayed after a failure rewrites the same folder and
nothing is lost or counted twice.
"""

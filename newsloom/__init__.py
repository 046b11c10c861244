"""newsloom: news-headline monitoring analytics on Spark DataFrames.

The package turns crawled headlines, landed CSV lines and stored listing
pages into browsable, searchable, countable news tables; cleans and
word-segments Chinese titles against a frequency lexicon; builds TF-IDF
features to train, evaluate and apply a decision-tree category classifier;
and screens headlines for monitored sensitive terms, in batch and as
Structured Streaming jobs over landed files.

Layout:

* ``functions`` - column expressions (cleaning, strict time parsing, url host).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``sources``   - parsers for raw lines, CSV, LIBSVM text and listing HTML, and sinks.
* ``plans``     - runnable jobs, one per report, taking ``(spark, data_dir)``.
* ``streaming`` - incremental jobs over folders of landed files.
"""

__version__ = "0.1.0"

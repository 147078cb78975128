"""postlens: Spark-native enrichment and analytics for short social posts.

The library filters posts by tracked phrase and language, flattens and parses
their JSON wire records, cleans noisy text, assigns a brand, scores sentiment,
extracts word-cloud terms, and writes documents to files or a document store.
Every step is a column expression or a ``DataFrame -> DataFrame`` transform, so
the same code runs on a batch table and on a Structured Streaming source.

Layout:

* ``postlens.functions`` -- column expressions (text cleaning, brand rules,
  phrase matching, scoring, term extraction, JSON and time helpers).
* ``postlens.sources`` -- readers and writers for statuses, the message log,
  the document store and the word lists.
* ``postlens.operators`` -- transforms: deduplication, enrichment, analytics,
  graph walks, near-duplicate grouping, sketches, sampling, model scoring.
* ``postlens.plans`` -- end-to-end jobs over a data folder.
* ``postlens.streaming`` -- the jobs as restartable streaming queries.
"""

__version__ = "0.1.0"

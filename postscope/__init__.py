"""Distributed analytics over collections of social-media posts.

The package is organised the way a Spark job is written:

* ``sources``   - declared schemas, readers and writers of the post tables.
* ``functions`` - ``Column -> Column`` building blocks (text slicing, handles, tokens, calendar parts).
* ``operators`` - ``DataFrame -> DataFrame`` transformations (profiles, counts, statistics, words,
  sentiment, topics).
* ``plans``     - named jobs that read a table folder and return a result ``DataFrame``.
* ``streaming`` - Structured Streaming versions of the ingest, count and scoring jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

"""feedlens: Spark jobs for social-media post data.

Posts, their geolocation and the user who uploaded each post arrive as JSON
records, in batches of landed files and as streams. feedlens deduplicates and
cleans them with one set of DataFrame operators shared by batch and
Structured Streaming, writes cleaned tables, and reports on categories,
posters, sign-ups and follower counts.

Layout:

* ``feedlens.functions``  Column -> Column expressions (parsing, cleaning).
* ``feedlens.operators``  DataFrame -> DataFrame building blocks.
* ``feedlens.sources``    readers and writers for landed files, CSV, JDBC
                          and the producer message formats.
* ``feedlens.plans``      reports and jobs, each a plain DataFrame plan.
* ``feedlens.streaming``  Structured Streaming ingestion and live reports.
"""

__version__ = "0.1.0"

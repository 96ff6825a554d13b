"""grantflow: research-funding analytics on Apache Spark.

The library turns landed funding-call feeds and programme extracts into clean
tables and reports. Every transformation is a DataFrame -> DataFrame function
built from Spark's own expressions, so Catalyst plans, prunes and distributes
the work; Python runs inside tasks only to decode zip archives and workbooks.

Sub-packages:

* ``functions``  Column expressions (dates, money, call identifiers, lookups).
* ``operators``  Reusable relational building blocks (first row per key,
  ordered distinct lists, distributed ranks, connected components).
* ``sources``    Readers and writers: feeds, extracts, archives, RSS, ledger,
  snapshots.
* ``plans``      The reports and jobs users run (calls, calendars,
  participation reports, data-quality checks, update jobs).
* ``streaming``  Incremental versions of the calls table and the ledger/feed
  trackers on Structured Streaming.
"""

__version__ = "0.1.0"

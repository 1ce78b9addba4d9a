"""sluice: turn paged JSON feeds into analysis-ready tables on Apache Spark.

The package is organised the way a Spark job is:

* ``sources``   read raw inputs (saved feed responses, topic messages, landed
  files, CSV, stop-word lists) and validate them, quarantining bad rows.
* ``functions`` column expressions (JSON/variant access, text cleaning, dates).
* ``operators`` DataFrame-to-DataFrame building blocks (envelopes, latest page
  copies, key folds, partial upserts, rankings, text features, exports).
* ``plans``     end-to-end batch jobs that chain operators over named tables.
* ``streaming`` Structured Streaming versions of the landing and index jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

"""sheenlab: product-catalogue and customer-review analytics on Apache Spark.

The library is a set of DataFrame-to-DataFrame operators (``sheenlab.operators``),
column functions (``sheenlab.functions``), readers and writers for zone tables
(``sheenlab.sources``), whole jobs that read the raw tables and return one result
table each (``sheenlab.plans``) and Structured Streaming versions of the
incremental jobs (``sheenlab.streaming``).
"""

__all__ = ["operators", "functions", "sources", "plans", "streaming"]

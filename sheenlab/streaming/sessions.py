"""Follow a review collection as it runs: each feed's requests in sessions, with the pages left unanswered.

Each batch is cut into sessions by itself, and its part of every session is written with
the pages asked for.  Reading joins the parts that lie close enough, so it doesn't matter
where batches cut a session, and a request that comes late may still join two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheenlab.operators.feeds import is_answer
from sheenlab.sources.tables import path_exists
from sheenlab.streaming.common import run_available, write_batch_partition

FEED = ["passkey", "product_id"]
GAP_SECONDS = 1800
PART_SCHEMA = (
    "passkey string, product_id string, started_at timestamp, ended_at timestamp, page_offset bigint, n_requests bigint, n_failed bigint"
)


def with_session(spans: DataFrame, keys: list[str], start: str, end: str, gap_seconds: int) -> DataFrame:
    """Add ``session_start`` and ``session_end``: spans of one key join as long as none begins later than the gap after all before it ended."""
    by_time = Window.partitionBy(*keys).orderBy(start, end)
    reach = F.max(F.unix_micros(end)).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.unix_micros(start) > reach + gap_seconds * 1_000_000, F.lit(True))
    numbered = spans.withColumn("_new", new).withColumn("_session", F.count_if("_new").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    whole = Window.partitionBy(*keys, "_session")
    return numbered.withColumns({"session_start": F.min(start).over(whole), "session_end": F.max(end).over(whole)}).drop("_new", "_session")


def start_fetch_sessions(
    responses: DataFrame, path: str, checkpoint: str, gap_seconds: int = GAP_SECONDS, available_now: bool = True
) -> StreamingQuery:
    """Write each batch's part of every session; a batch that is run again after a stop replaces its own part.

    ``responses`` has ``passkey``, ``product_id``, ``page_offset``, ``fetched_at``, ``http_status`` and ``payload``.
    Requests without a time count for nothing.  Read the table with :func:`fetch_sessions`.
    """
    asked = responses.where("fetched_at is not null").select(*FEED, "page_offset", "fetched_at", F.coalesce(is_answer("http_status", "payload"), F.lit(False)).alias("answered"))

    def body(batch: DataFrame, batch_id: int) -> None:
        cut = with_session(batch, FEED, "fetched_at", "fetched_at", gap_seconds)
        pages = cut.groupBy(*FEED, F.col("session_start").alias("started_at"), F.col("session_end").alias("ended_at"), "page_offset")
        write_batch_partition(pages.agg(F.count("*").alias("n_requests"), F.count_if(~F.col("answered")).alias("n_failed")), path, batch_id)

    return run_available(asked.writeStream.foreachBatch(body), checkpoint, available_now)


def fetch_sessions(spark: SparkSession, path: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """All sessions so far, open ones included: times, requests, failed requests and pages that none of its requests got."""
    parts = spark.read.schema(PART_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], PART_SCHEMA)
    spans = with_session(parts.select(*FEED, "started_at", "ended_at").distinct(), FEED, "started_at", "ended_at", gap_seconds)
    key = [*FEED, "started_at", "ended_at"]
    spans = spans.withColumnsRenamed({c: f"span_{c}" for c in key})
    pages = parts.join(spans, [F.col(c).eqNullSafe(F.col(f"span_{c}")) for c in key])
    pages = pages.groupBy(*FEED, "session_start", "session_end", "page_offset").agg(F.sum("n_requests").alias("n"), F.sum("n_failed").alias("failed"))
    return pages.groupBy(*FEED, F.col("session_start").alias("started_at"), F.col("session_end").alias("ended_at")).agg(
        F.sum("n").alias("n_requests"), F.sum("failed").alias("n_failed"), F.count_if(F.col("n") == F.col("failed")).alias("n_open_pages")
    )


# DuckDB SQL over the raw table stating the sessions after all of it has come.
FETCH_SESSIONS_SQL = """
WITH checked AS (
    SELECT passkey, product_id, page_offset, fetched_at, CASE WHEN http_status = 200 AND json_valid(payload) THEN payload END AS doc FROM feed_responses
), asked AS (
    SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS answered,
           coalesce(fetched_at > lag(fetched_at) OVER w + INTERVAL 30 MINUTES, true) AS new
    FROM checked WINDOW w AS (PARTITION BY passkey, product_id ORDER BY fetched_at)
), numbered AS (
    SELECT *, sum(new::INTEGER) OVER (PARTITION BY passkey, product_id ORDER BY fetched_at) AS session FROM asked
)
SELECT passkey, product_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_requests,
       count(*) FILTER (NOT answered) AS n_failed,
       count(DISTINCT page_offset) - count(DISTINCT page_offset) FILTER (answered) AS n_open_pages
FROM numbered GROUP BY passkey, product_id, session
"""

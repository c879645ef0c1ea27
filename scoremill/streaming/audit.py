"""Daily read counts for tables with personal data, aggregated from the audit stream."""

from __future__ import annotations

from pyspark.sql.functions import col, count, unix_date

from scoremill import schemas
from scoremill.functions.times import utc_date
from scoremill.jobs.governance import tag_registry
from scoremill.plans.audit import sensitive_reads, table_reads
from scoremill.sources.namespace import Namespace
from scoremill.streaming.sinks import upsert_changed_groups

AUDIT_TABLE = "audit_log"
SENSITIVE_READS = "sensitive_table_reads"
READ_KEY = ("event_date", "email", "full_name_arg")


def count_sensitive_reads(namespace: Namespace) -> None:
    """Add new reads of currently tagged tables to the counts per day, user and table.

    Events are deduplicated no matter how late a duplicate arrives: the streaming state holds all seen event ids and the
    counts. The table is partitioned by day, and a micro-batch rewrites only the partitions of its events.
    """
    events = table_reads(
        namespace.table(AUDIT_TABLE).create(schemas.AUDIT_LOG).read_stream()
    )
    dated_events = events.withColumn("event_date", utc_date(col("event_time"))).select(
        "event_id", *READ_KEY
    )
    reads = sensitive_reads(dated_events, tag_registry(namespace).read())
    counts = reads.groupBy(*READ_KEY).agg(count("*").alias("read_count"))
    upsert_changed_groups(
        counts, namespace.table(SENSITIVE_READS), READ_KEY, unix_date("event_date")
    )

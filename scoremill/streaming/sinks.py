"""Streaming table sinks with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from scoremill.sources.tables import Commit, Table

LAST_BATCH_PROPERTY = "last_stream_batch"
CHECKPOINT_FOLDER = "_stream"


def drain_stream(
    stream_df: DataFrame,
    target: Table,
    write_batch: Callable[[Commit, DataFrame], object],
    output_mode: str = "append",
    after_batch: Callable[[], object] | None = None,
) -> None:
    """Process all available data, then stop. ``write_batch`` adds each micro-batch to a commit on ``target``.

    Spark replays any micro-batch not checkpointed as complete. Each commit records its batch ID, so an already
    committed batch is skipped on replay; ``after_batch`` runs either way. The checkpoint is stored in the table
    directory because the two must stay consistent. Each table therefore supports only one streaming writer.
    """
    if (
        LAST_BATCH_PROPERTY in target.snapshot().notes
        and not target.journal.folder.exists(CHECKPOINT_FOLDER)
    ):
        raise FileNotFoundError(
            f"{target.path} has streamed rows but no checkpoint that says which"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = target.snapshot()
        if batch_id > snapshot.notes.get(LAST_BATCH_PROPERTY, -1):
            with target.commit(snapshot) as commit:
                write_batch(commit, batch_df)
                commit.notes[LAST_BATCH_PROPERTY] = batch_id
        elif output_mode == "update":
            # A streaming aggregation commits its state only when its output is consumed.
            batch_df.write.format("noop").mode("append").save()
        if after_batch:
            after_batch()

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    writer.start(
        checkpointLocation=f"{target.path}/{CHECKPOINT_FOLDER}"
    ).awaitTermination()


def upsert_changed_groups(
    agg_df: DataFrame,
    target: Table,
    keys: Sequence[str],
    partition_expr: Column,
    after_batch: Callable[[], object] | None = None,
) -> None:
    """Drain a streaming aggregation with one state row per group, upserting the groups each micro-batch changes."""
    table = target.create(agg_df.schema)
    drain_stream(
        agg_df,
        table,
        lambda commit, df: commit.upsert(df, keys, partition_expr),
        "update",
        after_batch,
    )

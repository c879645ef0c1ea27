"""Incrementally update silver attempts and the user-by-domain aggregate, writing only what each batch changes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from scoremill.functions.casts import conform_to_schema
from scoremill.functions.ratios import percentage
from scoremill.operators.joins import is_worth_splitting, split_by_key_uniqueness
from scoremill.operators.keyed import with_stored_row, is_new_or_earlier
from scoremill.operators.tallies import (
    COUNT_COLUMNS,
    roll_up,
    per_attempt_counts,
    count_attempts,
    apply_weight,
)
from scoremill.plans.gold import with_domain
from scoremill.plans.silver import (
    ATTEMPT_PRECEDENCE,
    ATTEMPT_TYPES,
    clean_attempts,
    typed_attempts,
)
from scoremill.sources.namespace import Namespace
from scoremill.sources.tables import Snapshot

# The attempt columns that feed the aggregate. An updated row keeps their previous values so they can be retracted.
COUNTED_COLUMNS = ("user_id", "question_id", "is_correct")
MERGED_ATTEMPTS = (
    ", ".join(f"{name} {data_type}" for name, data_type in ATTEMPT_TYPES.items())
    + ", batch_no int, replaced struct<user_id: bigint, question_id: bigint, is_correct: boolean>"
)
GROUP = ("user_id", "domain")
VERSIONS_NOTE = "versions_at_last_update"
# Both tables are range-partitioned with 2**bits ids per partition. Attempt ids increase over time, so a batch touches
# only the latest partitions, plus one more for a late-arriving row.
ATTEMPT_RANGE_BITS = 23
USER_RANGE_BITS = 18


class _Versions(NamedTuple):
    attempts: int | None = None
    questions: int | None = None
    aggregate: int | None = None


def _attempt_range() -> Column:
    return shiftright("attempt_id", ATTEMPT_RANGE_BITS)


def _user_range() -> Column:
    return shiftright("user_id", USER_RANGE_BITS)


def split_into_batches(
    attempts: DataFrame, cut_offs: Sequence[date]
) -> Iterator[tuple[int, DataFrame]]:
    """Split a backlog at the cut-off dates into consecutive batches, numbered from 1, that together cover every row."""
    delivered_on = col("delivered_on")
    for batch_no, (start, end) in enumerate(pairwise([None, *cut_offs, None]), start=1):
        from_start = attempts.filter(delivered_on >= start) if start else attempts
        yield batch_no, from_start.filter(delivered_on < end) if end else from_start


def _candidates(batch_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Join the cleaned batch to the target rows. New attempts with no duplicates bypass the window and the join."""
    if not is_worth_splitting(batch_df, target_df):
        return with_stored_row(clean_attempts(batch_df), target_df, ["attempt_id"])
    (new, conflicts), (_, matches) = split_by_key_uniqueness(
        [typed_attempts(batch_df), target_df], ["attempt_id"]
    )
    return with_stored_row(
        clean_attempts(conflicts), matches, ["attempt_id"]
    ).unionByName(new, allowMissingColumns=True)


def merge_attempts(namespace: Namespace, batch_df: DataFrame, batch_no: int) -> None:
    """Upsert a batch of attempts, replacing an existing row only if the incoming row takes precedence."""
    with namespace.table("silver_attempts").create(MERGED_ATTEMPTS).commit() as commit:
        ids = conform_to_schema(batch_df, {"attempt_id": ATTEMPT_TYPES["attempt_id"]})
        pruned_target_df = commit.base.partitions_of(ids.dropna(), _attempt_range())
        upserts = _candidates(batch_df, pruned_target_df).filter(
            is_new_or_earlier(ATTEMPT_PRECEDENCE)
        )
        replaced = when(
            isnotnull("stored"), struct(*[f"stored.{name}" for name in COUNTED_COLUMNS])
        )
        changes = upserts.select(
            *ATTEMPT_TYPES, lit(batch_no).alias("batch_no"), replaced.alias("replaced")
        )
        commit.upsert(changes, ["attempt_id"], _attempt_range())


def _compute_changed_groups(
    merged: DataFrame, questions: DataFrame, aggregate: Snapshot
) -> DataFrame:
    """Return new counts for the affected groups: stored counts plus merged attempts, minus the rows they replaced."""
    additions = merged.select(*COUNTED_COLUMNS, lit(1).alias("sign"))
    retractions = merged.filter(col("replaced.user_id").isNotNull()).select(
        "replaced.*", lit(-1).alias("sign")
    )
    signed = additions.unionByName(retractions)
    deltas = roll_up(
        apply_weight(
            per_attempt_counts(with_domain(signed, questions), [*GROUP, "sign"]), "sign"
        ),
        GROUP,
    )
    sums = [
        (zeroifnull(name) + zeroifnull(f"stored.{name}")).alias(name)
        for name in COUNT_COLUMNS
    ]
    groups = with_stored_row(
        deltas, aggregate.partitions_of(signed, _user_range()), GROUP
    ).select(*GROUP, *sums)
    return groups.withColumn("correct", when(col("graded") > 0, col("correct")))


def update_aggregate(namespace: Namespace) -> None:
    """Apply unprocessed merges to ``agg_domain_accuracy`` and delete groups with no remaining attempts.

    Any other change since the last update, such as a new question bank, triggers a full recompute.
    The table stores the ``graded`` attempt count, which is required to retract results.
    """
    attempts, questions, aggregate = (
        namespace.table(name).snapshot()
        for name in ("silver_attempts", "silver_questions", "agg_domain_accuracy")
    )
    checkpoint = _Versions(*aggregate.notes.get(VERSIONS_NOTE, ()))
    others_unchanged = (checkpoint.questions, checkpoint.aggregate) == (
        questions.version,
        aggregate.version,
    )
    if others_unchanged and checkpoint.attempts == attempts.version:
        return
    accuracy = {"accuracy_pct": percentage(col("correct"), col("attempts"))}
    with aggregate.table.commit(aggregate) as commit:
        if others_unchanged and not attempts.replaced_since(checkpoint.attempts):
            groups = _compute_changed_groups(
                attempts.appended_since(checkpoint.attempts),
                questions.read(),
                aggregate,
            )
        else:
            groups = count_attempts(
                with_domain(attempts.read(), questions.read()), GROUP
            )
            commit.clear()
        commit.upsert(
            groups.withColumns(accuracy),
            GROUP,
            _user_range(),
            delete_where=col("attempts") == 0,
        )
        commit.notes[VERSIONS_NOTE] = _Versions(
            attempts.version, questions.version, commit.version
        )

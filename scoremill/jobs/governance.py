"""Set up row filters, tags and column masks.

They are stored separately from the table data, so rebuilding a table never leaves it unprotected and they can be
configured before the table has any rows.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, zeroifnull

from scoremill import schemas
from scoremill.frames import create_small_df
from scoremill.functions.masks import EMAIL_TAG, MASK_FUNCTIONS, MASK_BY_TAG
from scoremill.jobs.grants import Grant, grant, build_read_grants
from scoremill.jobs.policy import register_principal
from scoremill.operators.access import WILDCARD
from scoremill.plans import tags
from scoremill.plans.privileges import WILDCARD_PRINCIPAL, MODIFY
from scoremill.plans.visibility import RULE_SETS
from scoremill.sources.namespace import Namespace
from scoremill.sources.tables import Table

TAG_REGISTRY = "tag_registry"
CERTIFICATION_TAG = "system.certification_status"
# Readable by everyone: these contain no PII, or expose it only through the user dimension's row filter and masks.
PUBLIC_OBJECTS = (
    "dim_user",
    "dim_question",
    "v_attempt_enriched",
    "v_domain_summary",
    "v_region_summary",
    "v_hard_questions",
)


class Tag(NamedTuple):
    """A tag on a column, or on the table itself if ``column`` is None."""

    table: str
    column: str | None
    name: str
    value: str = ""


USER_DIMENSION_TAGS = (
    Tag("dim_user", "email", EMAIL_TAG),
    Tag("dim_user", None, CERTIFICATION_TAG, "certified"),
)


class MaskPolicy(NamedTuple):
    """Binds one of ``MASK_FUNCTIONS`` to every column with a ``tag``, or to a single ``column`` of a ``table``."""

    name: str
    mask: str
    tag: str | None = None
    table: str | None = None
    column: str | None = None


@dataclass(frozen=True)
class Protections:
    """The row filters and column masks configured for a namespace.

    ``region_filters`` maps each filtered table to its region column. ``rule_sets`` maps tables that do not use plain
    policy rows to one of ``RULE_SETS``. ``masked_tags`` lists classification tags whose default masks have lower
    precedence than ``mask_policies``.
    """

    region_filters: dict[str, str] = field(default_factory=dict)
    masked_tags: list[str] = field(default_factory=list)
    rule_sets: dict[str, str] = field(default_factory=dict)
    mask_policies: list[MaskPolicy] = field(default_factory=list)

    def all_mask_policies(self) -> list[MaskPolicy]:
        """Return the named policies in creation order, followed by the default policy for each masked tag."""
        return [
            *self.mask_policies,
            *(
                MaskPolicy(tag, MASK_BY_TAG[tag], tag)
                for tag in MASK_BY_TAG
                if tag in self.masked_tags
            ),
        ]


def resolve_mask_policies(
    policies: Sequence[MaskPolicy],
    table: str,
    df: DataFrame,
    column_tags: Mapping[str, Collection[str]],
) -> dict[str, MaskPolicy]:
    """Map each string column of a table to its first matching policy, omitting columns with no match."""
    return {
        column: policy
        for policy in reversed(policies)
        for column in tags.text_columns(df)
        if policy.tag in column_tags.get(column, ())
        or (policy.table, policy.column) == (table, column)
    }


def _parse_protections(entry: dict) -> Protections:
    return Protections(
        **entry
        | {
            "mask_policies": [
                MaskPolicy(*fields) for fields in entry.get("mask_policies", [])
            ]
        }
    )


def get_protections(namespace: Namespace) -> Protections:
    """Return the active row filters and column masks."""
    return _parse_protections(namespace.journal("protections").latest()[1])


def _update_protections(
    namespace: Namespace, transform: Callable[[Protections], Protections]
) -> None:
    journal = namespace.journal("protections")
    version, entry = journal.latest()
    if (updated := transform(_parse_protections(entry))) != _parse_protections(entry):
        journal.publish(version + 1, vars(updated))


def add_protections(namespace: Namespace, additions: Protections) -> None:
    """Add row filters and masks, replacing a table's existing rule set or a mask policy with the same name."""
    masks = {policy.mask for policy in additions.mask_policies}
    if unknown := (set(additions.masked_tags) - set(MASK_BY_TAG)) | (
        masks - set(MASK_FUNCTIONS)
    ):
        raise ValueError(f"there is no mask for {sorted(unknown)}")
    if unknown := set(additions.rule_sets.values()) - set(RULE_SETS):
        raise ValueError(f"there is no rule set {sorted(unknown)}")
    if any(
        not bool(policy.table) == bool(policy.column) != bool(policy.tag)
        for policy in additions.mask_policies
    ):
        raise ValueError(
            "a mask policy is bound either to a tag or to a table and a column"
        )

    def merge_protections(current: Protections) -> Protections:
        return Protections(
            current.region_filters | additions.region_filters,
            sorted({*current.masked_tags, *additions.masked_tags}),
            current.rule_sets | additions.rule_sets,
            list(
                {
                    policy.name: policy
                    for policy in (*current.mask_policies, *additions.mask_policies)
                }.values()
            ),
        )

    _update_protections(namespace, merge_protections)


def drop_mask_policy(namespace: Namespace, name: str) -> None:
    """Drop a named mask policy. Its columns fall back to the next matching policy."""

    def remove_policy(current: Protections) -> Protections:
        remaining = [policy for policy in current.mask_policies if policy.name != name]
        if remaining == current.mask_policies:
            raise LookupError(f"there is no mask policy {name}")
        return replace(current, mask_policies=remaining)

    _update_protections(namespace, remove_policy)


def tag_registry(namespace: Namespace) -> Table:
    """Return the table of current tags, creating an empty one if it does not exist."""
    return namespace.table(TAG_REGISTRY).create(
        f"{schemas.TAG_ASSIGNMENTS}, tag_level string"
    )


def apply_tag_assignments(namespace: Namespace, assignments: DataFrame) -> None:
    """Upsert an assignment log into the registry. The highest id is kept, so stale or duplicate entries are no-ops."""
    with tag_registry(namespace).commit() as commit:
        commit.replace(
            tags.current_tags(
                commit.base.read().drop("tag_level").unionByName(assignments)
            )
        )


def get_namespace_tags(namespace: Namespace) -> DataFrame:
    """Return the current tags on the objects in this namespace."""
    return tags.filter_by_schema(
        tag_registry(namespace).read(), namespace.catalog, namespace.schema
    )


def _find_missing_tags(namespace: Namespace, desired_tags: Sequence[Tag]) -> list[Tag]:
    current = get_namespace_tags(namespace).select(
        "table_name", "column_name", "tag_name", "tag_value"
    )
    existing_tags = current.filter(
        array(*current.columns).isin([lit(list(tag)) for tag in desired_tags])
    ).collect()
    return [tag for tag in desired_tags if tag not in existing_tags]


def set_tags(namespace: Namespace, desired_tags: Sequence[Tag]) -> None:
    """Tag objects in this namespace, using assignment ids higher than any in the registry."""
    if missing := _find_missing_tags(namespace, desired_tags):
        last_id = (
            tag_registry(namespace)
            .read()
            .select(zeroifnull(F.max("assignment_id")))
            .scalar()
        )
        rows = [
            (offset, namespace.catalog, namespace.schema, *tag)
            for offset, tag in enumerate(missing, start=1)
        ]
        assignments = create_small_df(namespace.spark, rows, schemas.TAG_ASSIGNMENTS)
        apply_tag_assignments(
            namespace,
            assignments.withColumn("assignment_id", col("assignment_id") + last_id),
        )


def protect_user_dimension(namespace: Namespace) -> None:
    """Add a region row filter to ``dim_user``, tag and certify it, and mask every email-tagged column in the schema."""
    set_tags(namespace, USER_DIMENSION_TAGS)
    add_protections(
        namespace,
        Protections(region_filters={"dim_user": "region"}, masked_tags=[EMAIL_TAG]),
    )


def set_up_governance(namespace: Namespace, steward: str) -> DataFrame:
    """Protect ``dim_user``, grant reads on public objects and full steward access, and return the masked columns."""
    protect_user_dimension(namespace)
    grant(
        namespace,
        [
            *build_read_grants(WILDCARD_PRINCIPAL, *PUBLIC_OBJECTS),
            *build_read_grants(steward),
            Grant(steward, MODIFY),
        ],
    )
    register_principal(namespace, steward, pii_access=True, allowed_region=WILDCARD)
    return tags.columns_tagged(get_namespace_tags(namespace), EMAIL_TAG)

"""Access control tests. All users and permissions are synthetic."""

import pytest

from scoremill.functions.masks import EMAIL_TAG
from scoremill.operators.access import (
    MAX_LISTED_REGIONS,
    Rights,
    rows_matching_rules,
    rows_per_viewer,
)
from tests.rows import to_multiset

POLICY = [
    ("everywhere", False, "ALL"),
    ("everywhere", False, "ALL"),
    ("everywhere", False, "east"),
    ("everywhere", True, "north"),
    ("two_regions", None, "north"),
    ("two_regions", False, "south"),
    ("two_regions", True, "nowhere"),
    ("one_region", None, "north"),
    ("one_region", False, "north"),
    ("misspelt", True, "all"),
    ("misspelt", True, None),
    (None, True, "ALL"),
]
REGIONS = ["north", "south", "North", "ALL", None]
EXPECTED_ACCESS = {
    "everywhere": (REGIONS, True),
    "two_regions": (["north", "south"], True),
    "one_region": (["north"], False),
    "misspelt": ([], True),
    "stranger": ([], False),
}


@pytest.fixture
def policy(frame):
    return frame("principal string, pii_access boolean, allowed_region string", *POLICY)


@pytest.fixture
def users(frame):
    return frame(
        "email string, region string", *[("a@x.test", region) for region in REGIONS]
    )


@pytest.mark.parametrize("max_listed_regions", [1, MAX_LISTED_REGIONS])
@pytest.mark.parametrize("viewer", EXPECTED_ACCESS)
def test_in_list_and_join_region_filters_return_same_rows(
    policy, users, viewer, max_listed_regions
):
    regions, pii_access = EXPECTED_ACCESS[viewer]
    rights = Rights(policy, viewer, max_listed_regions)
    result = rights.shown(rights.visible(users), {"email": [EMAIL_TAG]})
    assert to_multiset(result) == to_multiset(
        ("a@x.test" if pii_access else "***@x.test", region) for region in regions
    )


def test_overlapping_grants_do_not_duplicate_rows(policy, users):
    expected = [
        (viewer, region, pii_access)
        for viewer, (regions, pii_access) in EXPECTED_ACCESS.items()
        for region in regions
    ]
    assert to_multiset(
        rows_per_viewer(users, policy).select("viewer", "region", "pii_access")
    ) == to_multiset(expected)


def test_row_must_match_all_conditions_of_a_single_rule(frame):
    rows = [
        ("north", "sales"),
        ("north", "care"),
        ("south", "care"),
        ("south", "care"),
        (None, "care"),
    ]
    rules = [
        ("a", "north", "sales"),
        ("a", "south", "care"),
        ("a", "south", "ALL"),
        ("b", "ALL", "care"),
    ]
    schema = "region string, department string"
    visible = rows_matching_rules(
        frame(schema, *rows),
        frame(f"viewer string, {schema}", *rules),
        ["region", "department"],
    )
    expected_for_a = [
        ("north", "sales", "a"),
        ("south", "care", "a"),
        ("south", "care", "a"),
    ]
    assert to_multiset(visible) == to_multiset(
        expected_for_a + [(*row, "b") for row in rows[1:]]
    )


@pytest.mark.parametrize(
    "others", [MAX_LISTED_REGIONS - 1, MAX_LISTED_REGIONS, MAX_LISTED_REGIONS + 5]
)
def test_pii_grant_with_null_region_applies_regardless_of_region_count(
    frame, users, others
):
    rows = [("a", False, f"r{i}") for i in range(others - 1)] + [
        ("a", False, "south"),
        ("a", True, None),
    ]
    rights = Rights(
        frame("principal string, pii_access boolean, allowed_region string", *rows), "a"
    )
    assert to_multiset(
        rights.shown(rights.visible(users), {"email": [EMAIL_TAG]})
    ) == to_multiset([("a@x.test", "south")])

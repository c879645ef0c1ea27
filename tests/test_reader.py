"""All names, email addresses and phone numbers in this module are synthetic."""

import pytest

from scoremill import AccessDeniedError, Reader, schemas
from scoremill.functions.masks import EMAIL_TAG, PHONE_TAG
from scoremill.jobs import governance, grants, policy
from scoremill.jobs.app import get_or_create_answer_table
from scoremill.jobs.governance import MaskPolicy, Protections
from scoremill.jobs.grants import Grant
from scoremill.jobs.views import publish_views
from scoremill.reader import session_user
from tests.rows import to_multiset, executed_plan, values
from tests.school import STEWARD, answer

USERS_SCHEMA = "user_id bigint, email string, region string"
ANN = (1, "ann@north.test", "north")
BO = (2, "bo@south.test", "south")
MASKED_ANN = (1, "***@north.test", "north")


@pytest.fixture
def coach(frame, namespace):
    """Return a ``Reader`` restricted to the north region, without PII access."""
    namespace.table("dim_user").replace(frame(USERS_SCHEMA, ANN, BO))
    governance.set_up_governance(namespace, STEWARD)
    policy.register_principal(
        namespace, "coach", pii_access=False, allowed_region="north"
    )
    grants.grant(
        namespace,
        grants.build_read_grants("coach", "contacts", "tag_registry", "v_all_attempts"),
    )
    return Reader(namespace, "coach")


def test_each_read_applies_current_access_policy(namespace, coach):
    assert to_multiset(Reader(namespace, STEWARD).read("dim_user")) == to_multiset(
        [ANN, BO]
    )
    assert to_multiset(coach.read("dim_user")) == to_multiset([MASKED_ANN])
    assert "EqualTo(region,north)" in executed_plan(coach.read("dim_user"))
    policy.update_principal(namespace, "coach", pii_access=True, allowed_region="south")
    assert to_multiset(coach.read("dim_user")) == to_multiset([BO])


def test_viewer_defaults_to_spark_user(namespace, coach):
    assert Reader(namespace).read("dim_user").isEmpty()
    policy.register_principal(
        namespace, session_user(namespace), pii_access=True, allowed_region="north"
    )
    assert to_multiset(Reader(namespace).read("dim_user")) == to_multiset([ANN])


def test_rebuilt_table_retains_protections_and_all_rows(frame, namespace, coach):
    namespace.table("dim_user").replace(frame(USERS_SCHEMA, ANN, ANN, BO))
    assert to_multiset(coach.read("dim_user")) == to_multiset([MASKED_ANN] * 2)
    assert to_multiset(namespace.read("dim_user")) == to_multiset([ANN, ANN, BO])
    tags_df = governance.get_namespace_tags(namespace).select(
        "table_name", "column_name", "tag_name", "tag_value"
    )
    assert to_multiset(tags_df) == to_multiset(governance.USER_DIMENSION_TAGS)


def test_tag_based_masking_applies_to_any_table(frame, namespace, coach):
    namespace.table("contacts").replace(
        frame("id int, mail string, phone string", (1, "a@x.test", "00-1234"))
    )
    column_tags = {
        "mail": EMAIL_TAG,
        "phone": PHONE_TAG,
        "id": EMAIL_TAG,
        "missing": EMAIL_TAG,
    }
    governance.set_tags(
        namespace,
        [
            governance.Tag("contacts", column, tag)
            for column, tag in column_tags.items()
        ],
    )
    assert to_multiset(coach.read("contacts")) == to_multiset(
        [(1, "***@x.test", "00-1234")]
    )
    governance.add_protections(
        namespace, governance.Protections(masked_tags=[PHONE_TAG])
    )
    assert to_multiset(coach.read("contacts")) == to_multiset(
        [(1, "***@x.test", "**-1234")]
    )


def test_set_tags_writes_only_when_value_changes(namespace, coach):
    version = governance.tag_registry(namespace).snapshot().version
    governance.set_tags(namespace, governance.USER_DIMENSION_TAGS)
    assert governance.tag_registry(namespace).snapshot().version == version
    withdrawn_tag = governance.Tag(
        "dim_user", None, governance.CERTIFICATION_TAG, "withdrawn"
    )
    governance.set_tags(namespace, [withdrawn_tag])
    assert values(
        coach.sql("SELECT tag_value FROM tag_registry WHERE tag_level = 'table'")
    ) == ["withdrawn"]


def test_add_protections_rejects_tag_without_mask(namespace):
    with pytest.raises(ValueError, match="owner"):
        governance.add_protections(
            namespace, governance.Protections(masked_tags=["owner"])
        )


def test_views_are_not_materialized_and_inherit_row_filter(frame, namespace, coach):
    fact_df = frame(
        "user_id bigint, domain string, is_correct boolean",
        (1, "law", True),
        (2, "law", False),
    )
    namespace.table("fact_attempt").replace(fact_df)
    answer_table = get_or_create_answer_table(namespace)
    publish_views(namespace)
    assert to_multiset(coach.read("v_region_summary")) == to_multiset(
        [("north", 1, 100.0)]
    )
    assert coach.read("v_all_attempts").count() == 2
    answer_table.append(frame(schemas.APP_ATTEMPTS, answer("a")))
    assert coach.read("v_all_attempts").count() == 3


def test_sql_enforces_access_policy_and_binds_parameters(spark, coach):
    assert to_multiset(
        coach.sql("SELECT * FROM DIM_USER ORDER BY user_id;")
    ) == to_multiset([MASKED_ANN])
    assert coach.sql(
        "SELECT * FROM dim_user WHERE email = :guess", guess=ANN[1]
    ).isEmpty()
    cte_query = "WITH mine AS (SELECT concat(:viewer, :text, '{}') FROM dim_user) SELECT * FROM mine -- a comment"
    assert values(coach.sql(cte_query, text="'; --")) == ["coach'; --{}"]
    assert values(coach.sql("SELECT :viewer")) == ["coach"]
    assert not spark.catalog.listTables()


def test_sql_can_access_only_granted_objects(spark, frame, namespace, coach):
    secret_df = namespace.table("secret").replace(frame(USERS_SCHEMA, ANN)).read()
    file_relation = f"parquet.`{secret_df.inputFiles()[0]}`"
    secret_df.createGlobalTempView("shared")
    secret_df.createTempView("private")
    denied_queries = [
        "SELECT * FROM secret",
        "SELECT * FROM private",
        "SELECT * FROM global_temp.shared",
        "SELECT (SELECT max(email) FROM global_temp.shared) FROM dim_user",
        f"WITH dim_user AS (SELECT * FROM {file_relation}) SELECT * FROM dim_user",
        f"SELECT * FROM IDENTIFIER('{file_relation}')",
        "SELECT TRANSFORM(1) USING 'true' FROM dim_user",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'getProperty', 'user.dir')",
        "SET spark.sql.shuffle.partitions = 1",
        "INSERT INTO dim_user SELECT * FROM dim_user",
        "DROP VIEW private",
    ]
    try:
        for query in denied_queries:
            with pytest.raises(AccessDeniedError):
                coach.sql(query)
        assert values(
            coach.sql("SELECT 'secret' AS secret FROM dim_user, range(1), VALUES (1)")
        ) == ["secret"]
        assert type(spark).getActiveSession() is spark
    finally:
        spark.catalog.dropGlobalTempView("shared")
        spark.catalog.dropTempView("private")


@pytest.mark.parametrize("rule_set", ["policy", "roles"])
def test_row_filter_is_applied_before_predicates_that_can_raise(
    frame, namespace, coach, rule_set
):
    users_df = frame(
        f"{USERS_SCHEMA}, department string, display_name string",
        (*ANN, "sales", "7"),
        (*BO, "care", "Bo"),
    )
    fact_schema = "attempt_id bigint, user_id bigint, question_id bigint, domain string, is_correct boolean, mode string"
    attempts = [
        (10, 1, 5, "law", True, "1", None),
        (20, 2, 5, "law", False, "drill", None),
    ]
    namespace.table("dim_user").replace(users_df)
    namespace.table("fact_attempt").replace(
        frame(f"{fact_schema}, answered_at timestamp", *attempts)
    )
    trainer_policy = ("coach", False, "north", None, "trainer", None)
    namespace.table("access_policy").replace(
        frame(schemas.ACCESS_POLICY, trainer_policy)
    )
    governance.add_protections(namespace, Protections(rule_sets={"dim_user": rule_set}))
    publish_views(namespace, ["v_attempt_enriched"])
    # These queries raise only if evaluated on Bo's rows, and most would leak the restricted value in the error message.
    probe_queries = [
        "SELECT user_id FROM dim_user WHERE CAST(display_name AS int) = 7",
        "SELECT user_id FROM v_attempt_enriched WHERE CAST(mode AS int) = 1",
        "SELECT user_id FROM (SELECT *, 1 / int(is_correct) AS odds FROM v_attempt_enriched) WHERE odds > 0",
        "SELECT user_id FROM v_attempt_enriched JOIN range(2) ON id = CAST(mode AS int)",
        "SELECT (SELECT max(user_id) FROM v_attempt_enriched WHERE assert_true(is_correct, mode) IS NULL)",
    ]
    for query in probe_queries:
        assert values(coach.sql(query)) == [1]
    pushdown_df = coach.sql(
        "SELECT 1 / user_id FROM v_attempt_enriched WHERE attempt_id = 10"
    )
    assert "EqualTo(attempt_id,10)" in executed_plan(pushdown_df)


def test_grants_are_inherited_from_groups_survive_rebuilds_and_can_be_revoked(
    frame, namespace
):
    namespace.table("notes").replace(frame(USERS_SCHEMA, ANN))
    grants.get_or_create_group_table(namespace).append(
        frame(schemas.GROUP_MEMBERS, ("team", "cy"), ("staff", "team"))
    )
    schema_grant = Grant("team", "USE SCHEMA")
    reader = Reader(namespace, "cy")
    for _ in range(2):
        grants.grant(
            namespace,
            [
                Grant("staff", "USE CATALOG"),
                schema_grant,
                Grant("cy", "SELECT", "notes"),
            ],
        )
    assert namespace.read(grants.GRANT_TABLE).count() == 3
    with pytest.raises(AccessDeniedError, match="MODIFY"):
        reader.append("notes", frame(USERS_SCHEMA, BO))
    assert to_multiset(reader.read("notes")) == to_multiset([ANN])

    namespace.table("notes").replace(frame(USERS_SCHEMA))
    grants.grant(namespace, [Grant("staff", "MODIFY")])
    reader.append("notes", frame(USERS_SCHEMA, BO))
    assert to_multiset(reader.read("notes")) == to_multiset([BO])
    grants.revoke(namespace, [schema_grant])
    with pytest.raises(AccessDeniedError, match="SELECT"):
        reader.read("notes")


def test_new_rule_set_replaces_previous_one(frame, namespace, coach):
    namespace.table("dim_user").replace(
        frame(f"{USERS_SCHEMA}, department string", (*ANN, "sales"), (*BO, "care"))
    )
    policy_rows = [
        ("coach", False, "north", "full", "learner", None),
        ("coach", False, "south", None, "trainer", "care"),
    ]
    namespace.table("access_policy").replace(frame(schemas.ACCESS_POLICY, *policy_rows))
    grants.get_or_create_group_table(namespace).append(
        frame(schemas.GROUP_MEMBERS, ("team", "coach"), ("region_north", "team"))
    )

    def read_emails_with_rule_set(rule_set):
        governance.add_protections(
            namespace, Protections(rule_sets={"dim_user": rule_set})
        )
        return values(coach.sql("SELECT email FROM dim_user ORDER BY user_id"))

    assert read_emails_with_rule_set("levels") == ["***", "***"]
    assert read_emails_with_rule_set("roles") == ["***@south.test"]
    assert read_emails_with_rule_set("groups") == ["***@north.test"]
    grants.get_or_create_group_table(namespace).append(
        frame(schemas.GROUP_MEMBERS, ("pii_readers", "team"))
    )
    assert values(coach.read("dim_user").select("email")) == ["ann@north.test"]
    assert read_emails_with_rule_set("policy") == ["***@north.test", "***@south.test"]


def test_first_matching_mask_policy_takes_precedence(namespace, coach):
    governance.set_tags(
        namespace,
        [governance.Tag("dim_user", column, "pii") for column in ("email", "region")],
    )
    policies = [
        MaskPolicy("one", "email", table="dim_user", column="email"),
        MaskPolicy("own_tag", "hidden", "pii"),
    ]
    governance.add_protections(namespace, Protections(mask_policies=policies))
    assert to_multiset(coach.read("dim_user")) == to_multiset(
        [(1, "***@north.test", "***")]
    )
    governance.add_protections(
        namespace,
        Protections(
            mask_policies=[policies[0]._replace(mask="digits", column="region")]
        ),
    )
    assert to_multiset(coach.read("dim_user")) == to_multiset([(1, "***", "north")])
    governance.drop_mask_policy(namespace, "one")
    assert to_multiset(coach.sql("SELECT * FROM dim_user")) == to_multiset(
        [(1, "***", "***")]
    )
    assert governance.get_protections(namespace).mask_policies == policies[1:]
    with pytest.raises(LookupError):
        governance.drop_mask_policy(namespace, "one")
    with pytest.raises(ValueError, match="bound"):
        governance.add_protections(
            namespace, Protections(mask_policies=[MaskPolicy("loose", "hidden")])
        )

"""Run untrusted SQL in a sandbox that can read only the given DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from typing import Any

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from scoremill.frames import create_empty_df

# Sources a plan may read besides the given DataFrames: literals, ranges and its own common table expressions.
ALLOWED_LEAF_NODES = {
    "CTERelationRef",
    "LocalRelation",
    "OneRowRelation",
    "Range",
    "ResolvedInlineTable",
    "UnionLoopRef",
}
# Functions that can call arbitrary Java methods, and the plan node that can run arbitrary programs.
REFLECTION_FUNCTIONS = ("java_method", "reflect", "try_reflect")
SCRIPT_TRANSFORM_NODE = "ScriptTransformation"
UNRESOLVED_NAME_ERRORS = (
    "ROUTINE_NOT_FOUND",
    "TABLE_OR_VIEW_NOT_FOUND",
    "UNRESOLVED_ROUTINE",
)
# Catalyst expressions that never throw on any input, and so cannot leak rows that are filtered out later.
NON_THROWING_EXPRESSIONS = frozenset(
    "And AttributeReference BloomFilterMightContain Coalesce Contains EndsWith EqualNullSafe EqualTo GreaterThan"
    " GreaterThanOrEqual Greatest In InSet IsNotNull IsNull Least LessThan LessThanOrEqual Literal Not Or"
    " ScalarSubquery StartsWith XxHash64".split()
)


class AccessDeniedError(PermissionError):
    """The viewer is not authorized to perform the operation."""


def run_sandboxed_query(
    spark: SparkSession,
    query: str,
    relations: Mapping[str, DataFrame],
    params: Mapping[str, Any],
    row_filtered: Collection[str],
) -> DataFrame:
    """Run a single query that may reference only ``relations``, binding ``params`` to its ``:name`` markers.

    The query is first analyzed in an isolated session with no temporary views, SQL on files disabled, and empty
    placeholders for the relations. Any data source left in that plan is therefore outside the allowed relations.

    ``row_filtered`` names the relations that have row filters. Spark may push a predicate below such a filter, where a
    failing cast would leak a hidden value in its error message. Predicate pushdown into those relations is therefore
    blocked unless all predicates use only ``NON_THROWING_EXPRESSIONS``.
    """
    sandbox = spark.newSession()
    sandbox.conf.set("spark.sql.runSQLOnFiles", "false")
    for name in REFLECTION_FUNCTIONS:
        function_id = spark._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier(name)
        sandbox._jsparkSession.sessionState().functionRegistry().dropFunction(
            function_id
        )
    try:
        placeholders = {
            name: create_empty_df(sandbox, df.schema) for name, df in relations.items()
        }
        plan = (
            _bind_query(sandbox, query, placeholders, params)
            ._jdf.queryExecution()
            .analyzed()
        )
    except ParseException as error:
        raise AccessDeniedError(
            f"this is not a single well-formed query: {error.getMessage()}"
        ) from error
    except AnalysisException as error:
        if error.getCondition() in UNRESOLVED_NAME_ERRORS:
            raise AccessDeniedError(
                f"the query names what the viewer may not use: {error.getMessage()}"
            ) from error
        raise
    if (
        SCRIPT_TRANSFORM_NODE in plan.treeString()
        or not set(_leaf_node_names(plan)) <= ALLOWED_LEAF_NODES
    ):
        raise AccessDeniedError(
            "a query may read only the tables and views of its namespace"
        )
    result = _bind_query(spark, query, relations, params)
    if (
        not row_filtered
        or set(_predicate_node_names(result._jdf.queryExecution().optimizedPlan()))
        <= NON_THROWING_EXPRESSIONS
    ):
        return result
    return _bind_query(
        spark,
        query,
        {
            **relations,
            **{name: _add_pushdown_barrier(relations[name]) for name in row_filtered},
        },
        params,
    )


def _add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Add an always-true nondeterministic filter, which the optimizer cannot push predicates past."""
    return df.filter(spark_partition_id() >= 0)


def _bind_query(
    spark: SparkSession,
    query: str,
    relations: Mapping[str, DataFrame],
    params: Mapping[str, Any],
) -> DataFrame:
    """Bind ``relations`` as CTEs and ``params`` as named parameters.

    The SQL is wrapped in parentheses, where Spark's grammar accepts only a query and rejects other statements.
    """
    body = query.rstrip().removesuffix(";")
    if not relations:
        return spark.sql(f"(\n{body}\n)", args=dict(params))
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {{object_{name}}})" for name in relations
    )
    dfs = {f"object_{name}": df for name, df in relations.items()}
    return spark.sql(
        f"WITH {ctes} (\n{body.replace('{', '{{').replace('}', '}}')}\n)",
        args=dict(params),
        **dfs,
    )


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]


def _walk_nodes(roots: list) -> Iterator:
    stack = list(roots)
    while stack:
        yield (node := stack.pop())
        stack += _seq_to_list(node.children())


def _with_subqueries(plan) -> list:
    return [plan, *_seq_to_list(plan.subqueriesAll())]


def _leaf_node_names(plan) -> Iterator[str]:
    return (
        leaf.nodeName()
        for subplan in _with_subqueries(plan)
        for leaf in _seq_to_list(subplan.collectLeaves())
    )


def _predicate_node_names(plan) -> Iterator[str]:
    for node in _walk_nodes(_with_subqueries(plan)):
        if node.nodeName() in ("Filter", "Join"):
            yield from (
                expr.nodeName()
                for expr in _walk_nodes(_seq_to_list(node.expressions()))
            )

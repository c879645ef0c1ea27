"""Shared query inputs: the extracts in a data directory and the cleaned DataFrames derived from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha1

from scoremill.plans import gold, silver
from scoremill.session import run_concurrently
from scoremill.sources.extracts import read_extract
from scoremill.sources.namespace import Namespace

# Default staff accounts for the governance queries. Their permissions are always read from the data.
STEWARD = "steward@hq.example"
ANALYST = "analyst@hq.example"
COACH = "coach@hq.example"
GUEST = "guest@hq.example"
VIEWERS = (STEWARD, ANALYST, COACH, GUEST)
STEWARD_REGION = "Velmora"


@dataclass(frozen=True)
class Inputs:
    """Lazy DataFrames over a directory of Parquet extracts. Nothing is computed until an action runs."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.data_dir, name)

    def users(self) -> DataFrame:
        """Return cleaned users."""
        return silver.clean_users(self["raw_users"])

    def questions(self) -> DataFrame:
        """Return cleaned questions."""
        return silver.clean_questions(self["raw_questions"])

    def question_versions(self) -> DataFrame:
        """Return cleaned questions with the text replaced by its hash, which is enough to count versions."""
        return silver.clean_questions(
            self["raw_questions"].withColumn("question", sha1("question"))
        )

    def attempts(
        self, session_details: bool = False, rare_repeats: bool = False
    ) -> DataFrame:
        """Return cleaned attempts."""
        return silver.clean_attempts(
            self["raw_attempts"], session_details, rare_repeats
        )

    def fact(self, session_details: bool = False) -> DataFrame:
        """Return cleaned attempts enriched with the question domain."""
        return gold.attempt_fact(
            self.attempts(session_details), self.question_versions()
        )

    def all_attempts(self, session_details: bool = False) -> DataFrame:
        """Union the attempt fact table and app answers into a common schema."""
        return gold.all_attempts(self.fact(session_details), self["app_attempts"])

    def history_tallies(self) -> DataFrame:
        """Aggregate historical attempts into counts by question and domain."""
        return gold.history_tallies(self.attempts(), self.question_versions())

    def all_tallies(self) -> DataFrame:
        """Aggregate all attempts into counts by source, question and domain."""
        return gold.all_tallies(self.history_tallies(), self["app_attempts"])


def create_scratch_namespace(spark: SparkSession, **tables: DataFrame) -> Namespace:
    """Write the given tables to a new namespace in the shared directory, for jobs that need stored tables."""
    namespace = Namespace.scratch(spark)
    run_concurrently(
        spark, lambda name: namespace.table(name).append(tables[name]), tables
    )
    return namespace

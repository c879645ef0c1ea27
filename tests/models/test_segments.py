import numpy as np

from scoremill.models.segments import segment_learners
from scoremill.queries.models import learner_segments
from scoremill.queries.models_sql import LEARNER_STRENGTHS_SQL
from tests.definitions import run_reference_sql
from tests.rows import to_multiset


def test_segments_are_compact_and_learners_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    strengths = run_reference_sql(LEARNER_STRENGTHS_SQL, sample_dir).to_pandas()
    profiles = strengths.pivot(
        index="user_id", columns="domain", values="strength"
    ).fillna(0.5)
    learners = (
        learner_segments(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .set_index("user_id")
        .sort_index()
    )
    assert learners["attempts"].equals(strengths.groupby("user_id")["attempts"].sum())

    centroids = profiles.groupby(learners["segment"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.square(profiles.to_numpy()[:, None] - centroids.to_numpy()).sum(
        axis=2
    )
    assert np.mean(distances.argmin(axis=1) == learners["segment"]) >= 0.97
    within_cluster_sse = distances[np.arange(len(learners)), learners["segment"]].sum()
    assert (
        within_cluster_sse
        <= 0.8 * np.square(profiles - profiles.mean()).to_numpy().sum()
    )


def test_identical_profiles_share_segment_with_fewer_profiles_than_segments(frame):
    attempts = [
        (1, "law", True),
        (2, "law", True),
        (2, None, False),
        (3, "art", False),
        (4, "law", None),
    ]
    learners = to_multiset(
        segment_learners(
            frame("user_id bigint, domain string, is_correct boolean", *attempts)
        )
    )
    segments = {user: segment for user, _, segment in learners}
    assert segments.keys() == {1, 2, 3}
    assert segments[1] == segments[2] != segments[3]


def test_empty_input_returns_no_learners(spark, empty_dir):
    assert learner_segments(spark, empty_dir).isEmpty()


def test_handles_high_domain_cardinality(spark):
    fact = spark.range(24_000).selectExpr(
        "id % 2 AS user_id", "string(id DIV 2) AS domain", "id % 2 = 0 AS is_correct"
    )
    learners = segment_learners(fact).collect()
    assert [learner.attempts for learner in learners] == [12_000] * 2
    assert learners[0].segment != learners[1].segment

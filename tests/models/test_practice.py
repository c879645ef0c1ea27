from collections import defaultdict
from statistics import mean

from pyspark.sql.functions import col, lit

from scoremill.models import practice
from scoremill.queries.inputs import Inputs
from scoremill.queries.models import TRAINING_CUT_OFF, recommend_practice_questions
from tests.rows import to_multiset, records


def _brute_force_recommendations(history):
    learners = practice.learner_levels(history)
    miss_estimates = records(practice.estimate_miss_probabilities(history, learners))
    seen = to_multiset(history.select("source", "actor", "question_id"))
    candidates = defaultdict(list)
    for learner in records(learners):
        learner_key = learner["source"], learner["actor"]
        for estimate in miss_estimates:
            same_peer_group = all(
                estimate[name] == learner[name] for name in practice.PEER_GROUP_KEYS
            )
            if same_peer_group and (*learner_key, estimate["question_id"]) not in seen:
                candidates[learner_key].append(
                    (-estimate["miss_chance"], estimate["question_id"])
                )
    for learner_key, questions in candidates.items():
        for rank, (_, question_id) in enumerate(
            sorted(questions)[: practice.DEFAULT_NUM_RECOMMENDATIONS], start=1
        ):
            yield *learner_key, rank, question_id


def test_top_k_recommendations_match_brute_force(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    attempts = practice.resolve_identities(inputs.all_attempts(), inputs.users())
    expected = _brute_force_recommendations(
        practice.question_history(attempts, inputs.questions())
    )
    recommended = recommend_practice_questions(spark, data_dir).select(
        "source", "actor", "place", "question_id"
    )
    assert to_multiset(recommended) == to_multiset(expected)


def test_recommended_questions_have_higher_holdout_miss_rate(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    is_holdout = col("answered_at") >= lit(TRAINING_CUT_OFF)
    recommended = practice.recommend_questions(
        inputs.all_attempts().filter(~is_holdout), inputs.questions(), per_learner=20
    )
    holdout = inputs.all_attempts().filter(is_holdout).dropna(subset=["is_correct"])
    recommended_attempts = holdout.join(
        recommended, ["source", "actor", "question_id"], "left_semi"
    )

    def miss_rate(attempts):
        return mean(not row["is_correct"] for row in records(attempts))

    assert miss_rate(recommended_attempts) > miss_rate(holdout) + 0.15


def test_excludes_questions_answered_under_linked_identity(frame):
    # The users and email addresses are synthetic.
    users = frame(
        "user_id bigint, email string",
        (1, "ann@x.test"),
        (2, "ann@x.test"),
        (3, "bo@x.test"),
    )
    answered = [
        ("seed", "1", 10),
        ("seed", "2", 20),
        ("app", "Ann@X.test", 30),
        ("app", "app_user", 10),
    ]
    answered += [("seed", "3", question) for question in (10, 20, 30, 40)]
    attempts = frame(
        "source string, actor string, question_id bigint", *answered
    ).withColumn("is_correct", lit(True))
    questions = frame(
        "question_id bigint, domain string",
        *[(question, "law") for question in (10, 20, 30, 40)],
    )
    recommended = practice.recommend_questions(
        practice.resolve_identities(attempts, users), questions
    )
    assert to_multiset(
        recommended.select("source", "actor", "question_id")
    ) == to_multiset([("seed", "1", 40)])

from statistics import mean

import pytest

from scoremill.models.domains import suggest_domains
from scoremill.queries.models import question_domain_suggest
from tests.rows import to_multiset, records

QUESTION_BANK = [
    (1, "optics", "Which lens bends light?"),
    (2, "optics", "Is light a wave?"),
    (3, "law", "Which court hears a tort?"),
    (4, "law", "May a court refuse?"),
    (5, "law", "Who signs?"),
    (6, "art", None),
]


@pytest.fixture
def suggestions(frame):
    def suggest(*questions):
        suggestions_df = suggest_domains(
            frame("question_id bigint, domain string, question string", *questions)
        )
        return {
            row["question_id"]: row["suggested_domain"]
            for row in records(suggestions_df)
        }

    return suggest


def test_accuracy_exceeds_majority_class_baseline(spark, sample_dir):
    labelled = records(
        question_domain_suggest(spark, sample_dir).filter("domain IS NOT NULL")
    )
    baseline_accuracy = max(
        to_multiset(row["domain"] for row in labelled).values()
    ) / len(labelled)
    assert (
        mean(row["suggested_domain"] == row["domain"] for row in labelled)
        >= baseline_accuracy + 0.35
    )


@pytest.mark.parametrize("label", [None, "optics", "law", "a label of its own"])
def test_own_label_does_not_leak_into_suggestion(suggestions, label):
    assert (
        suggestions(*QUESTION_BANK, (9, label, "Light through a lens"))[9] == "optics"
    )
    assert suggestions(*QUESTION_BANK, (9, label, "Unheard-of words"))[9] == "law"


def test_long_text_is_not_truncated(suggestions):
    assert (
        suggestions(*QUESTION_BANK, (9, None, "filler " * 20_000 + "light lens wave"))[
            9
        ]
        == "optics"
    )


def test_no_suggestion_without_other_labelled_questions(suggestions):
    assert suggestions() == {}
    assert suggestions((1, "law", "Why?"), (2, None, "Why?"), (3, "art", None)) == {
        1: None,
        2: "law",
    }

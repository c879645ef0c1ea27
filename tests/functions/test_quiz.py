"""Tests for option, identity and text functions. The malformed JSON and request headers are synthetic."""

import json

from pyspark.sql.functions import col

from scoremill.functions.identity import generate_answer_id, get_request_principal
from scoremill.functions.options import decode_options, option_letter
from scoremill.functions.text import words
from tests.rows import values


def test_options_round_trip_through_json(assert_maps):
    option_lists = [
        ["a"],
        ["", " b ", 'q"q', "back\\", "two\nlines", "光\U0001f600"],
        ["x\n" * 50_000],
        ["o"] * 5000,
    ]
    assert_maps(
        decode_options, {json.dumps(options): options for options in option_lists}
    )


def test_decode_options_requires_non_empty_json_string_array(assert_maps):
    invalid = [
        "",
        "[]",
        "null",
        '["a",]',
        '["a", 1]',
        '["a", null]',
        "['a']",
        '["a"] x',
        '["a',
        '[["a"]]',
        '["\t"]',
    ]
    assert_maps(decode_options, dict.fromkeys([None, *invalid]))


def test_option_letter_continues_past_z_by_code_point(assert_maps):
    assert_maps(
        option_letter,
        {position: chr(65 + position) for position in (0, 25, 26, 190, 191, 5000)},
        "int",
    )


def test_request_principal_uses_highest_priority_non_empty_header(frame):
    requests_df = frame(
        "headers array<struct<header_name: string, header_value: string>>",
        (
            [
                ("X-Forwarded-User", "login"),
                ("x-forwarded-email", " A@x.test"),
                ("x-forwarded-email", "b@x.test"),
            ],
        ),
        (
            [
                None,
                ("X-Forwarded-Email", ""),
                ("X-Forwarded-Email", None),
                ("x-forwarded-user", "login"),
            ],
        ),
        ([("X-FORWARDED-EMAIL", "a@x.test")],),
        ([],),
        (None,),
    )
    principals = values(requests_df.select(get_request_principal(col("headers"))))
    assert principals == [" A@x.test", "login", "app_user", "app_user", "app_user"]


def test_answer_id_is_deterministic_and_unique_per_session_and_question(frame):
    answers_df = frame(
        "session string, question bigint",
        ("1s", 1),
        ("s", 11),
        ("1:s", 1),
        ("s", 1),
        ("s", 1),
    )
    assert (
        len(
            set(
                values(
                    answers_df.select(
                        generate_answer_id(col("session"), col("question"))
                    )
                )
            )
        )
        == 4
    )


def test_words_tokenises_text_with_and_without_spaces(assert_maps):
    assert_maps(
        words,
        {"Why ÉTÉ, 42?": ["why", "été", "42"], "光は波": ["光", "は", "波"], "?!": []},
    )

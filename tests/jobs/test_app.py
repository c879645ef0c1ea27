from scoremill import schemas
from scoremill.jobs import app
from scoremill.operators.joins import prefilter_by_keys
from tests.rows import to_multiset
from tests.school import answer, submission


def test_reload_overwrites_questions_and_preserves_answers(
    frame, namespace, csv_folder
):
    assert to_multiset(app.load_app_tables(namespace, csv_folder)) == to_multiset(
        [("questions_app", 2), ("app_attempts", 0)]
    )
    app.get_or_create_answer_table(namespace).append(
        frame(schemas.APP_ATTEMPTS, answer("a"))
    )
    assert to_multiset(app.load_app_tables(namespace, csv_folder)) == to_multiset(
        [("questions_app", 2), ("app_attempts", 1)]
    )
    raw_question = (
        10,
        " Optics",
        "Is light\na wave?",
        '["yes","no"]',
        0,
        "Yes, and more.",
        "waves",
    )
    assert raw_question in to_multiset(namespace.read(app.QUESTION_TABLE))


def test_grade_and_save_deduplicates_by_session_and_question(
    frame, namespace, csv_folder
):
    app.load_app_tables(namespace, csv_folder)
    app.get_or_create_answer_table(namespace).append(
        frame(schemas.APP_ATTEMPTS, answer("saved before", question=10))
    )
    submissions_df = frame(
        schemas.APP_SUBMISSIONS,
        submission("s", 10, selected=1),
        submission("s", 20, selected=0, at=2),
        submission("s", 20, selected=1, at=1),
        submission("other", 10, selected=None),
        submission("other", 99, selected=0),
    )
    questions_df = namespace.read(app.QUESTION_TABLE)

    saved_df = app.grade_and_save(namespace, submissions_df, questions_df)
    assert to_multiset(
        saved_df.select("session_id", "question_id", "is_correct")
    ) == to_multiset([("s", 20, 1), ("other", 10, 0)])
    assert app.grade_and_save(namespace, submissions_df, questions_df).isEmpty()
    assert to_multiset(namespace.read(app.ANSWER_TABLE)) == to_multiset(
        saved_df
    ) + to_multiset([answer("saved before", question=10)])


def test_prefilter_by_session_avoids_full_history_scan(
    spark, frame, namespace, monkeypatch
):
    monkeypatch.setattr("scoremill.operators.joins.SMALL_TABLE_BYTES", 0)
    history_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "md5(string(id)) AS session_id", "10L AS question_id"
    )
    stored_df = app.get_or_create_answer_table(namespace).append(history_df).read()
    filtered_df = prefilter_by_keys(
        stored_df, history_df.filter("session_id = md5('7')"), "session_id"
    )
    assert len(filtered_df.collect()) == 1
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 20_000 / 8

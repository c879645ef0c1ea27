"""Tests that output files are published only for task attempts that Spark accepted."""

from __future__ import annotations

from scoremill.llm import files
from scoremill.scratch import temporary_steps
from tests.rows import values


def test_publish_skips_failed_attempts_and_is_idempotent(spark, frame, tmp_path):
    folder = files.create_output_folder(spark, str(tmp_path))
    with files.drafted(folder) as (file, accepted_draft):
        file.write(b"whole")
    with files.drafted(folder) as (file, _):
        file.write(b"who")
    for _ in range(2):
        with temporary_steps(spark) as steps:
            published_df = files.publish(
                steps,
                frame("draft string, name string", (accepted_draft, "part.bin")),
                folder,
            )
        assert values(published_df) == ["part.bin"]
    (path,) = values(files.list_files(spark, folder, "*"))
    with files.open_input_file(path) as file:
        assert file.read() == b"whole"

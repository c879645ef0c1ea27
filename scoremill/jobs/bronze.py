"""Load the four CSV feeds into bronze tables, preserving every row as received."""

from __future__ import annotations

from collections.abc import Iterable

from scoremill.session import run_concurrently
from scoremill.sources.csv_folder import CsvFolder
from scoremill.sources.csv_loader import CsvLoader, LoadReport
from scoremill.sources.folders import Folder
from scoremill.sources.namespace import Namespace

FEEDS = ("users", "questions", "attempts", "access_control")


def get_feed_files(namespace: Namespace, csv_folder: str, feed: str) -> CsvFolder:
    """Return a feed's source files: ``FEED.csv`` and/or any number of CSV files in the ``FEED`` subfolder."""
    existing_names = list(
        filter(Folder(namespace.spark, csv_folder).exists, [f"{feed}.csv", feed])
    )
    if not existing_names:
        raise FileNotFoundError(
            f"{csv_folder} holds neither {feed}.csv nor a folder {feed}"
        )
    return CsvFolder(
        namespace.spark, [f"{csv_folder}/{name}" for name in existing_names]
    )


def load_bronze(
    namespace: Namespace,
    csv_folder: str,
    feeds: Iterable[str] = FEEDS,
    count_total: bool = True,
) -> dict[str, LoadReport]:
    """Incrementally append files not yet loaded and return a load report per table. Reruns are idempotent."""

    def load_feed(feed: str) -> tuple[str, LoadReport]:
        table_name = f"bronze_{feed}"
        files = get_feed_files(namespace, csv_folder, feed)
        return table_name, CsvLoader(
            namespace.table(table_name), infer_types=True
        ).load(files, count_total=count_total)

    return dict(run_concurrently(namespace.spark, load_feed, feeds))

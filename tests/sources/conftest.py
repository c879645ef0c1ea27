import pytest

from scoremill.operators import sequences


@pytest.fixture
def as_if_huge(setting, monkeypatch):
    """Lower size thresholds so small files span many partitions and are treated as too large for one task."""
    setting("spark.sql.files.maxPartitionBytes", "8k")
    setting("spark.sql.files.openCostInBytes", "1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(sequences, "HOT_GROUP_ROWS", 0)


@pytest.fixture(params=["small files", "huge files"])
def any_size(request):
    if request.param == "huge files":
        request.getfixturevalue("as_if_huge")

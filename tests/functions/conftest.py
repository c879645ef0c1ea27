import pytest
from pyspark.sql.functions import col

from tests.rows import values


@pytest.fixture
def assert_maps(frame):
    """Return a helper that asserts a column function maps each key of ``expected`` to its value."""

    def check(func, expected, input_type="string"):
        input_df = frame(f"value {input_type}", *zip(expected))
        assert (
            dict(
                zip(expected, values(input_df.select(func(col("value")))), strict=True)
            )
            == expected
        )

    return check

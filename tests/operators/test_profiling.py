from scoremill.functions.inference import narrowest_type_name
from scoremill.operators.profiling import TypeProfiler

# Column name -> (repeated value, value in the last row, expected type).
COLUMNS = {
    "steady": ("1", "2", "int"),
    "widened": ("1", "5000000000", "bigint"),
    "fractional": ("1", "0.5", "double"),
    "coded": ("1", "007", "string"),
    "shouted": ("true", "FALSE", "boolean"),
    "impossible": ("2025-03-01", "2025-02-30", "string"),
    "late": (None, "2025-03-01 10:00:00", "timestamp"),
    "gappy": ("0.5", None, "double"),
}


def _infer_compatible_types(df, known_types):
    profiler = TypeProfiler(df, known_types)
    assert profiler.records.collect() == df.collect()
    return profiler.fitting_types()


def _names(compatible_types):
    return {
        column: narrowest_type_name(types) for column, types in compatible_types.items()
    }


def test_type_inference_accounts_for_last_row(frame):
    repeated_row, last_row, expected_types = zip(*COLUMNS.values(), strict=True)
    df = frame(
        ", ".join(f"{name} string" for name in COLUMNS),
        *[repeated_row] * 2000,
        last_row,
    )
    assert _names(_infer_compatible_types(df, {})) == dict(
        zip(COLUMNS, expected_types, strict=True)
    )


def test_later_records_can_only_widen_a_type(frame):
    schema = "a string, b string, c string"
    known_types = _infer_compatible_types(frame(schema, ("5000000000", "1", None)), {})
    assert _names(known_types) == {"a": "bigint", "b": "int"}
    updated_types = _infer_compatible_types(
        frame(schema, ("1", "true", "1")), known_types
    )
    assert _names(updated_types) == {"a": "bigint", "b": "string", "c": "int"}

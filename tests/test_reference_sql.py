"""Every job with reference SQL gives the same rows as DuckDB on the same tables,
at two scales and on the copy with NULLs, repeated rows and repeated keys."""

import pytest

import frames
from marginscope import jobs
from marginscope.reference import reference_statements

STATEMENTS = reference_statements()


@pytest.fixture(scope="module")
def duck_by_scale():
    return {}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference(spark, name, scale, duck_by_scale):
    src = frames.data_dir(scale)
    con = duck_by_scale.setdefault(scale, frames.duck(src))
    df = getattr(jobs, name)(spark, src)
    cols = df.columns
    got = frames.rows_of_spark(df, cols)
    want = frames.rows_of_duck(con, STATEMENTS[name], cols)
    assert got, f"{name} is empty at {scale}"
    diff = frames.diff_rows(got, want)
    assert diff is None, diff

"""Every query that has reference SQL returns exactly what the SQL returns (DuckDB, same tables)."""

import pytest

from scoutbook import jobs
from scoutbook.reference_sql import reference_sql
from tests import compare

SQL = reference_sql()


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    d = compare.data_dir(request.param)
    return d, compare.duck(d)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, folder, name):
    d, con = folder
    cols, got = compare.spark_rows(getattr(jobs, name)(spark, d))
    want = compare.duck_rows(con, SQL[name], cols)
    assert got == want, compare.diff(got, want)


def test_head_to_head_with_teams_on_both_alliances(spark, scratch):
    """Hand-made matches: teams 1 and 2 are both listed on both alliances of match 1."""
    from tests.builders import match_row, matches_df
    rows = [match_row(1, [1, 2], [2, 1], 10, 20), match_row(2, [1, 3], [2, 4], 30, 5),
            match_row(3, [None, 3], [4, 4], 7, 7)]
    df = matches_df(spark, rows)
    df.write.parquet(f"{scratch}/stored_matches.parquet")
    cols, got = compare.spark_rows(jobs.head_to_head(spark, scratch))
    want = compare.duck_rows(compare.duck(scratch), SQL["head_to_head"], cols)
    assert got == want, compare.diff(got, want)
    assert (1, 2) in {(r[0], r[1]) for r in got}

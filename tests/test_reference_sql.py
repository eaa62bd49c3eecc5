"""Every query with reference SQL returns what DuckDB returns over the same tables."""

import pytest

from stockwise.plans import jobs
from stockwise.plans.reference_sql import available

from oracle_compare import compare


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, sf001, scratch, name):
    problems = compare(getattr(jobs, name)(spark, sf001), sf001, name)
    assert not problems, "\n".join(problems)

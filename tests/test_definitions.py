"""Check that every report with an exact result matches its SQL definition."""

import re

import pytest

from askhouse.definitions import get_sql_definition
from askhouse.reports import all_reports
from askhouse.settings import session_options
from tests.support import assert_matches_sql, explain_plan

REPORTS_WITH_SQL = [
    pytest.param(report, id=name)
    for name, report in all_reports().items()
    if get_sql_definition(report)
]


@pytest.mark.parametrize("report", REPORTS_WITH_SQL)
def test_matches_sql_on_sample_exports(spark, data_dir, report):
    archive = str(data_dir / "sf0.001")
    result = report(spark, archive)
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas|InArrow", explain_plan(result)
    )
    assert_matches_sql(result, archive, get_sql_definition(report))


@pytest.mark.parametrize("report", REPORTS_WITH_SQL)
def test_matches_sql_on_skewed_edge_cases_in_non_utc_time_zone(
    spark, odd_site, as_if_large, report
):
    with session_options(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_matches_sql(
            report(spark, odd_site), odd_site, get_sql_definition(report)
        )

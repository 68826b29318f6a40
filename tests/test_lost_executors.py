"""Tests that job results are unchanged when Spark recomputes stages, as it does after executor loss."""

import pytest

from cardveil.plans import analytics, analytics_sql, intake, intake_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (intake.protect_auths, intake_sql.PROTECT_AUTHS),
        (intake.ingest_files, intake_sql.INGEST_FILES),
        (analytics.auths_before_mentions, analytics_sql.AUTHS_BEFORE_MENTIONS),
    ],
    ids=["protect", "ingest", "timeline"],
)
def test_stage_recomputation_preserves_results(
    spark, awkward_dir, as_if_large, losses, query, statement
):
    assert_matches_sql(query(spark, awkward_dir), statement, awkward_dir)

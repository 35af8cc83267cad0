"""Tests of the corpus jobs' exactly specified columns against DuckDB reference queries on a full corpus."""

import pytest

from tagloom.llm import jobs, jobs_sql
from tests.helpers import assert_same_rows, run_sql

SQL_BY_JOB = {
    jobs.scan_licences: jobs_sql.LICENCE_FAMILY_NAMES,
    jobs.find_benchmark_overlap: jobs_sql.BENCHMARK_OVERLAP,
    jobs.group_near_duplicates: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.score_with_language_model: jobs_sql.UNIGRAM_SCORES,
    jobs.mine_collocations: jobs_sql.COLLOCATIONS,
    jobs.cut_repeated_passages: jobs_sql.REPEATED_PASSAGE_CUTS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, small_dir, job):
    expected = run_sql(SQL_BY_JOB[job], small_dir)
    assert expected.num_rows > 0
    assert_same_rows(
        job(spark, small_dir).select(expected.column_names).toArrow(), expected
    )

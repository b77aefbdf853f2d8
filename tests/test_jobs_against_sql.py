"""Compare each job that has reference SQL against it, on sample, edge-case and empty landing tables."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.catalog import jobs, load_job_sql, sql_files
from tests.support import assert_consecutive_ids, assert_same_rows, query, collect_rows

JOBS_WITH_SQL = sorted(set(jobs()) & set(sql_files()))

# Job name -> (surrogate key column, partition column). Keys may be assigned in any order and restart per partition.
SURROGATE_KEY_COLUMNS = {
    "lenient_call_fact": ("ids", None),
    "mart_calls": ("ids", None),
    "mart_convictions": ("ids", None),
    "mart_convictions_all_territories": ("ids", None),
    "mart_convictions_by_age_region": ("ids", None),
    "mart_crime_reports": ("ids", None),
    "mart_opinions": ("ids", "tavola"),
    "mart_questionnaire": ("ids_risposta", None),
    "mart_victims": ("ids", None),
    "stream_calls_fact": ("ids", None),
    "stream_victims_star": ("member_key", "dimension"),
    "victim_fact": ("ids", None),
}

# These jobs are tested separately, against a brute-force implementation or on held-out data.
JOBS_WITHOUT_SQL = {
    "approx_distinct_series",
    "approx_report_quantiles",
    "audit_sample",
    "free_text_item_topics",
    "item_association_rules",
    "opinion_facts_own_labels",
    "place_correction_suggestions",
    "place_matcher_model",
    "place_spelling_clusters",
    "raking_weights",
    "respondent_segments",
    "warehouse_key_audit",
    "workplace_risk_model",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the jobs for the selected test cases concurrently, since a single job leaves most cores idle."""

    def run_job(job_name: str, source_dir: str):
        return jobs()[job_name](spark, source_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_sql(request, results, name, tables):
    actual = results.pop((name, tables)).result()
    expected = query(request.getfixturevalue(tables), load_job_sql(name))
    key_col, partition_col = SURROGATE_KEY_COLUMNS.get(name, (None, None))

    comparable = actual.drop_columns(
        [col for col in (key_col, "load_timestamp") if col in actual.column_names]
    )
    assert (comparable.schema.names, comparable.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(collect_rows(comparable), collect_rows(expected))
    if tables != "empty_dir":
        assert actual.num_rows > 0
    if "load_timestamp" in actual.column_names and actual.num_rows:
        assert len(set(actual["load_timestamp"].to_pylist()) - {None}) == 1
    if key_col:
        ids_by_partition = defaultdict(list)
        for row in actual.to_pylist():
            ids_by_partition[row.get(partition_col)].append(row[key_col])
        for ids in ids_by_partition.values():
            assert_consecutive_ids(ids)

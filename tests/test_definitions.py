"""Compare each job with its reference SQL definition on typical, edge-case and empty tables."""

import pytest
from pyspark.sql import functions as F

from kinfold.catalog import all_jobs
from kinfold.definitions import has_sql_definition
from kinfold.operators.joins import Crowds
from kinfold.workspace import materialize
from tests.support import assert_matches_definition, run_parallel_subtests

JOBS = all_jobs()

# Jobs that switch to a different plan when they detect a hot identity key.
SKEW_AWARE_JOBS = [
    "customer_audience",
    "campaign_audiences",
    "deduplicated_audience",
    "audience_funnel",
    "spend_reconciliation",
    "audience_by_region",
    "audience_threshold_grid",
    "audience_delta",
    "top_spender",
    "top_spenders_by_region",
    "stream_audience",
    "match_relaxed_identities",
    "match_fuzzy_identities",
]


def assert_job_matches_definition(spark, name, data_dir):
    assert_matches_definition(JOBS[name](spark, data_dir), data_dir, name)


def fake_find_hot_keys(join_inputs, join_key, tile_side=None):
    """Stub hot key detection so that some keys use the tiled skew join even on small tables."""
    hot_key_hashes = (
        join_inputs[0]
        .select(F.xxhash64(*join_key).alias("_key_hash"))
        .filter("_key_hash % 2 = 0")
        .distinct()
    )
    return Crowds(join_key, materialize(hot_key_hashes), tile_side=5)


@pytest.mark.parametrize(
    "module",
    sorted({job.__module__ for name, job in JOBS.items() if has_sql_definition(name)}),
)
def test_jobs_match_sql_definitions(
    spark, subtests, medium_data, awkward_data, empty_data, module
):
    data_dirs = {"medium": medium_data, "awkward": awkward_data, "empty": empty_data}
    job_names = [
        name
        for name, job in JOBS.items()
        if job.__module__ == module and has_sql_definition(name)
    ]
    cases = {
        f"{name} on {dataset} tables": (name, data_dirs[dataset])
        for name in job_names
        for dataset in data_dirs
    }
    run_parallel_subtests(
        subtests, lambda case: assert_job_matches_definition(spark, *cases[case]), cases
    )


def test_jobs_without_sql_definition_handle_empty_tables(spark, subtests, empty_data):
    def assert_row_count(name):
        assert len(JOBS[name](spark, empty_data).collect()) == (
            3 if name == "approx_source_overlap" else 0
        )

    run_parallel_subtests(
        subtests,
        assert_row_count,
        [name for name in JOBS if not has_sql_definition(name)],
    )

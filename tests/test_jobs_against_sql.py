"""Verify each job against its equivalent SQL, if any: on sample, edge-case and empty tables, and
with input arriving in out-of-order batches and a restart after each batch."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from tests.awkward_data import generate_edge_case_tables
from tests.builders import LARGE_DATA_CONF, TableArchive, session_settings
from tests.comparison import assert_matches_sql, create_duckdb_connection
from txwatch.plans.catalog import JOBS, equivalent_sql

WITH_SQL = [name for name in JOBS if equivalent_sql(name)]

# Jobs whose output must not depend on input batching, mapped to their streaming source tables.
ORDER_INDEPENDENT = {
    "clean_transactions": ["card_messages"],
    "quarantine_transactions": ["card_messages"],
    "deduplicate_transactions": ["card_messages"],
    "upsert_transactions": ["card_messages"],
    "clean_watchlist": ["watchlist_entries"],
    "current_watchlist": ["watchlist_entries"],
    "upsert_cardholders": ["cardholder_updates"],
    "retroactive_matches": ["card_payments", "watchlist_entries"],
    "high_value_alerts": ["card_payments"],
    "watchlist_as_of_alerts": ["card_payments"],
    "country_hop_alerts": ["card_payments"],
    "card_testing_alerts": ["card_payments"],
    "running_spend_alerts": ["card_payments"],
    "alert_cooldown": ["card_payments"],
    "duplicate_charges": ["card_payments"],
}


def check_jobs_concurrently(
    request: pytest.FixtureRequest, run_job: Callable[[str], tuple[DataFrame, str]]
) -> dict[str, Future]:
    """Check the jobs of all selected tests concurrently; one small job leaves most cores idle."""

    def check_job(name: str) -> None:
        result_df, data_dir = run_job(name)
        if name in WITH_SQL:
            assert_matches_sql(
                result_df, equivalent_sql(name), create_duckdb_connection(data_dir)
            )
        else:
            result_df.collect()

    selected = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        job_names = (item.callspec.params["name"] for item in selected)
        return {name: pool.submit(check_job, name) for name in job_names}


@pytest.fixture(scope="module")
def on_sample_data(request, spark, sample_data):
    return check_jobs_concurrently(
        request, lambda name: (JOBS[name](spark, sample_data), sample_data)
    )


@pytest.fixture(scope="module")
def on_awkward_data(request, spark, awkward):
    conf_overrides = LARGE_DATA_CONF | {
        "spark.sql.session.timeZone": "America/St_Johns"
    }
    with session_settings(spark, conf_overrides):
        return check_jobs_concurrently(
            request, lambda name: (JOBS[name](spark, awkward.folder), awkward.folder)
        )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    data_dir = TableArchive(spark, str(tmp_path_factory.mktemp("empty"))).folder
    return check_jobs_concurrently(
        request, lambda name: (JOBS[name](spark, data_dir), data_dir)
    )


@pytest.fixture(scope="module")
def in_instalments(request, spark, tmp_path_factory):
    data = generate_edge_case_tables(seed=2)
    base_dir = tmp_path_factory.mktemp("instalments")

    def run_incrementally(name: str) -> tuple[DataFrame, str]:
        tables = TableArchive(spark, f"{base_dir}/{name}/data")
        streaming_tables = ORDER_INDEPENDENT[name]
        for table in data.keys() - streaming_tables:
            tables.add(table, *data[table])
        # Keep the later batches small so they affect only a subset of the stored data.
        for batch_slice in (slice(25, None), slice(10, 25), slice(0, 10)):
            for table in streaming_tables:
                tables.add(table, *data[table][batch_slice])
            JOBS[name](spark, tables.folder, f"{base_dir}/{name}/root")
        return (
            JOBS[name](spark, tables.folder, f"{base_dir}/{name}/root"),
            tables.folder,
        )

    return check_jobs_concurrently(request, run_incrementally)


@pytest.mark.parametrize("name", WITH_SQL)
def test_sample_data(on_sample_data, name):
    on_sample_data[name].result()


@pytest.mark.parametrize("name", WITH_SQL)
def test_edge_case_data_without_broadcasts_in_non_utc_time_zone(on_awkward_data, name):
    on_awkward_data[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()


@pytest.mark.parametrize("name", ORDER_INDEPENDENT)
def test_output_is_independent_of_restarts_and_arrival_order(in_instalments, name):
    in_instalments[name].result()

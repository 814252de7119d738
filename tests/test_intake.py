from datetime import datetime, timedelta

import pytest
from firstbill.plans import proposals
from firstbill.sources.counter_table import CounterTable
from tests import tables
from tests.comparison import assert_same_rows
from tests.proposals import (
    COUNTERS_AFTER,
    COUNTERS_BEFORE,
    DAY,
    LOOKUPS,
    PROPOSALS,
    to_responses,
    make_counter_row,
    proposal,
    collect_counter_totals,
)


def at(hour, minute=0):
    return datetime(DAY.year, DAY.month, DAY.day, hour, minute)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    responses = [
        *to_responses(PROPOSALS),
        {"servico": "LISTA", "janela": at(9), "corpo": "<html>"},
    ]
    return tables.write_tables(
        tmp_path_factory.mktemp("day"),
        propostas=PROPOSALS,
        api_respostas=responses,
        **LOOKUPS,
    )


def list_run_partitions(path):
    return sorted(partition_dir.name for partition_dir in path.glob("run_stamp=*"))


def test_deduplication_breaks_ties_by_operation_then_store_with_nulls_last(
    spark, tmp_path
):
    rows = [
        proposal(None, "09:00", "a", "001"),
        proposal(2, "09:00", "a", None),
        proposal(2, "09:00", "a", "002"),
    ]
    data_dir = tables.write_tables(tmp_path, propostas=rows, **LOOKUPS)
    assert_same_rows(proposals.applicants_per_store(spark, data_dir), [(at(9), 2, 1)])


def test_intake_funnel_counts_each_stage_per_hour(spark, data):
    assert_same_rows(
        proposals.intake_funnel(spark, data),
        [(at(9), 4, 3, 2, 2, 2), (at(10), 3, 3, 2, 1, 1)],
    )


def test_arrival_at_deadline_is_not_late(spark, tmp_path):
    delays = [
        timedelta(minutes=70, microseconds=micros) for micros in (0, 1, 1_999_999)
    ]
    rows = [
        proposal(operation_id, "14:00", "a", "001", delay=delay)
        for operation_id, delay in enumerate(delays)
    ]
    late_df = proposals.late_proposals(
        spark, tables.write_tables(tmp_path, propostas=rows)
    )
    assert_same_rows(late_df.select("codigooperacao", "seconds_late"), [(1, 0), (2, 1)])


def test_detail_requests_batch_distinct_ids_in_groups_of_20(spark, tmp_path):
    rows = [
        proposal(operation_id, "14:00", "a", "001")
        for operation_id in [*range(41), 3, None]
    ]
    batches_df = proposals.detail_request_batches(
        spark, tables.write_tables(tmp_path, propostas=rows)
    )
    assert [row.codes for row in batches_df.orderBy("batch_no").collect()] == [
        [*range(20)],
        [*range(20, 40)],
        [40],
    ]


def test_upsert_rewrites_only_affected_dates_with_snapshot_isolation(spark, tmp_path):
    table = CounterTable.open(
        str(tmp_path),
        tables.make_dataframe(spark, "base_captacao", LOOKUPS["base_captacao"]),
    )
    snapshot_df = table.read()
    initial_paths = set((tmp_path / "rows").iterdir())
    batch_df = tables.make_dataframe(
        spark,
        "base_captacao",
        [make_counter_row(None, 1, 2), make_counter_row(None, 2, 1)],
    ).drop("id")

    assert table.add(["one"], batch_df) and not table.add(["one"], batch_df)
    with pytest.raises(ValueError, match="added before"):
        table.add(["one", "two"], batch_df)
    assert (
        collect_counter_totals(snapshot_df),
        collect_counter_totals(table.read()),
    ) == (COUNTERS_BEFORE, COUNTERS_AFTER)
    (new_path,) = set((tmp_path / "rows").iterdir()) - initial_paths
    assert {row.dt_carga for row in spark.read.parquet(str(new_path)).collect()} == {
        DAY
    }

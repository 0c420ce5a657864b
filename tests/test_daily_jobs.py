"""Tests for the daily ingest and transform jobs: hand-computed results, reruns, empty days, failures and restarts."""

from __future__ import annotations

import io
import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.corner_shop import DAY, NEXT_DAY
from tests.helpers import (
    as_if_large,
    assert_rows_equal,
    list_data_files,
    collect_tuples,
)
from tillhouse.jobs.alerts import Failure, make_webhook_alert
from tillhouse.jobs.run_log import catch_up
from tillhouse.jobs.steps import RESUME, RunOptions, Step, StepFailed, run_stages
from tillhouse.jobs.transform import Transform, rebuild_dimensions, transform
from tillhouse.plans.dimensions import DIMENSIONS
from tillhouse.plans.marts import (
    CUSTOMER_AVG,
    MARTS,
    STORE_COUNT,
    STORE_SALES,
    TOP_PRODUCT,
)


def get_published_tables(warehouse):
    return [
        *map(warehouse.dimension, DIMENSIONS),
        warehouse.fact,
        *map(warehouse.mart, MARTS),
    ]


def make_store_mart_rows(s1_value, s2_value, unknown_value):
    return [
        ("S1", "Store One", DAY, s1_value),
        ("S2", "Store Two", DAY, s2_value),
        ("unknown", None, DAY, unknown_value),
    ]


def test_duplicate_staged_product_fans_out_fact_and_top_product_rows(shop, warehouse):
    transform(
        shop(raw_products=[("P2", "Tea", "drinks", "3.00", 50, "2025-07-21 09:00:00")]),
        warehouse,
        NEXT_DAY,
    )

    assert_rows_equal(
        warehouse.mart(STORE_SALES).read(), make_store_mart_rows(42.0, 15.5, 11.0)
    )
    top_products = [
        ("S1", "Tea", "P2", 8, DAY),
        ("S2", "Tea", "P2", 2, DAY),
        ("unknown", "Tea", "P2", 4, DAY),
    ]
    assert_rows_equal(warehouse.mart(TOP_PRODUCT).read(), top_products * 2)


def test_store_marts_write_one_file_per_day(spark, shop, warehouse):
    with as_if_large(spark):
        transform(shop(), warehouse, NEXT_DAY)
    assert [
        len(list_data_files(warehouse.mart(mart).folder.path))
        for mart in MARTS
        if mart != CUSTOMER_AVG
    ] == [1] * 4


def test_failed_dimension_rebuild_keeps_existing_data_and_does_not_block_others(
    shop, warehouse
):
    rebuild_dimensions(shop(), warehouse)
    data = shop(raw_stores=[("S3", "Store Three", None)])
    # Simulate a corrupt Parquet file.
    Path(data.path, "raw_products.parquet").write_text("no Parquet")

    assert list(rebuild_dimensions(data, warehouse)) == ["dim_products"]
    assert [
        warehouse.dimension(dimension).read().count() for dimension in DIMENSIONS
    ] == [3, 1, 2, 2]


def test_failed_step_is_retried_then_blocks_downstream_steps(warehouse):
    downstream_calls, failures = [], []

    def fail_write(_):
        raise OSError("disk full")

    stages = [
        [Step("first", [DAY], fail_write)],
        [Step("second", [DAY], downstream_calls.append)],
    ]
    with pytest.raises(StepFailed):
        run_stages(
            "job",
            warehouse,
            stages,
            RunOptions(retries=1, retry_seconds=0, alert=failures.append),
        )
    assert [failure.will_retry for failure in failures] == [True, False]
    assert downstream_calls == []
    assert warehouse.ledger.finished("first") == set()


def test_webhook_alert_includes_step_and_date_but_omits_error_message(monkeypatch):
    sent_requests = []
    monkeypatch.setattr(
        "urllib.request.urlopen",
        lambda request, timeout: sent_requests.append(request) or io.BytesIO(),
    )
    # The webhook URL and the customer email in the error are synthetic.
    failure = Failure(
        "ingest", "load_customers", [DAY], ValueError("ani@mail.test"), will_retry=False
    )
    make_webhook_alert("https://chat.test/hook", chat_id="7")(failure)

    body = json.loads(sent_requests[0].data)
    assert body["chat_id"] == "7"
    assert (
        "load_customers" in body["text"]
        and "2025-07-22" in body["text"]
        and "ani@" not in body["text"]
    )


def test_resumed_transform_skips_completed_steps_and_discards_partial_output(
    shop, warehouse
):
    data = shop()
    Transform(data, warehouse, replace(RESUME, max_steps=len(DIMENSIONS) + 2)).run(
        [DAY]
    )
    partial_df = (
        warehouse.mart(STORE_SALES)
        .read()
        .withColumnRenamed("total_penjualan", "jumlah_transaksi")
    )
    warehouse.mart(STORE_COUNT).append(partial_df)
    fact_files = list_data_files(warehouse.fact.folder.path)

    resumed_steps = Transform(data, warehouse, RESUME).run([DAY])
    assert [step.name for step in resumed_steps] == [mart.name for mart in MARTS[1:]]
    assert list_data_files(warehouse.fact.folder.path) == fact_files
    assert_rows_equal(warehouse.mart(STORE_COUNT).read(), make_store_mart_rows(2, 2, 1))


def test_catch_up_transforms_only_missed_days_and_is_idempotent(shop, warehouse):
    log = [("ingest", "2025-07-22", "success"), ("transform", "2025-07-22", "success")]
    log += [("ingest", "2025-07-23", "success"), ("transform", "2025-07-23", "failed")]
    data = shop(
        daily_runs=[
            (n, job, logical_date, 1, state, None)
            for n, (job, logical_date, state) in enumerate(log)
        ]
    )

    assert catch_up(data.daily_runs, data, warehouse)
    assert warehouse.fact.stored_days() == [NEXT_DAY]
    assert catch_up(data.daily_runs, data, warehouse) == []

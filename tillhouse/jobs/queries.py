"""End-to-end entry points that run each batch job against a data folder.

Every function writes to a new temporary warehouse and returns the resulting table contents.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from tillhouse.functions.dates import (
    FIRST_LOGICAL_DATE,
    ONE_DAY,
    OPENING_DAY,
    day_of,
    day_range,
    hour_start,
    day_start,
)
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.jobs import (
    catalogue,
    customer_tables,
    landing_loads,
    privacy,
    repairs,
    run_log,
    source_insert,
)
from tillhouse.jobs.late_products import LateProductFact
from tillhouse.jobs.steps import RESUME, RunOptions
from tillhouse.jobs.transform import FACT_STEP, Transform, backfill, transform
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans import dimensions, prices
from tillhouse.plans.dimensions import (
    DIM_CUSTOMERS,
    DIM_EMPLOYEES,
    DIM_PRODUCTS,
    DIM_STORES,
    DIMENSIONS,
    Dimension,
)
from tillhouse.plans.fact import (
    FACT_SCHEMA,
    compute_fact_measures,
    compute_staged_measures,
)
from tillhouse.plans.marts import (
    CUSTOMER_AVG,
    MARTS,
    STORE_AVG,
    STORE_COUNT,
    STORE_SALES,
    TOP_PRODUCT,
    Mart,
)
from tillhouse.plans.sales import get_current_products, filter_not_null
from tillhouse.schemas import (
    AMOUNT,
    CUSTOMERS,
    PRODUCTS,
    SOURCE_TABLES,
    TRANSACTIONS,
    SourceTable,
)
from tillhouse.session import run_in_parallel, materialize, create_scratch_folder
from tillhouse.sources.inputs import DataFolder
from tillhouse.sources.keyed import overwritten
from tillhouse.sources.tables import Table
from tillhouse.warehouse import Warehouse


def _open(spark: SparkSession, data_dir: str) -> tuple[DataFolder, Warehouse]:
    return DataFolder(spark, data_dir), Warehouse.temporary(spark)


def _get_last_logical_date(data: DataFolder) -> date:
    return (data.last_day() or OPENING_DAY) + ONE_DAY


def _get_trading_days(data: DataFolder) -> list[date]:
    return day_range(OPENING_DAY, data.last_day() or OPENING_DAY)


def hourly_source_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw rows into empty base tables in hourly batches and count the inserted and rejected rows."""
    base_tables = source_insert.BaseTables(create_scratch_folder(spark, "base"))
    return source_insert.insert_batches(
        DataFolder(spark, data_dir), base_tables, delivery="history"
    )


def logical_hour_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first logical hour, backfill the hours in between, run the last twice, and return all stored rows."""
    data = DataFolder(spark, data_dir)
    base_tables = source_insert.BaseTables(create_scratch_folder(spark, "base"))
    hours = union_with_label(
        {
            table.name: data.read(table).select(hour_start().alias("hour"))
            for table in SOURCE_TABLES
        }
    )
    first_hour, last_hour = (
        hours.filter(col("hour") >= day_start(OPENING_DAY))
        .agg(F.min("hour"), F.max("hour"))
        .first()
    )
    if first_hour:
        source_insert.insert_hour(data, base_tables, first_hour)
        source_insert.insert_hours(
            data,
            base_tables,
            first_hour + timedelta(hours=1),
            last_hour - timedelta(hours=1),
        )
        for _ in range(2):
            source_insert.insert_hour(data, base_tables, last_hour)
    stored = union_with_label(
        {
            table.name: base_tables.read(table).withColumn("row_id", col(table.key))
            for table in SOURCE_TABLES
        }
    )
    detail_cols = stored.drop("table_name", "row_id", "created_at").columns
    return stored.select("table_name", "row_id", *detail_cols, "created_at")


def source_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the base tables, ingest and transform every day, and combine the store marts by store and date."""
    data, warehouse = _open(spark, data_dir)
    base_tables = source_insert.BaseTables(create_scratch_folder(spark, "base"))
    days = _get_trading_days(data)
    source_insert.insert_batches(data, base_tables, "history", days)
    backfill(
        base_tables,
        warehouse,
        FIRST_LOGICAL_DATE,
        max(days, default=OPENING_DAY) + ONE_DAY,
    )
    marts = union_with_label(
        {
            m.name: warehouse.mart(m).read()
            for m in (STORE_SALES, STORE_COUNT, STORE_AVG, TOP_PRODUCT)
        }
    )
    value_cols = [
        "total_penjualan",
        "jumlah_transaksi",
        "avg_transaksi",
        "product_id",
        "product_name",
        "total_terjual",
    ]
    combined = marts.groupBy("store_id", "date").agg(
        *(F.max(name).alias(name) for name in ["store_name", *value_cols])
    )
    return combined.select("store_id", "store_name", "date", *value_cols)


def seed_below_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed empty master tables from hourly batches until each has reached its threshold."""
    base_tables = source_insert.BaseTables(create_scratch_folder(spark, "base"))
    return source_insert.seed_master_tables(DataFolder(spark, data_dir), base_tables)


def landing_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customers to the landing zone as daily CSV folders, overwrite the opening day, and read them back."""
    data, warehouse = _open(spark, data_dir)
    landing = warehouse.landing(CUSTOMERS)
    landing.replace(filter_not_null(data.customers, "created_at"))
    landing.replace(data.read(CUSTOMERS, [OPENING_DAY]), [OPENING_DAY])
    return landing.read()


def daily_transform(
    spark: SparkSession, data_dir: str, logical_date: date = FIRST_LOGICAL_DATE
) -> DataFrame:
    """Run the daily transform for one logical date and return the union of all five marts."""
    data, warehouse = _open(spark, data_dir)
    transform(data, warehouse, logical_date)
    projections = {
        STORE_SALES: ("store_id", "store_name", "NULL", "total_penjualan"),
        STORE_COUNT: ("store_id", "store_name", "NULL", "jumlah_transaksi"),
        CUSTOMER_AVG: ("customer_id", "customer_name", "NULL", "avg_pembelian"),
        TOP_PRODUCT: ("store_id", "product_name", "product_id", "total_terjual"),
        STORE_AVG: ("store_id", "store_name", "NULL", "avg_transaksi"),
    }
    output_cols = ("date", "entity_id", "entity_name", "product_id", "measure")
    marts = {
        m.name: warehouse.mart(m)
        .read()
        .selectExpr("date", *projections[m])
        .toDF(*output_cols)
        for m in MARTS
    }
    return union_with_label(marts, label="mart")


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ingest and transform over the full history and combine the three store marts by store and date."""
    data, warehouse = _open(spark, data_dir)
    backfill(data, warehouse, FIRST_LOGICAL_DATE, _get_last_logical_date(data))
    marts = (STORE_SALES, STORE_COUNT, STORE_AVG)
    measure_cols = [mart.schema.names[-1] for mart in marts]
    unioned = union_with_label(
        {mart.name: warehouse.mart(mart).read() for mart in marts}
    )
    return unioned.groupBy("store_id", "store_name", "date").agg(
        *(F.max(name).alias(name) for name in measure_cols)
    )


def transform_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the days that were ingested but never transformed, and aggregate their fact rows by day."""
    data, warehouse = _open(spark, data_dir)
    run_log.catch_up(data.daily_runs, data, warehouse)
    measures_by_date = compute_fact_measures(warehouse.fact.read()).groupBy("date")
    daily_totals = measures_by_date.agg(
        count("*").alias("fact_rows"),
        count_distinct("store_id").alias("store_count"),
        F.sum("amount").cast("double").alias("total_amount"),
    )
    missed = run_log.find_missed_transforms(data.daily_runs).join(
        daily_totals, "date", "left"
    )
    return missed.select("logical_date", *daily_totals.columns).fillna(
        0, ["fact_rows", "store_count"]
    )


def transform_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform all days, stopping after the first mart and resuming, then count the rows per table and day."""
    data, warehouse = _open(spark, data_dir)
    days = data.days(TRANSACTIONS)
    steps_through_first_mart = len(DIMENSIONS) + 2
    Transform(data, warehouse, replace(RESUME, max_steps=steps_through_first_mart)).run(
        days
    )
    Transform(data, warehouse, RESUME).run(days)
    tables = {
        FACT_STEP: warehouse.fact,
        **{mart.name: warehouse.mart(mart) for mart in MARTS},
    }
    stored = union_with_label(
        {
            name: table.read().select(col(table.partition).alias("date"))
            for name, table in tables.items()
        }
    )
    return stored.groupBy("table_name", "date").agg(count("*").alias("row_count"))


def staging_append_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged ingest runs and count how many times each transaction was staged."""
    data, warehouse = _open(spark, data_dir)
    run_log.replay_ingest_runs(
        data.daily_runs, data.transactions, warehouse.staging(TRANSACTIONS)
    )
    staged = warehouse.staging(TRANSACTIONS).read()
    return staged.groupBy("transaction_id", "created_date").agg(
        count("*").alias("copies"), F.min("staged_at").alias("first_staged_at")
    )


def transform_append_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction count mart by replaying the logged transform runs; each rerun appends its day again."""
    data, warehouse = _open(spark, data_dir)
    run_log.replay_transform_runs(
        data.daily_runs, data, warehouse, marts=(STORE_COUNT,)
    )
    return warehouse.mart(STORE_COUNT).read()


def _materialize_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    data, warehouse = _open(spark, data_dir)
    table = warehouse.dimension(dimension)
    table.replace(dimension.build(data.read(dimension.source)))
    return table.read()


def dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension with every distinct name per store."""
    return _materialize_dimension(spark, data_dir, DIM_STORES)


def dim_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the employee dimension with every distinct (name, home store) pair per employee."""
    return _materialize_dimension(spark, data_dir, DIM_EMPLOYEES)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with every distinct (name, price) pair per product."""
    return _materialize_dimension(spark, data_dir, DIM_PRODUCTS)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with every distinct name per customer; email addresses stay in staging."""
    return _materialize_dimension(spark, data_dir, DIM_CUSTOMERS)


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction fact table for all days."""
    data, warehouse = _open(spark, data_dir)
    repairs.rebuild_fact(data.transactions, data.products, warehouse)
    return warehouse.fact.read().select(*FACT_SCHEMA.names)


def _materialize_mart(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    data, warehouse = _open(spark, data_dir)
    metrics = mart.figures(compute_staged_measures(data.transactions, data.products))
    table = warehouse.mart(mart)
    table.create()
    table.replace(
        mart.label(metrics, mart.dimension.build(data.read(mart.dimension.source)))
    )
    return table.read()


def mart_sales_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per store and day."""
    return _materialize_mart(spark, data_dir, STORE_SALES)


def mart_txn_count_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of fact rows per store and day."""
    return _materialize_mart(spark, data_dir, STORE_COUNT)


def mart_avg_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average amount per customer and day."""
    return _materialize_mart(spark, data_dir, CUSTOMER_AVG)


def mart_top_product_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product with the most units sold per store and day."""
    return _materialize_mart(spark, data_dir, TOP_PRODUCT)


def mart_avg_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average amount per store and day."""
    return _materialize_mart(spark, data_dir, STORE_AVG)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history with validity intervals."""
    data, warehouse = _open(spark, data_dir)
    return warehouse.publish(
        "product_price_history", prices.build_price_history(data.products)
    )


def fact_priced_at_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table with one row per transaction, using the price in effect at the time of sale."""
    data, warehouse = _open(spark, data_dir)
    fact = prices.build_fact_at_sale_prices(data.transactions, data.products)
    return warehouse.publish("fact_priced_at_sale_time", fact, partition="created_date")


def landing_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landed transaction file all-or-nothing and return the result per file."""
    data, warehouse = _open(spark, data_dir)
    load_results = landing_loads.load_whole_files(
        data.landing_records, warehouse, TRANSACTIONS
    )
    return landing_loads.with_staged_totals(load_results, warehouse)


def landing_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed transactions, quarantining invalid records, and return each record with its error, if any."""
    data, warehouse = _open(spark, data_dir)
    landing_loads.load_with_quarantine(data.landing_records, warehouse, TRANSACTIONS)
    staged = warehouse.staging(TRANSACTIONS).read()
    quarantined = warehouse.quarantine(TRANSACTIONS).read()
    records = staged.unionByName(quarantined, allowMissingColumns=True)
    return records.select("record_id", "problem", *TRANSACTIONS.schema.names)


def landing_quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed transactions, release quarantined records with only formatting errors, and report release status."""
    data, warehouse = _open(spark, data_dir)
    landing_loads.load_with_quarantine(data.landing_records, warehouse, TRANSACTIONS)
    landing_loads.release_from_quarantine(warehouse, TRANSACTIONS)
    staged = warehouse.staging(TRANSACTIONS).read().withColumn("released", lit(True))
    quarantined = (
        warehouse.quarantine(TRANSACTIONS)
        .read()
        .join(staged, "record_id", "left")
        .fillna(False, ["released"])
    )
    return quarantined.select(
        "record_id", "problem", "released", "transaction_id", "quantity", "created_at"
    )


def landing_load_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed customer and product files with their respective schemas and return the staged rows."""
    data, warehouse = _open(spark, data_dir)

    def load_table(table: SourceTable) -> DataFrame:
        landing_loads.load_with_quarantine(data.landing_records, warehouse, table)
        column_mapping = {table.key: "entity_id", table.schema.names[1]: "entity_name"}
        return warehouse.staging(table).read().withColumnsRenamed(column_mapping)

    customers, products = run_in_parallel(
        spark, [partial(load_table, CUSTOMERS), partial(load_table, PRODUCTS)]
    )
    return union_with_label(
        {CUSTOMERS.name: customers, PRODUCTS.name: products}
    ).select(
        "record_id",
        "table_name",
        "entity_id",
        "entity_name",
        "email",
        "category",
        "price",
        "stock",
        "created_at",
    )


def landing_merge_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the deduplicated raw transactions, merge in landed records with new ids, and return the full table."""
    data, warehouse = _open(spark, data_dir)
    staging = warehouse.staging(TRANSACTIONS)
    staging.append(data.read(TRANSACTIONS).distinct())
    landing_loads.merge_by_key(data.landing_records, warehouse, TRANSACTIONS)
    return staging.read().select(
        *TRANSACTIONS.schema.names, col("file_path").isNotNull().alias("inserted")
    )


def staging_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw tables, remove exact duplicates, and return the daily row counts before and after."""
    data, warehouse = _open(spark, data_dir)

    def stage_and_deduplicate(table: SourceTable) -> DataFrame:
        staging = warehouse.staging(table)
        staging.load(data.read(table))
        counts_before = materialize(
            staging.read().groupBy("created_date").count(), "rows-before"
        )
        repairs.remove_repeats(staging)
        return union_with_label(
            {
                "before": counts_before,
                "after": staging.read().groupBy("created_date").count(),
            },
            label="state",
        )

    counts = run_in_parallel(
        spark, [partial(stage_and_deduplicate, table) for table in SOURCE_TABLES]
    )
    unioned = union_with_label(
        {table.name: df for table, df in zip(SOURCE_TABLES, counts, strict=True)}
    )
    rows_before, rows_after = (
        sum_or_zero(when(col("state") == state, col("count")))
        for state in ("before", "after")
    )
    return unioned.groupBy("table_name", "created_date").agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before != rows_after).alias("rewritten"),
    )


def late_rows_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish store sales from on-time rows, restate the days with late-arriving rows, and compare the results."""
    data, warehouse = _open(spark, data_dir)
    transactions = data.transactions
    products = data.products
    sales_table = repairs.get_daily_store_sales_table(warehouse)
    repairs.publish_store_sales(
        transactions.filter(~repairs.is_late()), products, warehouse
    )
    sales_before = materialize(
        sales_table.read().withColumnRenamed("total_penjualan", "sales_before"),
        "sales-before",
    )
    repairs.restate_late_days(transactions, products, warehouse)
    late_measures = compute_staged_measures(
        transactions.filter(repairs.is_late()), products
    )
    metrics = union_with_label(
        {"before": sales_before, "after": sales_table.read(), "late": late_measures}
    )
    comparison = metrics.groupBy("store_id", "date").agg(
        F.max("sales_before").alias("sales_before"),
        F.max("total_penjualan").alias("sales_after"),
        sum_or_zero("fact_rows").alias("late_rows"),
    )
    return comparison.withColumn(
        "restated", F.max("late_rows").over(Window.partitionBy("date")) > 0
    )


def late_product_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first week's facts, then the rest, deferring sales of late-arriving products; report each sale's status."""
    data, warehouse = _open(spark, data_dir)
    days = _get_trading_days(data)
    job = LateProductFact(warehouse)
    run_in_parallel(
        spark,
        [
            partial(warehouse.staging(t).load, data.read(t, days))
            for t in (PRODUCTS, TRANSACTIONS)
        ],
    )
    for batch_days in (days[:7], days[7:]):
        job.process(warehouse, batch_days)
    unioned = union_with_label({"fact": job.fact.read(), "waiting": job.waiting.read()})
    return unioned.groupBy("transaction_id", "product_id", day_of().alias("date")).agg(
        F.max("added_on").alias("added_on"),
        count("added_on").alias("fact_rows"),
        F.sum(col("total_amount").cast(AMOUNT)).cast("double").alias("total_amount"),
    )


def products_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each product's earliest version, insert incoming products with new ids, and return the catalogue."""
    data, warehouse = _open(spark, data_dir)
    table = Table(warehouse.root / "catalogue", catalogue.FLAGGED_CATALOGUE_SCHEMA)
    table.append(
        catalogue.get_earliest_versions(data.products).withColumn(
            "inserted", lit(False)
        )
    )
    catalogue.insert_if_absent(table, data.offers)
    return table.read()


def products_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each product's current version, upsert the latest offer per id, and return the catalogue diff."""
    data, warehouse = _open(spark, data_dir)
    table = catalogue.get_catalogue_table(warehouse)
    table.merge("staged", get_current_products(data.products), overwritten)
    catalogue_before = table.read()
    table.merge("offers", data.offers, catalogue.upserted)
    return catalogue.diff_catalogue(catalogue_before, table.read())


def dim_customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged rows in weekly batches and return one current row per customer."""
    data, warehouse = _open(spark, data_dir)
    return customer_tables.upsert_customers(
        customer_tables.split_into_weekly_batches(data.customers, "created_at"),
        warehouse,
    )


def dim_customers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's name and email history with validity intervals (SCD Type 2)."""
    data, warehouse = _open(spark, data_dir)
    return warehouse.publish(
        "dim_customers_history", dimensions.build_customer_history(data.customers)
    )


def customer_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to all accounts, then to inferred customers found only in transactions."""
    data, warehouse = _open(spark, data_dir)
    customer_tables.assign_customer_keys(data.customers, warehouse)
    return customer_tables.assign_customer_keys(
        data.transactions, warehouse, inferred=True
    )


def _build_customer_tables(data: DataFolder, warehouse: Warehouse) -> None:
    """Stage all customers and transactions, and build the customer dimension, fact table and customer mart."""
    job = Transform(data, warehouse, dimensions=[DIM_CUSTOMERS], marts=[CUSTOMER_AVG])
    load_tasks = [
        partial(warehouse.staging(table).load, data.read(table))
        for table in (CUSTOMERS, TRANSACTIONS)
    ]
    run_in_parallel(
        warehouse.spark,
        [*load_tasks, partial(job.run, data.days(TRANSACTIONS) or [OPENING_DAY])],
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landing, staging, dimension, fact and mart, apply erasure requests, and count remaining rows per customer."""
    data, warehouse = _open(spark, data_dir)
    landing_loads.archive_records(data.landing_records, warehouse)
    _build_customer_tables(data, warehouse)
    privacy.erase_customers(warehouse, data.erasure_requests)
    landed = privacy.get_landed_customer_ids(warehouse.landed_records.read())
    source_tables = (CUSTOMERS, TRANSACTIONS)
    datasets = {
        **{f"staged_{table.name}": warehouse.read(table) for table in source_tables},
        "dimension_rows": warehouse.dimension(DIM_CUSTOMERS).read(),
        "fact_rows": warehouse.fact.read(),
        "mart_rows": warehouse.mart(CUSTOMER_AVG).read(),
    }
    landed = landed.withColumn("place", concat(lit("landed_"), "table_name"))
    unioned = union_with_label(datasets, label="place").unionByName(
        landed, allowMissingColumns=True
    )
    dataset_names = [*(f"landed_{table.name}" for table in source_tables), *datasets]
    count_exprs = (count_if(col("place") == name).alias(name) for name in dataset_names)
    return unioned.groupBy("customer_id").agg(
        *count_exprs, F.sum("avg_pembelian").alias("mart_total")
    )


def dormant_customer_erasure(
    spark: SparkSession,
    data_dir: str,
    dormant_days: int = 60,
    logical_date: date | None = None,
) -> DataFrame:
    """Load landing, staging and the customer mart, redact dormant customers, and return the staged customers.

    ``dormant_days`` counts back from ``logical_date``, which defaults to that of the last successful ingest.
    """
    data, warehouse = _open(spark, data_dir)
    warehouse.landing(CUSTOMERS).replace(data.customers)
    _build_customer_tables(data, warehouse)
    cutoff_date = (
        logical_date or run_log.get_last_logical_date(data.daily_runs)
    ) - dormant_days * ONE_DAY
    dormant = privacy.find_dormant_customers(
        warehouse.read(CUSTOMERS), warehouse.read(TRANSACTIONS), cutoff_date
    )
    privacy.redact_customers(warehouse, dormant)
    return warehouse.staging(CUSTOMERS).content()

"""Named queries over a folder of change-log tables.

Each function takes a ``SparkSession`` and the folder holding ``raw_suppliers``,
``raw_franchises``, ``raw_customers`` and ``raw_transactions`` and returns a lazy DataFrame. They
compute the batch definition of one full run with the fixed clock of the published data
(``DEFAULT_NOW``); the streaming update job (``sifter.streaming.update``) maintains the same
tables incrementally.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.plans import analysis, history, lineage, monitoring, reports, rule_preview, segments
from sifter.plans.entities import PAYMENT_METHODS, SPECS, UPDATE_ORDER, curate_entity as curate_with_spec
from sifter.operators.relational import materialize
from sifter.plans.retail import RetailRun
from sifter.session import ensure_utc, new_root
from sifter.sources import store

# Moment of the past view of silver sales.
AS_OF_CUT = datetime(2024, 3, 10, 0, 0, 0)


def retail_run(spark: SparkSession, folder: str, **kwargs) -> RetailRun:
    """A batch run over the change logs of ``folder`` in UTC with the published clock."""
    ensure_utc(spark)
    return RetailRun.from_folder(spark, folder, **kwargs)


# Sources and lineage


def appends_only_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Commits of the sales change log: plain appends versus upstream rewrites."""
    return lineage.appends_only(retail_run(spark, folder).raw["transactions"])


def row_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-record JSON and fingerprint of every ingested row of the four entities."""
    return lineage.row_fingerprints(retail_run(spark, folder).bronze_tables())


def redacted_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Sales raw records with card numbers cut to their last four characters."""
    return lineage.redacted_raw_records(retail_run(spark, folder).bronze("transactions"))


def country_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Every received country spelling with its canonical country and region."""
    run = retail_run(spark, folder)
    return lineage.country_canonical(run.bronze("franchises"), run.bronze("customers"))


# Checked rows, valid versions and rejects


def checked_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, normalised and rule-flagged supplier rows, one per ingested row."""
    return retail_run(spark, folder).checked("suppliers")


def checked_franchises(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, normalised shop rows with region and the supplier warning, one per ingested row."""
    return retail_run(spark, folder).checked("franchises")


def checked_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, normalised and rule-flagged customer rows, one per ingested row."""
    return retail_run(spark, folder).checked("customers")


def checked_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales rows flagged by every rule, foreign keys checked against silver shops and customers."""
    return retail_run(spark, folder).checked("transactions")


def valid_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Ingested sales rows that pass every quarantine rule, before deduplication."""
    return retail_run(spark, folder).valid("transactions")


def rejected_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected sales rows in quarantine's shape with their failed rules and raw record."""
    return retail_run(spark, folder).rejected("transactions")


def silver_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Batch definition of silver suppliers: the latest valid version of each supplier."""
    return retail_run(spark, folder).silver("suppliers")


def silver_franchises(spark: SparkSession, folder: str) -> DataFrame:
    """Batch definition of silver shops: the latest valid version of each shop."""
    return retail_run(spark, folder).silver("franchises")


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Batch definition of silver customers: the latest valid version of each customer."""
    return retail_run(spark, folder).silver("customers")


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Batch definition of silver sales: the latest valid version of each transaction."""
    return retail_run(spark, folder).silver("transactions")


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Batch definition of the quarantine table: every rejected row of the four entities."""
    return retail_run(spark, folder).quarantine


def silver_transactions_as_of(spark: SparkSession, folder: str, cut: datetime = AS_OF_CUT) -> DataFrame:
    """Silver sales as they stood at ``cut``: only what was committed by then, clock = cut."""
    return retail_run(spark, folder).as_of(cut).silver("transactions")


def curate_entity(spark: SparkSession, folder: str) -> DataFrame:
    """The generic curation job run once per entity specification, in dependency order.

    Returns the current version of every key of every entity: entity, key, fingerprint, commit.
    """
    run = retail_run(spark, folder)
    silver: dict[str, DataFrame] = {}
    out = None
    for entity in UPDATE_ORDER:
        spec = SPECS[entity]
        lookups = {name: silver[name] for name in spec.lookups}
        curated = curate_with_spec(run.bronze(entity), spec, run.now, lookups)
        silver[entity] = curated.silver
        part = curated.silver.select(
            F.lit(entity).alias("entity"), F.col(spec.key).alias("key_value"), "_row_hash", "_commit"
        )
        out = part if out is None else out.unionByName(part)
    return out


# Sales reports


def _tx_fr(run: RetailRun) -> tuple[DataFrame, DataFrame]:
    return run.silver("transactions"), run.silver("franchises")


def franchise_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, transactions, items and distinct customers per shop and sale day."""
    return reports.franchise_daily(*_tx_fr(retail_run(spark, folder)))


def franchise_performance(spark: SparkSession, folder: str) -> DataFrame:
    """League table of trading shops: totals, basket, daily average, 7-day growth, rank, band."""
    run = retail_run(spark, folder)
    daily = materialize(reports.franchise_daily(*_tx_fr(run)))
    return reports.franchise_performance(daily, run.silver("franchises"), run.silver("suppliers"))


def product_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Units, revenue and transactions per product, sale day and shop region."""
    return reports.product_daily(*_tx_fr(retail_run(spark, folder)))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Product league table: list price, units, revenue share, rank, growth and best region."""
    run = retail_run(spark, folder)
    tx = materialize(run.silver("transactions"))
    daily = materialize(reports.product_daily(tx, run.silver("franchises")))
    return reports.product_performance(daily, tx)


def payment_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and revenue per sale day, shop country, card brand and region."""
    return reports.payment_daily(*_tx_fr(retail_run(spark, folder)))


def supplier_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Shop revenue per supplier, idle suppliers kept, unknown suppliers pooled under -1."""
    run = retail_run(spark, folder)
    daily = materialize(reports.franchise_daily(*_tx_fr(run)))
    perf = reports.franchise_performance(daily, run.silver("franchises"), run.silver("suppliers"))
    return reports.supplier_performance(run.silver("suppliers"), perf)


def region_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales rolled up per shop region."""
    return analysis.region_daily(*_tx_fr(retail_run(spark, folder)))


def supplier_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue of the shops each supplier serves, unknown suppliers under -1."""
    run = retail_run(spark, folder)
    return analysis.supplier_daily(*_tx_fr(run), run.silver("suppliers"))


def payment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Card-brand mix per shop country with each brand's share of the country's revenue."""
    return analysis.payment_share(*_tx_fr(retail_run(spark, folder)))


def product_region_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's sales per region with the region's share and rank."""
    return analysis.product_region_revenue(*_tx_fr(retail_run(spark, folder)))


def franchise_rank_in_region(spark: SparkSession, folder: str) -> DataFrame:
    """Rank and revenue share of each trading shop within its region."""
    return analysis.franchise_rank_in_region(*_tx_fr(retail_run(spark, folder)))


def franchise_best_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each trading shop's best-selling product and its share of the shop's revenue."""
    return analysis.franchise_best_product(retail_run(spark, folder).silver("transactions"))


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase history and revenue rank of every curated customer, buyers or not."""
    run = retail_run(spark, folder)
    return analysis.customer_summary(run.silver("transactions"), run.silver("customers"))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty customers with sales in five segments by recency, frequency and revenue."""
    run = retail_run(spark, folder)
    summary = analysis.customer_summary(run.silver("transactions"), run.silver("customers"))
    found = segments.segment_customers(summary, run.now)
    return found.select("customer_id", "segment", "transactions", "revenue", "last_sale_ts")


def preview_rule_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each shop's sales, revenue and rank now and if cash were accepted."""
    accepted = rule_preview.accepting_payment(*PAYMENT_METHODS, "CASH")
    return rule_preview.preview_rule_change(retail_run(spark, folder), accepted)


def product_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest unit price, distinct prices, sales and revenue per product."""
    return analysis.product_price_range(retail_run(spark, folder).silver("transactions"))


def price_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each unit price a product sold at, with the first and last sale day at that price."""
    return analysis.price_change_log(retail_run(spark, folder).silver("transactions"))


def idle_franchises(spark: SparkSession, folder: str) -> DataFrame:
    """Curated shops without any valid sale."""
    return analysis.idle_franchises(*_tx_fr(retail_run(spark, folder)))


def late_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale day, the valid sales committed more than a day late and their revenue."""
    run = retail_run(spark, folder)
    return analysis.late_sales(run.silver("transactions"), run.raw["transactions"])


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale day, silver revenue against every daily report built from it."""
    run = retail_run(spark, folder)
    tx, fr = materialize(run.silver("transactions")), run.silver("franchises")
    return analysis.revenue_reconciliation(
        tx,
        fr,
        reports.franchise_daily(tx, fr),
        reports.product_daily(tx, fr),
        reports.payment_daily(tx, fr),
        analysis.region_daily(tx, fr),
    )


def customer_country_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty sales by the customer's home country and the shop's country."""
    run = retail_run(spark, folder)
    return analysis.customer_country_sales(
        run.silver("transactions"), run.silver("customers"), run.silver("franchises")
    )


def loyalty_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per trading shop, the share of sales made by identified loyalty customers."""
    return analysis.loyalty_share(retail_run(spark, folder).silver("transactions"))


def approx_franchise_daily_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Shop-day sales with an estimated distinct-customer count."""
    tx, fr = _tx_fr(retail_run(spark, folder))
    return analysis.approx_franchise_daily_customers(analysis.shop_day_sketches(tx), fr)


def approx_region_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales per region with estimated distinct customers, from stored shop-day sketches."""
    tx, fr = _tx_fr(retail_run(spark, folder))
    table = f"{new_root(spark, 'sketches')}/shop_days"
    store.write_version(analysis.shop_day_sketches(tx), table, 0)
    return analysis.approx_region_daily(store.read_version(spark, table, 0), fr)


def approx_product_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, exact sales and revenue with an estimated count of distinct customers."""
    return analysis.approx_product_reach(retail_run(spark, folder).silver("transactions"))


def basket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of basket value per trading shop."""
    return analysis.basket_quantiles(retail_run(spark, folder).silver("transactions"))


# Data-quality monitoring


def _checked(run: RetailRun) -> dict[str, DataFrame]:
    return {e: run.checked(e) for e in UPDATE_ORDER}


def rule_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Passed and failed counts of every rule of every entity, before deduplication."""
    run = retail_run(spark, folder)
    return monitoring.rule_metrics(_checked(run), run.now)


def rule_metrics_by_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Rule pass and fail counts per entity and source commit."""
    run = retail_run(spark, folder)
    return monitoring.rule_metrics(_checked(run), run.now, by_commit=True)


def dq_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per entity, rule and severity: quarantine rows and warnings on silver rows."""
    run = retail_run(spark, folder, store_checked=True)
    return monitoring.dq_rules(run.quarantine, run.silver_tables())


def dq_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts reconciled across bronze, silver and quarantine per entity."""
    run = retail_run(spark, folder, store_checked=True)
    return monitoring.dq_entities(run.bronze_tables(), run.silver_tables(), run.quarantine)


def report_expectations(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the checks attached to the reports and the action each takes."""
    run = retail_run(spark, folder, store_checked=True)
    tx, fr = materialize(run.silver("transactions")), run.silver("franchises")
    daily = materialize(reports.franchise_daily(tx, fr, gate=False))
    perf = reports.franchise_performance(daily, fr, run.silver("suppliers"), gate=False)
    entities = monitoring.dq_entities(run.bronze_tables(), run.silver_tables(), run.quarantine)
    return monitoring.report_expectations(
        [
            ("franchise_daily", daily, reports.franchise_daily_gates(), "fail"),
            ("franchise_daily", daily, reports.franchise_daily_counted(), "count"),
            ("franchise_performance", perf, reports.franchise_performance_gates(), "fail"),
            ("payment_daily", reports.payment_daily(tx, fr), reports.payment_daily_counted(), "count"),
            ("dq_entities", entities, monitoring.dq_entities_counted(), "count"),
        ]
    )


def cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed column, ingested values that failed to type and values that were blank."""
    return monitoring.cast_failures(retail_run(spark, folder).bronze_tables())


def failure_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """How often each exact list of failed rules occurs among rejected rows."""
    return monitoring.failure_combinations(retail_run(spark, folder).quarantine)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys delivered more than once: copies, versions, commits, valid copies."""
    return monitoring.duplicate_keys(retail_run(spark, folder).checked_tagged())


def quarantine_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rate per entity and appended source commit."""
    run = retail_run(spark, folder)
    return monitoring.quarantine_trend(run.bronze_tables(), run.quarantine)


def quarantine_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Per quarantined key, whether and when a valid version reached silver."""
    run = retail_run(spark, folder, store_checked=True)
    return monitoring.quarantine_resolution(run.quarantine, run.silver_tables())


def card_number_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows still carrying more than the last four card digits, per dataset."""
    run = retail_run(spark, folder)
    return monitoring.card_number_exposure(run.bronze("transactions"), run.quarantine, run.silver("transactions"))


# History of the dimensions, and planning


def stored_histories(run: RetailRun, root: str, entities: tuple[str, ...]) -> dict[str, DataFrame]:
    """Write the version history of each entity, with all its business columns, and read it back."""
    out = {}
    for entity in entities:
        found = history.versions(run.checked(entity), run.bronze(entity), run.specs[entity])
        store.write_version(found, f"{root}/{entity}", 0)
        out[entity] = store.read_version(found.sparkSession, f"{root}/{entity}", 0)
    return out


def dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid version of suppliers, shops and customers, when it held and what changed."""
    tables = stored_histories(
        retail_run(spark, folder), new_root(spark, "history"), ("suppliers", "franchises", "customers")
    )
    return history.version_list(tables)


def unapproved_supply_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier and shop, sales made while the shop's supplier was not approved."""
    run = retail_run(spark, folder)
    tables = stored_histories(run, new_root(spark, "history"), ("suppliers", "franchises"))
    return history.unapproved_supply_sales(run.silver("transactions"), tables["franchises"], tables["suppliers"])


def shop_opening_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop, the time from its first delivered sale to its own first valid record."""
    run = retail_run(spark, folder)
    return history.shop_opening_gap(run.bronze("transactions"), run.checked("franchises"), run.bronze("franchises"))


def unapplied_rewrites(spark: SparkSession, folder: str) -> DataFrame:
    """Records changed or deleted by upstream rewrites that silver still shows as before."""
    run = retail_run(spark, folder)
    parts = [history.unapplied_rewrites(run.raw[e], run.silver(e), run.specs[e]) for e in UPDATE_ORDER]
    return reduce(DataFrame.unionByName, parts)

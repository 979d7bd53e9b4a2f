"""Entity specifications and the generic curation job.

An ``EntitySpec`` is data: the typed columns, the rules of each severity, the lookups that enrich a
row and the business key. ``curate_entity`` turns delivered rows into the three results every
entity has: checked rows (typed and flagged, one per delivered row), the silver table (one
current valid row per key) and the rejects headed for quarantine.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sifter.functions import (
    EMAIL_PATTERN,
    Rule,
    canonicalize,
    clean_text,
    coordinates,
    equals,
    event_date,
    in_range,
    lookup_value,
    mask_keep_last,
    matches,
    normalize_case,
    not_null,
    one_of,
    parse_timestamp,
    references,
    safe_cast,
    time_window,
)
from sifter.operators.quality import FAILED, WARNINGS, conform, flag_rows, rejected_rows, valid_rows
from sifter.operators.relational import DEFAULT_BROADCAST_ROWS, mark_known, upsert_latest

# Closed domains of the retail rules.
PAYMENT_METHODS = ("VISA", "MASTERCARD", "AMEX")
SIZES = ("S", "M", "L", "XL", "XXL")
APPROVAL_FLAGS = ("Y", "N")
GENDERS = ("male", "female")
EARLIEST_SALE = "2020-01-01 00:00:00"

DELIVERY = ("_commit", "_source_table", "_ingested_at")
LINEAGE = ("_raw_record", "_row_hash", *DELIVERY)
SILVER_META = (WARNINGS, "_row_hash", "_commit", "_ingested_at")

# Enrichment: (rows, lookup tables by name, max rows to broadcast) -> rows with extra columns.
Enricher = Callable[[DataFrame, Mapping[str, DataFrame], int], DataFrame]


@dataclass(frozen=True)
class EntitySpec:
    """What curating one entity means. Columns are built lazily, on an active session.

    ``source`` names the entity whose delivered rows are curated, if that is another one.
    """

    name: str
    key: str
    typed: Callable[[], dict[str, Column]]
    rules: Callable[[Column], list[Rule]]
    warnings: Callable[[], list[Rule]] = list
    extra: tuple[str, ...] = ()
    enrich: Enricher | None = None
    lookups: tuple[str, ...] = ()
    redact: Callable[[], dict[str, Column]] = field(default=dict)
    partition_by: tuple[str, ...] = ()
    source: str = ""

    @property
    def delivered_as(self) -> str:
        return self.source or self.name

    @property
    def typed_names(self) -> list[str]:
        return list(self.typed().keys())

    def checked_columns(self) -> list[str]:
        return [*self.typed_names, *self.extra, *LINEAGE, FAILED, WARNINGS]

    def silver_columns(self) -> list[str]:
        return [*self.typed_names, *self.extra, *SILVER_META]

    def version_order(self) -> list[Column]:
        """Latest version first: greater commit, then greater row hash."""
        return [F.col("_commit").desc(), F.col("_row_hash").desc()]


def check_entity(
    bronze: DataFrame,
    spec: EntitySpec,
    now: Column,
    lookups: Mapping[str, DataFrame] | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Type, enrich and flag delivered rows: one checked row per bronze row, none dropped.

    ``carry`` names further columns to pass on; they must start with ``_``, like all that is not
    part of the record.
    """
    df = conform(bronze, spec.typed(), (*DELIVERY, *carry), redact=spec.redact() or None)
    if spec.enrich is not None:
        df = spec.enrich(df, lookups or {}, max_broadcast_rows)
    df = flag_rows(df, spec.rules(now), spec.warnings())
    return df.select(*spec.checked_columns(), *carry)


def valid_versions(checked: DataFrame, spec: EntitySpec) -> DataFrame:
    """Checked rows that pass every quarantine rule, in silver's shape, not deduplicated."""
    return valid_rows(checked, spec.silver_columns())


def current_rows(valid: DataFrame, spec: EntitySpec, current: DataFrame | None = None) -> DataFrame:
    """Silver: one row per key, the latest valid version (optionally upserted into ``current``)."""
    base = None if current is None else current.select(*spec.silver_columns())
    return upsert_latest(base, valid, [spec.key], spec.version_order())


def rejects(checked: DataFrame, spec: EntitySpec, quarantined_at: Column) -> DataFrame:
    """Checked rows with a failed quarantine rule, in quarantine's shape."""
    return rejected_rows(checked, spec.name, spec.key, quarantined_at)


@dataclass
class Curation:
    checked: DataFrame
    silver: DataFrame
    rejected: DataFrame


def curate_entity(
    bronze: DataFrame,
    spec: EntitySpec,
    now: Column,
    lookups: Mapping[str, DataFrame] | None = None,
    current: DataFrame | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> Curation:
    """Conform, enrich, flag, split into silver and quarantine, and upsert the latest version."""
    checked = check_entity(bronze, spec, now, lookups, max_broadcast_rows)
    silver = current_rows(valid_versions(checked, spec), spec, current)
    return Curation(checked, silver, rejects(checked, spec, now))


# The four retail entities.


def _supplier_columns() -> dict[str, Column]:
    return {
        "supplier_id": safe_cast("supplierID", "bigint"),
        "supplier_name": clean_text("name"),
        "ingredient": normalize_case("ingredient", "lower"),
        "continent": clean_text("continent"),
        "city": clean_text("city"),
        "district": clean_text("district"),
        "size": normalize_case("size", "upper"),
        "approved": normalize_case("approved", "upper"),
        "longitude": safe_cast("longitude", "double"),
        "latitude": safe_cast("latitude", "double"),
    }


def _supplier_rules(now: Column) -> list[Rule]:
    return [
        Rule("supplier_id_not_null", not_null("supplier_id")),
        Rule("supplier_name_not_null", not_null("supplier_name")),
        Rule("ingredient_not_null", not_null("ingredient")),
        Rule("approved_valid", one_of("approved", APPROVAL_FLAGS)),
        Rule("coordinates_in_range", coordinates("latitude", "longitude")),
    ]


SUPPLIERS = EntitySpec("suppliers", "supplier_id", _supplier_columns, _supplier_rules)


def _franchise_columns() -> dict[str, Column]:
    return {
        "franchise_id": safe_cast("franchiseID", "bigint"),
        "franchise_name": clean_text("name"),
        "city": clean_text("city"),
        "district": clean_text("district"),
        "zipcode": clean_text("zipcode"),
        "country": canonicalize("country"),
        "size": normalize_case("size", "upper"),
        "longitude": safe_cast("longitude", "double"),
        "latitude": safe_cast("latitude", "double"),
        "supplier_id": safe_cast("supplierID", "bigint"),
    }


def _franchise_rules(now: Column) -> list[Rule]:
    return [
        Rule("franchise_id_not_null", not_null("franchise_id")),
        Rule("franchise_name_not_null", not_null("franchise_name")),
        Rule("country_not_null", not_null("country")),
        Rule("size_valid", one_of("size", SIZES)),
        Rule("coordinates_in_range", coordinates("latitude", "longitude")),
    ]


def _franchise_warnings() -> list[Rule]:
    return [Rule("supplier_known", references("supplier_id", "_supplier_known", allow_null=False), "warning")]


def _enrich_franchise(df: DataFrame, lookups: Mapping[str, DataFrame], max_rows: int) -> DataFrame:
    df = mark_known(df, lookups["suppliers"], "supplier_id", "_supplier_known", max_broadcast_rows=max_rows)
    return df.withColumn("region", lookup_value("country"))


FRANCHISES = EntitySpec(
    "franchises",
    "franchise_id",
    _franchise_columns,
    _franchise_rules,
    _franchise_warnings,
    extra=("region",),
    enrich=_enrich_franchise,
    lookups=("suppliers",),
)


def _customer_columns() -> dict[str, Column]:
    return {
        "customer_id": safe_cast("customerID", "bigint"),
        "first_name": normalize_case("first_name", "title"),
        "last_name": normalize_case("last_name", "title"),
        "email": normalize_case("email_address", "lower"),
        "phone_number": clean_text("phone_number"),
        "city": clean_text("city"),
        "state": clean_text("state"),
        "country": canonicalize("country"),
        "continent": clean_text("continent"),
        "postal_zip_code": clean_text("postal_zip_code"),
        "gender": normalize_case("gender", "lower"),
    }


def _customer_rules(now: Column) -> list[Rule]:
    return [
        Rule("customer_id_not_null", not_null("customer_id")),
        Rule("email_valid", matches("email", EMAIL_PATTERN)),
        Rule("gender_valid", one_of("gender", GENDERS, allow_null=True)),
    ]


CUSTOMERS = EntitySpec("customers", "customer_id", _customer_columns, _customer_rules)


def _transaction_columns() -> dict[str, Column]:
    return {
        "transaction_id": safe_cast("transactionID", "bigint"),
        "customer_id": safe_cast("customerID", "bigint"),
        "franchise_id": safe_cast("franchiseID", "bigint"),
        "txn_ts": parse_timestamp("dateTime"),
        "product": clean_text("product"),
        "quantity": safe_cast("quantity", "int"),
        "unit_price": safe_cast("unitPrice", "decimal(10,2)"),
        "total_price": safe_cast("totalPrice", "decimal(12,2)"),
        "payment_method": normalize_case("paymentMethod", "upper"),
        "card_last4": mask_keep_last("cardNumber", 4),
    }


def _transaction_rules(now: Column) -> list[Rule]:
    return [
        Rule("transaction_id_not_null", not_null("transaction_id")),
        Rule("franchise_id_not_null", not_null("franchise_id")),
        Rule("franchise_known", references("franchise_id", "_franchise_known")),
        Rule("customer_known", references("customer_id", "_customer_known")),
        Rule("product_not_null", not_null("product")),
        Rule("quantity_in_range", in_range("quantity", 1, 100)),
        Rule("unit_price_positive", in_range("unit_price", low=0, strict=True)),
        Rule("total_price_matches", equals(F.col("total_price"), F.col("quantity") * F.col("unit_price"))),
        Rule("txn_ts_in_range", time_window("txn_ts", EARLIEST_SALE, now, 1)),
        Rule("payment_method_valid", one_of("payment_method", PAYMENT_METHODS)),
    ]


def _enrich_transaction(df: DataFrame, lookups: Mapping[str, DataFrame], max_rows: int) -> DataFrame:
    df = mark_known(df, lookups["franchises"], "franchise_id", "_franchise_known", max_broadcast_rows=max_rows)
    df = mark_known(df, lookups["customers"], "customer_id", "_customer_known", max_broadcast_rows=max_rows)
    return df.withColumn("txn_date", event_date("txn_ts"))


TRANSACTIONS = EntitySpec(
    "transactions",
    "transaction_id",
    _transaction_columns,
    _transaction_rules,
    extra=("txn_date",),
    enrich=_enrich_transaction,
    lookups=("franchises", "customers"),
    # Stored silver sales are laid out by sale day, so reads of some days prune the rest.
    partition_by=("txn_date",),
)


def _product_columns() -> dict[str, Column]:
    return {"product": clean_text("product"), "unit_price": safe_cast("unitPrice", "decimal(10,2)")}


def _product_rules(now: Column) -> list[Rule]:
    return [
        Rule("product_not_null", not_null("product")),
        Rule("unit_price_positive", in_range("unit_price", low=0, strict=True)),
    ]


# The price list, taken from the sales. An update curates it only when asked to.
PRODUCTS = EntitySpec("products", "product", _product_columns, _product_rules, source="transactions")


def redact_card_numbers() -> dict[str, Column]:
    """Cut the card number to its last four characters before the raw record is made."""
    return {"cardNumber": mask_keep_last("cardNumber", 4)}


SPECS = {s.name: s for s in (SUPPLIERS, FRANCHISES, CUSTOMERS, TRANSACTIONS)}

# Dimensions first: each entity is checked against the silver tables of those it references.
UPDATE_ORDER = ("suppliers", "franchises", "customers", "transactions")


def with_redaction(spec: EntitySpec, redact: Callable[[], dict[str, Column]]) -> EntitySpec:
    """The same entity with columns masked before its raw record and fingerprint are made."""
    return replace(spec, redact=redact)


def rule_names(spec: EntitySpec, now: Column) -> Sequence[str]:
    return [r.name for r in spec.rules(now)] + [r.name for r in spec.warnings()]

"""Small hand-built change-log rows for unit tests (all values made up for the tests)."""

from __future__ import annotations

from datetime import datetime

from sifter.sources.changelog import RAW_SCHEMAS

T0 = datetime(2024, 3, 1, 12, 0, 0)


def raw(spark, entity: str, rows: list[dict]):
    """A change-log DataFrame of ``entity`` from partial rows; commits default to 1, inserts."""
    schema = RAW_SCHEMAS[entity]
    full = []
    for r in rows:
        row = {f.name: None for f in schema.fields}
        row.update({"_commit": 1, "_committed_at": T0, "_change_type": "insert"})
        row.update(r)
        full.append(tuple(row[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def supplier(sid="101", **kw) -> dict:
    row = {"supplierID": sid, "name": "Mill", "ingredient": "flour", "continent": "Europe", "city": "C",
           "district": "D", "size": "S", "approved": "Y", "longitude": "10.0", "latitude": "20.0"}
    row.update(kw)
    return row


def franchise(fid="3000000001", **kw) -> dict:
    row = {"franchiseID": fid, "name": "Shop", "city": "C", "district": "D", "zipcode": "01234",
           "country": "USA", "size": "M", "longitude": "10.0", "latitude": "20.0", "supplierID": "101"}
    row.update(kw)
    return row


def customer(cid="5000000001", **kw) -> dict:
    row = {"customerID": cid, "first_name": "ann", "last_name": "lee", "email_address": "ann@example.com",
           "phone_number": "555", "address": "1 Road", "city": "C", "state": "S", "country": "uk",
           "continent": "Europe", "postal_zip_code": "01", "gender": "female"}
    row.update(kw)
    return row


def sale(tid="7000000000001", **kw) -> dict:
    row = {"transactionID": tid, "customerID": "5000000001", "franchiseID": "3000000001",
           "dateTime": "2024-03-01 10:00:00", "product": "Bun", "quantity": "2", "unitPrice": "2.50",
           "totalPrice": "5.00", "paymentMethod": "visa", "cardNumber": "9999000011112222"}
    row.update(kw)
    return row


def tables(spark, suppliers=None, franchises=None, customers=None, transactions=None) -> dict:
    return {
        "suppliers": raw(spark, "suppliers", suppliers if suppliers is not None else [supplier()]),
        "franchises": raw(spark, "franchises", franchises if franchises is not None else [franchise()]),
        "customers": raw(spark, "customers", customers if customers is not None else [customer()]),
        "transactions": raw(spark, "transactions", transactions if transactions is not None else [sale()]),
    }

"""Warehouse integrity checks: required columns, unique keys, foreign keys,
history defects and cross-layer totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.locale import parse_decimal
from strata.operators.checks import duplicate_keys, null_counts, orphan_keys

# Source columns that feed a required (NOT NULL) snowflake column.
REQUIRED_SOURCE_COLUMNS = {
    "products": ["manufacturer_name", "brand_code", "brand_name", "group_name", "line_name", "product_code",
                 "product_name"],
    "counterparties": ["city_name", "region", "manager_name"],
    "stores": ["store_code", "store_name"],
    "transactions": ["date_text", "order_code", "order_number", "supplier_name", "deal_type_name",
                     "delivery_type_name", "transaction_name"],
}

# Required (NOT NULL) columns of the built snowflake tables.
REQUIRED_TABLE_COLUMNS = {
    "manufacturer": ["manufacturer_id", "manufacturer_name"],
    "brand": ["brand_id", "brand_code", "brand_name", "manufacturer_id"],
    "product_group": ["group_id", "group_name", "brand_id"],
    "product_line": ["line_id", "line_name", "group_id"],
    "product": ["product_id", "product_code", "product_name", "line_id"],
    "city": ["city_id", "city_name", "region"],
    "counterparty": ["counterparty_id", "counterparty_name"],
    "store": ["store_id", "store_name"],
    "contract": ["contract_id", "contract_name", "store_id"],
    "supplier": ["supplier_id", "supplier_name"],
    "branch": ["branch_id", "branch_name"],
    "manager": ["manager_id", "manager_name", "counterparty_id", "branch_id"],
    "deal_type": ["deal_type_id", "deal_type_name"],
    "delivery_type": ["delivery_type_id", "delivery_type_name"],
    "transaction_type": ["transaction_type_id", "transaction_name"],
    "orders": ["order_id", "order_code", "order_number"],
    "transaction": ["transaction_id", "product_id", "store_id", "supplier_id", "manager_id", "deal_type_id",
                    "delivery_type_id", "order_id", "transaction_type_id", "date"],
}

# Unique keys of the snowflake: every id, the natural keys and the fact grain.
UNIQUE_KEYS = [
    ("manufacturer", ["manufacturer_id"]), ("manufacturer", ["manufacturer_name"]),
    ("brand", ["brand_id"]), ("brand", ["brand_code"]),
    ("product_group", ["group_id"]), ("product_group", ["group_name", "brand_id"]),
    ("product_line", ["line_id"]), ("product_line", ["line_name", "group_id"]),
    ("product", ["product_id"]), ("product", ["product_code"]),
    ("city", ["city_id"]), ("city", ["city_name", "region"]),
    ("counterparty", ["counterparty_id"]),
    ("store", ["store_id"]),
    ("contract", ["contract_id"]), ("contract", ["contract_name", "store_id"]),
    ("supplier", ["supplier_id"]), ("supplier", ["supplier_name"]),
    ("branch", ["branch_id"]), ("branch", ["branch_name"]),
    ("manager", ["manager_id"]), ("manager", ["manager_name", "counterparty_id", "branch_id"]),
    ("deal_type", ["deal_type_id"]), ("deal_type", ["deal_type_name"]),
    ("delivery_type", ["delivery_type_id"]), ("delivery_type", ["delivery_type_name"]),
    ("transaction_type", ["transaction_type_id"]), ("transaction_type", ["transaction_name"]),
    ("orders", ["order_id"]),
    ("transaction", ["transaction_id"]), ("transaction", ["order_id", "product_id", "store_id", "date"]),
]

# Foreign keys: (child, column, parent, parent id).
FOREIGN_KEYS = [
    ("brand", "manufacturer_id", "manufacturer", "manufacturer_id"),
    ("product_group", "brand_id", "brand", "brand_id"),
    ("product_line", "group_id", "product_group", "group_id"),
    ("product", "line_id", "product_line", "line_id"),
    ("counterparty", "city_id", "city", "city_id"),
    ("contract", "store_id", "store", "store_id"),
    ("manager", "counterparty_id", "counterparty", "counterparty_id"),
    ("manager", "branch_id", "branch", "branch_id"),
    ("transaction", "product_id", "product", "product_id"),
    ("transaction", "store_id", "store", "store_id"),
    ("transaction", "supplier_id", "supplier", "supplier_id"),
    ("transaction", "manager_id", "manager", "manager_id"),
    ("transaction", "deal_type_id", "deal_type", "deal_type_id"),
    ("transaction", "delivery_type_id", "delivery_type", "delivery_type_id"),
    ("transaction", "order_id", "orders", "order_id"),
    ("transaction", "transaction_type_id", "transaction_type", "transaction_type_id"),
]

# Contracts are loaded without checking their store; those orphans are reported, not fatal.
TOLERATED_ORPHANS = {("contract", "store_id")}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null_violations(current: dict[str, DataFrame]) -> DataFrame:
    return _union([null_counts(current[e], e, cols) for e, cols in REQUIRED_SOURCE_COLUMNS.items()])


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_keys(tables[t], t, keys) for t, keys in UNIQUE_KEYS])


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([orphan_keys(tables[c], c, fk, tables[p], p, pk) for c, fk, p, pk in FOREIGN_KEYS])


def snowflake_checks(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The violations in built tables, by kind."""
    return {
        "not_null": _union([null_counts(tables[t], t, cols) for t, cols in REQUIRED_TABLE_COLUMNS.items()]),
        "unique": unique_violations(tables),
        "foreign_keys": foreign_key_violations(tables),
    }


def fatal_violations(checks: dict[str, DataFrame]) -> dict[str, int]:
    """How many violations of each kind forbid publishing (empty dict when clean)."""
    tolerated = reduce(
        lambda a, b: a | b, [(F.col("child_table") == c) & (F.col("fk_column") == f) for c, f in TOLERATED_ORPHANS]
    )
    checks = {**checks, "foreign_keys": checks["foreign_keys"].where(~tolerated)}
    return {k: n for k, df in checks.items() if (n := df.count())}


def revenue_total(df: DataFrame, column: str = "revenue_with_vat", parsed: bool = False) -> F.Column:
    value = F.col(column) if parsed else parse_decimal(column)
    return F.sum(value).cast("decimal(38,4)")

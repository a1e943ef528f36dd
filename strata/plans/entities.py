"""The five retail entities: where they come from and how they are keyed.

Each extract table holds several full snapshots of one entity (one per
``load_ts``), with ``file_name`` and ``row_no`` locating every row in its
source workbook. The business key identifies an entity row across snapshots;
the remaining columns are compared to detect changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.history import HistorySpec

SOURCE_COLUMNS = ["file_name", "row_no", "load_ts"]


@dataclass(frozen=True)
class Entity:
    name: str
    table: str
    keys: list[str]
    columns: list[str]
    types: dict[str, str]

    @property
    def spec(self) -> HistorySpec:
        return HistorySpec(keys=list(self.keys), columns=list(self.columns))

    @property
    def schema_ddl(self) -> str:
        """Declared schema of the extract: source columns, then entity columns."""
        parts = ["file_name string", "row_no int", "load_ts timestamp_ntz"]
        parts += [f"{c} {self.types.get(c, 'string')}" for c in self.columns]
        return ", ".join(parts)


def _entity(name, table, keys, columns, ints=(), bigints=()):
    types = {c: "int" for c in ints} | {c: "bigint" for c in bigints}
    return Entity(name, table, list(keys), list(columns), types)


PRODUCTS = _entity(
    "products",
    "product_extract",
    ["product_code"],
    ["product_code", "product_name", "brand_code", "brand_name", "group_name", "line_name", "manufacturer_name"],
)

TRANSACTIONS = _entity(
    "transactions",
    "txn_extract",
    ["order_code", "product_code", "store_name", "date_text"],
    [
        "supplier_code", "year_month", "line_number", "date_text", "store_name", "product_code",
        "manager_name", "sales_document", "order_number", "order_code", "transaction_name",
        "revenue_without_vat", "planned_revenue", "quantity_sold", "planned_quantity", "cost_price",
        "order_document", "vat", "revenue_with_vat", "discount_amount", "gross_profit",
        "planned_gross_profit", "quantity_ordered", "amount_ordered", "deal_type_name",
        "delivery_type_name", "supplier_name",
    ],
    ints=("line_number", "quantity_sold", "quantity_ordered"),
    bigints=("order_number", "order_code"),
)

STORES = _entity(
    "stores",
    "store_extract",
    ["contract_name"],
    ["contract_name", "store_code", "store_name", "address"],
    bigints=("store_code",),
)

COUNTERPARTIES = _entity(
    "counterparties",
    "counterparty_extract",
    ["counterparty_code", "counterparty_name", "manager_name", "city_name", "region", "full_address", "branch_name"],
    [
        "counterparty_code", "counterparty_name", "manager_name", "city_name", "city_alt", "region",
        "full_address", "branch_name", "latitude", "longitude",
    ],
    bigints=("counterparty_code",),
)

CONTRACTS = _entity(
    "contracts",
    "contract_extract",
    ["store_code", "contract_name"],
    ["store_code", "contract_name"],
    bigints=("store_code",),
)

ENTITIES: dict[str, Entity] = {e.name: e for e in (PRODUCTS, TRANSACTIONS, STORES, COUNTERPARTIES, CONTRACTS)}

# Legacy type 2 history of products written before the first extract.
PRODUCT_HISTORY_TABLE = "product_history"
PRODUCT_HISTORY_DDL = (
    "surrogate_key bigint, product_code string, product_name string, brand_code string, "
    "brand_name string, group_name string, line_name string, manufacturer_name string, "
    "effective_from timestamp_ntz, effective_to timestamp_ntz, is_current boolean"
)

# The transaction measures loaded into the fact, in fact column order.
MEASURES = [
    "cost_price", "revenue_without_vat", "revenue_with_vat", "discount_amount", "gross_profit",
    "planned_gross_profit", "quantity_sold", "planned_quantity", "planned_revenue", "quantity_ordered",
    "amount_ordered",
]


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_extract(spark: SparkSession, source_dir: str, entity: Entity) -> DataFrame:
    """An extract table in its declared schema and column order."""
    df = spark.read.parquet(table_path(source_dir, entity.table))
    types = dict(x.split(" ", 1) for x in entity.schema_ddl.split(", "))
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])


def read_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(source_dir, PRODUCT_HISTORY_TABLE))
    types = dict(x.split(" ", 1) for x in PRODUCT_HISTORY_DDL.split(", "))
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])


# Column headers of the source workbooks and the English names they land in.
SOURCE_HEADERS = {
    "products": {
        "Бренд": "brand_name",
        "ГруппаТовара": "group_name",
        "КодБренда": "brand_code",
        "КодТовара": "product_code",
        "ЛинейкаТовара": "line_name",
        "Производитель": "manufacturer_name",
        "Товар": "product_name",
    },
    "transactions": {
        "КодПоставщика": "supplier_code",
        "%ГодМесяц": "year_month",
        "№строки": "line_number",
        "Дата": "date_text",
        "ТорговаяТочка": "store_name",
        "КодТовара": "product_code",
        "Менеджер": "manager_name",
        "ДокументРеализации": "sales_document",
        "№заказа": "order_number",
        "КодЗаказа": "order_code",
        "ТипТранзакции": "transaction_name",
        "ВыручкабезНДС": "revenue_without_vat",
        "НовыйПланВыручка": "planned_revenue",
        "ОбъемПродажвКоличестве": "quantity_sold",
        "НовыйПланКоличество": "planned_quantity",
        "Себестоимость": "cost_price",
        "ДокументЗаказа": "order_document",
        "НДС": "vat",
        "ВыручкасНДС": "revenue_with_vat",
        "СуммаСкидки": "discount_amount",
        "ВаловыйДоход": "gross_profit",
        "ПланВаловыйДоход": "planned_gross_profit",
        "ЗаказаноШт": "quantity_ordered",
        "ЗаказаноРуб": "amount_ordered",
        "ТипСделки": "deal_type_name",
        "ТипДоставки": "delivery_type_name",
        "Поставщик": "supplier_name",
    },
    "stores": {
        "АдресДоставки": "address",
        "ДоговорКонтрагента": "contract_name",
        "КодТорговойТочки": "store_code",
        "ТорговаяТочка": "store_name",
    },
    "counterparties": {
        "City": "city_alt",
        "АдресТТ": "full_address",
        "Город": "city_name",
        "Долгота": "longitude",
        "КодКонтрагента": "counterparty_code",
        "Контрагент": "counterparty_name",
        "Менеджер": "manager_name",
        "Область": "region",
        "Филиал": "branch_name",
        "Широта": "latitude",
    },
    "contracts": {
        "КодТорговойТочки": "store_code",
        "ДоговорКонтрагента": "contract_name",
    },
}


def staging_schema(entity: Entity) -> str:
    """Declared schema of a workbook load: source position, then entity columns."""
    return ", ".join(["file_name string", "row_no int"] + [f"{c} {entity.types.get(c, 'string')}" for c in entity.columns])

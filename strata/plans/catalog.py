"""What the tables and columns of the warehouse mean, stored with the tables.

Column comments are part of a table's schema and table comments part of its
reference, so they are written and published together with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.operators.history import CURRENT, FROM, TO

ENTITY_NAMES = {
    "products": "Товары",
    "transactions": "Транзакции",
    "stores": "Торговые точки",
    "counterparties": "Контрагенты",
    "contracts": "Договоры",
}

SNOWFLAKE_COMMENTS = {
    "manufacturer": "Производители",
    "brand": "Бренды",
    "product_group": "Группы товаров по брендам",
    "product_line": "Линейки товаров по группам",
    "product_line_strict": "Линейки товаров в группах своего бренда",
    "product": "Товары с местом в иерархии",
    "city": "Города и регионы",
    "counterparty": "Контрагенты с координатами",
    "store": "Торговые точки",
    "contract": "Договоры торговых точек",
    "supplier": "Поставщики",
    "branch": "Филиалы",
    "manager": "Менеджеры по контрагентам и филиалам",
    "deal_type": "Типы сделок",
    "delivery_type": "Способы доставки",
    "transaction_type": "Виды транзакций",
    "orders": "Заказы",
    "transaction": "Факты продаж: одна строка на заказ, товар, торговую точку и дату",
}

COLUMN_COMMENTS = {
    FROM: "Начало действия версии записи",
    TO: "Конец действия версии записи",
    CURRENT: "Флаг актуальности записи (TRUE - актуальная)",
}


def staging_comment(entity: str) -> str:
    return f"{ENTITY_NAMES.get(entity, entity)}: проверенная копия последней выгрузки"


def history_comment(entity: str) -> str:
    return f"{ENTITY_NAMES.get(entity, entity)} с историчностью SCD2"


def with_comments(df: DataFrame) -> DataFrame:
    """Attach the known column comments to the schema, where Parquet files keep them."""
    for name in COLUMN_COMMENTS.keys() & set(df.columns):
        df = df.withMetadata(name, {"comment": COLUMN_COMMENTS[name]})
    return df

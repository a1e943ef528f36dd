"""The snowflake: sixteen dimensions and the transaction fact.

Built from the current (open) history rows in six dependency levels; each
dimension is written once and read back by the levels that need its ids, so
no dimension is recomputed inside a later plan. Lookups are exact,
case-sensitive equi-joins. Lookups by a non-unique attribute (store name,
manager name, order code) first reduce the dimension to the smallest id per
value, so the fact never fans out. Wide inputs are reduced to their distinct
key combinations before they are joined to dimensions.

Ids are dense and ordered by each table's natural key, so the same inputs
always give the same rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.locale import date_fails, decimal_fails, parse_coordinate, parse_day_first_date, parse_decimal
from strata.functions.text import all_true
from strata.operators.dedup import pick_per_key
from strata.operators.history import FROM, SK
from strata.operators.modelling import distinct_dimension, distinct_members, key_lookup, smallest_id_per, with_ids
from strata.plans.catalog import SNOWFLAKE_COMMENTS
from strata.plans.entities import MEASURES

# Fact grain and the order used to keep one row per grain.
FACT_GRAIN = ["order_id", "product_id", "store_id", "date"]

INTEGER_MEASURES = {"quantity_sold", "quantity_ordered"}

# Snowflake tables in build order; the name is the table name without prefix.
DIMENSIONS = [
    "manufacturer", "city", "store", "supplier", "branch", "deal_type", "delivery_type",
    "transaction_type", "orders", "brand", "counterparty", "contract", "product_group", "manager",
    "product_line", "product",
]
TABLES = [*DIMENSIONS, "transaction"]
# Tables that other tables are not looked up in.
OUTCOMES = {"transaction", "transaction_rejects", "product_rejects"}


# -- product hierarchy --------------------------------------------------------
def dim_manufacturer(products: DataFrame) -> DataFrame:
    return distinct_dimension(products, ["manufacturer_name"], "manufacturer_id")


def dim_brand(products: DataFrame, manufacturer: DataFrame) -> DataFrame:
    """One row per brand code: the smallest brand name, and the manufacturer of
    the row carrying that name (largest surrogate key on ties)."""
    rows = (
        products.where(F.col("brand_code").isNotNull() & F.col("brand_name").isNotNull())
        .join(manufacturer, "manufacturer_name")
        .select("brand_code", "brand_name", "manufacturer_id", SK)
    )
    best = pick_per_key(rows, ["brand_code"], [F.col("brand_name"), -F.col(SK)], largest=False)
    return with_ids(best.select("brand_code", "brand_name", "manufacturer_id"), "brand_id", ["brand_code"])


def dim_product_group(products: DataFrame, brand: DataFrame) -> DataFrame:
    """Distinct (group, brand) pairs; the brand is found by its *name*."""
    pairs = distinct_members(products, ["group_name", "brand_name"])
    members = pairs.join(brand.select("brand_name", "brand_id"), "brand_name").select("group_name", "brand_id").distinct()
    return with_ids(members, "group_id", ["group_name", "brand_id"])


def dim_product_line(products: DataFrame, product_group: DataFrame) -> DataFrame:
    """Distinct (line, group) pairs, each line attached to every group that
    carries the product's group name, whatever its brand."""
    pairs = distinct_members(products, ["line_name", "group_name"])
    members = (
        pairs.join(product_group.select("group_name", "group_id"), "group_name")
        .select("line_name", "group_id")
        .distinct()
    )
    return with_ids(members, "line_id", ["line_name", "group_id"])


def _resolve_brand_and_group(products: DataFrame, brand: DataFrame, product_group: DataFrame) -> DataFrame:
    return (
        products.join(brand.select("brand_code", "brand_id"), "brand_code")
        .join(product_group.select("group_name", "brand_id", "group_id"), ["group_name", "brand_id"])
    )


def dim_product_line_strict(products: DataFrame, brand: DataFrame, product_group: DataFrame) -> DataFrame:
    """Product lines attached only to the group of the product's own brand."""
    pairs = distinct_members(products, ["line_name", "group_name", "brand_code"])
    members = _resolve_brand_and_group(pairs, brand, product_group).select("line_name", "group_id").distinct()
    return with_ids(members, "line_id", ["line_name", "group_id"])


def dim_product(products: DataFrame, brand: DataFrame, product_group: DataFrame, product_line: DataFrame) -> DataFrame:
    """One row per product code resolved through brand code, group and line:
    the smallest product name wins, ties by the largest surrogate key."""
    resolved = _resolve_brand_and_group(
        products.where(F.col("product_code").isNotNull() & F.col("product_name").isNotNull()),
        brand,
        product_group,
    ).join(product_line.select("line_name", "group_id", "line_id"), ["line_name", "group_id"])
    rows = resolved.select("product_code", "product_name", "line_id", SK)
    best = pick_per_key(rows, ["product_code"], [F.col("product_name"), -F.col(SK)], largest=False)
    return with_ids(best.select("product_code", "product_name", "line_id"), "product_id", ["product_code"])


def product_hierarchy_rejects(
    products: DataFrame, brand: DataFrame, product_group: DataFrame, product_line: DataFrame
) -> DataFrame:
    """Current products that cannot be placed in the hierarchy, with the first reason."""
    b = brand.select("brand_code", "brand_id")
    g = product_group.select("group_name", F.col("brand_id").alias("g_brand_id"), "group_id")
    ln = product_line.select("line_name", F.col("group_id").alias("l_group_id"), "line_id")
    joined = (
        products.join(b, "brand_code", "left")
        .join(g, (products["group_name"] == g["group_name"]) & (F.col("brand_id") == F.col("g_brand_id")), "left")
        .join(ln, (products["line_name"] == ln["line_name"]) & (F.col("group_id") == F.col("l_group_id")), "left")
    )
    reason = (
        F.when(products["product_code"].isNull(), F.lit("null_code"))
        .when(F.col("brand_id").isNull(), F.lit("unknown_brand"))
        .when(F.col("group_id").isNull(), F.lit("unknown_group"))
        .when(F.col("line_id").isNull(), F.lit("unknown_line"))
    )
    return joined.select(products["product_code"], reason.alias("reason")).where(F.col("reason").isNotNull())


# -- customers and stores -----------------------------------------------------
def dim_city(counterparties: DataFrame) -> DataFrame:
    return distinct_dimension(counterparties, ["city_name", "region"], "city_id")


def dim_counterparty(counterparties: DataFrame, city: DataFrame) -> DataFrame:
    """Latest current row per counterparty code, its city if known, parsed coordinates."""
    rows = counterparties.where(F.col("counterparty_code").isNotNull() & F.col("counterparty_name").isNotNull())
    latest = pick_per_key(
        rows.select("counterparty_code", "counterparty_name", "city_name", "region", "latitude", "longitude",
                    "full_address", FROM, SK),
        ["counterparty_code"],
        [F.col(FROM), F.col(SK)],
    )
    with_city = latest.join(city, ["city_name", "region"], "left")
    return with_city.select(
        F.col("counterparty_code").cast("bigint").alias("counterparty_id"),
        "counterparty_name",
        "city_id",
        parse_coordinate("latitude").alias("latitude"),
        parse_coordinate("longitude").alias("longitude"),
        "full_address",
    )


def dim_store(stores: DataFrame) -> DataFrame:
    """Latest current row per store code; the code is the id."""
    latest = pick_per_key(
        stores.where(F.col("store_code").isNotNull()).select("store_code", "store_name", "address", FROM, SK),
        ["store_code"],
        [F.col(FROM), F.col(SK)],
    )
    return latest.where(F.col("store_name").isNotNull()).select(
        F.col("store_code").cast("bigint").alias("store_id"), "store_name", "address"
    )


def dim_contract(contracts: DataFrame) -> DataFrame:
    """Distinct contract and store pairs; the store is not checked here."""
    members = distinct_members(contracts, ["contract_name", "store_code"]).select(
        "contract_name", F.col("store_code").cast("bigint").alias("store_id")
    )
    return with_ids(members, "contract_id", ["contract_name", "store_id"])


def dim_branch(counterparty_versions: DataFrame) -> DataFrame:
    """Branches from every counterparty version, open or closed; the empty
    string is skipped, a name of spaces is kept."""
    rows = counterparty_versions.where(F.col("branch_name") != F.lit(""))
    return distinct_dimension(rows, ["branch_name"], "branch_id")


def dim_manager(counterparties: DataFrame, counterparty: DataFrame, branch: DataFrame) -> DataFrame:
    triples = distinct_members(counterparties, ["manager_name", "counterparty_code", "branch_name"])
    members = (
        triples.join(counterparty.select("counterparty_id"), F.col("counterparty_code") == F.col("counterparty_id"))
        .join(branch, "branch_name")
        .select("manager_name", "counterparty_id", "branch_id")
        .distinct()
    )
    return with_ids(members, "manager_id", ["manager_name", "counterparty_id", "branch_id"])


# -- transaction attributes ---------------------------------------------------
def dim_supplier(transactions: DataFrame) -> DataFrame:
    return distinct_dimension(transactions, ["supplier_name"], "supplier_id")


def dim_deal_type(transactions: DataFrame) -> DataFrame:
    return distinct_dimension(transactions, ["deal_type_name"], "deal_type_id")


def dim_delivery_type(transactions: DataFrame) -> DataFrame:
    return distinct_dimension(transactions, ["delivery_type_name"], "delivery_type_id")


def dim_transaction_type(transactions: DataFrame) -> DataFrame:
    return distinct_dimension(transactions, ["transaction_name"], "transaction_type_id")


def dim_orders(transactions: DataFrame) -> DataFrame:
    members = distinct_members(transactions, ["order_code", "order_number"]).select(
        F.col("order_code").cast("bigint").alias("order_code"),
        F.col("order_number").cast("bigint").alias("order_number"),
    )
    return with_ids(members, "order_id", ["order_code", "order_number"])


# -- the fact -----------------------------------------------------------------
def parsed_measures() -> list:
    out = []
    for m in MEASURES:
        if m in INTEGER_MEASURES:
            out.append(F.col(m).cast("decimal(18,4)").alias(m))
        else:
            out.append(parse_decimal(m).alias(m))
    return out


def any_measure_fails():
    checks = [decimal_fails(m) for m in MEASURES if m not in INTEGER_MEASURES]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


FACT_LOOKUPS = [
    # (reason, transaction column, dimension table, dimension column, id)
    ("unknown_product", "product_code", "product", "product_code", "product_id"),
    ("unknown_store", "store_name", "store", "store_name", "store_id"),
    ("unknown_supplier", "supplier_name", "supplier", "supplier_name", "supplier_id"),
    ("unknown_manager", "manager_name", "manager", "manager_name", "manager_id"),
    ("unknown_deal_type", "deal_type_name", "deal_type", "deal_type_name", "deal_type_id"),
    ("unknown_delivery_type", "delivery_type_name", "delivery_type", "delivery_type_name", "delivery_type_id"),
    ("unknown_order", "order_code", "orders", "order_code", "order_id"),
    ("unknown_transaction_type", "transaction_name", "transaction_type", "transaction_name", "transaction_type_id"),
]


# Dimensions of few members come first: large ones are found by a shuffle, where short ids are
# lighter than names. Orders come last, because the fact grain uses that shuffle again.
LOOKUP_ORDER = ["supplier", "deal_type", "delivery_type", "transaction_type", "manager", "store", "product", "orders"]


def resolve_transactions(transactions: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every current transaction with its eight ids, parsed date and measures,
    the first reason it cannot enter the fact (or NULL), and its rank within
    the fact grain (1 = kept)."""
    t = transactions.select(
        SK,
        "date_text",
        F.col("revenue_with_vat").alias("revenue_text"),
        *[col for _, col, *_ in FACT_LOOKUPS],
        parse_day_first_date("date_text").alias("date"),
        *parsed_measures(),
        (F.col("date_text").isNull() | date_fails("date_text")).alias("__bad_date"),
        any_measure_fails().alias("__bad_measure"),
    )
    for _, col, table, dim_col, id_col in sorted(FACT_LOOKUPS, key=lambda lookup: LOOKUP_ORDER.index(lookup[2])):
        t = key_lookup(t, dims[table], col, dim_col, id_col)
    reason = None
    for why, _, _, _, id_col in FACT_LOOKUPS:
        cond = F.col(id_col).isNull()
        reason = F.when(cond, F.lit(why)) if reason is None else reason.when(cond, F.lit(why))
    reason = reason.when(F.col("__bad_date"), F.lit("bad_date")).when(F.col("__bad_measure"), F.lit("bad_measure"))
    resolved = t.select(
        SK,
        "order_code",
        "product_code",
        "store_name",
        "date_text",
        "revenue_text",
        *[id_col for *_, id_col in FACT_LOOKUPS],
        "date",
        *MEASURES,
        reason.alias("reason"),
    )
    # Only valid rows compete for a grain; each rejected row stands alone, so
    # rejects neither displace a valid row nor pile up under missing ids.
    alone = F.when(F.col("reason").isNotNull(), F.col(SK))
    # The order code says no more than the order id, but rows that met their order in a shuffle already lie by it.
    grain = Window.partitionBy(alone, "order_code", *FACT_GRAIN).orderBy(F.col("date_text").asc(), F.col(SK).desc())
    rank = F.when(F.col("reason").isNull(), F.row_number().over(grain))
    return resolved.withColumn("grain_rank", rank)


FACT_COLUMNS = [
    "transaction_id", "product_id", "store_id", "supplier_id", "manager_id", "deal_type_id",
    "delivery_type_id", "order_id", "transaction_type_id", "date", *MEASURES,
]


def fact_and_rejects(resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split resolved transactions into fact rows (identified by the surrogate
    key of their history version, plus a ``month`` partition column) and reject rows."""
    kept = resolved.where(F.col("grain_rank") == 1)
    fact = kept.select(F.col(SK).alias("transaction_id"), *FACT_COLUMNS[1:], F.trunc("date", "month").alias("month"))
    rejects = resolved.where(F.col("reason").isNotNull() | (F.col("grain_rank") > 1)).select(
        "order_code",
        "product_code",
        "store_name",
        "date_text",
        F.coalesce(F.col("reason"), F.lit("duplicate_grain")).alias("reason"),
        F.col("revenue_text").alias("revenue_with_vat"),
    )
    return fact, rejects


class CurrentView:
    """The history as of one merged load: ``back=0`` is the latest load,
    ``back=1`` the one before, and so on."""

    def __init__(self, wh, back: int = 0):
        self.wh = wh
        self.back = back

    def label(self) -> str:
        """Names the history versions that this view shows."""
        return "-".join(str(self._state(name).version) for name in self.wh.entities())

    def _state(self, name: str):
        if not self.back:
            return self.wh.final_state(name)
        states = self.wh.history_states(name)
        return states[max(0, len(states) - 1 - self.back)]

    def current(self, name: str) -> DataFrame:
        from strata.operators.history import CURRENT
        from strata.plans.history import history_output

        hist = self.wh.history(name)
        return history_output(hist.open_rows(self._state(name)).where(F.col(CURRENT)), hist.entity)

    def versions(self, name: str) -> DataFrame:
        from strata.plans.history import history_output

        hist = self.wh.history(name)
        return history_output(hist.versions(self._state(name)), hist.entity)

    def changes(self, name: str) -> DataFrame:
        """Versions that the last load of this view opened or closed."""
        from strata.plans.history import history_output

        hist = self.wh.history(name)
        return history_output(hist.changes(self._state(name)), hist.entity)


# How each table is refreshed in place: (mode, natural key, generated id or None).
REFRESH_RULES = {
    "manufacturer": ("insert", ["manufacturer_name"], "manufacturer_id"),
    "city": ("insert", ["city_name", "region"], "city_id"),
    "store": ("upsert", ["store_id"], None),
    "supplier": ("insert", ["supplier_name"], "supplier_id"),
    "branch": ("insert", ["branch_name"], "branch_id"),
    "deal_type": ("insert", ["deal_type_name"], "deal_type_id"),
    "delivery_type": ("insert", ["delivery_type_name"], "delivery_type_id"),
    "transaction_type": ("insert", ["transaction_name"], "transaction_type_id"),
    "orders": ("insert", ["order_code", "order_number"], "order_id"),
    "brand": ("upsert", ["brand_code"], "brand_id"),
    "counterparty": ("upsert", ["counterparty_id"], None),
    "contract": ("insert", ["contract_name", "store_id"], "contract_id"),
    "product_group": ("insert", ["group_name", "brand_id"], "group_id"),
    "manager": ("insert", ["manager_name", "counterparty_id", "branch_id"], "manager_id"),
    "product_line": ("insert", ["line_name", "group_id"], "line_id"),
    "product_line_strict": ("insert", ["line_name", "group_id"], "line_id"),
    "product": ("upsert", ["product_code"], "product_id"),
    "transaction": ("replace", FACT_GRAIN, "transaction_id"),
}


def refresh_table(existing: DataFrame, rebuilt: DataFrame, mode: str, keys: list[str], id_col: str | None) -> DataFrame:
    """Fold a freshly built table into the existing one, keeping the ids of
    rows that persist: ``insert`` only appends new natural keys; ``upsert``
    also overwrites the attributes of known keys. Rows that disappeared stay.
    ``replace`` takes the rebuilt rows as they are, known keys with their old
    id; ids of new rows must not occur in the existing table."""
    from strata.operators.modelling import scd1_upsert

    cols = existing.columns
    if mode == "replace":
        known = existing.select(*keys, F.col(id_col).alias("__known"))
        merged = rebuilt.join(known, keys, "left").withColumn(id_col, F.coalesce("__known", id_col))
        return merged.select(*cols)
    if id_col is None:
        return scd1_upsert(existing, rebuilt.select(*cols), keys).select(*cols)
    top = existing.agg(F.max(id_col).alias("m")).first()["m"]
    start = int(top or 0) + 1
    fresh = rebuilt.drop(id_col).join(existing.select(*keys), keys, "left_anti")
    added = with_ids(fresh, id_col, keys, start).select(*cols)
    if mode == "insert":
        return existing.unionByName(added)
    known = rebuilt.drop(id_col).join(existing.select(*keys, id_col), keys).select(*cols)
    kept = existing.join(rebuilt.select(*keys), keys, "left_anti").select(*cols)
    return known.unionByName(kept).unionByName(added)


# Transactions compete for a place in the fact only within an order line's order and product.
ORDER_PRODUCT = ["order_code", "product_code"]


def _among(rows: DataFrame, listed: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Rows whose ``columns`` are listed (``how="left_semi"``) or not (``"left_anti"``); null equals null."""
    listed = listed.select(*[F.col(c).alias(f"__{c}") for c in columns])
    return rows.join(listed, all_true([F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns]), how)


def affected_order_products(
    transactions: DataFrame, changes: DataFrame, dims: dict[str, DataFrame], previous: dict[str, DataFrame]
) -> DataFrame:
    """The (order_code, product_code) pairs whose fact rows may differ from the previous snowflake:
    those of changed transactions, and those with a value that now finds another dimension row."""
    found = changes.select(*ORDER_PRODUCT)
    for _, column, table, dim_column, id_col in FACT_LOOKUPS:
        now, before = (smallest_id_per(t[table], dim_column, id_col) for t in (dims, previous))
        moved = now.join(before, [dim_column, id_col], "left_anti").select(F.col(dim_column).alias(column))
        found = found.union(transactions.join(moved, column, "left_semi").select(*ORDER_PRODUCT))
    return found.distinct()


def build_snowflake(wh, view=None, step: str = "snowflake", previous: dict | None = None, *, follow: bool = False) -> dict:
    """Build, check and publish all seventeen tables; returns name -> TableRef.

    ``view`` chooses the history version (default: after the last load).
    With ``previous`` (name -> DataFrame of an existing snowflake) every
    table is refreshed in place by ``REFRESH_RULES`` instead of renumbered.
    With ``follow`` too, the existing snowflake must show the histories before
    the last load of ``view``: members come from the transactions which that
    load changed, and only the fact rows that it can affect are resolved
    again. The result equals a full refresh.
    Integrity checks run on the written tables before the version is
    committed under ``step`` and the history versions it shows; a failure
    leaves the previous snowflake (if any) published. The same histories are
    built once, a later load leads to a new version.
    """
    from strata.plans.quality import fatal_violations, snowflake_checks
    from strata.plans.store import TableRef

    store = wh.store
    view = view or CurrentView(wh)
    step = f"{step}-{view.label()}"
    done = store.committed(step)
    if done:
        return {k: TableRef.from_record(v) for k, v in done["tables"].items()}

    products = view.current("products")
    counterparties = view.current("counterparties")
    stores = view.current("stores")
    contracts = view.current("contracts")
    transactions = view.current("transactions")
    changes = view.changes("transactions") if follow else None
    sources = transactions if changes is None else changes

    refs: dict = {}
    dims: dict[str, DataFrame] = {}
    # Dimensions are joined to each other by shuffles: a broadcast passes through the driver,
    # where each one reserves tens of megabytes, however few rows it has.
    parts: dict[str, DataFrame] = {}
    kept = None  # fact rows taken over as they are

    def put(name: str, df: DataFrame, partition_by=()):
        if previous is not None and name in REFRESH_RULES:
            mode, keys, id_col = REFRESH_RULES[name]
            prev = previous[name].select(*df.columns)
            df = refresh_table(prev, df, mode, keys, id_col)
            if name == "transaction" and kept is not None:
                df = df.unionByName(kept.select(*df.columns))
        if name == "transaction":  # few files per month; Spark splits months that are large
            df, partition_by = df.hint("rebalance", "month"), ("month",)
        ref = store.write(df, f"{step}/{name}", partition_by, SNOWFLAKE_COMMENTS.get(name, ""))
        refs[name] = ref if name in OUTCOMES else store.counted(ref)
        dims[name] = store.read(refs[name])
        parts[name] = dims[name].hint("merge")

    def level(builders: dict) -> None:
        """Build the tables of one dependency level; they are independent, so
        their jobs are submitted from parallel threads."""
        with ThreadPoolExecutor(max_workers=len(builders)) as pool:
            list(pool.map(lambda item: put(item[0], item[1]()), builders.items()))

    level({
        "manufacturer": lambda: dim_manufacturer(products),
        "city": lambda: dim_city(counterparties),
        "store": lambda: dim_store(stores),
        "supplier": lambda: dim_supplier(sources),
        "branch": lambda: dim_branch(view.versions("counterparties")),
        "deal_type": lambda: dim_deal_type(sources),
        "delivery_type": lambda: dim_delivery_type(sources),
        "transaction_type": lambda: dim_transaction_type(sources),
        "orders": lambda: dim_orders(sources),
        "contract": lambda: dim_contract(contracts),
    })
    level({
        "brand": lambda: dim_brand(products, parts["manufacturer"]),
        "counterparty": lambda: dim_counterparty(counterparties, parts["city"]),
    })
    level({
        "product_group": lambda: dim_product_group(products, parts["brand"]),
        "manager": lambda: dim_manager(counterparties, parts["counterparty"], parts["branch"]),
    })
    level({
        "product_line": lambda: dim_product_line(products, parts["product_group"]),
        "product_line_strict": lambda: dim_product_line_strict(products, parts["brand"], parts["product_group"]),
    })
    level({"product": lambda: dim_product(products, parts["brand"], parts["product_group"], parts["product_line"])})
    if changes is not None:
        affected = store.read(store.write(affected_order_products(transactions, changes, dims, previous), f"{step}/affected"))
        transactions = _among(transactions, affected, ORDER_PRODUCT, "left_semi")
        ids = affected
        for table, column, id_col in (("orders", "order_code", "order_id"), ("product", "product_code", "product_id")):
            ids = key_lookup(ids, dims[table], column, column, id_col)
        fact_ids = ["order_id", "product_id"]
        kept = previous["transaction"].join(ids, fact_ids, "left_anti")
        kept_rejects = _among(previous["transaction_rejects"], affected, ORDER_PRODUCT, "left_anti")
        previous = previous | {"transaction": previous["transaction"].join(ids, fact_ids, "left_semi")}
    resolved = resolve_transactions(transactions, dims).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fact, rejects = fact_and_rejects(resolved)
        if kept is not None:
            rejects = rejects.unionByName(kept_rejects)
        level({
            "transaction": lambda: fact,
            "transaction_rejects": lambda: rejects,
            "product_rejects": lambda: product_hierarchy_rejects(
                products, parts["brand"], parts["product_group"], parts["product_line"]
            ),
        })
    finally:
        resolved.unpersist()

    # Violations are written once; publication and the reports both go by that.
    found = snowflake_checks(dims)
    with ThreadPoolExecutor(max_workers=len(found)) as pool:
        written = pool.map(lambda item: (item[0], store.write(item[1], f"{step}/checks/{item[0]}")), found.items())
        checks = dict(written)
    violations = fatal_violations({k: store.read(v) for k, v in checks.items()})
    if violations:
        raise ValueError(f"snowflake integrity checks failed: {violations}; see {[c.path for c in checks.values()]}")
    store.commit(step, {"tables": {k: v.to_record() for k, v in refs.items()},
                        "checks": {k: v.to_record() for k, v in checks.items()}})
    return refs

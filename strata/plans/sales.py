"""Sales analyses over the transaction history and the snowflake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.locale import parse_day_first_date, parse_decimal
from strata.functions.text import is_blank, key_part
from strata.functions.time import ntz
from strata.operators.history import FROM, KEY, TO
from strata.operators.running import sum_before
from strata.plans.entities import MEASURES

SUM_TYPE = "decimal(38,4)"


def _revenue() -> Column:
    return F.coalesce(parse_decimal("revenue_with_vat"), F.lit(0).cast("decimal(18,4)"))


def _with_product(transactions: DataFrame) -> DataFrame:
    known = F.col("product_code").isNotNull() & ~is_blank("product_code")
    return transactions.where(known).withColumn("product_code", key_part("product_code"))


def abc_xyz(transactions: DataFrame) -> DataFrame:
    """Products by their share of revenue (A to C) and how steady their monthly demand is (X to Z).

    A are the best sellers up to 80 % of all positive revenue, B those up to 95 %. X varies by at
    most 0.10 of its monthly mean, Y by 0.25; months without a sale count as zero.
    """
    month = F.trunc(parse_day_first_date("date_text"), "month")
    sales = _with_product(transactions).select(
        "product_code", month.alias("month"), _revenue().alias("revenue"), F.col("quantity_sold").alias("quantity")
    )
    monthly = sales.where(F.col("month").isNotNull()).groupBy("product_code", "month").agg(
        F.sum("revenue").alias("revenue"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("decimal(18,0)").alias("quantity")
    )
    span = F.months_between(F.max("month"), F.min("month")) + 1
    months = int(monthly.agg(span.alias("n")).first()["n"] or 0)
    total, squares = F.sum("quantity"), F.sum(F.col("quantity") * F.col("quantity"))
    # Deviation over mean is sqrt(n * squares - total^2) / total; the root's argument is exact.
    spread = F.sqrt((F.lit(months) * squares - total * total).cast("double")) / total.cast("double")
    products = monthly.groupBy("product_code").agg(
        F.sum("revenue").cast(SUM_TYPE).alias("revenue"), F.when(total > 0, spread).alias("variation")
    )
    earned = F.greatest("revenue", F.lit(0).cast(SUM_TYPE))
    ranked = sum_before(products, [F.col("revenue").desc(), F.col("product_code").asc()], earned, "before")
    all_earned = ranked.agg(F.sum(earned).alias("n")).first()["n"] or 0
    abc = F.when(F.col("revenue") <= 0, "C")
    for share, name in [(80, "A"), (95, "B")]:
        abc = abc.when(F.col("before") * 100 < F.lit(all_earned).cast(SUM_TYPE) * share, name)
    xyz = F.when(F.col("variation") <= 0.10, "X").when(F.col("variation") <= 0.25, "Y").otherwise("Z")
    return ranked.select("product_code", "revenue", abc.otherwise("C").alias("abc"), "variation", xyz.alias("xyz"))


def order_products(transactions: DataFrame) -> DataFrame:
    """The distinct products sold with each order; returns are left out."""
    sold = transactions.where(F.col("order_code").isNotNull() & (F.col("quantity_sold") > 0))
    return _with_product(sold).select("order_code", "product_code").distinct()


def basket_pairs(baskets: DataFrame, block: int) -> DataFrame:
    """``product_a`` and ``product_b`` of every two products of an order, once per order.

    The products of a large order are dealt to groups of about ``block``, and every two groups meet
    in a join key of their own. So no task pairs up a whole order that thousands of products share.
    """
    sizes = baskets.groupBy("order_code").agg(F.ceil(F.count("*") / block).cast("int").alias("groups"))
    dealt = baskets.join(sizes, "order_code").withColumn("own", F.pmod(F.hash("product_code"), "groups"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    a = dealt.select("order_code", F.col("own").alias("row"), F.col("other").alias("column"), F.col("product_code").alias("product_a"))
    b = dealt.select("order_code", F.col("other").alias("row"), F.col("own").alias("column"), F.col("product_code").alias("product_b"))
    return a.join(b, ["order_code", "row", "column"]).where("product_a < product_b").select("product_a", "product_b")


def bought_together(baskets: DataFrame, block: int = 1000) -> DataFrame:
    """Every pair of products that share an order, and how much more often than by chance.

    ``baskets`` has each product of an order once; it is read several times, so pass a stored table.
    Orders of more than ``block`` products are paired up in parts.
    """
    n = baskets.select("order_code").distinct().count()
    single = baskets.groupBy("product_code").agg(F.count("*").alias("n"))
    pairs = basket_pairs(baskets, block).groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_both"))
    for side in ("a", "b"):
        pairs = pairs.join(single.toDF(f"product_{side}", f"baskets_{side}"), f"product_{side}")
    by_chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.select("product_a", "product_b", "baskets_a", "baskets_b", "baskets_both",
                        (F.col("baskets_both") * F.lit(float(n)) / by_chance).alias("lift"))


def revenue_restatements(versions: DataFrame, loads: list) -> DataFrame:
    """How each load changed the revenue of each sale month: lines added, removed and corrected.

    ``versions`` is the transaction history with its normalised key. Each version counts where
    it starts and where it ends, so the work does not grow with the number of loads.
    """
    times = F.array(*[ntz(t) for t in loads]).cast("array<timestamp_ntz>")

    def first_load(c: str) -> Column:
        """Position of the first load at or after a time."""
        return F.size(F.filter(times, lambda t: t < F.col(c)))

    month = F.trunc(parse_day_first_date("date_text"), "month")
    v = versions.select(KEY, month.alias("month"), _revenue().cast(SUM_TYPE).alias("revenue"),
                        first_load(FROM).alias("begin"), first_load(TO).alias("end"))
    v = v.where(F.col("month").isNotNull() & (F.col("begin") < F.col("end")))
    line = Window.partitionBy(KEY).orderBy("begin")
    old = F.when(F.lag("end").over(line) == F.col("begin"), F.lag("revenue").over(line))
    v = v.select("*", old.alias("old"), F.coalesce(F.lead("begin").over(line) == F.col("end"), F.lit(False)).alias("goes_on"))

    zero, revenue = F.lit(0).cast(SUM_TYPE), F.col("revenue")

    def event(load: str, lines: int, **sums: Column) -> Column:
        return F.struct(F.col(load).alias("load"), F.lit(lines).alias("lines"), *[c.cast(SUM_TYPE).alias(k) for k, c in sums.items()])

    opened = event("begin", 1, revenue=revenue, added=F.when(F.col("old").isNull(), revenue).otherwise(zero),
                   removed=zero, corrected=F.coalesce(revenue - F.col("old"), zero))
    closed = event("end", -1, revenue=-revenue, added=zero, removed=F.when(F.col("goes_on"), zero).otherwise(revenue), corrected=zero)
    names = ["lines", "revenue", "added", "removed", "corrected"]
    changes = v.select("month", F.inline(F.array(opened, closed))).where(F.col("load") < len(loads))
    changes = changes.groupBy("month", "load").agg(*[F.sum(c).alias(c) for c in names])

    # Every load has a row for every month that was known by then: months and loads are few.
    grid = changes.groupBy("month").agg(F.min("load").alias("since")).select(
        "month", F.explode(F.sequence("since", F.lit(len(loads) - 1))).alias("load")
    )
    rows = grid.join(changes, ["month", "load"], "left").fillna(0, names)
    so_far = Window.partitionBy("month").orderBy("load")
    rows = rows.withColumns({c: F.sum(c).over(so_far) for c in ("lines", "revenue")})
    rows = rows.withColumn("lines_before", F.coalesce(F.lag("lines").over(so_far), F.lit(0)))
    return rows.where("lines > 0 OR lines_before > 0").select(
        F.element_at(times, F.col("load") + 1).alias("load_ts"), "month", F.col("lines").cast("bigint"),
        *[F.col(c).cast(SUM_TYPE).alias(c) for c in names[1:]],
    )


def revenue_changes(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Each product's change of revenue from one month with sales to the next, with its place in the catalogue."""
    month = F.trunc(parse_day_first_date("date_text"), "month")
    sold = transactions.select(key_part("product_code").alias("product_code"), month.alias("month"), _revenue().alias("revenue"))
    sold = sold.where(F.col("month").isNotNull()).groupBy("month", "product_code").agg(F.sum("revenue").cast(SUM_TYPE).alias("revenue"))
    months = sold.select("month").distinct()  # a handful of rows, also after many years
    months = months.withColumn("next", F.lead("month").over(Window.orderBy("month")))
    new, old = F.col("revenue"), F.lit(0).cast(SUM_TYPE)
    both = F.array(
        F.struct(F.col("month").alias("month"), new.alias("change"), old.alias("base")),
        F.struct(F.col("next").alias("month"), (-new).alias("change"), new.alias("base")),
    )
    first = months.agg(F.min("month").alias("first"))
    rows = sold.join(months, "month").select("product_code", F.inline(both)).join(F.broadcast(first), F.col("month") > F.col("first"))
    path = ["manufacturer_name", "brand_code", "group_name", "line_name"]
    names = products.select(key_part("product_code").alias("product_code"), *path)
    rows = rows.groupBy("month", "product_code").agg(F.sum("change").alias("change"), F.sum("base").alias("base"))
    return rows.join(names, "product_code", "left").select("month", *path, "product_code", "change", "base")


def sales_mart(tables: dict[str, DataFrame]) -> DataFrame:
    """One wide row per fact row, with the names that its ids stand for."""
    products = (
        tables["product"].join(tables["product_line"], "line_id").join(tables["product_group"], "group_id")
        .join(tables["brand"], "brand_id").join(tables["manufacturer"], "manufacturer_id")
        .select("product_id", "product_code", "product_name", "line_name", "group_name", "brand_code", "brand_name",
                "manufacturer_name")
    )
    names = [
        (products, "product_id"),
        (tables["store"].withColumnRenamed("address", "store_address"), "store_id"),
        (tables["supplier"].select("supplier_id", "supplier_name"), "supplier_id"),
        (tables["manager"].select("manager_id", "manager_name"), "manager_id"),
        (tables["deal_type"], "deal_type_id"),
        (tables["delivery_type"], "delivery_type_id"),
        (tables["transaction_type"], "transaction_type_id"),
        (tables["orders"].select("order_id", "order_code"), "order_id"),
    ]
    rows = tables["transaction"]
    for dimension, key in names:
        rows = rows.join(dimension, key)
    return rows.select(
        "date", "order_code", "product_code", "product_name", "line_name", "group_name", "brand_code", "brand_name",
        "manufacturer_name", "store_id", "store_name", "store_address", "supplier_name", "manager_name",
        "deal_type_name", "delivery_type_name", "transaction_name", *MEASURES,
    )

"""A brute-force, row-at-a-time model of the warehouse rules in plain Python.

Slow by design and written independently of the Spark code, it states the
rules as directly as possible so that the distributed jobs can be compared
with it on small tables.
"""

from __future__ import annotations

import datetime as dt
import re

END = dt.datetime(9999, 12, 31)
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}")
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")


def key_part(value) -> str:
    if value is None or str(value).strip() == "":
        return "EMPTY"
    return str(value).strip().lower().replace("\\", "\\\\").replace("|", "\\|")


def composite_key(row: dict, keys: list[str]) -> str:
    return "|".join(key_part(row[k]) for k in keys)


def tolerant_equal(a, b) -> bool:
    if a is None and b is None:
        return True
    if a is None or b is None:
        return False
    a, b = str(a), str(b)
    if a == b:
        return True
    sa, sb = a.strip(), b.strip()
    if NUMBER.fullmatch(sa) and NUMBER.fullmatch(sb) and abs(float(sa) - float(sb)) < 1e-6:
        return True
    return sa.lower() == sb.lower()


def parse_date(text):
    if text is None or not DATE.fullmatch(text):
        return None
    d, m, y = (int(x) for x in text.split("."))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def parse_decimal(value):
    """Decimal(18,4) as a Python Decimal, or None; the second value says
    whether a non-NULL value failed."""
    from decimal import ROUND_HALF_UP, Decimal

    if value is None:
        return None, False
    if isinstance(value, int):
        return Decimal(value).quantize(Decimal("0.0001")), False
    text = value.replace(",", ".").strip()
    if not DECIMAL.fullmatch(text):
        return None, True
    q = Decimal(text).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    if abs(q) >= Decimal(10) ** 14:
        return None, True
    return q, False


def parse_coordinate(text):
    """Coordinate text with a comma or a point, rounded to six decimals."""
    from decimal import ROUND_HALF_UP, Decimal

    text = (text or "").replace(",", ".").strip()
    return Decimal(text).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP) if DECIMAL.fullmatch(text) else None


def merge_loads(history: list[dict], extract: list[dict], keys: list[str], columns: list[str],
                close_missing: bool = True, loads: list | None = None) -> tuple[list[dict], list[dict]]:
    """Apply every load of ``extract`` in load order to ``history``.

    Returns the versions (without surrogate keys; each new version carries
    ``_load``, ``_file`` and ``_row`` of its source row) and the actions
    (load_ts, key, action, changed columns). ``loads`` lists the load times
    when some load may be empty."""
    compare = [c for c in columns if c not in keys]
    versions = [dict(v) for v in history]
    actions = []
    for t in sorted(loads if loads is not None else {r["load_ts"] for r in extract}):
        staged = sorted((r for r in extract if r["load_ts"] == t), key=lambda r: (r["file_name"], r["row_no"]))
        winners = {}
        for r in staged:
            winners[composite_key(r, keys)] = r
        open_by_key: dict[str, list[dict]] = {}
        for v in versions:
            if v["is_current"]:
                open_by_key.setdefault(composite_key(v, keys), []).append(v)
        for k in set(winners) | set(open_by_key):
            opens = sorted(open_by_key.get(k, []), key=lambda v: (v["effective_from"], v.get("surrogate_key") or 0))
            chosen = opens[-1] if opens else None
            for surplus in opens[:-1]:
                surplus["effective_to"], surplus["is_current"] = t, False
            staged_row = winners.get(k)
            if chosen is None:
                action, changed = "new", None
            elif staged_row is None:
                action, changed = "deleted", None
            else:
                diff = [c for c in compare if not tolerant_equal(staged_row[c], chosen[c])]
                action, changed = ("changed" if diff else "unchanged"), ",".join(diff)
            actions.append({"load_ts": t, "key": k, "action": action, "changed_columns": changed})
            if action == "changed" or (action == "deleted" and close_missing):
                chosen["effective_to"], chosen["is_current"] = t, False
            if action in ("new", "changed"):
                v = {c: staged_row[c] for c in columns}
                v.update(effective_from=t, effective_to=END, is_current=True,
                         _load=t, _file=staged_row["file_name"], _row=staged_row["row_no"])
                versions.append(v)
    return versions, actions


def current(versions: list[dict]) -> list[dict]:
    return [v for v in versions if v["is_current"]]


def snowflake(products, counterparties, counterparty_versions, stores, contracts, transactions) -> dict:
    """The snowflake from current rows, with every id replaced by the natural
    key it stands for, so that tables can be compared without ids."""
    out = {}
    manufacturers = {p["manufacturer_name"] for p in products if p["manufacturer_name"] is not None}
    out["manufacturer"] = {(m,) for m in manufacturers}
    brand = {}
    for p in products:
        if p["brand_code"] is None or p["brand_name"] is None or p["manufacturer_name"] not in manufacturers:
            continue
        cand = (p["brand_name"], -p["surrogate_key"], p["manufacturer_name"])
        if p["brand_code"] not in brand or cand < brand[p["brand_code"]]:
            brand[p["brand_code"]] = cand
    out["brand"] = {(code, v[0], v[2]) for code, v in brand.items()}
    codes_by_name = {}
    for code, v in brand.items():
        codes_by_name.setdefault(v[0], set()).add(code)
    groups = set()
    for p in products:
        if p["group_name"] is None:
            continue
        for code in codes_by_name.get(p["brand_name"], ()):
            groups.add((p["group_name"], code))
    out["product_group"] = groups
    lines = set()
    for p in products:
        if p["line_name"] is None:
            continue
        for g, code in groups:
            if g == p["group_name"]:
                lines.add((p["line_name"], g, code))
    out["product_line"] = lines
    strict, product = set(), {}
    for p in products:
        code = p["brand_code"]
        if code in brand and (p["group_name"], code) in groups and p["line_name"] is not None:
            strict.add((p["line_name"], p["group_name"], code))
            if (p["line_name"], p["group_name"], code) in lines and p["product_code"] is not None \
                    and p["product_name"] is not None:
                cand = (p["product_name"], -p["surrogate_key"], (p["line_name"], p["group_name"], code))
                if p["product_code"] not in product or cand < product[p["product_code"]]:
                    product[p["product_code"]] = cand
    out["product_line_strict"] = strict
    out["product"] = {(c, v[0], v[2]) for c, v in product.items()}
    cities = {(c["city_name"], c["region"]) for c in counterparties
              if c["city_name"] is not None and c["region"] is not None}
    out["city"] = cities
    cp = {}
    for c in counterparties:
        if c["counterparty_code"] is None or c["counterparty_name"] is None:
            continue
        cand = (c["effective_from"], c["surrogate_key"], c)
        if c["counterparty_code"] not in cp or cand[:2] > cp[c["counterparty_code"]][:2]:
            cp[c["counterparty_code"]] = cand
    out["counterparty"] = {
        (code, c["counterparty_name"], (c["city_name"], c["region"]) if (c["city_name"], c["region"]) in cities
         else None, c["full_address"],
         parse_coordinate(c["latitude"]), parse_coordinate(c["longitude"])) for code, (_, _, c) in cp.items()
    }
    branches = {v["branch_name"] for v in counterparty_versions
                if v["branch_name"] is not None and v["branch_name"] != ""}
    out["branch"] = {(b,) for b in branches}
    out["manager"] = {(c["manager_name"], c["counterparty_code"], c["branch_name"]) for c in counterparties
                      if c["manager_name"] is not None and c["counterparty_code"] in cp and c["branch_name"] in branches}
    st = {}
    for s in stores:
        if s["store_code"] is None:
            continue
        cand = (s["effective_from"], s["surrogate_key"], s)
        if s["store_code"] not in st or cand[:2] > st[s["store_code"]][:2]:
            st[s["store_code"]] = cand
    out["store"] = {(code, s["store_name"], s["address"]) for code, (_, _, s) in st.items()
                    if s["store_name"] is not None}
    out["contract"] = {(c["contract_name"], c["store_code"]) for c in contracts
                       if c["contract_name"] is not None and c["store_code"] is not None}
    for name, col in [("supplier", "supplier_name"), ("deal_type", "deal_type_name"),
                      ("delivery_type", "delivery_type_name"), ("transaction_type", "transaction_name")]:
        out[name] = {(t[col],) for t in transactions if t[col] is not None}
    out["orders"] = {(t["order_code"], t["order_number"]) for t in transactions
                     if t["order_code"] is not None and t["order_number"] is not None}
    return out

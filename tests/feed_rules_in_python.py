"""A plain-Python statement of the delivered-line rules, to test the Spark parser against."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal

HEADER = (
    "transaction_id,customer_id,transaction_date,product_id,quantity,unit_price,"
    "unit_cost,category,total_amount,total_cost,margin"
)
COLUMNS = HEADER.split(",")
MONEY = ["unit_price", "unit_cost", "total_amount", "total_cost", "margin"]
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?")
AMOUNT = re.compile(r"[+-]?[0-9]+(\.[0-9]{1,2})?")


def split_outside_quotes(text: str) -> list[str]:
    fields, current, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return fields


def clean(field: str) -> str | None:
    f = field.strip(" ")
    if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
        f = f[1:-1]
    f = f.strip(" ")
    return f or None


def parse_time(text: str) -> datetime | None:
    if not DATE.fullmatch(text):
        return None
    try:
        if len(text) == 10:
            return datetime.strptime(text, "%Y-%m-%d")
        if "." in text:
            head, frac = text.split(".")
            return datetime.strptime(head, "%Y-%m-%d %H:%M:%S").replace(microsecond=int(frac.ljust(6, "0")))
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def classify(line: str):
    """('skipped'|'valid'|'rejected', typed field dict or None)."""
    text = line[1:] if line.startswith("﻿") else line
    text = text[:-1] if text.endswith("\r") else text
    if text == "" or text == HEADER:
        return "skipped", None
    parts = split_outside_quotes(text)
    if len(parts) != len(COLUMNS):
        return "rejected", None
    f = dict(zip(COLUMNS, (clean(p) for p in parts)))
    if f["transaction_id"] is None or f["product_id"] is None or f["unit_price"] is None:
        return "rejected", None
    when = parse_time(f["transaction_date"]) if f["transaction_date"] else None
    if when is None:
        return "rejected", None
    if f["quantity"] is not None and (not re.fullmatch(r"[0-9]+", f["quantity"]) or int(f["quantity"]) >= 2**63):
        return "rejected", None
    for m in MONEY:
        v = f[m]
        if v is not None and (not AMOUNT.fullmatch(v) or len(v.lstrip("+-").split(".")[0].lstrip("0")) > 16):
            return "rejected", None
    if Decimal(f["unit_price"]) < 0:
        return "rejected", None
    typed = dict(f)
    typed["transaction_date"] = when
    typed["quantity"] = None if f["quantity"] is None else int(f["quantity"])
    for m in MONEY:
        typed[m] = None if f[m] is None else Decimal(f[m]).quantize(Decimal("0.01"))
    return "valid", typed

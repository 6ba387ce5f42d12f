"""A character-by-character CSV reader used as an independent check of the stage parser."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import Decimal

ORDER_TYPES = ["bigint", "bigint", "ts", "str", "dec", "str", "str", "str", "ts", "ts"]
CUSTOMER_TYPES = ["bigint", "str", "str", "str", "str", "date", "str", "ts", "ts"]


def split_records(content: str) -> list[str]:
    records, cur, in_q = [], [], False
    for ch in content:
        if ch == '"':
            in_q = not in_q
            cur.append(ch)
        elif ch == "\n" and not in_q:
            records.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if cur:
        records.append("".join(cur))
    return records


def split_fields(record: str) -> list[str]:
    fields, cur, in_q = [], [], False
    for ch in record:
        if ch == '"':
            in_q = not in_q
            cur.append(ch)
        elif ch == "," and not in_q:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def decode(text: str):
    if text.startswith('"'):
        return text[1:-1].replace('""', '"')
    if text in ("\\N", ""):
        return None
    return text


def _valid_date(s: str) -> bool:
    try:
        date(int(s[0:4]), int(s[5:7]), int(s[8:10]))
        return True
    except ValueError:
        return False


def convert(value: str, kind: str):
    """The typed value, or raises ValueError when ``value`` is not of ``kind``."""
    if kind == "str":
        return value
    if kind == "bigint":
        if not re.fullmatch(r"-?[0-9]{1,19}", value) or not -(2**63) <= int(value) < 2**63:
            raise ValueError
        return int(value)
    if kind == "dec":
        if not re.fullmatch(r"-?[0-9]{1,15}(\.[0-9]{1,5})?", value):
            raise ValueError
        return Decimal(value)
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value) or not _valid_date(value):
            raise ValueError
        return date.fromisoformat(value)
    if kind == "ts":
        m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?", value)
        if not m or not _valid_date(m.group(1)) or int(m.group(2)) > 23 or int(m.group(3)) > 59 or int(m.group(4)) > 59:
            raise ValueError
        frac = (m.group(5) or ".")[1:].ljust(6, "0")
        d = date.fromisoformat(m.group(1))
        return datetime(d.year, d.month, d.day, int(m.group(2)), int(m.group(3)), int(m.group(4)), int(frac))
    raise AssertionError(kind)


def parse_record(record: str, kinds: list[str]):
    """(values, None) for a good record, or (None, reason) for a bad one."""
    if record.count('"') % 2 == 1:
        return None, "quote"
    texts = split_fields(record)
    if len(texts) != len(kinds):
        return None, "count"
    for t in texts:
        if '"' in t and not re.fullmatch(r'"(?:[^"]|"")*"', t, re.S):
            return None, "stray"
    values = [decode(t) for t in texts]
    if values[0] is None:
        return None, "key"
    out = []
    for v, k in zip(values, kinds):
        if v is None:
            out.append(None)
            continue
        try:
            out.append(convert(v, k))
        except ValueError:
            return None, "type"
    return out, None

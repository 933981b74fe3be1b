"""Plain-Python statements of the alert rules, row by row, to check the Spark jobs against."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

NUM = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$")
OPS = {"<": lambda a, b: a < b, ">": lambda a, b: a > b, "<=": lambda a, b: a <= b,
       ">=": lambda a, b: a >= b, "==": lambda a, b: a == b}


def number(v):
    if v is None or isinstance(v, bool) or isinstance(v, (dict, list)):
        return None
    if isinstance(v, (int, float)):
        return None if (isinstance(v, float) and (math.isnan(v) or math.isinf(v))) else float(v)
    s = str(v).strip(" ")
    return float(s) if NUM.match(s) else None


def parse_ts(s):
    if not isinstance(s, str) or not ISO.match(s):
        return None
    t = s.replace(" ", "T", 1)
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    m = re.search(r"([+-])([0-9]{2})(:?([0-9]{2}))?$", t[19:])
    if m is None:
        t += "+00:00"
    elif m.group(3) is None:
        t += ":00"
    frac = re.search(r"\.([0-9]+)", t)
    if frac and len(frac.group(1)) > 6:
        t = t.replace(frac.group(0), "." + frac.group(1)[:6])
    try:
        return dt.datetime.fromisoformat(t).astimezone(dt.timezone.utc)
    except ValueError:
        return None


def decode(rows):
    """rows: (msg_id, arrived_at, value) -> (good envelopes, quarantine)."""
    good, bad = [], []
    for mid, arr, value in rows:
        try:
            o = json.loads(value) if value is not None and value.strip() else None
        except ValueError:
            o = None
        if not isinstance(o, dict):
            bad.append((mid, "bad_json", value))
            continue
        sym = o.get("symbol")
        if sym is None or sym == "":
            bad.append((mid, "no_symbol", value))
            continue
        ts = parse_ts(o.get("timestamp"))
        if ts is None:
            bad.append((mid, "bad_timestamp", value))
            continue
        p = o.get("payload")
        payload = {k: number(v) for k, v in p.items()} if isinstance(p, dict) else {}
        good.append(dict(msg_id=mid, arrived_at=arr, event_type=o.get("event_type"), symbol=str(sym),
                         source="" if o.get("source") is None else str(o.get("source")),
                         ts_text=o.get("timestamp"), event_time=ts, payload=payload))
    return good, bad


def asset_class(source):
    return "stock" if source.startswith("vnstock") else "crypto" if source.startswith("ccxt") else "unknown"


def hits(envs, rules):
    out = []
    valid = [r for r in rules if r["operator"] in OPS]
    for e in envs:
        if e["event_type"] != "price.snapshot":
            continue
        ac = asset_class(e["source"])
        for r in valid:
            src = "*" if r["source"] is None else r["source"]
            if src not in ("*", ac) or r["symbol"] not in ("*", e["symbol"]):
                continue
            v = e["payload"].get(r["field"])
            if v is not None and OPS[r["operator"]](v, r["threshold"]):
                out.append(dict(e, rule_idx=r["rule_idx"], field=r["field"], operator=r["operator"],
                                threshold=r["threshold"], matched_value=v, message=r["message"]))
    return out


def cooldown(items, key, time_us, order, cooldown_us):
    groups = {}
    for it in items:
        groups.setdefault(key(it), []).append(it)
    out = []
    for g in groups.values():
        g.sort(key=lambda it: (time_us(it), order(it)))
        last = None
        for it in g:
            t = time_us(it)
            if last is None or t - last >= cooldown_us:
                out.append(it)
                last = t
    return out


def micros(t):
    return int(round(t.timestamp() * 1_000_000))


def fixed(x, places, signed=False):
    d = Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    s = f"{d:.{places}f}"
    if signed and not s.startswith("-"):
        s = "+" + s
    if s.startswith("-") and Decimal(s) == 0:
        s = ("+" if signed else "") + s[1:]
    return s

"""A small event-by-event model of the engine's semantics, in plain Python.

It walks every key's rows one at a time exactly as the rules read, with
dictionaries for state, and serves as the brute-force reference the Spark
plans are compared against on small inputs.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone

KEYS = {"tb_user_cash": [("uid", "int")],
        "tb_user_position": [("uid", "int"), ("stock_id", "str")],
        "tb_stock_quotation": [("stock_id", "str")],
        "tb_user_inout": [("id", "int")]}
VALUES = {"tb_user_cash": [("cash_value", "num")],
          "tb_user_position": [("quantity", "num")],
          "tb_stock_quotation": [("price", "num")],
          "tb_user_inout": [("uid", "int!"), ("inout_type", "str"), ("inout_value", "num")]}


def _loads(text):
    if text is None:
        return None
    try:
        return json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)),
                          object_pairs_hook=_no_dupes)
    except (ValueError, TypeError):
        return None


def _no_dupes(pairs):
    d = {}
    for k, v in pairs:
        if k in d:
            raise ValueError("duplicate")
        d[k] = v
    return d


def _kind_ok(v, kind):
    if kind.startswith("int"):
        return isinstance(v, int) and not isinstance(v, bool)
    if kind == "str":
        return isinstance(v, str)
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def row_valid(topic, key_text, value_text):
    k = _loads(key_text)
    if not isinstance(k, dict):
        return False
    for name, kind in KEYS[topic]:
        if name not in k or not _kind_ok(k[name], kind):
            return False
    if value_text is None:
        return True
    v = _loads(value_text)
    if not isinstance(v, dict):
        return False
    for name, kind in KEYS[topic]:
        if name not in v or not _kind_ok(v[name], kind) or v[name] != k[name]:
            return False
    for name, kind in VALUES[topic]:
        x = v.get(name)
        if x is None:
            if kind.endswith("!"):
                return False
            continue
        if not _kind_ok(x, kind):
            return False
    return True


def decode(records, topic):
    """records: iterable of dicts with topic, partition, offset, key, value, timestamp."""
    seen, rows = set(), []
    for r in records:
        ident = (r["topic"], r["partition"], r["offset"])
        if r["topic"] != topic or ident in seen:
            continue
        seen.add(ident)
        if not row_valid(topic, r["key"], r["value"]):
            continue
        k, v = json.loads(r["key"]), _loads(r["value"])
        row = {n: k[n] for n, _ in KEYS[topic]}
        for n, kind in VALUES[topic]:
            x = None if v is None else v.get(n)
            row[n] = float(x) if (x is not None and kind == "num") else x
        row.update(is_delete=v is None, seq=r["offset"], raw_ts=r["timestamp"])
        rows.append(row)
    keyn = [n for n, _ in KEYS[topic]]
    by_key = defaultdict(list)
    for row in rows:
        by_key[tuple(row[n] for n in keyn)].append(row)
    for group in by_key.values():
        group.sort(key=lambda x: x["seq"])
        best = None
        for row in group:
            best = row["raw_ts"] if best is None else max(best, row["raw_ts"])
            row["ts"] = best
    for row in rows:
        del row["raw_ts"]
    return rows


def latest(rows, keys):
    won = {}
    for r in rows:
        k = tuple(r[n] for n in keys)
        if k not in won or (r["seq"], r["is_delete"]) > (won[k]["seq"], won[k]["is_delete"]):
            won[k] = r
    return {k: r for k, r in won.items() if not r["is_delete"]}


def price_positions(positions, quotes):
    """(valued, pending) per the as-of rules."""
    usable = [q for q in quotes if not q["is_delete"] and q["price"] is not None]
    by_stock = defaultdict(list)
    for q in usable:
        by_stock[q["stock_id"]].append((q["ts"], 0, q["seq"], q))
    for p in positions:
        by_stock[p["stock_id"]].append((p["ts"], 1, p["seq"], p))
    valued, pending = [], []
    for stock, events in by_stock.items():
        events.sort(key=lambda e: e[:3])
        price, first, waiting = None, None, {}
        for ts, side, seq, r in events:
            if side == 0:
                if first is None:
                    first = r
                price = r["price"]
            elif price is None:
                k = r["uid"]
                if k not in waiting or r["seq"] > waiting[k]["seq"]:
                    waiting[k] = r
            else:
                q = r["quantity"] or 0.0
                valued.append({**r, "price": price, "position_value": q * price})
        if first is not None:
            for r in waiting.values():
                q = r["quantity"] or 0.0
                pending.append({**r, "price": first["price"], "position_value": q * first["price"],
                                "ts": first["ts"]})
    return valued, pending


def asset_updates(cash_rows, valued):
    events = defaultdict(list)
    for c in cash_rows:
        events[c["uid"]].append(((c["ts"], 0, "", c["seq"]), c))
    for v in valued:
        events[v["uid"]].append(((v["ts"], 1, v["stock_id"], v["seq"]), v))
    out = []
    for uid, evs in events.items():
        evs.sort(key=lambda e: e[0])
        cash, held = 0.0, {}
        for rank, (order, r) in enumerate(evs, start=1):
            if order[1] == 0:
                cash = 0.0 if r["is_delete"] or r["cash_value"] is None else r["cash_value"]
            elif r["is_delete"]:
                held.pop(r["stock_id"], None)
            else:
                held[r["stock_id"]] = r["position_value"]
            pos = math.fsum(held.values())
            out.append({"uid": uid, "cash_value": cash, "position_value": pos, "total_value": cash + pos,
                        "seq": rank, "ts": order[0]})
    return out


def profit_updates(assets, ledger):
    events = defaultdict(list)
    for a in assets:
        events[a["uid"]].append(((a["ts"], 0, -1, a["seq"]), a))
    for e in ledger:
        if not e["is_delete"]:
            events[e["uid"]].append(((e["ts"], 1, e["id"], e["seq"]), e))
    out = []
    for uid, evs in events.items():
        evs.sort(key=lambda e: e[0])
        asset, amounts = 0.0, {}
        for rank, (order, r) in enumerate(evs, start=1):
            if order[1] == 0:
                asset = r["total_value"]
            else:
                amounts[r["id"]] = r["inout_value"] or 0.0
            out.append({"uid": uid, "profit_value": asset - math.fsum(amounts.values()),
                        "seq": rank, "ts": order[0]})
    return out


def session_latest(rows, keys, gap):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in keys)].append(r)
    out = []
    for k, rs in groups.items():
        rs.sort(key=lambda r: (r["ts"], r["seq"]))
        sessions, cur = [], [rs[0]]
        for r in rs[1:]:
            if r["ts"] - cur[-1]["ts"] > gap:
                sessions.append(cur)
                cur = [r]
            else:
                cur.append(r)
        sessions.append(cur)
        for s in sessions:
            best = max(s, key=lambda r: (r["seq"], r.get("is_delete", False)))
            out.append({**best, "is_delete": best.get("is_delete", False),
                        "ts": max(r["ts"] for r in s) + gap})
    return out


EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def tumbling_latest(rows, keys, size):
    groups = {}
    for r in rows:
        n = math.floor((r["ts"] - EPOCH) / size)
        g = (tuple(r[k] for k in keys), n)
        if g not in groups or (r["seq"], r.get("is_delete", False)) > (groups[g]["seq"], groups[g].get("is_delete", False)):
            groups[g] = r
    return [{**r, "is_delete": r.get("is_delete", False), "ts": EPOCH + (n + 1) * size}
            for (k, n), r in groups.items()]


def millis(ts):
    return (ts - EPOCH) // timedelta(milliseconds=1)


def heartbeat(rows, until, value, period=timedelta(seconds=60)):
    by_uid = defaultdict(list)
    for r in rows:
        by_uid[r["uid"]].append(r)
    out = []
    for uid, rs in by_uid.items():
        rs.sort(key=lambda r: (r["ts"], r["seq"]))
        f = rs[0]["ts"]
        tau, i, cur = f + period, 0, None
        while tau <= until:
            while i < len(rs) and rs[i]["ts"] <= tau:
                cur = rs[i]
                i += 1
            if cur["ts"] < tau:
                ms = millis(tau)
                out.append({"uid": uid, "ts": ms - ms % 60000, "value": cur[value]})
            tau += period
    return out

"""Plain-Python versions of the vault rules, row by row, to check the Spark jobs against.

They read small tables whole into memory and follow each rule literally; they are test
oracles, not part of the library.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re

import pyarrow.parquet as pq

END = dt.datetime(9999, 12, 31)
ROUTED = ("LOGIN", "ACTION", "PROFILE_UPDATE", "PLATFORM_UPDATE")
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$")


class Num(str):
    """A JSON number kept as the text it was written with."""


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def parse(payload):
    """(ok, pairs) for a payload; pairs is the list of top-level (key, value) or None."""
    if payload is None:
        return False, None
    try:
        obj = json.loads(payload, object_pairs_hook=lambda kv: ("__obj__", kv), parse_int=Num, parse_float=Num)
    except ValueError:
        return False, None
    if not (isinstance(obj, tuple) and obj[0] == "__obj__"):
        return False, None
    pairs = obj[1]
    keys = [k for k, _ in pairs]
    return len(keys) == len(set(keys)), pairs


def text(v):
    """The field text: string content, literal for numbers and booleans, NULL for null."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Num):
        return str.__str__(v)
    if isinstance(v, str):
        return v
    return json.dumps(_plain(v), separators=(",", ":"), ensure_ascii=False)


def _plain(v):
    if isinstance(v, tuple) and v and v[0] == "__obj__":
        return {k: _plain(x) for k, x in v[1]}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    if isinstance(v, Num):
        return json.loads(v)
    return v


def event(row):
    """A stage row with ok, f (field texts) and has (present keys)."""
    ok, pairs = parse(row["payload"])
    f, has = {}, set()
    if ok:
        for k, v in pairs:
            f[k] = text(v)
            has.add(k)
    return dict(row, ok=ok, f=f, has=has)


def md5(t):
    return None if t is None else hashlib.md5(t.encode("utf-8")).hexdigest()


def int32(t):
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def wall(t):
    if t is None:
        return None
    m = ISO.match(t)
    if not m:
        return None
    frac = (m.group(3) or "")[1:7]
    try:
        base = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return base + dt.timedelta(microseconds=int(frac.ljust(6, "0")) if frac else 0)


def pending(stage):
    return [event(r) for r in stage if not r["is_processed"]]


def hub(events, stored, field, kind):
    keys = {r[f"{field.split('_')[0]}_hk" if field != "platform" else "platform_hk"] for r in stored}
    out = {}
    for e in events:
        if field not in e["has"]:
            continue
        t = e["f"].get(field)
        if kind == "id":
            v = int32(t)
            if v is None:
                continue
        else:
            if t is None or len(t) > 50:
                continue
            v = t
        hk = md5(t)
        if hk not in keys and hk not in out:
            out[hk] = v
    return out


def user_bad_for_link(e):
    return "user_id" in e["has"] and e["f"].get("user_id") is not None and int32(e["f"]["user_id"]) is None


def link(events, stored_keys, etype, hubs, attrs):
    best = {}
    for e in sorted(events, key=lambda e: e["id"]):
        if not e["ok"] or e["event_type"] != etype or e["f"].get("event_id") is None or user_bad_for_link(e):
            continue
        hk = md5(e["f"]["event_id"])
        if hk in stored_keys or hk in best:
            continue
        best[hk] = tuple(md5(e["f"].get(h)) for h in hubs) + tuple(e["f"].get(a) for a in attrs) + (
            wall(e["f"].get("timestamp")),
        )
    return best


def profile_sat(events, stored_keys):
    best = {}
    for e in sorted(events, key=lambda e: e["id"]):
        f = e["f"]
        if not e["ok"] or e["event_type"] != "PROFILE_UPDATE" or int32(f.get("user_id")) is None:
            continue
        lvl, city = f.get("subscription_level"), f.get("city")
        if (lvl is not None and len(lvl) > 20) or (city is not None and len(city) > 50):
            continue
        key = (md5(f["user_id"]), md5((lvl or "") + (city or "")))
        if key in stored_keys or key in best:
            continue
        best[key] = (lvl, city, wall(f.get("timestamp")))
    return best


def known_platforms(events, hub_rows):
    known = {r["platform_hk"] for r in hub_rows}
    for e in events:
        t = e["f"].get("platform")
        if "platform" in e["has"] and t is not None and len(t) <= 50:
            known.add(md5(t))
    return known


def platform_sat(events, stored_keys, hub_rows):
    known = known_platforms(events, hub_rows)
    best = {}
    for e in sorted(events, key=lambda e: e["id"]):
        f = e["f"]
        if not e["ok"] or e["event_type"] != "PLATFORM_UPDATE":
            continue
        p, ver = f.get("platform"), f.get("version")
        if p is None or (ver is not None and len(ver) > 20) or f.get("timestamp") is None or md5(p) not in known:
            continue
        st = f.get("is_stable")
        key = (md5(p), md5((ver or "") + (st or "")))
        if key in stored_keys or key in best:
            continue
        best[key] = (ver, {"true": True, "false": False}.get(st), wall(f.get("timestamp")))
    return best


def rejects(events, hub_rows):
    known = known_platforms(events, hub_rows)
    out = set()
    for e in events:
        i, f, t = e["id"], e["f"], e["event_type"]
        if not e["ok"]:
            out.add((i, "bad_payload"))
            continue
        if "user_id" in e["has"] and int32(f.get("user_id")) is None:
            out.add((i, "bad_user_id"))
        if "content_id" in e["has"] and int32(f.get("content_id")) is None:
            out.add((i, "bad_content_id"))
        if "platform" in e["has"] and (f.get("platform") is None or len(f["platform"]) > 50):
            out.add((i, "bad_platform"))
        if t in ("LOGIN", "ACTION") and f.get("event_id") is None:
            out.add((i, "no_event_id"))
        if t == "PROFILE_UPDATE":
            if f.get("user_id") is None:
                out.add((i, "no_user"))
            if f.get("subscription_level") is not None and len(f["subscription_level"]) > 20:
                out.add((i, "long_level"))
            if f.get("city") is not None and len(f["city"]) > 50:
                out.add((i, "long_city"))
        if t == "PLATFORM_UPDATE":
            if f.get("version") is not None and len(f["version"]) > 20:
                out.add((i, "long_version"))
            if f.get("timestamp") is None:
                out.add((i, "no_time"))
            if md5(f.get("platform")) not in known:
                out.add((i, "orphan_platform"))
    return out


def history(events, etype, parent_field, attrs, convert=lambda a: a):
    """Type-2 intervals per parent: list of (parent, attrs..., valid_from, valid_to, active)."""
    seen, obs = {}, []
    for e in sorted(events, key=lambda e: e["id"]):
        if not e["ok"] or e["event_type"] != etype:
            continue
        eid = e["f"].get("event_id")
        if eid is not None:
            if eid in seen:
                continue
            seen[eid] = e["id"]
        parent = md5(e["f"].get(parent_field))
        t = wall(e["f"].get("timestamp"))
        if parent is None or t is None:
            continue
        obs.append((parent, t, e["id"], convert(tuple(e["f"].get(a) for a in attrs))))
    obs.sort(key=lambda o: (o[0], o[1], o[2]))
    out, by_parent = [], {}
    for o in obs:
        by_parent.setdefault(o[0], []).append(o)
    for parent, seq in by_parent.items():
        kept, prev = [], object()
        for _, t, _, a in seq:
            if a != prev:
                kept.append((t, a))
            prev = a
        for j, (t, a) in enumerate(kept):
            nxt = kept[j + 1][0] if j + 1 < len(kept) else END
            out.append((parent, *a, t, nxt, nxt == END))
    return out


def nearest_rank(values, p):
    v = sorted(values)
    r = math.ceil(p * len(v) - 1e-9)
    return v[max(r, 1) - 1]

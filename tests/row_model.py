"""A plain-Python model of the jobs' semantics, row by row, for checking the
Spark plans on small tables. It is deliberately simple and slow."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

EPOCH = dt.datetime(1970, 1, 1)
LOCAL = dt.timedelta(hours=-3)
NS_LIMIT = 9.223372036854775e18
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?)(Z|[+-]\d{2}:?\d{2})?$")
SLASH = re.compile(r"^\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{2}:\d{2}$")
ALIASES = {"temp": "temperature", "temperatura": "temperature", "oxigeno": "oxygen", "od": "oxygen", "do": "oxygen"}


def load(doc: str):
    try:
        return json.loads(doc)
    except ValueError:
        return None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def nonempty(v):
    t = text(v)
    return t if t else None


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def time_parts(v):
    """(zoned, utc datetime or naive local datetime) or None."""
    if isinstance(v, dict):
        if "$date" not in v:
            return None
        v = v["$date"]
    if is_num(v):
        v = float(v)
        if math.isnan(v):
            return None
        ms = v > 1e11
        ns = v * (1e6 if ms else 1e9)
        if abs(ns) > NS_LIMIT:
            return None
        micros = round(v * (1e3 if ms else 1e6))
        return True, EPOCH + dt.timedelta(microseconds=micros)
    if isinstance(v, str):
        m = ISO.match(v)
        if m:
            base = m.group(1).replace("T", " ")
            if len(base) == 10:
                base += " 00:00:00"
            if len(base) == 16:
                base += ":00"
            frac = ""
            if "." in base:
                base, frac = base.split(".")
            t = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
            if frac:
                t += dt.timedelta(microseconds=int((frac + "000000")[:6]))
            if m.group(2):
                z = m.group(2)
                if z == "Z":
                    off = dt.timedelta(0)
                else:
                    sign = -1 if z[0] == "-" else 1
                    digits = z[1:].replace(":", "")
                    off = sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
                return True, t - off
            return False, t
        if SLASH.match(v):
            return True, dt.datetime.strptime(v, "%Y/%m/%d %H:%M:%S")
    return None


def local_ts(v):
    p = time_parts(v)
    if p is None:
        return None
    zoned, t = p
    return t + LOCAL if zoned else t


def canonical(k: str) -> str:
    k = k.lower().strip()
    return ALIASES.get(k, k)


def sensor_value(v):
    if is_num(v):
        return float(v)
    if isinstance(v, dict):
        x = v.get("value")
        if x is None or isinstance(x, (dict, list)):
            return None
        try:
            return float(x)
        except (TypeError, ValueError):
            return None
    return None


def truthy(v):
    return bool(v)


def normalize(doc: str):
    """(device_id, ts, location, sensors, alerts, record_id) of one document."""
    d = load(doc)
    if not isinstance(d, dict):
        return "unknown", None, "Sin Asignar", {}, [], ""
    meta = d.get("metadata")
    meta_id = meta.get("device_id") if isinstance(meta, dict) else None
    dev = nonempty(d.get("device_id")) or nonempty(d.get("dispositivo_id")) or nonempty(meta_id) or "unknown"
    loc = nonempty(d.get("location")) or nonempty(d.get("ubicacion")) or "Sin Asignar"
    payload = d.get("sensors") if truthy(d.get("sensors")) else d.get("datos")
    ok = payload is None or isinstance(payload, dict)
    sensors = {}
    if ok and isinstance(payload, dict):
        for k, v in payload.items():
            x = sensor_value(v)
            if x is not None:
                key = canonical(k)
                sensors.pop(key, None)
                sensors[key] = x
        sensors = {k: v for k, v in sensors.items() if not math.isnan(v)}
    ts = local_ts(d.get("timestamp")) if ok else None
    a = d.get("alerts")
    if isinstance(a, list):
        alerts = [x if isinstance(x, str) else text(x) if x is not None else "null" for x in a]
    elif isinstance(a, str):
        alerts = [a]
    else:
        alerts = []
    rid = d.get("_id")
    record = "" if rid is None else text(rid)
    return dev, ts, loc, sensors, alerts, record


def latest_per_device(readings):
    """readings: dicts with source_rank, device_id, ts, record_id, ..."""
    best = {}
    for r in readings:
        if r["device_id"] in ("", "unknown"):
            continue
        key = (-r["source_rank"], r["ts"] is not None, r["ts"] or dt.datetime.min, r["record_id"])
        cur = best.get(r["device_id"])
        if cur is None or key > cur[0]:
            best[r["device_id"]] = (key, r)
    return {k: v[1] for k, v in best.items()}


def registry(rows):
    """rows: (source_rank, device_key, doc) -> {id: (alias, location)} for winning docs."""
    win = {}
    for rank, key, doc in sorted(rows, key=lambda x: x[0]):
        if key == "" or key in win:
            continue
        d = load(doc)
        d = d if isinstance(d, dict) else {}
        alias = nonempty(d.get("alias")) or nonempty(d.get("nombre")) or key
        loc = nonempty(d.get("location")) or nonempty(d.get("ubicacion")) or "Desconocido"
        win[key] = (alias, loc, d)
    return win


def thresholds(doc: dict):
    """Per-sensor records from the merged threshold object of one registry document."""
    cur = doc.get("umbrales") if isinstance(doc.get("umbrales"), dict) else {}
    old = doc.get("thresholds") if isinstance(doc.get("thresholds"), dict) else {}
    merged = list(cur.items()) + [(k, v) for k, v in old.items() if k not in cur]
    out: dict[str, dict] = {}
    for k, v in merged:
        if isinstance(v, dict):
            out[k] = dict(v)
            continue
        if "_" not in k:
            continue
        sensor, param = k.rsplit("_", 1)
        if sensor in ("temp", "temperatura"):
            sensor = "temperature"
        out.setdefault(sensor, {})[param] = v
    return out


def num(x):
    if is_num(x):
        return float(x)
    if isinstance(x, str):
        try:
            return float(x)
        except ValueError:
            return None
    return None


def grade(value, rec, is_device):
    def first(*names, default):
        for n in names:
            x = num(rec.get(n)) if n in rec else None
            if x is not None:
                return x
        return default

    if is_device:
        cmin = first("critical_min", "min", default=-9999.0)
        cmax = first("critical_max", "max", default=9999.0)
        omin = first("min_value", "optimal_min", default=-9999.0)
        omax = first("max_value", "optimal_max", default=9999.0)
    else:
        cmin, cmax = rec["min"], rec["max"]
        omin, omax = rec["optimal_min"], rec["optimal_max"]
    if value < cmin or value > cmax:
        return 2
    if value < omin or value > omax:
        return 1
    return 0


def fleet_status(readings, reg, settings, as_of: dt.datetime, timeout_s: float = 60.0):
    """{device_id: (connection, health, status)} per the fleet rules."""
    latest = latest_per_device(readings)
    glob = {}
    for s in settings:
        glob.setdefault(s["sensor"].lower(), s)
    out = {}
    for dev in set(latest) | set(reg):
        r = latest.get(dev)
        ts = r["ts"] if r else None
        if ts is None or abs((as_of - ts).total_seconds()) > timeout_s:
            out[dev] = ("offline", "unknown", "offline")
            continue
        dev_th = {}
        if dev in reg:
            for k, v in thresholds(reg[dev][2]).items():
                dev_th.setdefault(k.lower(), v)
        if r["alerts"]:
            h = 2
        else:
            h = 0
            for k, v in r["sensors"].items():
                key = k.lower()
                if key in dev_th:
                    rec = dev_th[key]
                    if not rec:
                        continue
                    h = max(h, grade(v, rec, True))
                elif key in glob:
                    h = max(h, grade(v, glob[key], False))
        name = ["ok", "warning", "critical"][h]
        out[dev] = ("online", name, name)
    return out

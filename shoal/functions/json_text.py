"""Edits of JSON documents that keep the exact text of everything they do not change.

Spark's JSON functions write numbers anew (``1.50`` becomes ``1.5``), so the few
documents that are edited are cut at their members' own text.
"""

from __future__ import annotations

import json
import re
from json.decoder import scanstring

import pandas as pd
from pyspark.sql import functions as F

_SPACE = re.compile(r"[ \t\n\r]*")
_VALUE = json.JSONDecoder()


def members(text: str | None) -> list[tuple[str, str, str]] | None:
    """Key, the key's text and the value's text of each member of a JSON object; None for any other text."""
    def skip(at: int) -> int:
        return _SPACE.match(text, at).end()

    try:
        found, at = [], skip(0)
        if text[at] != "{":
            return None
        at = skip(at + 1)
        while text[at] != "}":
            key, end = scanstring(text, at + 1)
            start = skip(skip(end) + 1)
            _, stop = _VALUE.raw_decode(text, start)
            found.append((key, text[at:end], text[start:stop]))
            at = skip(stop)
            if text[at] == ",":
                at = skip(at + 1)
        return found
    except (TypeError, ValueError, IndexError):
        return None


def joined(parts: list[tuple[str, str, str]]) -> str:
    return "{" + ", ".join(f"{name}: {value}" for _, name, value in parts) + "}"


def with_members(parts: list[tuple[str, str, str]], new: dict[str, str]) -> list[tuple[str, str, str]]:
    """``parts`` with the values' text in ``new``, in place where the key is there already."""
    last = {key: value for key, _, value in parts} | new
    seen, out = set(), []
    for key, name, value in parts:
        if key not in new:
            out.append((key, name, value))
        elif key not in seen:
            seen.add(key)
            out.append((key, name, last[key]))
    return out + [(key, json.dumps(key, ensure_ascii=False), value) for key, value in new.items() if key not in seen]


def threshold_sensor(key: str, value: str, aliases: dict[str, str]) -> str | None:
    """The sensor, in lower case, that an entry of a threshold object is about."""
    if value.startswith("{"):
        return key.lower()
    sensor, underscore, _ = key.rpartition("_")
    return aliases.get(sensor, sensor).lower() if underscore else None


def edited_document(doc: str | None, fields: dict[str, str], records: dict[str, str], aliases: dict[str, str]) -> str | None:
    """A registry document with new texts in ``fields`` and new threshold ``records`` by sensor (JSON text).

    A record takes the place of all that either threshold object says about
    its sensor, whatever the case of its name.
    """
    if not fields and not records:
        return doc
    parts = members(doc) or []
    new = {name: json.dumps(value, ensure_ascii=False) for name, value in fields.items()}
    if records:
        for name in ("umbrales", "thresholds"):
            old = next((value for key, _, value in reversed(parts) if key == name), None)
            entries = members(old)
            kept = [e for e in entries or [] if threshold_sensor(e[0], e[2], aliases) not in records]
            if name == "umbrales":
                kept = with_members(kept, records)
            if name == "umbrales" or entries and len(kept) < len(entries):
                new[name] = joined(kept)
    return joined(with_members(parts, new))


def edit_documents(aliases: dict[str, str]):
    """``edited_document`` for columns ``doc`` and ``changes``, the JSON text of ``fields`` and a list of ``records``."""
    @F.pandas_udf("string")
    def edit(docs: pd.Series, changes: pd.Series) -> pd.Series:
        def one(doc: str | None, change: str) -> str | None:
            change = json.loads(change)
            records = {}
            for r in change.get("records", []):
                parts = [p[1:-1] for p in (r["bounds"], r["extra"]) if p != "{}"]
                records[r["sensor"]] = "{" + ",".join(parts) + "}"
            return edited_document(doc, change.get("fields", {}), records, aliases)

        return pd.Series([one(d, c) for d, c in zip(docs, changes)], dtype=object)

    return edit

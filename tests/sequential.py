"""Plain-Python appliers that take change commands one at a time, as an independent check of the set-based jobs."""

from __future__ import annotations

import datetime as dt
import re

_TIME = r"(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?"
_US = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})" + _TIME + "$", re.ASCII)
_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})" + _TIME + "$", re.ASCII)


def parse_text_date(text):
    if text is None:
        return None
    text = text.strip(" ")
    m = _US.match(text)
    if m:
        month, day, year = m.group(1), m.group(2), m.group(3)
    else:
        m = _ISO.match(text)
        if not m:
            return None
        year, month, day = m.group(1), m.group(2), m.group(3)
    hour, minute, second = (int(g) if g else 0 for g in m.groups()[3:6])
    try:
        return dt.datetime(int(year), int(month), int(day), hour, minute, second)
    except ValueError:
        return None


def _width_ok(text, width):
    return text is not None and len(text.rstrip(" ")) <= width


def weather_sequential(weather, edits):
    """weather: list of 8-tuples; edits: list of dicts. Returns (outcomes {seq: (id, status)}, final set of rows)."""
    rows = {}
    for r in weather:
        rows.setdefault(r[0], set()).add(tuple(r))
    mark = max(rows) if rows else 0
    out = {}
    for c in sorted(edits, key=lambda c: c["seq"]):
        k = c["weather_id"]
        when = parse_text_date(c["recorded_date"])
        vals = [c[x] for x in ("humidity", "temperature", "precipitation", "overcast", "wind_speed")]
        valid = all(v is not None for v in vals) and _width_ok(c["wind_direction"], 2) and when is not None
        payload = lambda key: (key, *vals, c["wind_direction"].rstrip(" ").ljust(2), when)
        if k is None:
            out[c["seq"]] = (None, "not_found")
        elif k == 0:
            if valid:
                mark += 1
                rows[mark] = {payload(mark)}
                out[c["seq"]] = (mark, "added")
            else:
                out[c["seq"]] = (None, "rejected")
        elif c["archive"]:
            out[c["seq"]] = (k, "deleted" if rows.pop(k, None) is not None else "not_found")
        elif k not in rows:
            out[c["seq"]] = (k, "not_found")
        elif valid:
            rows[k] = {payload(k)}
            out[c["seq"]] = (k, "updated")
        else:
            out[c["seq"]] = (k, "rejected")
    return out, {r for group in rows.values() for r in group}


def plant_sequential(plants, edits, type_ids, visited, harvested):
    rows = {r[0]: list(r) for r in plants}
    mark = max(rows) if rows else 0
    out = {}
    for c in sorted(edits, key=lambda c: c["seq"]):
        k = c["plant_id"]
        links = [c["plant_type_id"], c["harvest_id"], c["tended_id"], c["location_id"]]
        valid = c["plant_type_id"] is not None and c["plant_type_id"] in type_ids
        if k is None:
            out[c["seq"]] = (None, "not_found")
        elif k == 0:
            if valid:
                mark += 1
                rows[mark] = [mark, *links, None, 0]
                out[c["seq"]] = (mark, "added")
            else:
                out[c["seq"]] = (None, "rejected")
        elif k not in rows:
            out[c["seq"]] = (k, "not_found")
        elif c["archived"] == 1:
            if k in visited:
                rows[k][6] = 1
                out[c["seq"]] = (k, "archived")
            elif k in harvested:
                out[c["seq"]] = (k, "rejected")
            else:
                del rows[k]
                out[c["seq"]] = (k, "deleted")
        elif valid:
            rows[k][1:5] = links
            out[c["seq"]] = (k, "updated")
        else:
            out[c["seq"]] = (k, "rejected")
    return out, {tuple(r) for r in rows.values()}


def type_sequential(types, edits, used):
    rows = {r[0]: list(r) for r in types}
    mark = max(rows) if rows else 0
    out = {}
    for c in sorted(edits, key=lambda c: c["seq"]):
        k = c["plant_type_id"]
        vals = [c["plant_name"], c["plant_breed"], c["days_to_harvest"], c["description"]]
        valid = (all(v is not None for v in vals) and _width_ok(c["plant_name"], 40)
                 and _width_ok(c["plant_breed"], 40) and _width_ok(c["description"], 1000))
        if k is None:
            out[c["seq"]] = (None, "not_found")
        elif k == 0:
            if valid:
                mark += 1
                rows[mark] = [mark, *vals, False]
                out[c["seq"]] = (mark, "added")
            else:
                out[c["seq"]] = (None, "rejected")
        elif k not in rows:
            out[c["seq"]] = (k, "not_found")
        elif c["archived"] == 1:
            if k in used:
                rows[k][5] = True
                out[c["seq"]] = (k, "archived")
            else:
                del rows[k]
                out[c["seq"]] = (k, "deleted")
        elif valid:
            rows[k][1:5] = vals
            out[c["seq"]] = (k, "updated")
        else:
            out[c["seq"]] = (k, "rejected")
    return out, {tuple(r) for r in rows.values()}

"""A plain-Python replay of the paging rules, used as the brute-force reference.

It walks each fetch run request by request, exactly as a client would, over
the archived responses. Slow and single-threaded on purpose: it is the
specification the Spark implementation is checked against.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re

ISO = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?",
    re.ASCII,
)


def iso_ms(text):
    """ISO-8601 text to UTC epoch ms, or None."""
    if text is None:
        return None
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    try:
        day = dt.date(int(y), int(mo), int(d))
    except ValueError:
        return None
    hh, mi, ss = int(hh or 0), int(mi or 0), int(ss or 0)
    if hh > 23 or mi > 59 or ss > 59:
        return None
    ms = calendar.timegm(day.timetuple()) * 1000 + hh * 3_600_000 + mi * 60_000 + ss * 1000
    ms += int((frac or "0")[:3].ljust(3, "0"))
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        zh, zm = int(zone[1:3]), int(zone[4:6])
        if zh > 23 or zm > 59:
            return None
        ms -= sign * (zh * 3_600_000 + zm * 60_000)
    return ms


def _count(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, str) and re.fullmatch(r"\s*-?\d+\s*", value):
        return int(value)
    return None


def _text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def _int(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, str) and re.fullmatch(r"-?\d+", value.strip()):
        return int(value)
    return None


def _parse(body):
    if body is None:
        return None, False
    try:
        doc = json.loads(body)
    except ValueError:
        return None, False
    return doc, isinstance(doc, dict)


# Declared counts of the answered pages of each run, filled by ``replay``.
DECLARED: dict = {}


def replay(pages: list[dict]) -> tuple[list[tuple], dict, list[tuple]]:
    """Requests made, per-run outcome and kept records for archived page rows.

    ``pages`` are api_pages rows as dicts. Returns (requests, outcomes,
    records) where requests are (run_id, page_offset, attempts_used,
    answered, records, count_in_force), outcomes map run_id to 'ok',
    'empty', 'failed_http' or 'failed_json', and records are (run_id,
    station, datatype, date_ms, attributes list, value).
    """
    DECLARED.clear()
    runs: dict = {}
    for p in pages:
        runs.setdefault(p["run_id"], []).append(p)
    requests, outcomes, kept = [], {}, []
    for run_id, rows in runs.items():
        start = min(r["page_offset"] for r in rows)
        limit = min(r["page_limit"] for r in rows)
        by_offset: dict = {}
        for r in rows:
            by_offset.setdefault(r["page_offset"], []).append(r)
        offset, count, outcome, run_records = start, None, None, []
        while True:
            tried = sorted((r for r in by_offset.get(offset, []) if 1 <= r["attempt"] <= 3), key=lambda r: r["attempt"])
            if not tried:
                requests.append((run_id, offset, 0, False, 0, count))
                break
            answer = next((r for r in tried if r["http_status"] == 200), None)
            if answer is None:
                requests.append((run_id, offset, 3, False, 0, count))
                outcome = "failed_http"
                break
            doc, is_object = _parse(answer["body"])
            if not is_object:
                requests.append((run_id, offset, answer["attempt"], True, 0, count))
                outcome = "failed_json"
                break
            found = doc
            for key in ("metadata", "resultset", "count"):
                found = found.get(key) if isinstance(found, dict) else None
            declared = _count(found)
            DECLARED.setdefault(run_id, []).append(declared)
            if declared is not None:
                count = declared
            results = doc.get("results")
            results = results if isinstance(results, list) else []
            requests.append((run_id, offset, answer["attempt"], True, len(results), count))
            for rec in results:
                rec = rec if isinstance(rec, dict) else {}
                attrs = _text(rec.get("attributes"))
                run_records.append(
                    (
                        run_id,
                        _text(rec.get("station")),
                        _text(rec.get("datatype")),
                        iso_ms(_text(rec.get("date"))),
                        None if attrs is None else attrs.split(","),
                        _int(rec.get("value")),
                    )
                )
            if count is None or not results:
                break
            offset += limit
            if offset > count:
                break
        if outcome is None:
            outcome = "ok" if run_records else "empty"
            kept += run_records
        outcomes[run_id] = outcome
    return requests, outcomes, kept

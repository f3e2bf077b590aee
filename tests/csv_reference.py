"""Plain-Python reading of chart-event CSV lines, used to check the Spark loader."""

from __future__ import annotations

import csv
import datetime as dt
import re

COLUMNS = ["subject_id", "hadm_id", "stay_id", "caregiver_id", "charttime", "storetime",
           "itemid", "value", "valuenum", "valueuom", "warning"]
HEADER = ",".join(COLUMNS)
INT_RE = re.compile(r"^\s*[+-]?[0-9]+\s*$")
NUM_RE = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _conv(kind, raw):
    if kind == "ts":
        return dt.datetime.strptime(raw, "%Y-%m-%d %H:%M:%S") if re.fullmatch(
            r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", raw) else None
    if kind == "num":
        return float(raw) if NUM_RE.match(raw) else None
    if kind in ("long", "int", "short"):
        if not INT_RE.match(raw):
            return None
        v = int(raw)
        lim = {"long": 2 ** 63, "int": 2 ** 31, "short": 2 ** 15}[kind]
        return v if -lim <= v < lim else None
    return raw


KINDS = ["long", "long", "long", "str", "ts", "ts", "int", "str", "num", "str", "short"]


def load(rows):
    """rows: (file_name, line_no, bytes).  Returns (records, {file: first bad line})."""
    by_file = {}
    for f, n, b in rows:
        by_file.setdefault(f, []).append((n, b))
    out, rejected = [], {}
    for f, lines in by_file.items():
        recs, first_bad = [], None
        for n, b in sorted(lines):
            text = bytes(b).decode("utf-8", errors="replace").replace("\x00", "")
            if text == "" or text == HEADER:
                continue
            fields = next(csv.reader([text]))
            bad = len(fields) != 11
            vals = []
            if not bad:
                for c, k, raw in zip(COLUMNS, KINDS, fields):
                    if raw == "":
                        if c in ("subject_id", "hadm_id", "stay_id", "charttime", "itemid"):
                            bad = True
                        vals.append(None)
                        continue
                    try:
                        v = _conv(k, raw)
                    except ValueError:
                        v = None
                    if v is None:
                        bad = True
                    vals.append(v)
            if bad:
                first_bad = n if first_bad is None else min(first_bad, n)
            else:
                recs.append(tuple(vals) + (f,))
        if first_bad is None:
            out.extend(recs)
        else:
            rejected[f] = first_bad
    return out, rejected

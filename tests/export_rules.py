"""A plain-Python statement of the export-file rules, used as a brute-force
check of the Spark parser on small tables."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_TS = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]+))?")


def parse_int(s, bits=32):
    if not _INT.fullmatch(s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def parse_double(s):
    if not _DEC.fullmatch(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def parse_ts(s):
    m = _TS.fullmatch(s)
    if not m:
        return None
    y, mo, d, h, mi, se = (int(m.group(i)) for i in range(1, 7))
    frac = (m.group(8) or "")[:6].ljust(6, "0")
    try:
        return dt.datetime(y, mo, d, h, mi, se, int(frac))
    except ValueError:
        return None


PARSERS = {"integer": parse_int, "double": parse_double, "timestamp": parse_ts}


def parse(rows, fields):
    """rows: (file_name, arrived_at, line_no, line). Returns (records, rejects,
    full) where records are (file_name, line_no, arrived_at, {name: value}),
    rejects (file_name, line_no, line, reason, column) and full the
    (file_name, line_no, {name: text}) of every 17-field data line."""
    by_file = defaultdict(list)
    for r in rows:
        by_file[r[0]].append(r)
    records, rejects, full = [], [], []
    names_declared = [n for n, _ in fields]
    types = dict(fields)
    for fname, rs in by_file.items():
        rs.sort(key=lambda r: r[2])
        header = None
        hnames = []
        for _, arrived, no, line in rs:
            text = line[:-1] if line.endswith("\r") else line
            if no == 1:
                if text.startswith("﻿"):
                    text = text[1:]
                header, hnames = text, text.split(",")
                continue
            if text == header or text == "":
                continue
            parts = text.split(",")
            if len(parts) != len(fields):
                rejects.append((fname, no, line, "field_count", None))
                continue
            by_name = {}
            for i, h in enumerate(hnames):
                if h in types and h not in by_name:
                    by_name[h] = parts[i]
            full.append((fname, no, by_name))
            values, bad = {}, None
            for i, h in enumerate(hnames):
                if h not in types:
                    continue
                s = by_name[h]
                if s == "":
                    values[h] = None
                    continue
                v = PARSERS[types[h]](s)
                if v is None and bad is None:
                    bad = h
                values[h] = v
            if bad is not None:
                rejects.append((fname, no, line, "bad_value", bad))
            else:
                records.append((fname, no, arrived, {n: values.get(n) for n in names_declared}))
    return records, rejects, full

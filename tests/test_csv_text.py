"""CSV text scans checked against a plain-Python reading of the same lines."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pytest

from salesframe.plans import exports

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def split_fields(text: str) -> list[str]:
    """Comma split with double-quote quoting, one character at a time."""
    fields, cur, quoted, i = [], [], False, 0
    while i < len(text):
        c = text[i]
        if c == '"':
            if quoted and i + 1 < len(text) and text[i + 1] == '"':
                cur.append('"')
                i += 1
            else:
                quoted = not quoted
        elif c == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(c)
        i += 1
    fields.append("".join(cur))
    return fields


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def is_blank(text: str) -> bool:
    return all(ord(c) <= 0x20 for c in text)


def classify(line: str):
    """(None, None) for skipped lines, (reason, None) for rejects, (None, fields) for good."""
    text = strip_cr(line)
    if is_blank(text):
        return "skip", None
    f = split_fields(text)
    if f[0] == "index":
        return "skip", None
    if len(f) != 23:
        return "field_count", None
    if not INT.fullmatch(f[0]):
        return "bad_index", None
    if f[13] != "" and not (INT.fullmatch(f[13]) and -(2**31) <= int(f[13]) < 2**31):
        return "bad_qty", None
    if f[15] not in ("", "NaN") and not DEC.fullmatch(f[15]):
        return "bad_amount", None
    return None, f


def typed(f: list[str]) -> list:
    out = []
    for i, v in enumerate(f):
        if v == "":
            out.append(None)
        elif i in (0, 13):
            out.append(int(v))
        elif i == 15:
            out.append(float(v))
        elif i == 21:
            out.append({"True": True, "False": False}.get(v))
        else:
            out.append(v)
    return out


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    return round(v, 6) if isinstance(v, float) else v


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    return sorted(
        (tuple(norm(v) for v in r) for r in pdf[cols].itertuples(index=False, name=None)),
        key=lambda r: (r[0], r[1]),
    )


def stored_lines(base_dir: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(base_dir, "report_text_lines.parquet"))


# Made-up export lines for the test: quoting, blank lines, headers and broken values.
GOOD = ",".join(
    ["7", "405-1", "04-30-22", "Shipped", "Merchant", "Amazon.in", "Standard", "JNE1", "JNE1-KR-L",
     "kurta", "L", "B0", "Shipped", "2", "INR", "-12.50", "\"A, B\"", "KERALA ", "68", "IN",
     '"x, y ""z"""', "True", ""]
)
MADE_UP = [
    GOOD,
    GOOD + "\r",
    "   \t",
    "",
    '"index","Order ID"',
    GOOD.replace("7,", "x7,", 1),
    GOOD.replace(",2,INR,", ",1.0,INR,"),
    GOOD.replace(",-12.50,", ",\"1,299.00\","),
    GOOD.replace(",-12.50,", ",NaN,"),
    GOOD.replace(",-12.50,", ",N/A,"),
    GOOD + ",extra",
    GOOD.replace(",True,", ",yes,"),
]


@pytest.fixture(scope="module")
def made_up(spark):
    pdf = pd.DataFrame(
        {
            "line_id": range(len(MADE_UP)),
            "file_name": ["exports/made-up.csv"] * len(MADE_UP),
            "line_no": range(1, len(MADE_UP) + 1),
            "line": MADE_UP,
        }
    )
    return pdf, spark.createDataFrame(pdf)


def expected_rejects(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for r in pdf.itertuples(index=False):
        reason, _ = classify(r.line)
        if reason not in (None, "skip"):
            out.append((r.file_name, r.line_no, r.line, reason))
    return sorted(out, key=lambda r: (r[0], r[1]))


def expected_named(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for r in pdf.itertuples(index=False):
        reason, f = classify(r.line)
        if reason is None:
            out.append(tuple(norm(v) for v in [r.file_name, r.line_no, *typed(f)]))
    return sorted(out, key=lambda r: (r[0], r[1]))


def test_data_lines_drop_only_headers(spark, sf_mid):
    pdf = stored_lines(sf_mid)

    def header(line):
        first = strip_cr(line).split(",", 1)[0]
        if len(first) >= 2 and first.startswith('"') and first.endswith('"'):
            first = first[1:-1]
        return first == "index"

    want = sorted(int(i) for i, l in zip(pdf.line_id, pdf.line) if not header(l))
    got = sorted(r.line_id for r in exports.csv_data_lines(spark, sf_mid).select("line_id").collect())
    assert got == want
    assert len(want) < len(pdf)

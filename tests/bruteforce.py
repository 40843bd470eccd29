"""Plain-Python statements of the stream rules, row by row, for tests."""

from __future__ import annotations

import base64
import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

B64 = re.compile(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")
EPOCH0 = dt.datetime(1970, 1, 1)
RUN_TIME = dt.datetime(2025, 1, 1)


def decode(data: str):
    """(payload dict or None, reason)."""
    text = re.sub(r"[\r\n]", "", data or "")
    if not text or not B64.match(text):
        return None, "bad_base64"
    raw = base64.b64decode(text, validate=True)
    try:
        s = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None, "bad_utf8"
    try:
        obj = json.loads(s)
    except ValueError:
        return None, "bad_json"
    if not isinstance(obj, dict):
        return None, "bad_json"
    return obj, None


def route_of(arn: str):
    parts = arn.split("/")
    return parts[1] if len(parts) >= 2 else None


def epoch(text):
    """Milliseconds above 1e12, else seconds; exact to the microsecond."""
    if text is None or not re.match(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$", text):
        return None
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None
    micros = int((d * 1000) if d > Decimal("1e12") else (d * 1000000))
    try:
        return EPOCH0 + dt.timedelta(microseconds=micros)
    except OverflowError:
        return None


def leaves(obj, path=None, skip_old=True):
    out = []
    if isinstance(obj, dict):
        for k, v in obj.items():
            if skip_old and path == "dynamodb" and k == "OldImage":
                continue
            out += leaves(v, k if path is None else f"{path}_{k}", skip_old)
    elif isinstance(obj, list):
        for i, v in enumerate(obj):
            out += leaves(v, str(i) if path is None else f"{path}_{i}", skip_old)
    else:
        out.append((path, obj))
    return out


def leaf_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def lake_name(path):
    """Letter by letter: a capital opens a word unless it continues a run of
    capitals; only a run at the very start ends after its first letter."""
    name = ""
    for i, letter in enumerate(path):
        capital = "A" <= letter <= "Z"
        continues = i > 1 and "A" <= path[i - 1] <= "Z"
        name += ("_" if capital and i and not continues else "") + (letter.lower() if capital else letter)
    return name.replace("__", "_").replace("-", "")


def named_leaves(obj):
    """{name: (path, text)}: per name the raw path sorting first wins."""
    best = {}
    for path, v in leaves(obj):
        name = lake_name(path)
        if name not in best or path < best[name][0]:
            best[name] = (path, leaf_text(v))
    return best


def tag(typed, t):
    return typed.get(t) if isinstance(typed, dict) else None

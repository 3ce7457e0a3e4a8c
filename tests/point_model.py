"""A short pure-Python statement of the point rules, used to check the Spark jobs row by row."""

import json
import math

TIME_KEYS = ("timestamp", "t", "Timestamp")
MIN_MS, MAX_MS = -62135596800000, 253402300799999


def _reject_constant(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(object_pairs_hook=lambda pairs: ("obj", pairs),
                            parse_constant=_reject_constant)


def classify(payload, ingest_ms):
    """Returns (reason, None) or (None, (time_ms, tags, fields, flags))."""
    if payload is None:
        return "null", None
    text = bytes(payload).decode("utf-8", errors="replace")
    if text.strip(" \t\r\n") == "":
        return "empty", None
    body = text.lstrip(" \t\r\n")
    try:
        value, _ = _DECODER.raw_decode(body)
    except (ValueError, RecursionError):
        return "malformed", None
    if not (isinstance(value, tuple) and value[0] == "obj"):
        return "not_object", None
    obj = {}
    for k, v in value[1]:
        obj[k] = v  # a repeated key keeps its first place and its last value
    time_key = None
    for k, v in obj.items():
        if k in TIME_KEYS and _is_number(v):
            time_key = k
    if time_key is None:
        ms = ingest_ms
    else:
        v = obj[time_key]
        if isinstance(v, float) and not math.isfinite(v):
            return "bad_time", None
        ms = int(v) if isinstance(v, int) else math.trunc(v)
        if not MIN_MS <= ms <= MAX_MS:
            return "bad_time", None
    tags = {k: v for k, v in obj.items() if isinstance(v, str)}
    flags = {k: v for k, v in obj.items() if isinstance(v, bool)}
    fields = {k: float(v) for k, v in obj.items() if _is_number(v) and k not in TIME_KEYS}
    return None, (ms, tags, fields, flags)


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def parse_object(payload):
    """The accepted JSON object of a payload as a dict (document order, last value), else None."""
    if payload is None:
        return None
    body = bytes(payload).decode("utf-8", errors="replace").lstrip(" \t\r\n")
    try:
        value, _ = _DECODER.raw_decode(body)
    except (ValueError, RecursionError):
        return None
    if not (isinstance(value, tuple) and value[0] == "obj"):
        return None
    return _plain(value)


def _plain(v):
    if isinstance(v, tuple) and v and v[0] == "obj":
        out = {}
        for k, x in v[1]:
            out[k] = _plain(x)
        return out
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v

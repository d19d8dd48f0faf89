"""Field parsing and rejection reasons against plain Python over the odd tables."""

import datetime as dt
import json
import re

from tidewater.operators import messages
from tidewater.plans import time_queries
from tidewater.sources import topics

ISO = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[Tt]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.[0-9]{1,6})?[Zz]")


def _reject(name):
    raise ValueError(name)


def _load(value):
    try:
        obj = json.loads(value, parse_constant=_reject)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def time_reason(value):
    if value is None:
        return "null_value"
    obj = _load(value)
    if obj is None:
        return "bad_json"
    if "time" not in obj:
        return "missing_field"
    text = obj["time"]
    if not isinstance(text, str):
        return "not_string"
    m = ISO.fullmatch(text)
    if m is None:
        return "bad_format"
    try:
        dt.datetime(*(int(g) for g in m.groups()[:6]))
    except ValueError:
        return "bad_date"
    return None


def java_double_text(x):
    """A double as Java's Double.toString writes it (what a JSON tree's asText gives)."""
    from decimal import Decimal
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        return repr(x)
    sign, digits, exponent = Decimal(repr(x)).normalize().as_tuple()
    text = "".join(map(str, digits))
    power = exponent + len(text) - 1
    return ("-" if sign else "") + text[0] + "." + (text[1:] or "0") + "E" + str(power)


def name_kind_text(value):
    obj = None if value is None else _load(value)
    if obj is None or "name" not in obj:
        return None, None
    v = obj["name"]
    if isinstance(v, str):
        return "string", v
    if isinstance(v, bool):
        return "boolean", "true" if v else "false"
    if isinstance(v, int):
        return "number", str(v)
    if isinstance(v, float):
        return "number", java_double_text(v)
    if v is None:
        return "null", "null"
    return ("object" if isinstance(v, dict) else "array"), ""


def _values(spark, tables, name):
    df = topics.read_topic(spark, topics.table_path(tables, name)).select("seq", "value").toPandas()
    return dict(zip(df["seq"], df["value"]))


def test_time_reasons(spark, odd):
    values = _values(spark, odd, "time_topic")
    got = {r["seq"]: r["reason"] for r in time_queries.parse_time_field(spark, odd).collect()}
    classified = messages.time_messages(topics.read_topic(spark, topics.table_path(odd, "time_topic")))
    full = {r["seq"]: r["reason"] for r in classified.select("seq", "reason").collect()}
    for seq, value in values.items():
        expected = time_reason(value)
        assert full[seq] == expected, value
        assert got[seq] == (expected if expected in ("null_value", "bad_json", "missing_field", "not_string") else None)
    report = {r["reason"]: r["records"] for r in time_queries.time_reject_report(spark, odd).collect()}
    counts = {}
    for value in values.values():
        reason = time_reason(value)
        if reason:
            counts[reason] = counts.get(reason, 0) + 1
    assert report == counts


def _load_typed(value):
    """Parse strictly, tagging numbers with their token kind (integer or float) and text."""
    try:
        obj = json.loads(value, parse_constant=_reject, parse_int=lambda s: ("integer", s),
                         parse_float=lambda s: ("float", s))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def usecs_form_and_value(value):
    if value is None:
        return "null_value", None
    obj = _load_typed(value)
    if obj is None:
        return "bad_json", None
    if "usecs" not in obj:
        return "missing", None
    v = obj["usecs"]
    if isinstance(v, tuple):
        from decimal import Decimal
        number = Decimal(v[1])
        integral = number == number.to_integral_value() and -(2**63) <= number < 2**63
        return v[0], int(number) if integral else None
    if isinstance(v, str):
        return "string", None
    if v is None:
        return "null", None
    return "other", None


def test_usecs_forms(spark, odd):
    values = _values(spark, odd, "usecs_topic")
    decoded = messages.usecs_messages(topics.read_topic(spark, topics.table_path(odd, "usecs_topic")))
    got = {r["seq"]: (r["form"], r["usecs"]) for r in decoded.select("seq", "form", "usecs").collect()}
    for seq, value in values.items():
        assert got[seq] == usecs_form_and_value(value), value


def test_firstname_results(spark, odd):
    values = _values(spark, odd, "firstname_topic")
    decoded = messages.firstname_messages(topics.read_topic(spark, topics.table_path(odd, "firstname_topic")))
    got = {r["seq"]: (r["firstname"], r["totalchars"]) for r in decoded.select("seq", "firstname", "totalchars").collect()}
    for seq, value in values.items():
        obj = None if value is None else _load_typed(value)
        name = obj.get("firstname") if obj else None
        total = obj.get("totalchars") if obj else None
        expected_total = int(total[1]) if isinstance(total, tuple) and total[0] == "integer" and -(2**63) <= int(total[1]) < 2**63 else None
        assert got[seq] == (name if isinstance(name, str) else None, expected_total), value

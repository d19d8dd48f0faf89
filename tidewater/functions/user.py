"""The time conversion as a caller's own Python function, applied as a typed user function.

``time_message_to_usecs_message`` is written the way a user writes such a
function: plain Python over one message. ``time_message_udf`` wraps it as an
Arrow-batched pandas UDF declared to return a string, so rows travel to Python in
batches and the output of a row does not depend on which batch it lands in. The
built-in column path (:mod:`tidewater.functions.clock`) is the fast path; this
one exists for logic that callers keep in Python.
"""

from __future__ import annotations

import sys

import datetime as _dt
import json
import re

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Functions here run in Python workers; ship them by value so workers need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Accepted time text, as in clock.ISO_UTC_PATTERN, with named fields.
_ISO = re.compile(
    r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[Tt]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?:\.([0-9]{1,6}))?[Zz]"
)
_EPOCH = _dt.datetime(1970, 1, 1)


def _reject_constant(name: str):
    raise ValueError(f"not strict JSON: {name}")


def time_message_to_usecs_message(message: str | None) -> str | None:
    """``{"time": ISO-8601 UTC}`` to ``{"usecs": n}`` (one space after the colon), or None if rejected."""
    if message is None:
        return None
    try:
        obj = json.loads(message, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    text = obj.get("time")
    if not isinstance(text, str):
        return None
    m = _ISO.fullmatch(text)
    if m is None:
        return None
    year, month, day, hour, minute, second = (int(g) for g in m.groups()[:6])
    micros = int((m.group(7) or "").ljust(6, "0"))
    try:
        instant = _dt.datetime(year, month, day, hour, minute, second, micros)
    except ValueError:
        return None
    delta = instant - _EPOCH
    usecs = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return json.dumps({"usecs": usecs})


@F.pandas_udf(StringType())
def time_message_udf(messages: pd.Series) -> pd.Series:
    return messages.map(time_message_to_usecs_message, na_action=None).astype(object)

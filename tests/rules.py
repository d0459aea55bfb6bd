"""Plain-Python statements of the reading rules, used as brute-force
references for the Spark operators."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

INT_FIELDS = ["aqi", "idx"]
DOUBLE_FIELDS = ["iaqi_h", "iaqi_t", "iaqi_pm1", "iaqi_pm10", "iaqi_pm25", "station_coords_lat", "station_coords_lon"]
STRING_FIELDS = ["dominentpol", "station"]
FIELDS = ["aqi", "idx", "dominentpol", "iaqi_h", "iaqi_t", "iaqi_pm1", "iaqi_pm10", "iaqi_pm25", "station",
          "station_coords_lat", "station_coords_lon", "time"]

_PLAIN = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$")
_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})$")


def _clock(m):
    try:
        return dt.datetime(*[int(m.group(i)) for i in range(1, 7)])
    except ValueError:
        return None


def parse_time(text):
    if not isinstance(text, str):
        return None
    m = _PLAIN.match(text)
    if m:
        return _clock(m)
    m = _ISO.match(text)
    if m:
        local = _clock(m)
        if local is None:
            return None
        off = m.group(7)
        if off == "Z":
            return local
        sign = -1 if off[0] == "-" else 1
        return local - sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return None


def parse_message(text):
    """(values dict, malformed) for one message text."""
    empty = {f: None for f in FIELDS}
    if text is None or text == "":
        return empty, True
    try:
        obj = json.loads(text)
    except ValueError:
        return empty, True
    if not isinstance(obj, dict):
        return empty, True
    out, lost = {}, False
    for f in FIELDS:
        v = obj.get(f)
        value = None
        if v is not None:
            if f in INT_FIELDS:
                if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31:
                    value = v
            elif f in DOUBLE_FIELDS:
                if isinstance(v, (int, float)) and not isinstance(v, bool):
                    value = float(v)
            elif f in STRING_FIELDS:
                value = v if isinstance(v, str) else None
            else:
                value = parse_time(v)
            lost = lost or value is None
        out[f] = value
    return out, lost


def reasons(values):
    r = []
    for f in ["aqi", "idx", "station", "time"]:
        if values[f] is None:
            r.append(f"{f}_null")
    st, dp = values["station"], values["dominentpol"]
    if st is not None and len(st) > 255:
        r.append("station_too_long")
    if dp is not None and len(dp) > 10:
        r.append("pollutant_too_long")
    if st is not None and len(st) > 50:
        r.append("location_too_long")
    return sorted(r)


def to_int(v):
    if v is None or math.isnan(v) or math.isinf(v):
        return None
    r = round(v)
    return r if -2**31 <= r < 2**31 else None


def sunday1(d: dt.datetime) -> int:
    return (d.isoweekday() % 7) + 1

"""Sensitive-data patterns for column names and values.

Name patterns run on the lower-cased column name.  A "word" is bounded by the
name's ends or by characters other than letters, digits and underscore.
Value patterns run on a value stripped of surrounding white space; the first
one that matches decides, and a date-like value is a guard that is never
reported.  Over-flagging is intended: any ten-digit identifier is a phone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from portage.functions.text import WHITESPACE_CLASS, strip_ws_edges

_W = "[\\p{L}\\p{N}_]"


def _word(w: str) -> str:
    return f"(?<!{_W}){w}(?!{_W})"


# Category -> pattern over the lower-cased column name, in reporting order.
NAME_PATTERNS: dict[str, str] = {
    "person_name": "nm$|^name$|fullname|full_name",
    "date_of_birth": f"{_word('dob')}|date_of_birth|birthdt|birth_dt",
    "ssn": f"{_word('ssn')}|socialsecurity|social_security",
    "email": "email|e-mail|e_mail",
    "phone": "phone|mobile|telnum|tel_num",
    "address": f"{_word('addr')}|{_word('zip')}|street|postal",
    "medical_record_number": f"{_word('mrn')}|medical_record",
    "provider_identifier": "(^|_)npi(_|$)",
    "diagnosis_phi": "^dx_|diagnos",
    "service_date_phi": "admit_dt|admitdt|discharge_dt|dischargedt|enc_dt|encdt",
}

_WS_INNER = WHITESPACE_CLASS[1:-1]

# Value patterns in the order they are tried; ``date_like`` is a guard only.
VALUE_PATTERNS: list[tuple[str, str]] = [
    ("date_like", "^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    ("email", f"^[^@{_WS_INNER}]+@[^@{_WS_INNER}]+\\.[A-Za-z]{{2,}}$"),
    ("ssn", "^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
    (
        "phone",
        f"^\\+?[0-9]{{0,3}}[-.{_WS_INNER}]?\\(?[0-9]{{3}}\\)?[-.{_WS_INNER}]?[0-9]{{3}}"
        f"[-.{_WS_INNER}]?[0-9]{{4}}$",
    ),
]
SUPPRESSED_VALUE_CATEGORIES = frozenset({"date_like"})


def name_categories(name: Column) -> Column:
    """Array of every category whose name pattern occurs in ``name``."""
    low = F.lower(name)
    hits = [F.when(low.rlike(p), F.lit(cat)) for cat, p in NAME_PATTERNS.items()]
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


# Cheap necessary conditions tried before each pattern, so long free text is
# rejected without running the expressions: a date-like value has at least
# 10 characters, an e-mail holds '@', an SSN has exactly 11 characters and a
# phone number at most 19.
def _precondition(cat: str, v: Column) -> Column:
    n = F.length(v)
    return {
        "date_like": n >= 10,
        "email": F.instr(v, "@") > 0,
        "ssn": n == 11,
        "phone": n <= 19,
    }[cat]


def value_category(value: Column) -> Column:
    """The reported category of the first value pattern that matches, or null."""
    v = strip_ws_edges(value)
    expr = None
    for cat, p in VALUE_PATTERNS:
        label = F.lit(None).cast("string") if cat in SUPPRESSED_VALUE_CATEGORIES else F.lit(cat)
        hit = _precondition(cat, v) & v.rlike(p)
        expr = F.when(hit, label) if expr is None else expr.when(hit, label)
    return expr

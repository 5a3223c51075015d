"""JSON texts in one form: keys sorted at every depth, so that equal documents have equal text."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SURROGATE = re.compile("[\ud800-\udfff]")


class _Number(str):
    """A JSON number as it was written, so that no digit is lost."""


def _text(value: object) -> str:
    """``value`` as JSON with sorted keys, one space after commas and colons, and characters unescaped where possible."""
    if isinstance(value, dict):
        return "{" + ", ".join(f"{_text(key)}: {_text(value[key])}" for key in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(map(_text, value)) + "]"
    if isinstance(value, _Number):
        return str(value)
    # Half of a surrogate pair can't be written in UTF-8 and stays escaped.
    return SURROGATE.sub(lambda half: f"\\u{ord(half[0]):04x}", json.dumps(value, ensure_ascii=False))


def sorted_object(text: str | None, field: str | None = None) -> str | None:
    """The JSON object in ``text``, or in its ``field``, in sorted form; None if there is none."""
    try:
        value = json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=_Number)
    except (TypeError, ValueError):
        return None
    if field is not None:
        value = value.get(field) if isinstance(value, dict) else None
    return _text(value) if isinstance(value, dict) else None


@F.pandas_udf(StringType())
def sorted_json(texts: pd.Series) -> pd.Series:
    """JSON objects with their keys sorted at every depth; NULL for anything else."""
    return texts.map(sorted_object, na_action="ignore").astype(object)


@F.pandas_udf(StringType())
def sorted_payload(messages: pd.Series) -> pd.Series:
    """The ``payload`` object of JSON messages with its keys sorted at every depth; NULL if it is none."""
    return messages.map(lambda text: sorted_object(text, "payload"), na_action="ignore").astype(object)

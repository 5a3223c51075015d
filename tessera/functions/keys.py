"""Deterministic key expressions for vault tables.

Both are pure JVM expressions (no Python UDF) and portable: any engine with
``sha1``/``md5`` reproduces them.

* ``uuid5`` - RFC 4122 name-based UUID (version 5) of a namespace and the
  UTF-8 text of a name: SHA-1 of namespace bytes + name, with the version
  nibble set to 5 and the variant bits to 10.
* ``hash64`` - a signed 64-bit key: the first 16 hex digits of the MD5 of the
  parts joined by a separator.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator placed between the parts of a composite key before hashing.
KEY_SEPARATOR = "#$#"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def uuid5(name: Column | str, namespace: str | uuid.UUID) -> Column:
    """UUID v5 of ``namespace`` and the text ``name``, lower-case hyphenated."""
    ns_hex = uuid.UUID(str(namespace)).hex
    h = F.sha1(F.concat(F.unhex(F.lit(ns_hex)), F.encode(_c(name), "UTF-8")))
    return F.when(h.isNotNull(), F.lower(F.concat_ws(
        "-",
        F.substring(h, 1, 8), F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(_variant_digit(h), F.substring(h, 18, 3)),
        F.substring(h, 21, 12))))


def _variant_digit(hex_digest: Column) -> Column:
    nibble = F.conv(F.substring(hex_digest, 17, 1), 16, 10).cast("int")
    return F.lit("89ab").substr(nibble % 4 + 1, F.lit(1))


def composite_text(*parts, sep: str = KEY_SEPARATOR) -> Column:
    """Parts as text joined by ``sep``; NULL if any part is NULL (SQL concatenation)."""
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_c(p).cast("string"))
    return F.concat(*cols)


def hash64(*parts, sep: str = KEY_SEPARATOR) -> Column:
    """Signed 64-bit hash of the parts' text joined by ``sep``."""
    text = composite_text(*parts, sep=sep) if len(parts) > 1 else _c(parts[0]).cast("string")
    unsigned = F.conv(F.substring(F.md5(text), 1, 16), 16, 10).cast("decimal(20,0)")
    signed = F.when(unsigned >= F.lit(str(2 ** 63)).cast("decimal(20,0)"),
                    unsigned - F.lit(str(2 ** 64)).cast("decimal(20,0)")).otherwise(unsigned)
    return signed.cast("bigint")

"""De-identification expressions: keyed hashes, pseudonyms, fake names, masks, generalisation.

All are native column expressions (no Python per row). NULL input gives NULL output, so missing
values never hash to a shared token that would let unrelated rows join.

HMAC-SHA256 follows RFC 2104 with the key pads prepared once on the driver. The pads are
derived from the secret key and appear in query plans: treat plans and event logs as secret.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalwise.functions._util import col
from pedalwise.functions.names import FIRST_NAMES, LAST_NAMES
from pedalwise.functions.text import strip_unicode_space

_BLOCK = 64  # SHA-256 block size in bytes


def _key_bytes(key: str | bytes) -> bytes:
    if key is None or (isinstance(key, (str, bytes)) and len(key) == 0):
        raise ValueError("a non-empty secret key is required")
    return key.encode("utf-8") if isinstance(key, str) else bytes(key)


def _pads(key: str | bytes) -> tuple[bytes, bytes]:
    k = _key_bytes(key)
    if len(k) > _BLOCK:
        k = hashlib.sha256(k).digest()
    k = k.ljust(_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in k), bytes(b ^ 0x5C for b in k)


def hmac_sha256(c: Column | str, key: str | bytes) -> Column:
    """HMAC-SHA256 of the value's UTF-8 bytes under ``key``, as 64 lowercase hex characters.

    The value is used exactly: no trimming or case folding.
    """
    ipad, opad = _pads(key)
    value = F.encode(col(c).cast("string"), "UTF-8")
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(ipad)), value), 256))
    return F.sha2(F.concat(F.lit(bytearray(opad)), inner), 256)


def pseudonymize_id(c: Column | str, key: str | bytes, length: int = 16) -> Column:
    """The first ``length`` hex characters of the HMAC of the identifier's text."""
    return F.left(hmac_sha256(col(c).cast("string"), key), F.lit(length))


def hash_seed(c: Column | str, key: str | bytes | None = None) -> Column:
    """A 32-bit seed: the SHA-256 digest of the UTF-8 value modulo 2^32 (its last 8 hex digits).

    With ``key``, the keyed HMAC digest is used instead, so outsiders cannot test guesses.
    """
    digest = F.sha2(col(c).cast("string"), 256) if key is None else hmac_sha256(c, key)
    return F.conv(F.right(digest, F.lit(8)), 16, 10).cast("bigint")


def fake_name(c: Column | str, which: str = "last", names: Sequence[str] | None = None,
              key: str | bytes | None = None) -> Column:
    """A fake French name chosen by the value's seed: equal inputs give equal names everywhere."""
    if names is None:
        names = LAST_NAMES if which == "last" else FIRST_NAMES
    pool = F.array(*[F.lit(n) for n in names])
    seed = hash_seed(c, key)
    index = (F.pmod(seed, F.lit(len(names))) + F.lit(1)).cast("int")
    return F.when(seed.isNotNull(), F.element_at(pool, index))


def mask_phone(c: Column | str, keep: int = 2) -> Column:
    """Replace every digit (of any script) but the last ``keep`` with 'X'; keep other characters.

    A digit is masked when at least ``keep`` more digits follow it. Length is preserved and a
    value with ``keep`` digits or fewer is unchanged.
    """
    return F.regexp_replace(col(c), rf"(?U)\d(?=(?:\D*\d){{{keep}}})", "X")


def generalize_location(postal: Sequence[Column | str], cities: Sequence[Column | str],
                        unknown: str = "REG_INCONNU") -> Column:
    """Department code from a five-digit postal code, else a regional letter code from the city.

    The first non-NULL postal value wins even when it is invalid. The first city value that is
    not blank after trimming white space gives 'REG_' plus the upper-cased first character of its
    lower-cased form. With neither, ``unknown``.
    """
    postal_value = F.coalesce(*[col(p).cast("string") for p in postal]) if postal else F.lit(None)
    stripped = [strip_unicode_space(col(c).cast("string")) for c in cities]
    city_value = F.coalesce(*[F.when(s != F.lit(""), s) for s in stripped]) if stripped else F.lit(None)
    by_postal = F.when(postal_value.rlike(r"(?U)^\d{5}\z"), F.left(postal_value, F.lit(2)))
    by_city = F.concat(F.lit("REG_"), F.upper(F.left(F.lower(city_value), F.lit(1))))
    return F.coalesce(by_postal, F.when(city_value.isNotNull(), by_city), F.lit(unknown))

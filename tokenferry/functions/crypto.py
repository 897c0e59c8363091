"""Per-row keyed AES tokens as native Spark expressions.

Two token formats are supported:

``compat``
    Byte-exact with the deliveries recipients already decode.  The row key
    ``K`` is the first 16 bytes of SHA-256 over ``S`` followed by the context
    values with every comma removed, where ``S`` is the secret written as JSON
    text and the context name ``key`` stands for ``S``.  The value is
    encrypted with AES-128-CBC/PKCS#7 using ``K`` as both key and IV, and the
    token is standard padded Base64 of ``K`` followed by the ciphertext.
    Because every token starts with its own key, this format hides nothing from
    a holder of the token; it exists for compatibility only.

``gcm``
    AES-256-GCM with a random IV under a key derived from a labelled,
    length-prefixed encoding of the secret and context, so no ``compat`` token
    reveals it.  Tokens differ on every evaluation: stage the result once and
    reuse it.

Everything stays inside whole-stage code generation: ``sha2``, ``aes_encrypt``,
``aes_decrypt`` and ``base64`` are JVM built-ins, so no Python worker runs.

The secret enters a plan only as a binary literal, and the session's
``spark.sql.redaction.string.regex`` is extended to redact binary literals, so
printed plans (``explain``, SQL execution events) never show it.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SECRET_NAME = "key"
COMPAT = "compat"
GCM = "gcm"
MODES = (COMPAT, GCM)

# Label mixed into every gcm key so it can never equal a compat key.
_GCM_LABEL = b"tokenferry/aes-gcm/v1"

# Printed form of binary literals of 4 bytes or more, in plans and SQL text.
BINARY_LITERAL_PATTERN = r"0x[0-9A-F]{8,}|(?i:X'[0-9A-F]{8,}')"
_REDACTION_KEY = "spark.sql.redaction.string.regex"


@dataclass(frozen=True)
class Secret:
    """A job's secret.  ``kind`` is ``text`` for a string and ``number`` for a
    numeric secret, which decides how it is written as JSON text."""

    value: str = field(repr=False)
    kind: str = "text"

    def __repr__(self) -> str:
        return f"Secret(kind={self.kind!r}, value=<hidden>)"

    def json_text(self) -> str:
        if self.kind == "number":
            return self.value
        return json.dumps(self.value, ensure_ascii=False)


def redact_binary_literals(spark: SparkSession | None = None) -> None:
    """Extend the session's plan-redaction pattern to cover binary literals."""
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    current = spark.conf.get(_REDACTION_KEY, None) or ""
    if BINARY_LITERAL_PATTERN in current:
        return
    spark.conf.set(_REDACTION_KEY, f"{current}|{BINARY_LITERAL_PATTERN}" if current else BINARY_LITERAL_PATTERN)


def secret_literal(data: bytes) -> Column:
    """Secret-derived bytes as a binary literal that printed plans redact."""
    redact_binary_literals()
    return F.lit(bytearray(data))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utf8(c: Column) -> Column:
    return F.encode(c.cast("string"), "UTF-8")


def derive_row_key(secret: Secret, context: Sequence[Column | str | None], mode: str = COMPAT) -> Column:
    """Per-row AES key: 16 bytes in ``compat`` mode, 32 bytes in ``gcm`` mode.

    ``context`` lists columns in order; ``None`` stands for the secret itself
    (the context name ``key``).  A NULL context value gives a NULL key.
    """
    s = secret.json_text()
    if mode == COMPAT:
        parts = [secret_literal(s.encode("utf-8"))]
        for c in context:
            if c is None:
                parts.append(secret_literal(s.replace(",", "").encode("utf-8")))
            else:
                parts.append(_utf8(F.replace(_col(c).cast("string"), F.lit(","), F.lit(""))))
        material = F.concat(*parts)
        return F.substring(F.unhex(F.sha2(material, 256)), 1, 16)
    if mode == GCM:
        parts = [F.lit(bytearray(_GCM_LABEL)), secret_literal(_length_prefixed(s.encode("utf-8")))]
        for c in context:
            if c is None:
                parts.append(secret_literal(_length_prefixed(s.encode("utf-8"))))
            else:
                v = _utf8(_col(c))
                parts += [_utf8(F.lpad(F.octet_length(v).cast("string"), 10, "0")), v]
        return F.unhex(F.sha2(F.concat(*parts), 256))
    raise ValueError(f"unknown token mode {mode!r}; expected one of {MODES}")


def derive_key_by(secrets: Mapping[int, Secret], which: Column | str, context: Sequence[Column | str | None]) -> Column:
    """Row keys in ``compat`` mode where each row has the secret that ``which`` names,
    so that one pass serves rows of many secrets.  NULL for an unknown one."""

    def own(written) -> Column:
        chosen = F.lit(None).cast("binary")
        for number, secret in secrets.items():
            chosen = F.when(_col(which) == number, secret_literal(written(secret.json_text()).encode("utf-8"))).otherwise(chosen)
        return chosen

    parts = [own(str)]
    for c in context:
        parts.append(own(lambda s: s.replace(",", "")) if c is None else _utf8(F.replace(_col(c).cast("string"), F.lit(","), F.lit(""))))
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def _length_prefixed(b: bytes) -> bytes:
    return f"{len(b):010d}".encode("ascii") + b


def _b64(data: Column) -> Column:
    # Spark's base64 may wrap long output with CRLF every 76 characters.
    return F.replace(F.base64(data), F.lit("\r\n"), F.lit(""))


def encrypt_with_key(value: Column | str, key: Column, mode: str = COMPAT) -> Column:
    """Token of ``value`` under a row key; NULL stays NULL."""
    value = _col(value).cast("string")
    if mode == COMPAT:
        return _b64(F.aes_encrypt(value, key, F.lit("CBC"), F.lit("PKCS"), key))
    if mode == GCM:
        return _b64(F.aes_encrypt(value, key, F.lit("GCM"), F.lit("DEFAULT")))
    raise ValueError(f"unknown token mode {mode!r}; expected one of {MODES}")


def decrypt_with_key(token: Column | str, key: Column, mode: str = COMPAT) -> Column:
    """Clear text of a token under a row key.  A token that does not decrypt
    raises, so corruption is never silently turned into NULL."""
    data = F.unbase64(_col(token))
    if mode == COMPAT:
        # aes_decrypt in CBC mode reads the IV from the first 16 bytes.
        return F.aes_decrypt(data, key, F.lit("CBC"), F.lit("PKCS")).cast("string")
    if mode == GCM:
        return F.aes_decrypt(data, key, F.lit("GCM"), F.lit("DEFAULT")).cast("string")
    raise ValueError(f"unknown token mode {mode!r}; expected one of {MODES}")


def encrypt_value(
    value: Column | str,
    secret: Secret,
    context: Sequence[Column | str | None],
    mode: str = COMPAT,
) -> Column:
    return encrypt_with_key(value, derive_row_key(secret, context, mode), mode)


def decrypt_value(
    token: Column | str,
    secret: Secret,
    context: Sequence[Column | str | None],
    mode: str = COMPAT,
) -> Column:
    return decrypt_with_key(token, derive_row_key(secret, context, mode), mode)


def decrypt_with_embedded_key(token: Column | str) -> Column:
    """Clear text recovered from a compat token alone (NULL if it does not
    decrypt that way).  Shows that compat tokens are not confidential."""
    data = F.unbase64(_col(token))
    key = F.substring(data, 1, 16)
    return F.try_aes_decrypt(data, key, F.lit("CBC"), F.lit("PKCS")).cast("string")


def compat_token_length(clear_bytes: Column) -> Column:
    """Length of a compat token for a clear value of ``clear_bytes`` bytes."""
    return (F.lit(4) * F.ceil((F.lit(16) * (F.floor(clear_bytes / 16) + 2)) / 3)).cast("int")


# Standard padded Base64: groups of four, at most two '=' at the very end.
_B64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def is_well_formed_token(token: Column | str) -> Column:
    """True when a token is standard padded Base64 whose decoded length is a
    whole number of AES blocks and at least the 16-byte prefix plus one block."""
    t = _col(token)
    decoded = F.octet_length(F.try_to_binary(t, F.lit("base64")))
    return F.coalesce(
        t.rlike(_B64) & (decoded % 16 == 0) & (decoded >= 32),
        F.lit(False),
    )

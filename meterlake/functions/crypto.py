"""Authenticated encryption, AES columns and digests from Spark's built-in expressions.

Tokens follow public formats so that other tools can open them:

* Fernet: URL-safe Base64 of 0x80 | 8-byte big-endian seconds | 16-byte IV |
  AES-128-CBC/PKCS7 ciphertext | HMAC-SHA256 over everything before it.  The
  first 16 key bytes sign, the last 16 encrypt.
* AES column: standard Base64 of 16-byte IV | AES-256-CBC/PKCS7 ciphertext.
* OpenSSL salted: "Salted__" | 8-byte salt | AES-256-CBC ciphertext, key and
  IV derived from a passphrase by MD5 (EVP_BytesToKey, one round).

HMAC-SHA256 is two ``sha2`` calls (RFC 2104).  ``aes_encrypt`` draws a random
IV but is treated by the optimizer as deterministic, so each ciphertext is bound
once inside a one-element ``transform`` before it is both signed and stored.

Keys are passed as arguments and end up as literals in the plan; keep plans and
event logs of protected jobs as private as the keys.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

KEY_CONF = "spark.meterlake.sealKey"  # hex of a 32-byte key, when the session supplies one
DRAWN_CONF = "spark.meterlake.drawnKey"  # the random key of a session that supplies none; lost with the session

_BLOCK = 64  # SHA-256 block size in bytes


def session_key(spark: SparkSession) -> bytes:
    """The 32-byte key named by the session (hex), or a fresh random key for this session."""
    k = spark.conf.get(KEY_CONF, None) or spark.conf.get(DRAWN_CONF, None)
    if not k:
        k = os.urandom(32).hex()
        spark.conf.set(DRAWN_CONF, k)
    key = bytes.fromhex(k)
    if len(key) != 32:
        raise ValueError("seal key must be 32 bytes")
    return key


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8(c) -> Column:
    return F.encode(_c(c), "UTF-8")


def hmac_sha256(key: bytes, msg: Column) -> Column:
    """HMAC-SHA256 of binary ``msg`` under ``key`` (RFC 2104)."""
    k = key.ljust(_BLOCK, b"\x00") if len(key) <= _BLOCK else None
    if k is None:
        raise ValueError("HMAC keys longer than one block are not supported")
    ipad = bytes(b ^ 0x36 for b in k)
    opad = bytes(b ^ 0x5C for b in k)
    inner = F.unhex(F.sha2(F.concat(F.lit(ipad), msg), 256))
    return F.unhex(F.sha2(F.concat(F.lit(opad), inner), 256))


def b64(binary: Column) -> Column:
    """Standard padded Base64 without line breaks."""
    return F.regexp_replace(F.base64(binary), r"[\r\n]", "")


def b64url(binary: Column) -> Column:
    return F.translate(b64(binary), "+/", "-_")


def unb64(text: Column) -> Column:
    """Standard Base64 text -> binary, null when it is not valid Base64."""
    return F.try_to_binary(text, F.lit("base64"))


def unb64url(text: Column) -> Column:
    return unb64(F.translate(text, "-_", "+/"))


def _time8(ts: Column | None) -> Column:
    secs = F.unix_seconds(ts if ts is not None else F.current_timestamp())
    return F.unhex(F.lpad(F.hex(secs), 16, "0"))


def fernet_seal(plaintext, key: bytes, ts: Column | None = None) -> Column:
    """Fernet token (text) of a string column; null stays null."""
    sign_key, enc_key = key[:16], key[16:]
    ivct = F.aes_encrypt(utf8(plaintext), F.lit(enc_key), F.lit("CBC"), F.lit("PKCS"))
    body = F.concat(F.lit(b"\x80"), _time8(ts), ivct)
    signed = F.transform(F.array(body), lambda b: F.concat(b, hmac_sha256(sign_key, b)))
    return F.when(_c(plaintext).isNotNull(), b64url(F.element_at(signed, 1)))


def fernet_open(token, key: bytes) -> Column:
    """Plaintext of a Fernet token, or null when it does not verify or decrypt."""
    sign_key, enc_key = key[:16], key[16:]
    raw = unb64url(_c(token))
    n = F.octet_length(raw)
    body = F.substring(raw, 1, n - 32)
    mac = F.substring(raw, n - 31, 32)
    ok = (n >= 73) & (F.substring(raw, 1, 1) == F.lit(b"\x80")) & (hmac_sha256(sign_key, body) == mac)
    plain = F.try_aes_decrypt(F.substring(body, 10, n - 9 - 32), F.lit(enc_key), F.lit("CBC"), F.lit("PKCS"))
    return F.when(ok, F.decode(plain, "UTF-8"))


def fernet_length(n_bytes: Column) -> Column:
    """Token length in characters for n plaintext bytes."""
    return (4 * F.ceil((57 + 16 * (F.floor(n_bytes / 16) + 1)) / 3)).cast("int")


def aes_seal(plaintext, key: bytes) -> Column:
    """Base64 of IV | AES-256-CBC ciphertext of a string column (Spark puts the IV first)."""
    if len(key) != 32:
        raise ValueError("AES-256 needs a 32-byte key")
    return F.when(_c(plaintext).isNotNull(),
                  b64(F.aes_encrypt(utf8(plaintext), F.lit(key), F.lit("CBC"), F.lit("PKCS"))))


def aes_open(token, key: bytes) -> Column:
    return F.decode(F.try_aes_decrypt(unb64(_c(token)), F.lit(key), F.lit("CBC"), F.lit("PKCS")), "UTF-8")


def aes_length(n_bytes: Column) -> Column:
    return (4 * F.ceil((16 + 16 * (F.floor(n_bytes / 16) + 1)) / 3)).cast("int")


def _md5b(c: Column) -> Column:
    return F.unhex(F.md5(c))


def openssl_key_iv(passphrase: bytes, salt: Column) -> tuple[Column, Column]:
    """EVP_BytesToKey with MD5, one round: 32-byte key and 16-byte IV."""
    p = F.lit(passphrase)
    d1 = _md5b(F.concat(p, salt))
    d2 = _md5b(F.concat(d1, p, salt))
    d3 = _md5b(F.concat(d2, p, salt))
    return F.concat(d1, d2), d3


def random_salt() -> Column:
    """8 random bytes (non-deterministic expression)."""
    return F.substring(F.unhex(F.regexp_replace(F.uuid(), "-", "")), 1, 8)


def openssl_seal(plaintext, passphrase: bytes, salt: Column) -> Column:
    """Base64 of 'Salted__' | salt | AES-256-CBC ciphertext, as OpenSSL's enc -aes-256-cbc -md md5 writes it."""
    key, iv = openssl_key_iv(passphrase, salt)
    ivct = F.aes_encrypt(utf8(plaintext), key, F.lit("CBC"), F.lit("PKCS"), iv)
    return b64(F.concat(F.lit(b"Salted__"), salt, F.substring(ivct, 17, F.octet_length(ivct) - 16)))


def openssl_open(token, passphrase: bytes) -> Column:
    raw = unb64(_c(token))
    salt = F.substring(raw, 9, 8)
    key, iv = openssl_key_iv(passphrase, salt)
    ct = F.substring(raw, 17, F.octet_length(raw) - 16)
    return F.decode(F.try_aes_decrypt(F.concat(iv, ct), key, F.lit("CBC"), F.lit("PKCS")), "UTF-8")


DIGESTS = {"sha256": lambda c: F.sha2(c, 256), "sha512": lambda c: F.sha2(c, 512), "md5": F.md5}


def digest(c, algorithm: str = "sha256") -> Column:
    """Lower-case hex digest of the UTF-8 text; unknown algorithm names fall back to SHA-256."""
    fn = DIGESTS.get((algorithm or "").lower(), DIGESTS["sha256"])
    return fn(utf8(c))

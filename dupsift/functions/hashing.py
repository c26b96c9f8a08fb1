"""Column expressions for shingle hashing and MinHash arithmetic.

Spark runs with ANSI mode on, so ``BIGINT * BIGINT`` raises on overflow. The
MinHash family ``h * a + b`` is defined with silent 64-bit wrapping, so the
product is built from pieces that never overflow: the coefficients are split
at bit 31 and the parts are recombined with shifts, which do not raise.
Everything here is a plain Catalyst expression and stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modulus of the MinHash permutations: the Mersenne prime 2^61 - 1.
MERSENNE_PRIME = (1 << 61) - 1
# Largest unsigned 32-bit value; also the placeholder slot of unsigned signatures.
MAX_HASH = (1 << 32) - 1
# Placeholder slot of signed signatures (all ones read as a signed 32-bit int).
SIGNED_PLACEHOLDER = -1

_LOW31 = (1 << 31) - 1
_BYTE = 0xFF


def sha1_prefix(shingle: Column) -> Column:
    """First 4 bytes of SHA-1 over the UTF-8 text, big-endian, as 0 .. 2^32-1."""
    return F.conv(F.substring(F.sha1(shingle.cast("binary")), 1, 8), 16, 10).cast("bigint")


def to_signed32(value: Column) -> Column:
    """Low 32 bits of a BIGINT read as a signed 32-bit integer (as BIGINT)."""
    return F.shiftright(F.shiftleft(value, 32), 32)


def byte_swap32(value: Column) -> Column:
    """Reverse the byte order of an unsigned 32-bit value held in a BIGINT."""
    return (
        F.shiftleft(value.bitwiseAND(F.lit(_BYTE)), 24)
        .bitwiseOR(F.shiftleft(F.shiftright(value, 8).bitwiseAND(F.lit(_BYTE)), 16))
        .bitwiseOR(F.shiftleft(F.shiftright(value, 16).bitwiseAND(F.lit(_BYTE)), 8))
        .bitwiseOR(F.shiftright(value, 24).bitwiseAND(F.lit(_BYTE)))
    )


def sha1_hash_signed(shingle: Column) -> Column:
    """SHA-1 prefix read big-endian as a signed 32-bit integer (the job's hash)."""
    return to_signed32(sha1_prefix(shingle))


def sha1_hash_unsigned_le(shingle: Column) -> Column:
    """SHA-1 prefix read little-endian as an unsigned 32-bit integer (the notebook's hash)."""
    return byte_swap32(sha1_prefix(shingle))


def wrapping_mul_add(h: Column, a: int, b: int) -> Column:
    """``h * a + b`` wrapped to 64-bit two's complement, without ANSI overflow.

    Valid for ``-2^31 <= h < 2^32`` and ``0 <= a, b < 2^61``; ``a`` and ``b``
    are Python ints, so their halves fold into literals.
    """
    if not (0 <= a < (1 << 61) and 0 <= b < (1 << 61)):
        raise ValueError("MinHash coefficients must lie in [0, 2^61)")
    a_lo, a_hi = a & _LOW31, a >> 31
    b_lo, b_hi = b & _LOW31, b >> 31
    lo = h * F.lit(a_lo) + F.lit(b_lo)
    hi = h * F.lit(a_hi) + F.lit(b_hi) + F.shiftright(lo, 31)
    return F.shiftleft(hi, 31).bitwiseOR(lo.bitwiseAND(F.lit(_LOW31)))


def signed_mod_prime(x: Column) -> Column:
    """Remainder by 2^61 - 1 taking the sign of ``x`` (Java ``%`` on a signed long)."""
    return x % F.lit(MERSENNE_PRIME)


def unsigned_mod_prime(x: Column) -> Column:
    """``x`` read as an unsigned 64-bit value, modulo 2^61 - 1 (result in [0, P))."""
    folded = x.bitwiseAND(F.lit(MERSENNE_PRIME)) + F.shiftrightunsigned(x, 61)
    return folded % F.lit(MERSENNE_PRIME)

"""The bitmap slot of a user: a 61-multiplier polynomial string hash.

Starting from ``h = 0``, each character of the user id written in decimal
updates ``h = h * 61 + code`` in wrapping 32-bit arithmetic, and the slot is
the low bits ``h & (bits - 1)``.  For ``bits`` a power of two up to 2^30, the
low bits of the wrapped value equal the exact polynomial modulo ``bits``, so
the expression keeps a small non-negative accumulator reduced modulo ``bits``
at every step.  It never overflows and stays a JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MULTIPLIER = 61
DEFAULT_BITS = 1 << 30


def slot(user_id: Column, bits: int = DEFAULT_BITS) -> Column:
    """Bitmap slot of ``user_id`` (its decimal text) in ``0 .. bits - 1``."""
    if bits < 2 or bits > DEFAULT_BITS or bits & (bits - 1):
        raise ValueError("bits must be a power of two from 2 to 2^30")
    chars = F.split(user_id.cast("string"), "")
    return F.aggregate(chars, F.lit(0).cast("bigint"),
                       lambda h, c: F.pmod(h * F.lit(MULTIPLIER) + F.ascii(c), F.lit(bits)))

"""32-bit MurmurHash3 (x86) as a column expression.

Feature hashing uses this hash, but Spark SQL has no function for it: ``hash()``
treats the last bytes of a text differently. This one follows the definition,
word by word, and serves to check hashed vectors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 0xFFFFFFFF


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use a value several times, but compute it once."""
    return F.transform(F.array(value), use)[0]


def _times(value: Column, factor: int) -> Column:
    """Product modulo 2**32; the factor is split so that nothing passes 63 bits."""
    low, high = F.lit(factor & 0xFFFF).cast("long"), F.lit(factor >> 16).cast("long")
    return _let(value, lambda v: (v * low + F.shiftleft((v * high).bitwiseAND(0xFFFF), 16)).bitwiseAND(_BITS))


def _turned(value: Column, bits: int) -> Column:
    return _let(value, lambda v: F.shiftleft(v, bits).bitwiseAND(_BITS).bitwiseOR(F.shiftright(v, 32 - bits)))


def _folded(value: Column, bits: int) -> Column:
    return _let(value, lambda v: v.bitwiseXOR(F.shiftright(v, bits)))


def murmur3(text: Column, seed: int = 42) -> Column:
    """The signed 32-bit hash of a text's UTF-8 bytes."""
    data = F.encode(text, "UTF-8")
    size = F.octet_length(data).cast("long")

    def word(digits: Column) -> Column:
        """Up to four bytes, lowest first, from their hex digits."""
        pairs = F.concat(*(F.substring(digits, at, 2) for at in (7, 5, 3, 1)))
        return F.coalesce(F.conv(pairs, 16, 10).cast("long"), F.lit(0).cast("long"))

    def mixed(digits: Column) -> Column:
        return _times(_turned(_times(word(digits), 0xCC9E2D51), 15), 0x1B873593)

    whole = F.floor(size / 4).cast("int")
    places = F.when(whole > 0, F.sequence(F.lit(0), whole - 1)).otherwise(F.array().cast("array<int>"))
    pieces = _let(F.hex(data), lambda digits: F.transform(places, lambda at: F.substr(digits, at * 8 + 1, F.lit(8))))
    body = F.aggregate(
        pieces, F.lit(seed).cast("long"),
        lambda h, piece: (_times(_turned(h.bitwiseXOR(mixed(piece)), 13), 5) + 0xE6546B64).bitwiseAND(_BITS),
    )
    last = F.when(size % 4 == 0, F.lit(0).cast("long")).otherwise(mixed(F.hex(F.substr(data, whole * 4 + 1, F.lit(3)))))
    done = _folded(_times(_folded(_times(_folded(body.bitwiseXOR(last).bitwiseXOR(size), 16), 0x85EBCA6B), 13), 0xC2B2AE35), 16)
    return _let(done, lambda v: F.when(v >= 2**31, v - 2**32).otherwise(v)).cast("int")

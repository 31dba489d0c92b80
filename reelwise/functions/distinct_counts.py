"""HyperLogLog (Flajolet et al., 2007) with one row per register, so sketches can be stored and merged with ``max``.

The estimate depends only on the register values. Unlike the estimate from a merged binary sketch, it is therefore
unaffected by duplicate values or by how the input was batched.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

REGISTER_BITS = 14
N_REGISTERS = 1 << REGISTER_BITS
RHO_BITS = 40


def hll_register_index(value: str) -> Column:
    """Return the index of the register that a value hashes to."""
    return expr(f"int(xxhash64({value}) & {N_REGISTERS - 1})")


def hll_rho(value: str) -> Column:
    """Return rho, the number of leading zeros in a value's hash plus one. Each register stores its maximum rho."""
    return expr(
        f"{RHO_BITS + 1} - length(bin(shiftrightunsigned(xxhash64({value}), {64 - RHO_BITS})))"
    )


def hll_estimate(rho_col: str) -> Column:
    """Aggregate one row per non-empty register into an approximate distinct count, accurate to about 1%."""
    n_empty = f"({N_REGISTERS} - count(*))"
    linear_estimate = f"{N_REGISTERS} * ln({N_REGISTERS} / greatest({n_empty}, 1))"
    harmonic_sum = (
        f"({n_empty} + sum(shiftleft(1L, {RHO_BITS} - {rho_col})) / {1 << RHO_BITS})"
    )
    raw_estimate = f"{N_REGISTERS**2 / (2 * math.log(2))}D / {harmonic_sum}"
    return expr(
        f"bigint(rint(IF({linear_estimate} <= {3 * N_REGISTERS}, {linear_estimate}, {raw_estimate})))"
    )

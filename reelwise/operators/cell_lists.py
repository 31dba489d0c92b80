"""Compact encoding of cell lists that reduces shuffle size: one array per field, with default values omitted."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

SINGLE_RATING_DEFAULTS = {"n": "1L", "total_sq": "{total} * {total}"}

# Pack a movie id of up to 25 bits and a total in half stars into one int. Values that don't fit are stored separately.
HALF_STARS_EXPR = "CASE WHEN total BETWEEN -8 AND 23.5 THEN int(2 * total) WHEN total IS NOT NULL THEN 0 END"
ENCODE_EXPR = f"int(movie_id & {2**25 - 1}) * 64 + 16 + {HALF_STARS_EXPR}"
DECODE_EXPRS = {
    "movie_id": "shiftright({code}, 6)",
    "total": "(({code} & 63) - 16) * 0.5D",
}


class CellListCodec(NamedTuple):
    """Builds SQL expressions that losslessly pack and unpack cells with the given ``fields``.

    ``usual`` maps a field to an expression for its default value, which may reference fields listed earlier in the
    mapping or fields without a default. A field with a default may be null only where that default is also null.
    """

    fields: Sequence[str]
    usual: Mapping[str, str]

    @property
    def always_sent(self) -> str:
        """The first field without a default. Its array is never omitted, so it gives the length of the list."""
        return next(name for name in self.fields if name not in self.usual)

    def thinned(self) -> list[str]:
        """Return one expression per field, replacing default values with null."""
        columns = {name: name for name in self.fields}
        sparse = {
            name: f"nullif({name}, {default.format(**columns)}) AS {name}"
            for name, default in self.usual.items()
        }
        return list((columns | sparse).values())

    def restored(self, name: str) -> str:
        """Return an expression that restores the original value of one :meth:`thinned` field."""
        return self._filled({name: name for name in self.fields})[name]

    def packed(self, cells: str) -> list[str]:
        """Convert an array of :meth:`thinned` cells to one array per field, or null if it holds only defaults."""
        return [
            (
                f"IF(array_max({cells}.{name}) IS NULL, NULL, {cells}.{name}) AS {name}"
                if name in self.usual
                else f"{cells}.{name} AS {name}"
            )
            for name in self.fields
        ]

    def gathered(self, cells: DataFrame, *keys: str, **aggregates: str) -> DataFrame:
        """Group :meth:`thinned` cells into one row of :meth:`packed` arrays per key, plus any ``aggregates``."""
        agg_cols = (F.expr(expr).alias(name) for name, expr in aggregates.items())
        lists = cells.groupBy(*keys).agg(
            collect_list(F.struct(*self.fields)).alias("cells"), *agg_cols
        )
        return lists.selectExpr(*keys, *aggregates, *self.packed("cells"))

    def chained(self, name: str, *structs: str) -> str:
        """Return an expression that concatenates one field's arrays across several structs of :meth:`packed` arrays."""
        arrays = [f"{struct}.{name}" for struct in structs]
        if name not in self.usual:
            return f"concat({', '.join(arrays)})"
        padded = (
            f"nvl({struct}.{name}, array_repeat(NULL, size({struct}.{self.always_sent})))"
            for struct in structs
        )
        return f"IF(coalesce({', '.join(arrays)}) IS NULL, NULL, concat({', '.join(padded)}))"

    def value(self, name: str, position: str) -> str:
        """Return the :meth:`unpacked` expression for a single field."""
        return self.unpacked(position)[self.fields.index(name)]

    def unpacked(self, position: str) -> list[str]:
        """Return expressions that decode each field of the cell at ``position`` in the :meth:`packed` arrays."""
        return list(
            self._filled(
                {name: f"get({name}, {position})" for name in self.fields}
            ).values()
        )

    def _filled(self, exprs: dict[str, str]) -> dict[str, str]:
        for name, default in self.usual.items():
            exprs[name] = f"nvl({exprs[name]}, {default.format(**exprs)})"
        return exprs


def encode_cells(
    cells: DataFrame, defaults: Mapping[str, str] = SINGLE_RATING_DEFAULTS
) -> tuple[DataFrame, CellListCodec]:
    """Return the cells, with a ``code`` column if they have a ``total``, and the codec for their per-user lists."""
    if "total" in cells.columns:
        cells, defaults = cells.withColumn("code", F.expr(ENCODE_EXPR)), {
            **DECODE_EXPRS,
            **defaults,
        }
    return cells, CellListCodec(
        [name for name in cells.columns if name != "user_id"], defaults
    )

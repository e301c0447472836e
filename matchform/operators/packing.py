"""Bit-pack eight match statistics into one bigint to reduce shuffle size. Unpacked, they dominate the row size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, shiftright, when

from matchform.operators.seasons import SeasonPartitions, split_large_seasons

# Each statistic is scaled by its factor and stored in one byte. Values that do not fit exactly stay in their column.
_SCALE_FACTORS = {
    "round_no": 1,
    "gf": 1,
    "ga": 1,
    "sh": 1,
    "sot": 1,
    "xg": 10,
    "xga": 10,
    "poss": 2,
}
_NOT_PACKED_SENTINEL = 255


def _pack(rows: DataFrame) -> DataFrame:
    byte_exprs, fallback_cols = [], {}
    for byte_index, (name, scale) in enumerate(_SCALE_FACTORS.items()):
        encoded = f"rint(double({name}) * {scale})"
        is_packable = f"{encoded} BETWEEN 0 AND {_NOT_PACKED_SENTINEL - 1} AND {encoded} / {scale} = {name}"
        byte_exprs.append(
            f"shiftleft(bigint(if({is_packable}, {encoded}, {_NOT_PACKED_SENTINEL})), {8 * byte_index})"
        )
        fallback_cols[name] = expr(f"if({is_packable}, NULL, {name})")
    other_cols = [name for name in rows.columns if name not in fallback_cols]
    return rows.select(
        *other_cols,
        expr(" | ".join(byte_exprs)).alias("_figures"),
        *[fallback_cols[name].alias(name) for name in fallback_cols],
    )


def _unpack(rows: DataFrame) -> DataFrame:
    dtypes, decoded_cols = dict(rows.dtypes), {}
    for byte_index, (name, scale) in enumerate(_SCALE_FACTORS.items()):
        encoded = shiftright("_figures", 8 * byte_index).bitwiseAND(255)
        decoded_cols[name] = when(encoded == _NOT_PACKED_SENTINEL, col(name)).otherwise(
            (encoded / scale).cast(dtypes[name])
        )
    return rows.withColumns(decoded_cols)


def partition_by_season_packed(clean: DataFrame) -> SeasonPartitions:
    """Partition the clean log like ``partition_by_season``, using lossless packing to reduce shuffle size."""
    return (
        split_large_seasons(clean)
        .map(_pack)
        .gather()
        .map(lambda rows: _unpack(rows).select(clean.columns))
    )

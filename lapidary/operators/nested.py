"""Nested documents: flattening structs and arrays into columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Path of an array in a nested type: field names, with ``[]`` for the members of an array.
Path = tuple[str, ...]


def _array_lengths(dtype: T.DataType, path: Path = ()) -> list[tuple[Path, Callable[[Column], Column]]]:
    """Every array path of a type, arrays inside arrays included, with its longest length in a value."""
    if isinstance(dtype, T.StructType):
        return [(p, lambda c, f=f, size=size: size(c.getField(f.name))) for f in dtype.fields for p, size in _array_lengths(f.dataType, (*path, f.name))]
    if isinstance(dtype, T.ArrayType):
        inner = _array_lengths(dtype.elementType, (*path, "[]"))
        return [(path, F.size), *((p, lambda c, size=size: F.array_max(F.transform(c, lambda x: size(x)))) for p, size in inner)]
    return []


def max_array_lengths(df: DataFrame, col: str) -> dict[Path, int]:
    """Longest length of each array of a nested column, each path by itself (one small aggregate)."""
    found = _array_lengths(df.schema[col].dataType)
    if not found:
        return {}
    row = df.agg(*[F.max(size(F.col(col))).alias(f"_{i}") for i, (_, size) in enumerate(found)]).first()
    return {path: max(int(row[f"_{i}"] or 0), 0) for i, (path, _) in enumerate(found)}


def flatten_columns(col: Column, dtype: T.DataType, name: str, lengths: dict[Path, int], sep: str = "_", path: Path = ()) -> list[Column]:
    """Expressions turning a nested value into flat columns ``a_b_c``; array members become ``a_0_b``."""
    if isinstance(dtype, T.StructType):
        out: list[Column] = []
        for f in dtype.fields:
            out += flatten_columns(col.getField(f.name), f.dataType, f"{name}{sep}{f.name}" if name else f.name, lengths, sep, (*path, f.name))
        return out
    if isinstance(dtype, T.ArrayType):
        out = []
        for i in range(lengths[path]):
            out += flatten_columns(F.try_element_at(col, F.lit(i + 1)), dtype.elementType, f"{name}{sep}{i}", lengths, sep, (*path, "[]"))
        return out
    if isinstance(dtype, T.MapType):
        return [F.to_json(col).alias(name)]
    return [col.alias(name)]


def flatten_struct(df: DataFrame, col: str, keep: list[str], sep: str = "_") -> DataFrame:
    """One flat column per leaf of ``col``; every array expands to as many members as its own longest value has."""
    return df.select(*keep, *flatten_columns(F.col(col), df.schema[col].dataType, "", max_array_lengths(df, col), sep))

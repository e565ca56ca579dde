"""Turning nested struct fields into top-level columns, as one projection.

A field ``a.b`` becomes the column ``a_b``; arrays and maps stay whole. Two paths that
would give the same column name are an error rather than a silent overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _leaves(schema: StructType, prefix: list[str]):
    for field in schema.fields:
        path = prefix + [field.name]
        if isinstance(field.dataType, StructType):
            yield from _leaves(field.dataType, path)
        else:
            yield path


def flatten_nested(df: DataFrame, sep: str = "_") -> DataFrame:
    """Every leaf field of every struct column as its own column, named by its path."""
    cols, seen = [], {}
    for path in _leaves(df.schema, []):
        name = sep.join(path)
        if name in seen:
            raise ValueError(f"flattened name {name!r} comes from both {seen[name]} and {'.'.join(path)}")
        seen[name] = ".".join(path)
        col = F.col(f"`{path[0]}`")
        for part in path[1:]:
            col = col.getField(part)
        cols.append(col.alias(name))
    return df.select(*cols)

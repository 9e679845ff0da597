"""Reshape records to a target type by field name.

Struct fields are matched by name and recursed into; arrays and maps are
reshaped element by element with ``transform`` / ``transform_values``; extra
fields are dropped; fields that are missing, or whose type does not match
the target, become typed nulls.  Everything stays a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_column(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """``col`` of type ``source`` reshaped to ``target`` (typed null on mismatch)."""
    if isinstance(target, T.StructType):
        if not isinstance(source, T.StructType):
            return F.lit(None).cast(target)
        have = {f.name: f.dataType for f in source.fields}
        parts = []
        for f in target.fields:
            if f.name in have:
                parts.append(conform_column(col[f.name], have[f.name], f.dataType).alias(f.name))
            else:
                parts.append(F.lit(None).cast(f.dataType).alias(f.name))
        return F.when(col.isNull(), F.lit(None).cast(target)).otherwise(F.struct(*parts))
    if isinstance(target, T.ArrayType):
        if not isinstance(source, T.ArrayType):
            return F.lit(None).cast(target)
        return F.transform(col, lambda e: conform_column(e, source.elementType, target.elementType))
    if isinstance(target, T.MapType):
        if not isinstance(source, T.MapType) or source.keyType != target.keyType:
            return F.lit(None).cast(target)
        return F.transform_values(col, lambda k, v: conform_column(v, source.valueType, target.valueType))
    if source == target:
        return col
    return F.lit(None).cast(target)


def conform(df: DataFrame, target: T.StructType) -> DataFrame:
    """``df`` reshaped to ``target`` by field name; the result has the target's
    types, with every nested field nullable as the target declares."""
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in target.fields:
        if f.name in have:
            cols.append(conform_column(F.col(f.name), have[f.name], f.dataType).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def as_declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the columns and types of ``schema``; names match in any case.

    A value that its declared type can't hold, or a missing column, is an error.
    """
    names = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        value = df[names.get(f.name.lower(), f.name)]
        typed = value.try_cast(f.dataType)
        lost = F.raise_error(F.concat(F.lit(f"{f.name} is no {f.dataType.simpleString()}: "), value.cast("string")))
        cols.append(F.when(value.isNotNull() & typed.isNull(), lost).otherwise(typed).alias(f.name))
    return df.select(*cols)

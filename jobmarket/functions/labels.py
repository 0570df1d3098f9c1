"""Expressions over the nested label record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.schemas import LABEL_BODY_SCHEMA, LABEL_STRUCTS, resolve_path


def label_text(prefix: str = "") -> Column:
    """The label text form: the seven structs as one compact JSON object, keys in schema
    order, every field present and NULL written as null (whole NULL structs included)."""
    return F.to_json(
        F.struct(*[F.col(f"{prefix}{name}").alias(name) for name in LABEL_STRUCTS]),
        {"ignoreNullFields": "false"},
    )


def path_type(df: DataFrame, path: str):
    """Type at a staged column name or dotted label path, or None if the path is unknown."""
    return resolve_path(df.schema, path)


def is_list(dtype) -> bool:
    return isinstance(dtype, T.ArrayType)


def empty_array_like(dtype: T.ArrayType) -> Column:
    return F.array().cast(dtype)


def conformed(dtype: T.DataType, col: Column) -> Column:
    """Rebuild a value so that no struct or list at any depth is NULL; scalars unchanged."""
    if isinstance(dtype, T.StructType):
        return F.struct(*[
            conformed(f.dataType, col.getField(f.name)).alias(f.name) for f in dtype.fields
        ])
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(col, empty_array_like(dtype))
    return col


def conformed_label_columns(schema: T.StructType = LABEL_BODY_SCHEMA, prefix: str = ""):
    """The seven structs, each conformed, as a list of aliased columns."""
    return [
        conformed(schema[name].dataType, F.col(f"{prefix}{name}")).alias(name)
        for name in LABEL_STRUCTS
    ]

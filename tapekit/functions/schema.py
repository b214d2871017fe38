"""Schema transforms applied when source tables are mirrored or published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Type names a cast list may use, beside Spark's own type names.
TYPE_ALIASES = {
    "float64": "double", "float32": "float", "int64": "bigint", "int32": "int",
    "int16": "smallint", "int8": "tinyint", "string": "string", "boolean": "boolean",
}


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Fold every column name to lower case, keeping order, types and values.

    Fails when two names would become equal.
    """
    lowered = [c.lower() for c in df.columns]
    clashes = sorted({c for c in lowered if lowered.count(c) > 1})
    if clashes:
        raise ValueError(f"column names collide when lower-cased: {clashes}")
    return df.toDF(*lowered)


def parse_cast_spec(spec: str) -> list[tuple[str, str]]:
    """Parse ``'NAME:type,NAME:type'`` into (name, Spark type) pairs."""
    pairs = []
    for item in filter(None, (part.strip() for part in spec.split(","))):
        name, _, type_name = item.partition(":")
        if not name or not type_name:
            raise ValueError(f"bad cast spec entry {item!r}")
        pairs.append((name.strip(), TYPE_ALIASES.get(type_name.strip().lower(), type_name.strip())))
    return pairs


def cast_by_spec(df: DataFrame, spec: str) -> DataFrame:
    """Cast the columns named in ``spec``; pass every other column through.

    Names match case-insensitively; a named column that is absent is an error.
    Column order is kept.
    """
    by_lower = {c.lower(): c for c in df.columns}
    casts = {}
    for name, type_name in parse_cast_spec(spec):
        actual = by_lower.get(name.lower())
        if actual is None:
            raise ValueError(f"cast spec names a column that is absent: {name}")
        casts[actual] = type_name
    return df.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c)
                       for c in df.columns])


def best_fit_type(dtype: DecimalType) -> str | None:
    """Smallest primitive type for an exact decimal, or None to keep it.

    Precision above 18 stays decimal; a scale above 0 becomes double; a scale
    of 0 becomes the smallest integer type that holds every value.
    """
    if dtype.precision > 18:
        return None
    if dtype.scale > 0:
        return "double"
    if dtype.precision <= 2:
        return "tinyint"
    if dtype.precision <= 4:
        return "smallint"
    if dtype.precision <= 9:
        return "int"
    return "bigint"


def narrow_numerics(df: DataFrame) -> DataFrame:
    """Cast every exact decimal column to its best-fitting primitive type."""
    cols = []
    for field in df.schema.fields:
        target = best_fit_type(field.dataType) if isinstance(field.dataType, DecimalType) else None
        cols.append(F.col(field.name).cast(target).alias(field.name) if target else F.col(field.name))
    return df.select(*cols)

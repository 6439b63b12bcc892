"""Row-wise cleaning of landed records into the silver layout.

Every operator is a ``DataFrame -> DataFrame`` function built from one
``withColumns``/``select`` of built-in expressions, so chains of them collapse
into a single projection inside one whole-stage-codegen span, and the key
filter is pushed down to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maltlake.functions.coords import parse_coordinate
from maltlake.functions.text import blank_to_null, clean_text, strip_text, strip_whitespace, trim_spaces
from maltlake.schema import BREWERIES, SILVER_COLUMNS, TableSpec


def upper_column_names(df: DataFrame) -> DataFrame:
    """Upper-case every column name; refuse names that would collide."""
    upper = [c.upper() for c in df.columns]
    if len(set(upper)) != len(upper):
        raise ValueError(f"upper-cased column names collide: {df.columns}")
    return df.withColumnsRenamed({c: u for c, u in zip(df.columns, upper) if c != u})


def fill_numeric(df: DataFrame, defaults: Mapping[str, float]) -> DataFrame:
    """NULL in the given columns becomes the given number (kept as text in text columns)."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()}
    )


def fill_text(df: DataFrame, cols: Iterable[str], value: str = "UNKNOWN") -> DataFrame:
    """NULL becomes ``value``; '' is not filled."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def require_key(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is neither NULL nor ''; ' ' and duplicates survive."""
    return df.where(F.col(key).cast("string") != "")


def cast_schema(df: DataFrame, types: Mapping[str, T.DataType | str]) -> DataFrame:
    """Cast the named columns; text that does not parse becomes NULL instead of failing."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def restore_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Re-apply declared types after a read whose partition discovery guessed them."""
    return cast_schema(df, {f.name: f.dataType for f in schema.fields if f.name in df.columns})


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def trim_spaces_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: trim_spaces(c) for c in cols})


def strip_whitespace_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: strip_whitespace(c) for c in cols})


def upper_values(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: F.upper(c) for c in cols})


def stringify(df: DataFrame, cols: Iterable[str], null_text: str | None = None) -> DataFrame:
    """Force values to text; NULL becomes ``null_text`` (NULL if not given)."""
    return df.withColumns(
        {c: F.coalesce(F.col(c).cast("string"), F.lit(null_text)) if null_text is not None
         else F.col(c).cast("string") for c in cols}
    )


def silver_expressions(
    spec: TableSpec = BREWERIES,
    *,
    strip: bool = False,
    null_text: str | None = None,
    coordinate_type: T.DataType | None = None,
) -> dict[str, Column]:
    """Expressions from raw lower-case fields to the silver columns, in silver order.

    strip: strip all Unicode whitespace instead of only U+0020.
    null_text: turn NULL text into this word before cleaning (so it is upper-cased
        and never replaced by the fill value), as a stringify-first cleaner does.
    """
    ctype = coordinate_type or spec.coordinate_type
    out: dict[str, Column] = {spec.key.upper(): F.col(spec.key)}
    for c in spec.text:
        raw = F.col(c) if null_text is None else F.coalesce(F.col(c), F.lit(null_text))
        cleaned = strip_text(raw, spec.fill_text) if strip else clean_text(raw, spec.fill_text)
        if c.upper() in spec.partition_keys:
            cleaned = blank_to_null(cleaned)
        out[c.upper()] = cleaned
    for c in spec.coordinates:
        out[c.upper()] = parse_coordinate(c, ctype)
    order = [c for c in SILVER_COLUMNS if c in out] + [c for c in out if c not in SILVER_COLUMNS]
    return {c: out[c].alias(c) for c in order}


def clean_records(
    df: DataFrame,
    spec: TableSpec = BREWERIES,
    *,
    keep: Iterable[str] = (),
    strip: bool = False,
    null_text: str | None = None,
    coordinate_type: T.DataType | None = None,
) -> DataFrame:
    """Valid raw records (key neither NULL nor '') in the silver layout.

    ``keep`` lists extra input columns (such as ``ingest_date``) carried in front.
    The cleaning is one projection over the filtered scan.
    """
    exprs = silver_expressions(spec, strip=strip, null_text=null_text, coordinate_type=coordinate_type)
    return require_key(df, spec.key).select(*[F.col(k) for k in keep], *exprs.values())


def record_struct(cols: Iterable[str] = ()) -> Column:
    """The cleaned record as one struct, so NULL fields compare equal in grouping."""
    from maltlake.schema import RECORD_COLUMNS

    names = list(cols) or list(RECORD_COLUMNS)
    return F.struct(*[F.col(c) for c in names])

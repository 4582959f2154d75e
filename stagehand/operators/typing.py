"""Table definitions and the typing of raw text into them.

A :class:`TableSpec` describes a warehouse table once - names, types, text limits and defaults - and
drives both its DDL and the conversion of raw text. For every raw field the spec yields either the
typed value or a reason it cannot be stored:

* ``too_long``      text longer than the column allows (characters, not bytes)
* ``not_integer``   not an optional sign followed by digits
* ``not_decimal``   not a plain decimal number
* ``out_of_range``  a number that does not fit the column type after rounding
* ``bad_timestamp`` not a real date and time in an accepted form

NULL is never a failure. Strict typing wraps each value in ``raise_error`` for a failing non-NULL
input, so a load is one scan and a single bad value aborts the whole write before anything commits.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.functions.dates import parse_table_timestamp, parse_us_minute
from stagehand.functions.numbers import DECIMAL, WHOLE


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    kind: str  # text | int | decimal | timestamp
    max_length: int | None = None
    precision: int = 38
    scale: int = 18
    default: str | None = None  # SQL literal, e.g. "'1'" or "0"
    timestamp_forms: str = "iso_or_us"  # iso_or_us | us

    @property
    def spark_type(self) -> str:
        return {
            "text": "string",
            "int": "int",
            "decimal": f"decimal({self.precision},{self.scale})",
            "timestamp": "timestamp_ntz",
        }[self.kind]

    @property
    def ddl_type(self) -> str:
        if self.kind == "text":
            return f"VARCHAR({self.max_length})" if self.max_length else "STRING"
        return {
            "int": "INT",
            "decimal": f"DECIMAL({self.precision},{self.scale})",
            "timestamp": "TIMESTAMP_NTZ",
        }[self.kind]

    def typed(self, raw: Column) -> Column:
        """The stored value, or NULL when the text cannot be stored."""
        if self.kind == "text":
            return raw.cast("string")
        if self.kind == "int":
            return F.when(raw.rlike(WHOLE), raw.try_cast("int"))
        if self.kind == "decimal":
            return F.when(raw.rlike(DECIMAL), raw.try_cast(self.spark_type))
        if self.timestamp_forms == "us":
            return parse_us_minute(raw)
        return parse_table_timestamp(raw)

    def reason(self, raw: Column, typed: Column | None = None) -> Column:
        """Why a non-NULL raw value cannot be stored, or NULL when it can.

        Pass ``typed`` (the column holding ``self.typed(raw)``) to reuse a value already computed.
        """
        typed = self.typed(raw) if typed is None else typed
        if self.kind == "text":
            if not self.max_length:
                return F.lit(None).cast("string")
            return F.when(F.char_length(raw) > self.max_length, F.lit("too_long"))
        if self.kind in ("int", "decimal"):
            form, bad_form = (WHOLE, "not_integer") if self.kind == "int" else (DECIMAL, "not_decimal")
            return F.when(raw.isNull(), F.lit(None)).when(~raw.rlike(form), F.lit(bad_form)).when(
                typed.isNull(), F.lit("out_of_range")
            )
        return F.when(raw.isNotNull() & typed.isNull(), F.lit("bad_timestamp"))

    def fits(self, raw: Column, typed: Column) -> Column:
        """True when the raw value is NULL or can be stored (``typed`` holds ``self.typed(raw)``)."""
        if self.kind == "text":
            return F.lit(True) if not self.max_length else raw.isNull() | (F.char_length(raw) <= self.max_length)
        return raw.isNull() | typed.isNotNull()


@dataclass(frozen=True)
class TableSpec:
    columns: tuple[ColumnSpec, ...]
    extra: tuple[tuple[str, str], ...] = field(default=())  # untyped pass-through columns (name, type)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl(self, with_defaults: bool = True) -> str:
        parts = []
        for c in self.columns:
            d = f" DEFAULT {c.default}" if with_defaults and c.default is not None else ""
            parts.append(f"`{c.name}` {c.ddl_type}{d}")
        parts += [f"`{n}` {t.upper()}" for n, t in self.extra]
        return ", ".join(parts)

    def schema_string(self) -> str:
        cols = [f"`{c.name}` {c.spark_type}" for c in self.columns]
        cols += [f"`{n}` {t}" for n, t in self.extra]
        return ", ".join(cols)


def _typed_name(i: int) -> str:
    return f"__typed_{i}"


def with_typed(df: DataFrame, spec: TableSpec, raw_names: list[str] | None = None) -> DataFrame:
    """Add each column's typed value (``__typed_<i>``) in one projection, so it is computed once."""
    raw_names = raw_names or spec.names
    return df.withColumns({_typed_name(i): c.typed(F.col(f"`{r}`")) for i, (c, r) in enumerate(zip(spec.columns, raw_names))})


def _drop_typed(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.drop(*[_typed_name(i) for i in range(len(spec.columns))])


def violations(df: DataFrame, spec: TableSpec, raw_names: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """One row per failing (row, column): ``keep`` columns, ``column_name``, ``raw_value``, ``reason``.

    ``raw_names`` are the input columns that feed the spec's columns, by position (default: same names).
    The per-row array of failures is exploded in place, so no shuffle is needed.
    """
    raw_names = raw_names or spec.names
    keep = keep or []
    typed = with_typed(df, spec, raw_names)
    checks = F.array(
        *[
            F.struct(
                F.lit(raw).alias("column_name"),
                F.col(f"`{raw}`").cast("string").alias("raw_value"),
                c.reason(F.col(f"`{raw}`"), F.col(_typed_name(i))).alias("reason"),
            )
            for i, (c, raw) in enumerate(zip(spec.columns, raw_names))
        ]
    )
    failing = F.filter(checks, lambda s: s["reason"].isNotNull())
    return (
        typed.select(*[F.col(f"`{k}`") for k in keep], failing.alias("_fail"))
        .where(F.size("_fail") > 0)
        .select(*[F.col(f"`{k}`") for k in keep], F.explode("_fail").alias("_f"))
        .select(*[F.col(f"`{k}`") for k in keep], "_f.column_name", "_f.raw_value", "_f.reason")
    )


def flag_valid(df: DataFrame, spec: TableSpec, raw_names: list[str] | None = None, name: str = "__valid") -> DataFrame:
    """``df`` plus a boolean column ``name``: every field of the row can be stored."""
    raw_names = raw_names or spec.names
    typed = with_typed(df, spec, raw_names)
    cond = F.lit(True)
    for i, (c, raw) in enumerate(zip(spec.columns, raw_names)):
        cond = cond & c.fits(F.col(f"`{raw}`"), F.col(_typed_name(i)))
    return _drop_typed(typed.withColumn(name, cond), spec)


def keep_valid(df: DataFrame, spec: TableSpec, raw_names: list[str] | None = None) -> DataFrame:
    """The rows whose every field can be stored (the rows :func:`violations` does not list)."""
    return flag_valid(df, spec, raw_names, "__valid").where(F.col("__valid")).drop("__valid")


# Prefix of every error raised for a value a table cannot store, so callers can tell data
# rejections apart from other failures.
REJECT_MARK = "[stagehand:rejected]"


def strict_value(c: ColumnSpec, raw: Column, typed: Column | None = None) -> Column:
    """The typed value, raising an error that names the column when a non-NULL value cannot be stored."""
    typed = c.typed(raw) if typed is None else typed
    msg = F.concat(
        F.lit(f"{REJECT_MARK} value of column {c.name} cannot be stored as {c.ddl_type}: "),
        F.substring(raw.cast("string"), 1, 200),
    )
    return F.when(c.fits(raw, typed), typed).otherwise(F.raise_error(msg)).cast(c.spark_type)


def coerce(df: DataFrame, spec: TableSpec, raw_names: list[str] | None = None, strict: bool = True) -> DataFrame:
    """Typed columns in spec order. ``strict`` raises on the first failing non-NULL value.

    Each column is typed once in its own projection; the strict check then reads that column.
    """
    raw_names = raw_names or spec.names
    typed = with_typed(df, spec, raw_names)
    out = []
    for i, (c, raw) in enumerate(zip(spec.columns, raw_names)):
        t = F.col(_typed_name(i))
        value = strict_value(c, F.col(f"`{raw}`"), t) if strict else t
        out.append(value.cast(c.spark_type).alias(c.name))
    out += [F.col(f"`{n}`").cast(t).alias(n) for n, t in spec.extra]
    return typed.select(*out)


# Warehouse purchase table as the daily refresh defines it.
PURCHASE_LIVE = TableSpec(
    (
        ColumnSpec("invoice_number", "text", default="'1'"),
        ColumnSpec("stock_code", "text", max_length=30, default="''"),
        ColumnSpec("detail", "text", max_length=1000, default="''"),
        ColumnSpec("quantity", "int", default="0"),
        ColumnSpec("invoice_date", "timestamp"),
        ColumnSpec("unit_price", "decimal", precision=8, scale=3, default="1"),
        ColumnSpec("customer_id", "text", default="'1'"),
        ColumnSpec("country", "text", max_length=30),
    )
)

# Purchase table as the notebook load defines it: narrower text and integer customers.
PURCHASE_KNOWN_CUSTOMERS = TableSpec(
    (
        ColumnSpec("invoice_number", "text", max_length=10),
        ColumnSpec("stock_code", "text", max_length=20),
        ColumnSpec("detail", "text", max_length=1000),
        ColumnSpec("quantity", "int"),
        ColumnSpec("invoice_date", "timestamp", timestamp_forms="us"),
        ColumnSpec("unit_price", "decimal", precision=8, scale=3),
        ColumnSpec("customer_id", "int"),
        ColumnSpec("country", "text", max_length=20),
    )
)

# Purchase table of the daily append-only backup import.
PURCHASE_BACKUP = TableSpec(
    (
        ColumnSpec("invoice_number", "text", max_length=20),
        ColumnSpec("stock_code", "text", max_length=20),
        ColumnSpec("detail", "text", max_length=1000),
        ColumnSpec("quantity", "int"),
        ColumnSpec("invoice_date", "timestamp"),
        ColumnSpec("unit_price", "decimal", precision=8, scale=3),
        ColumnSpec("customer_id", "int"),
        ColumnSpec("country", "text", max_length=30),
    )
)

# Monthly music chart table.
CHART = TableSpec(
    (
        ColumnSpec("month", "text", max_length=10),
        ColumnSpec("position", "int"),
        ColumnSpec("artist", "text", max_length=100),
        ColumnSpec("song", "text", max_length=100),
        ColumnSpec("indicative_revenue", "decimal", precision=38, scale=18),
        ColumnSpec("us", "int"),
        ColumnSpec("uk", "int"),
        ColumnSpec("de", "int"),
        ColumnSpec("fr", "int"),
        ColumnSpec("ca", "int"),
        ColumnSpec("au", "int"),
    )
)

PURCHASE_RAW_COLUMNS = [
    "invoice_no", "stock_code", "description", "quantity",
    "invoice_date", "unit_price", "customer_id", "country",
]
CHART_RAW_COLUMNS = CHART.names

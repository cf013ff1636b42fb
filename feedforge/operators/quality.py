"""Schema enforcement and reject routing.

Tables declare their columns as :class:`TableSpec`. ``conform`` casts a
projection to the declared types and marks rows whose REQUIRED columns
are null; ``split_rejects`` separates accepted rows from rejects. Bad
data never raises: it is routed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

REJECT = "reject_reason"


@dataclass(frozen=True)
class Field:
    name: str
    type: str = "string"
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    """Declared output table: ordered columns with REQUIRED flags."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.fields if f.required]

    def struct_type(self) -> StructType:
        return StructType([StructField(f.name, _parse_type(f.type), True) for f in self.fields])

    def refusal(self) -> Column:
        """First REQUIRED column that is null, as a reason text, else null."""
        checks = [F.when(F.col(n).isNull(), F.lit(f"{self.name}: REQUIRED column {n} is null")) for n in self.required]
        return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def _parse_type(t: str) -> DataType:
    return StructType.fromDDL(f"x {t}").fields[0].dataType


def table(name: str, *fields: Field) -> TableSpec:
    return TableSpec(name, tuple(fields))


def conform(df: DataFrame, spec: TableSpec, keep: list[str] | None = None) -> DataFrame:
    """Cast the spec's columns to their types (a value that does not convert
    becomes null) and add ``reject_reason`` for a null REQUIRED column. ``keep`` lists extra columns passed through
    in front (ids, windows, the raw payload)."""
    keep = keep or []
    typed = [F.col(f.name).try_cast(f.type).alias(f.name) for f in spec.fields]
    out = df.select(*[F.col(c) for c in keep], *typed)
    return out.withColumn(REJECT, spec.refusal())


def split_rejects(df: DataFrame, reason: str = REJECT) -> tuple[DataFrame, DataFrame]:
    """Rows without a reason, and rows with one."""
    return df.filter(F.col(reason).isNull()), df.filter(F.col(reason).isNotNull())


def first_reason(*pairs: tuple[Column, str]) -> Column:
    """First-match chain of (condition, reason) into one reason column."""
    return reduce(lambda acc, p: acc.when(p[0], F.lit(p[1])), pairs[1:], F.when(pairs[0][0], F.lit(pairs[0][1])))

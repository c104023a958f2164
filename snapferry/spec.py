"""Table specifications: columns and the constraints that a load must satisfy.

Parquet does not enforce constraints, so the operators read these specs and validate them in Spark jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum
from functools import cached_property
from typing import Any

from pyspark.sql.types import (
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)


class GeneratedDefault(Enum):
    """Default values generated at insert time."""

    NOW = "now"
    SERIAL = "serial"
    UUID = "uuid"


class OnDelete(Enum):
    """Referential action applied to a child row when its parent row is deleted."""

    CASCADE = "CASCADE"
    SET_NULL = "SET NULL"


@dataclass(frozen=True)
class Field:
    """A column definition. `default` applies when a load omits the column; explicit nulls are preserved.

    `is_flag` marks a boolean-like source column. Its stored type varies by source, so `type` is only the usual one.
    """

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    bounds: tuple[int, int] | None = None
    default: Any = None
    is_flag: bool = False

    def read_as(self, stored_type: DataType | None) -> DataType:
        """Return the read type: `stored_type` for a boolean, numeric or string flag, otherwise the declared type."""
        return (
            stored_type
            if self.is_flag
            and isinstance(stored_type, BooleanType | NumericType | StringType)
            else self.type
        )

    def renamed(self, name: str) -> Field:
        return replace(self, name=name)

    def unruled(self) -> Field:
        """Return a copy with no constraints or default, so it accepts any value."""
        return Field(self.name, self.type)


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the primary key of the `parent` table."""

    column: str
    parent: str
    on_delete: OnDelete
    enforced: bool = True

    @property
    def role(self) -> str:
        """The relationship name, e.g. 'owner' for `owner_id`."""
        return self.column.removesuffix("_id")


@dataclass(frozen=True)
class TableSpec:
    """A table definition. `stamp` names the timestamp column that is set to the current time on every update."""

    name: str
    key: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    stamp: str | None = None

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @cached_property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def schema_for(self, stored_schema: StructType) -> StructType:
        """Return the declared schema, with flag columns using their types from `stored_schema`."""
        stored_types = {field.name.lower(): field.dataType for field in stored_schema}
        return StructType(
            [
                StructField(field.name, field.read_as(stored_types.get(field.name)))
                for field in self.fields
            ]
        )

    @property
    def is_serial(self) -> bool:
        return self[self.key].default is GeneratedDefault.SERIAL

    @property
    def enforced_keys(self) -> list[ForeignKey]:
        return [
            foreign_key for foreign_key in self.foreign_keys if foreign_key.enforced
        ]

    def columns_except(self, *excluded: str) -> list[str]:
        return [column for column in self.columns if column not in excluded]

    def only(self, *columns: str) -> TableSpec:
        """Return a spec projected to the given columns, without unique or foreign key constraints."""
        return TableSpec(self.name, self.key, tuple(self[column] for column in columns))

    def fully_enforced(self) -> TableSpec:
        """Return a copy with all foreign keys enforced."""
        return replace(
            self,
            foreign_keys=tuple(
                replace(key, enforced=True) for key in self.foreign_keys
            ),
        )

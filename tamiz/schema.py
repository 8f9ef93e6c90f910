"""Schema definitions for a study's input collections and model features."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from enum import Enum, auto
from typing import Any


class FieldKind(Enum):
    """The logical type of a column, which determines how its values are validated."""

    TEXT = auto()
    ORDINAL = auto()
    FLAG = auto()
    INT = auto()
    DOUBLE = auto()
    DECIMAL_TEXT = auto()


@dataclass(frozen=True)
class Field:
    """A column of a collection. `levels` lists an ordinal column's levels in ascending order."""

    name: str
    kind: FieldKind
    levels: tuple[str, ...] = ()

    @property
    def raw_type(self) -> str:
        """The Spark type of the column in the raw input."""
        return {
            FieldKind.FLAG: "int",
            FieldKind.INT: "int",
            FieldKind.DOUBLE: "double",
        }.get(self.kind, "string")

    @property
    def is_numeric(self) -> bool:
        """Whether valid values represent numbers."""
        return self.kind not in (FieldKind.TEXT, FieldKind.ORDINAL)


@dataclass(frozen=True)
class CohortSchema:
    """Schema of tables that share a string join key, each expected to have one row per key."""

    key: str
    collections: Mapping[str, tuple[Field, ...]]

    @property
    def fields(self) -> list[Field]:
        """The fields of all collections, excluding the key."""
        return [column for columns in self.collections.values() for column in columns]

    def keyed_fields(self, collection: str) -> list[Field]:
        """Return a collection's fields in table order, starting with the key."""
        return [Field(self.key, FieldKind.TEXT), *self.collections[collection]]

    def ddl(self, collection: str) -> str:
        """Return the Spark schema of a raw collection as a DDL string."""
        return ", ".join(
            f"`{f.name}` {f.raw_type}" for f in self.keyed_fields(collection)
        )

    def only(self, *collections: str) -> CohortSchema:
        """Return a copy of the schema restricted to the given collections."""
        return CohortSchema(
            self.key, {name: self.collections[name] for name in collections}
        )


@dataclass(frozen=True)
class Exclusion:
    """A column excluded from the model features. `reason` is identifier, constant or leak."""

    variable: str
    reason: str
    note: str = ""


@dataclass(frozen=True)
class FeatureSpec:
    """The role of every column in a model, in feature order.

    `ordinal` maps each ordinal feature to its levels in ascending order. `derived` maps each count
    feature to the flags it sums; these count features are also listed under `continuous`.
    """

    key: str
    label: str
    continuous: tuple[str, ...] = ()
    binary: tuple[str, ...] = ()
    ordinal: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    nominal: tuple[str, ...] = ()
    derived: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    exclusions: tuple[Exclusion, ...] = ()

    @property
    def categories(self) -> list[str]:
        """The categorical (ordinal and nominal) predictors."""
        return [*self.ordinal, *self.nominal]

    @property
    def predictors(self) -> list[str]:
        """All predictors in feature order."""
        return [*self.continuous, *self.binary, *self.categories]

    @property
    def roles(self) -> dict[str, str]:
        """Each predictor's role: continuous, binary, ordinal or nominal."""
        roles = ("continuous", "binary", "ordinal", "nominal")
        return {name: role for role in roles for name in getattr(self, role)}

    def to_document(self) -> dict[str, Any]:
        """Convert the spec to a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> FeatureSpec:
        """Deserialize a spec from the output of `to_document`, ignoring extra top-level keys."""
        return cls(
            key=document["key"],
            label=document["label"],
            continuous=tuple(document["continuous"]),
            binary=tuple(document["binary"]),
            ordinal={
                name: tuple(levels) for name, levels in document["ordinal"].items()
            },
            nominal=tuple(document["nominal"]),
            derived={name: tuple(flags) for name, flags in document["derived"].items()},
            exclusions=tuple(Exclusion(**entry) for entry in document["exclusions"]),
        )

"""Data package catalog: resources, their file paths and their schemas."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

SPARK_TYPES = {"integer": LongType(), "number": DoubleType(), "string": StringType()}
# The only supported resource type. These properties are optional in a descriptor.
CSV_TABLE = {
    "type": "table",
    "scheme": "file",
    "format": "csv",
    "mediatype": "text/csv",
}


@dataclass(frozen=True)
class FieldSpec:
    """A column definition: its header label and data type."""

    name: str
    type: str

    def __post_init__(self) -> None:
        if self.type not in SPARK_TYPES:
            raise ValueError(f"field {self.name!r} has the unknown type {self.type!r}")

    @property
    def column(self) -> str:
        """The name of the field in stored tables and DataFrames."""
        return self.name.lower()

    @property
    def spark_type(self) -> DataType:
        return SPARK_TYPES[self.type]

    @property
    def is_numeric(self) -> bool:
        return self.type != "string"


@dataclass(frozen=True)
class Resource:
    """A table definition.

    If the last field is numeric, it is the measure and the preceding fields form the key.
    Otherwise the resource is a flag table, keyed by its first field.
    """

    name: str
    path: str
    fields: tuple[FieldSpec, ...]
    encoding: str = "utf-8"

    @property
    def measure(self) -> FieldSpec | None:
        return self.fields[-1] if self.fields[-1].is_numeric else None

    @property
    def keys(self) -> tuple[FieldSpec, ...]:
        return self.fields[:-1] if self.measure else self.fields[:1]

    @property
    def labels(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def key_columns(self) -> list[str]:
        return [field.column for field in self.keys]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.column, field.spark_type) for field in self.fields]
        )


class Catalog:
    """The resources of a package, in declaration order and indexed by name."""

    def __init__(self, resources: Iterable[Resource]) -> None:
        resource_list = list(resources)
        self._by_name = {resource.name: resource for resource in resource_list}
        if not len(resource_list) == len(self._by_name) == len(set(self.paths)):
            raise ValueError("every resource needs a name and a path of its own")

    def __iter__(self) -> Iterator[Resource]:
        return iter(self._by_name.values())

    def __len__(self) -> int:
        return len(self._by_name)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Catalog) and tuple(self) == tuple(other)

    def __hash__(self) -> int:
        return hash(tuple(self))

    def __getitem__(self, name: str) -> Resource:
        if name not in self._by_name:
            raise KeyError(f"the catalog declares no resource {name!r}")
        return self._by_name[name]

    @property
    def names(self) -> list[str]:
        return list(self._by_name)

    @property
    def paths(self) -> list[str]:
        return [resource.path for resource in self]

    @property
    def dimensions(self) -> dict[str, list[str]]:
        """A mapping from each key column to the names of the resources keyed by it."""
        names_by_column: dict[str, list[str]] = {}
        for resource in self:
            for column in resource.key_columns:
                names_by_column.setdefault(column, []).append(resource.name)
        return names_by_column

    def only(self, *names: str) -> Catalog:
        """Return a catalog containing only the named resources."""
        return Catalog(self[name] for name in names)

    def measured(self) -> Catalog:
        """Return a catalog of the resources that have a measure, excluding flag tables."""
        return Catalog(resource for resource in self if resource.measure)

    def keyed_by(self, dimension: str) -> Catalog:
        """Return a catalog of the resources whose key includes `dimension`."""
        return Catalog(
            resource for resource in self if dimension in resource.key_columns
        )

    def grouped(
        self, key_func: Callable[[Resource], Hashable]
    ) -> dict[Hashable, Catalog]:
        """Group resources by `key_func`, returning one catalog per group."""
        groups: dict[Hashable, list[Resource]] = {}
        for resource in self:
            groups.setdefault(key_func(resource), []).append(resource)
        return {key: Catalog(resources) for key, resources in groups.items()}

    def in_utf8(self) -> Catalog:
        """Return a copy of the catalog with every resource's encoding set to UTF-8."""
        return Catalog(replace(resource, encoding="utf-8") for resource in self)

    def entries(self) -> dict[str, dict]:
        """Return the package descriptor entries, keyed by resource name."""
        return {resource.name: _to_descriptor(resource) for resource in self}

    def to_descriptor(self) -> dict:
        """Convert the catalog to a JSON-serializable package descriptor."""
        return {"resources": list(self.entries().values())}

    @classmethod
    def from_descriptor(cls, descriptor: dict) -> Catalog:
        """Build a catalog from a parsed JSON descriptor. All resources must be CSV tables."""
        return cls(map(_parse_resource, descriptor["resources"]))


def _parse_resource(entry: dict) -> Resource:
    for name, supported in CSV_TABLE.items():
        if str(entry.get(name, supported)).lower() != supported:
            raise ValueError(
                f"resource {entry['name']!r} has the {name} {entry[name]!r};"
                f" only {supported!r} is supported"
            )
    fields = tuple(
        FieldSpec(field["name"], field["type"]) for field in entry["schema"]["fields"]
    )
    return Resource(
        entry["name"], entry["path"], fields, entry.get("encoding", "utf-8")
    )


def _to_descriptor(resource: Resource) -> dict:
    fields = [{"name": field.name, "type": field.type} for field in resource.fields]
    return {
        "name": resource.name,
        "type": CSV_TABLE["type"],
        "path": resource.path,
        **{name: CSV_TABLE[name] for name in ("scheme", "format", "mediatype")},
        "encoding": resource.encoding,
        "schema": {"fields": fields},
    }


def declare_resource(path: str, fields: str) -> Resource:
    """Build a resource named after its file from `label:type` tokens (default type: integer)."""
    tokens = (token.partition(":") for token in fields.split())
    field_specs = tuple(
        FieldSpec(label, type_name or "integer") for label, _, type_name in tokens
    )
    return Resource(path.removesuffix(".csv").lower(), path, field_specs)


# Input files of the electricity model, with their fields in file order.
MODEL_FILES = {
    "BaseElecPrice.csv": "region year hour price_wt:number",
    "BaseLoad.csv": "region hour Load:number",
    "BatteryEfficiency.csv": "tech BatteryEfficiency:number",
    "CapCost.csv": "region tech year step CapCost",
    "CapCostInitial.csv": "region tech step CapCostInitial",
    "CapFactorVRE.csv": "tech:number region step:number hour:number CapFactorVRE:number",
    "EnduseBaseShares.csv": "enduse_cat:string base_year_share:number",
    "EnduseScalar.csv": "year enduse_cat:string increment_annual:number",
    "EnduseShapes.csv": "hour enduse_cat:string share:number",
    "FOMCost.csv": "region tech step FOMCost",
    "H2Price.csv": "region season tech step year H2Price:number",
    "HourstoBuy.csv": "tech HourstoBuy:number",
    "HydroCapFactor.csv": "region season HydroCapFactor:number",
    "LearningRate.csv": "tech LearningRate:number",
    "LoadScalar.csv": "year scalar:number",
    "RampDownCost.csv": "tech RampDownCost:number",
    "RampRate.csv": "tech RampRate:number",
    "RampUpCost.csv": "tech RampUpCost:number",
    "RegReservesCost.csv": "tech RegReservesCost:number",
    "ReserveMargin.csv": "region ReserveMargin:number",
    "ResTechUpperBound.csv": "restype:string tech ResTechUpperBound:number",
    "SupplyCurve.csv": "region tech step year SupplyCurve:number",
    "SupplyCurveLearning.csv": "tech SupplyCurveLearning:number",
    "SupplyPrice.csv": "region season tech step year SupplyPrice:number",
    "sw_builds.csv": "tech step builds",
    "sw_retires.csv": "tech step retires",
    "tech_subsets.csv": (
        "tech T_conv:string T_re:string T_hydro:string T_stor:string T_vre:string"
        " T_wind:string T_solar:string T_h2:string T_disp:string T_gen:string"
    ),
    "testPrices.csv": "region year hour Dual:number",
    "TranCost.csv": "region region1 year TranCost",
    "TranCostInt.csv": "region region1 step year TranCostInt:number",
    "TranLimit.csv": "region:number region1:number season:number year TranLimit:number",
    "TranLimitCapInt.csv": "region region1 year season TranLimitCapInt:number",
    "TranLimitGenInt.csv": "region1 step year season TranLimitGenInt:number",
}

MODEL_CATALOG = Catalog(
    declare_resource(path, fields) for path, fields in MODEL_FILES.items()
)

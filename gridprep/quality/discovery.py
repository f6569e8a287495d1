"""Infer foreign key relationships between resources from their data.

All candidates are evaluated with one scan and one shuffle of the keys, regardless of their number.
A *view* projects a resource onto a subset of its key fields, mapping each to a slot for its
dimension. Each distinct combination of slot values gets a bitmask of the views that contain it.
Evaluating a candidate then only requires comparing two bits across the few distinct bitmasks.
"""

import copy
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import permutations, product
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, inline, lit

from gridprep.catalog import Catalog, FieldSpec, Resource
from gridprep.functions.arrays import typed_literal
from gridprep.functions.keys import KEY_SEPARATOR, has_full_key
from gridprep.operators.axes import collect_bounded, literal_dataframe, stack
from gridprep.quality.integrity import LongTables
from gridprep.sources.csv_package import DESCRIPTOR_FILENAME
from gridprep.sources.files import Location
from gridprep.sources.parquet import convert_parquet

# Maps each alias to the dimension whose members it shares.
DIMENSION_ALIASES = {"region1": "region"}
NEAR_MATCH_PERCENT = 90
REVIEW_FILENAME = "review.json"
_WORD_BITS = 64
_CANDIDATE_SCHEMA = "child string, parent string, child_fields string"


class _KeySlot(NamedTuple):
    """A key column position shared across projections.

    `number` distinguishes repeated dimensions within a key. String and numeric fields never share
    a slot.
    """

    dimension: str
    number: int
    type: str


class _KeyProjection(NamedTuple):
    resource: str
    columns: frozenset[tuple[_KeySlot, str]]


def _resolve_dimension(field: FieldSpec) -> str:
    return DIMENSION_ALIASES.get(field.column, field.column)


class ForeignKeyCandidate(NamedTuple):
    """A possible foreign key from `child` to `parent`, with `fields` in parent key order."""

    child: Resource
    parent: Resource
    fields: tuple[FieldSpec, ...]

    def views(self) -> tuple[_KeyProjection, _KeyProjection]:
        """Return the child and parent key projections."""
        return self._view(self.child, self.fields), self._view(
            self.parent, self.parent.keys
        )

    def _view(self, resource: Resource, fields: Sequence[FieldSpec]) -> _KeyProjection:
        dimensions = list(map(_resolve_dimension, fields))
        slots = (
            _KeySlot(
                dimension,
                dimensions[:i].count(dimension),
                "long" if x.is_numeric else "string",
            )
            for i, (dimension, x) in enumerate(zip(dimensions, fields, strict=True))
        )
        return _KeyProjection(
            resource.name,
            frozenset(zip(slots, (x.column for x in fields), strict=True)),
        )


def candidates(catalog: Catalog) -> Iterator[ForeignKeyCandidate]:
    """Yield each mapping of a full parent key to distinct child key fields, matched by dimension."""
    for child, parent in permutations(catalog, 2):
        matching_fields = (
            [x for x in child.keys if _resolve_dimension(x) == _resolve_dimension(key)]
            for key in parent.keys
        )
        for fields in product(*matching_fields):
            if fields and len(set(fields)) == len(fields):
                yield ForeignKeyCandidate(child, parent, fields)


def _project_keys(
    catalog: Catalog, df: DataFrame, view_ids: dict[_KeyProjection, int]
) -> DataFrame:
    """Explode each row with a complete key into one row per view, with its ID and slot values."""
    slots = sorted({slot for view in view_ids for slot, _ in view.columns})
    layouts = defaultdict(lambda: ["int(NULL)"] * len(catalog))
    for view, view_id in view_ids.items():
        if view.resource in catalog.names:
            layouts[view.columns][catalog.names.index(view.resource)] = str(view_id)

    def build_struct_expr(
        columns: dict[_KeySlot, str], ids_by_resource: list[str]
    ) -> str:
        slot_exprs = (
            f"`{columns[x]}`" if x in columns else f"CAST(NULL AS {x.type})"
            for x in slots
        )
        aliased_exprs = (f"{expr} AS slot{i}" for i, expr in enumerate(slot_exprs))
        return f"struct(get(array({', '.join(ids_by_resource)}), _at) AS view, {', '.join(aliased_exprs)})"

    struct_exprs = (
        build_struct_expr(dict(columns), ids) for columns, ids in layouts.items()
    )
    resource_index = array_position(lit(catalog.names), col("resource")).cast("int") - 1
    keyed_df = df.filter(has_full_key(catalog)).withColumn("_at", resource_index)
    return keyed_df.selectExpr(f"inline(array({', '.join(struct_exprs)}))").filter(
        "view IS NOT NULL"
    )


def measure_reference_coverage(tables: LongTables, catalog: Catalog) -> DataFrame:
    """Measure coverage for each candidate foreign key whose child has a row with a complete key.

    `tables` comes from `Package.long_tables`. `n_keys` counts the child's distinct `child_fields`
    values, and `n_found` counts those that match a parent key. `verdict` is 'holds' if all match,
    'nearly' if at least `NEAR_MATCH_PERCENT` percent match, and 'fails' otherwise.
    """
    fk_candidates = list(candidates(catalog))
    views = dict.fromkeys(
        view for candidate in fk_candidates for view in candidate.views()
    )
    view_ids = {view: i for i, view in enumerate(views)}
    resource_names = {x.resource for x in views}
    if not fk_candidates:
        schema = f"{_CANDIDATE_SCHEMA}, n_keys long, n_found long, verdict string"
        return literal_dataframe(tables[0][1].sparkSession, [], schema)

    keys_df = stack(
        _project_keys(*table, view_ids)
        for table in tables
        if resource_names & {*table[0].names}
    )
    word_exprs = (
        f"bit_or(if(view div {_WORD_BITS} = {word}, shiftleft(1L, view % {_WORD_BITS}), 0L))"
        for word in range(len(view_ids) // _WORD_BITS + 1)
    )
    bitmask = F.expr(f"array({', '.join(word_exprs)}) AS bits")
    bitmask_counts_df = (
        keys_df.groupBy(*keys_df.drop("view").columns)
        .agg(bitmask)
        .groupBy("bits")
        .count()
    )

    candidate_rows = [
        {
            "child": candidate.child.name,
            "parent": candidate.parent.name,
            "child_fields": KEY_SEPARATOR.join(
                field.name for field in candidate.fields
            ),
            "views": [view_ids[view] for view in candidate.views()],
        }
        for candidate in fk_candidates
    ]
    in_child, in_parent = (
        f"bit_get(bits[int({view} div {_WORD_BITS})], {view} % {_WORD_BITS})"
        for view in ("views[0]", "views[1]")
    )
    verdict_expr = f"""CASE WHEN n_found = n_keys THEN 'holds'
                       WHEN 100 * n_found >= {NEAR_MATCH_PERCENT} * n_keys THEN 'nearly'
                       ELSE 'fails' END AS verdict"""
    all_candidates = typed_literal(
        candidate_rows, f"array<struct<{_CANDIDATE_SCHEMA}, views array<int>>>"
    )
    return (
        bitmask_counts_df.select("*", inline(all_candidates))
        .filter(f"{in_child} = 1")
        .groupBy("child", "parent", "child_fields")
        .agg(
            F.expr("sum(count) AS n_keys"),
            F.expr(f"sum(count * {in_parent}) AS n_found"),
        )
        .selectExpr("*", verdict_expr)
    )


def _build_foreign_key(reference: Row, catalog: Catalog) -> dict:
    parent_key = [field.name for field in catalog[reference.parent].keys]
    parent = {"resource": reference.parent, "fields": parent_key}
    return {"fields": reference.child_fields.split(KEY_SEPARATOR), "reference": parent}


def publish_references(
    coverage_df: DataFrame, descriptor: dict, folder: str
) -> DataFrame:
    """Write `measure_reference_coverage` results to a new folder and return the written table.

    Near matches are listed in `REVIEW_FILENAME`. The descriptor is written last, preserving its
    existing content and adding each schema's `primaryKey` and fully matched `foreignKeys`.
    """
    root = Location(coverage_df.sparkSession, folder)
    catalog = Catalog.from_descriptor(descriptor)
    written_df = convert_parquet(coverage_df, (root / "candidates").uri)
    updated_descriptor = copy.deepcopy(descriptor)
    near_matches = []
    schemas = {
        entry["name"]: entry["schema"] for entry in updated_descriptor["resources"]
    }
    for name, schema in schemas.items():
        schema.setdefault("primaryKey", [key.name for key in catalog[name].keys])
    for row in sorted(collect_bounded(written_df.filter("verdict != 'fails'"))):
        foreign_key = _build_foreign_key(row, catalog)
        if row.verdict == "nearly":
            counts = {"keys": row.n_keys, "found": row.n_found}
            near_matches.append({"resource": row.child, **foreign_key, **counts})
        elif foreign_key not in schemas[row.child].setdefault("foreignKeys", []):
            schemas[row.child]["foreignKeys"].append(foreign_key)
    (root / REVIEW_FILENAME).write_json({"references": near_matches})
    (root / DESCRIPTOR_FILENAME).write_json(updated_descriptor)
    return written_df

"""Generate complete data packages for tests. All data, including corrupted text, is synthetic."""

import itertools
import math
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from gridprep.catalog import MODEL_CATALOG
from gridprep.sources.stored import STANDALONE_TABLES, table_of
from tests.support import NEW_YEAR

DIMENSION_MEMBERS = {
    "region": [1, 2, 3, -4, 0, 2**40],
    "region1": [1, 2, 3, -4, 77],
    "tech": [1, 10, 14],
    "step": [1, 2, 2**33],
    "year": [2020, 2030, 2035, 2045],
    "season": [1, 2],
    "hour": [-1, 0, *range(1, 169), 9999],
    "enduse_cat": ["heat", "Heat", " heat", 'light, "indoor"', "kühl|en", "#1"],
    "restype": ["spinning", "standby", "Standby"],
}
FLAGS = ["x", " TRUE ", "✓", None, "", " ", "0", " No "]
FRACTION_RESOURCES = (
    "capfactorvre",
    "batteryefficiency",
    "learningrate",
    "ramprate",
    "enduseshapes",
)
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -0.0, -2.5, 1000.0]
EDGE_CASE_KEYS = [None, math.nan, math.inf, 1.5, 1e19, 2.0**63]
EDGE_CASE_CELLS = [
    *(
        "",
        "  ",
        "n/a",
        "NaN",
        "1d",
        "1_000",
        "1.0",
        "1e2",
        "1e999",
        "2.5",
        ".5",
        "5.",
        "-0.0",
        "2",
    ),
    *(
        " +7 ",
        "\t7",
        "7\n",
        "１２",
        "9223372036854775807",
        "9223372036854775808",
        "0" * 30 + "1",
    ),
    *(
        '"3"',
        '" 3 "',
        '""',
        '"a,""b"""',
        '"open',
        'stray"',
        ' "3"',
        '"' + '""x,' * 3000 + '"',
    ),
]
ARROW_TYPES = {"integer": pa.int64(), "number": pa.float64(), "string": pa.string()}
STACKED_COLUMNS = {
    "region_params": ["region", "region1", "tech", "step", "year", "season"],
    "model_params": ["tech", "step", "year", "hour", "enduse_cat", "restype"],
}


def _generate_measure(resource, key, rng):
    """Return a multiple of 1/16 so sums are exact and ties are common and resolve consistently."""
    if resource.name == "loadscalar":
        return {2020: 1.0, 2030: -0.5, 2035: 0.0, 2045: 1.25}[key["year"]]
    if resource.name == "baseload" and (key["region"] == 0 or 20 <= key["hour"] < 30):
        return 0.0
    if resource.name == "capfactorvre" and (
        key["region"] == 3 or 40 <= key["hour"] < 60
    ):
        return 0.0
    if resource.measure.type == "integer":
        return rng.choice([0, 1, 1, 1, 2, 40])
    return (
        rng.randint(0, 16) / 16
        if resource.name in FRACTION_RESOURCES
        else rng.randint(0, 48) / 4
    )


def _generate_valid_rows(resource, rng):
    for values in itertools.product(
        *(DIMENSION_MEMBERS[name] for name in resource.key_columns)
    ):
        key = dict(zip(resource.key_columns, values))
        if resource.measure:
            yield {
                **key,
                resource.measure.column: _generate_measure(resource, key, rng),
            }
        else:
            flags = {flag: rng.choice(FLAGS) for flag in resource.columns[1:]}
            yield {**key, **flags, **({"t_hydro": "x"} if key["tech"] == 10 else {})}


def _generate_dirty_rows(resource, rng):
    error_rate = 0.01 if "hour" in resource.columns else 0.08
    for row in _generate_valid_rows(resource, rng):
        if (
            resource.name == "loadscalar"
            or row.get("region") == 3
            or rng.random() > error_rate
        ):
            yield row
        if resource.measure and rng.random() < error_rate:
            for _ in range(rng.randint(1, 4)):
                yield {**row, resource.measure.column: rng.choice(EDGE_CASE_NUMBERS)}
        if rng.random() < error_rate:
            key = rng.choice(resource.keys)
            yield {
                **row,
                key.column: (
                    rng.choice(EDGE_CASE_KEYS) if key.type == "number" else None
                ),
            }


def _generate_header(resource, rng):
    """Return a CSV header line, or None to simulate a file with line 1 missing."""
    plain = ",".join(resource.labels)
    quoted = ",".join(f'"{label}"' for label in resource.labels)
    reordered = ",".join(reversed(resource.labels))
    invalid_headers = [
        None,
        "",
        "\ufeff",
        plain.upper(),
        f"{plain},",
        f'"{plain}',
        reordered,
    ]
    return rng.choice(
        invalid_headers if rng.random() < 0.15 else [plain, f"\ufeff{quoted}"]
    )


def _generate_file_lines(resource, rng, error_rate):
    rows = list(_generate_valid_rows(resource, rng))[
        : 400 if resource.name == "baseload" else 40
    ]
    yield _generate_header(resource, rng)
    for row in rows[rng.randrange(3) :] + rows[:2]:
        cells = ["" if value is None else str(value) for value in row.values()]
        cells = [
            '"' + cell.replace('"', '""') + '"' if '"' in cell else cell
            for cell in cells
        ]
        yield ",".join(
            rng.choice(EDGE_CASE_CELLS) if rng.random() < error_rate else cell
            for cell in cells
        )
        if rng.random() < error_rate:
            yield rng.choice(
                [None, "", " ", ",".join(cells[1:]), ",".join([*cells, ""])]
            )
    yield "," * (len(resource.fields) - 1)


def _generate_delivered_lines(rng):
    common_resources = [
        "baseload",
        "supplycurve",
        "baseelecprice",
        "testprices",
        "capfactorvre",
    ]
    files = []
    for i in range(12):
        extra_resources = [
            name for name in MODEL_CATALOG.names[i % 6 :: 6] if name != "ramprate"
        ]
        for resource in MODEL_CATALOG.only(
            *dict.fromkeys(common_resources + extra_resources)
        ):
            lines = list(
                _generate_file_lines(resource, rng, rng.choice([0, 0.03, 0.2]))
            )
            files.append((2**35 + i, resource.path, lines))
    for delivery_id, _, lines in files[::25]:
        files.append((delivery_id, "Copy ü.csv", [None, *lines]))
        files.append((delivery_id - 2**36, "notes.txt", lines))
    files.append((5, "RampUpCost.csv", ["tech,RampUpCost"]))

    for delivery_id, path, lines in files:
        arrival_time = NEW_YEAR + timedelta(
            days=rng.randrange(0, 120, 7), hours=rng.choice([0, 23])
        )
        for line_no, line in enumerate(lines, 1):
            received_at = arrival_time - timedelta(days=rng.choice([0, 0, 0, 14, 70]))
            if line is not None:
                yield delivery_id, path, line_no, line, received_at


def _write(output_dir, generate_rows, lines):
    def write_table(name, table):
        pq.write_table(table, output_dir / f"{name}.parquet")

    for name, resources in MODEL_CATALOG.grouped(table_of).items():
        if name in STANDALONE_TABLES:
            schema = [
                (field.column, ARROW_TYPES[field.type])
                for field in resources[name].fields
            ]
            rows = list(generate_rows(resources[name]))
        else:
            keys = (
                (key, pa.array(DIMENSION_MEMBERS[key]).type)
                for key in STACKED_COLUMNS[name]
            )
            schema = [("resource", pa.string()), *keys, ("value", pa.float64())]
            rows = [
                {
                    **row,
                    "resource": resource.name,
                    "value": row[resource.measure.column],
                }
                for resource in resources
                for row in generate_rows(resource)
            ]
        write_table(name, pa.Table.from_pylist(rows, pa.schema(schema)))

    entries = MODEL_CATALOG.to_descriptor()["resources"]
    catalog = pa.Table.from_pylist(
        [{"resource": e["name"], **e, **e["schema"]} for e in entries]
    )
    write_table("resource_catalog", catalog.drop_columns(["name", "type", "schema"]))
    line_schema = pa.schema(
        {
            "delivery_id": pa.int64(),
            "path": pa.string(),
            "line_no": pa.int64(),
            "line": pa.string(),
            "received_at": pa.timestamp("us", "UTC"),
        }
    )
    line_records = [dict(zip(line_schema.names, line)) for line in lines]
    write_table("csv_lines", pa.Table.from_pylist(line_records, line_schema))
    return str(output_dir)


def write_edge_case_package(output_dir, seed=1):
    """Write a small package with every type of data quality issue and rare edge-case values."""
    rng = random.Random(seed)
    return _write(
        output_dir,
        lambda resource: _generate_dirty_rows(resource, rng),
        _generate_delivered_lines(rng),
    )


def write_empty_package(output_dir):
    """Write a package with a catalog and empty data tables."""
    return _write(output_dir, lambda _: [], [])

"""Tests for inferring foreign keys from the data and writing them to the descriptor."""

import json

from gridprep.catalog import MODEL_CATALOG
from gridprep.plans.quality.jobs import discover_references
from gridprep.quality.discovery import REVIEW_FILENAME, candidates
from tests.support import collect_sorted_rows, write_csv_package


def test_both_link_endpoints_are_region_foreign_key_candidates():
    candidate_fks = candidates(
        MODEL_CATALOG.only("trancost", "tranlimit", "reservemargin")
    )
    assert {
        (fk.child.name, fk.parent.name, *(f.name for f in fk.fields))
        for fk in candidate_fks
    } == {
        ("trancost", "reservemargin", "region"),
        ("trancost", "reservemargin", "region1"),
        ("tranlimit", "reservemargin", "region"),
        ("tranlimit", "reservemargin", "region1"),
        ("tranlimit", "trancost", "region", "region1", "year"),
        ("tranlimit", "trancost", "region1", "region", "year"),
    }


def test_adds_valid_foreign_keys_to_descriptor_and_flags_near_matches_for_review(
    spark, tmp_path
):
    package_dir = write_csv_package(
        tmp_path / "csv",
        reservemargin=[f"{region}," for region in range(1, 10)],
        tranlimit=[
            *(f"1.0,{endpoint},1,2030,5" for endpoint in [*range(1, 11), 10]),
            "77,1,1.5,2035,5",
        ],
        loadscalar=["2035,1"],
        baseload=[],
    )
    descriptor = json.loads((package_dir / "datapackage.json").read_text()) | {
        "title": "Inputs"
    }
    descriptor["resources"][0]["schema"]["fields"][0]["description"] = "A model region"
    (package_dir / "datapackage.json").write_text(json.dumps(descriptor))

    assert collect_sorted_rows(
        discover_references(spark, package_dir, tmp_path / "out")
    ) == [
        ("tranlimit", "loadscalar", "year", 1, 0, "fails"),
        ("tranlimit", "reservemargin", "region", 1, 1, "holds"),
        ("tranlimit", "reservemargin", "region1", 10, 9, "nearly"),
    ]
    region_ref = {"reference": {"resource": "reservemargin", "fields": ["region"]}}
    for entry in descriptor["resources"]:
        entry["schema"]["primaryKey"] = MODEL_CATALOG[entry["name"]].key_columns
    descriptor["resources"][1]["schema"]["foreignKeys"] = [
        {"fields": ["region"], **region_ref}
    ]
    assert json.loads((tmp_path / "out" / "datapackage.json").read_text()) == descriptor
    assert json.loads((tmp_path / "out" / REVIEW_FILENAME).read_text())[
        "references"
    ] == [
        {
            "resource": "tranlimit",
            "fields": ["region1"],
            **region_ref,
            "keys": 10,
            "found": 9,
        }
    ]


def test_resources_without_a_common_dimension_have_no_candidate(spark, tmp_path):
    package_dir = write_csv_package(tmp_path, loadscalar=["2035,1"], ramprate=["1,1"])
    assert discover_references(spark, package_dir).collect() == []

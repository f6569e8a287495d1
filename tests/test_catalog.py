import pytest

from gridprep.catalog import MODEL_CATALOG, Catalog, declare_resource
from gridprep.sources.stored import StoredPackage


def test_built_in_catalog_matches_package_catalog(spark, tiny):
    assert set(StoredPackage.as_declared(spark, tiny).catalog) == set(MODEL_CATALOG)
    assert len(MODEL_CATALOG) == 33


def test_catalog_round_trips_through_descriptor():
    descriptor = MODEL_CATALOG.to_descriptor()
    assert Catalog.from_descriptor(descriptor) == MODEL_CATALOG
    assert " ".join(descriptor["resources"][0]) == (
        "name type path scheme format mediatype encoding schema"
    )


def test_measure_is_last_numeric_field_and_none_for_flag_tables():
    assert MODEL_CATALOG["testprices"].measure.name == "Dual"
    assert MODEL_CATALOG["capcost"].key_columns == ["region", "tech", "year", "step"]
    assert MODEL_CATALOG["tech_subsets"].measure is None
    assert MODEL_CATALOG["tech_subsets"].key_columns == ["tech"]


def test_unknown_field_type_raises():
    with pytest.raises(ValueError, match="unknown type 'date'"):
        declare_resource("Days.csv", "day:date value:number")


def test_duplicate_resource_raises():
    with pytest.raises(ValueError, match="of its own"):
        Catalog([declare_resource("A.csv", "k v"), declare_resource("a.csv", "k v")])


def test_unknown_resource_error_includes_name():
    with pytest.raises(KeyError, match="weather"):
        MODEL_CATALOG.only("weather")

"""Test recovery of rejected files. The misnamed and malformed files are synthetic test data."""

import pytest

from gridprep.catalog import MODEL_CATALOG
from gridprep.deliveries.recovery import build_line_report, recover_rejected_files
from gridprep.sources.store import Store
from tests.support import (
    delivered,
    make_file_lines,
    make_baseload_file,
    collect_sorted_rows,
)

CATALOG = MODEL_CATALOG.only(
    "baseload", "ramprate", "hourstobuy", "enduseshapes", "tranlimit"
)
REORDERED_HEADER = "\ufeff HOUR ;note;load;Region"
FILES = [
    make_baseload_file(1, "1,1,5", "not a record"),
    make_file_lines(
        2, "BaseLoad.csv", REORDERED_HEADER, '2;"a;b";1e1;7', "", "2;;x;7", "2;1;7"
    ),
    make_file_lines(
        3, "shapes.txt", "share\tenduse_cat\thour", '\t" a,""b"\t+04', "0.5\t \t4"
    ),
    make_file_lines(
        4, "TranLimit.csv", "\ufeff1.0,2e0,3,2030,9", "1.5,2,3,2030,9", "1,2,3,2030,9"
    ),
    make_file_lines(5, "either.csv", "tech,RampRate,HourstoBuy", "1,0.5,4"),
    make_file_lines(6, "RampRate.csv", "tech,RampRate,HourstoBuy", "1,0.5,4"),
    make_file_lines(7, "RampRate.csv", "tech,RampRate,TECH", "1,0.5,1"),
    make_file_lines(8, "RampRate.csv", None, "1,0.5"),
    make_file_lines(9, "headless.csv", "1,0.5"),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("recovery")
    writer = Store(spark, store_dir)
    recover_rejected_files(writer, delivered(spark, *FILES), CATALOG)
    writer.commit()
    return Store(spark, store_dir)


def test_line_report_accounts_for_every_line_of_rejected_files(store):
    assert collect_sorted_rows(build_line_report(store, CATALOG).drop("path")) == [
        (2, 2, "baseload", "recovered", "7|2", 10),
        (2, 4, "baseload", "rejected", None, None),
        (2, 5, "baseload", "rejected", None, None),
        (3, 2, "enduseshapes", "recovered", '4| a,"b', None),
        (3, 3, "enduseshapes", "rejected", None, None),
        (4, 1, "tranlimit", "recovered", "1|2|3|2030", 9),
        (4, 2, "tranlimit", "rejected", None, None),
        (4, 3, "tranlimit", "recovered", "1|2|3|2030", 9),
        (5, 1, None, "unreadable", None, None),
        (5, 2, None, "unreadable", None, None),
        (6, 2, "ramprate", "recovered", "1", 0.5),
        (7, 1, None, "unreadable", None, None),
        (7, 2, None, "unreadable", None, None),
        (8, 2, None, "unreadable", None, None),
        (9, 1, None, "unreadable", None, None),
    ]


def test_inferred_file_layouts_are_persisted(store):
    assert collect_sorted_rows(
        store.read("readings").filter("delivery_id < 6").drop("path", "last_line")
    ) == [
        (2, "baseload", ";", True, 4, [4, 1, 3], [(2, "note")]),
        (3, "enduseshapes", "\t", True, 3, [3, 2, 1], []),
        (4, "tranlimit", ",", False, 5, [1, 2, 3, 4, 5], []),
        (5, None, None, None, None, None, None),
    ]


def test_valid_records_are_typed_and_invalid_lines_quarantined_with_reason(store):
    assert collect_sorted_rows(store.read("baseload")) == [
        (7, 2, 10.0, 2, "BaseLoad.csv", 2)
    ]
    assert "hourstobuy" not in store
    quarantined = store.read("quarantine").filter("delivery_id IN (2, 4, 9)")
    assert collect_sorted_rows(quarantined, "line", "reason") == [
        ("1,0.5", "unreadable_file"),
        ("1.5,2,3,2030,9", "bad_key"),
        ("2;1;7", "wrong_width"),
        ("2;;x;7", "type_error"),
    ]

import gzip

import pytest

from martwright.plans.ingest import jobs
from martwright.sources import csv_files
from tests.support import to_multiset, setting

SCHEMA = "id string, customer_id string, cents int"

# These files, including their malformed lines, are synthetic test data.
FILES = {
    "sound.csv": 'ID,"Customer_Id",cents\r\na," x, ""y"" ",1\r\n\r\nb,"",\r\n',
    "damaged.csv": 'id,customer_id,cents\n"open,c,2\nc,c,3\nd,c\ne,c,1.5',
    "old/renamed.csv": "cents,user_id,unknown\n4,u,z\n",
    "headless.csv": "\nid,customer_id,cents\n",
}
VALID_ROWS = [("a", ' x, "y" ', 1), ("b", None, None)]


@pytest.fixture
def folder(tmp_path):
    for name, content in FILES.items():
        path = tmp_path / "delivered" / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content.encode())
    return str(tmp_path / "delivered")


def collect_with_basenames(df):
    return to_multiset((path.rpartition("/")[2], *rest) for path, *rest in df.collect())


def test_typed_load_quarantines_bad_records_with_reject_reason(warehouse, folder):
    for _ in range(2):
        loaded_df = jobs.load_folder(folder, SCHEMA, warehouse, "raw.orders")
    assert to_multiset(loaded_df.drop("file_name")) == to_multiset(
        [*VALID_ROWS, ("c", "c", 3)]
    )
    assert collect_with_basenames(warehouse.read("raw.orders_rejects")) == to_multiset(
        [
            ("damaged.csv", 2, '"open,c,2', "bad_quoting"),
            ("damaged.csv", 4, "d,c", "bad_field_count"),
            ("damaged.csv", 5, "e,c,1.5", "bad_value"),
            ("renamed.csv", 2, "4,u,z", "bad_header"),
            ("headless.csv", 2, "id,customer_id,cents", "bad_header"),
        ]
    )


def test_strict_load_writes_no_rows_from_rejected_files(warehouse, folder):
    loaded_df = jobs.load_folder(
        folder, SCHEMA, warehouse, "raw.orders", jobs.load_strict
    )
    assert to_multiset(loaded_df.drop("file_name")) == to_multiset(VALID_ROWS)
    assert collect_with_basenames(warehouse.read("raw.orders_files")) == to_multiset(
        [
            ("sound.csv", True, 2, 0, 0, "loaded"),
            ("damaged.csv", True, 4, 2, 1, "refused"),
            ("renamed.csv", False, 1, None, None, "refused"),
            ("headless.csv", False, 1, None, None, "refused"),
        ]
    )


def test_evolving_load_resolves_columns_by_name(warehouse, folder):
    loaded_df = jobs.load_folder(
        folder, SCHEMA, warehouse, "raw.orders", jobs.load_evolving
    )
    assert to_multiset(loaded_df.drop("file_name")) == to_multiset(
        [*VALID_ROWS, ("c", "c", 3), (None, "u", 4)]
    )


def test_schema_inference_covers_all_files_and_handles_arbitrary_column_names(
    warehouse, tmp_path
):
    input_dir = tmp_path / "seeds"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "Line,unit.price,Opened At,reason,month\n1,2,2025-01-01,True,2025-01\n"
    )
    (input_dir / "b.csv").write_text(
        "line,unit.price,opened at,reason,month,`\n2,2.5,2025-01-02T03:04:05,,,\n"
    )
    loaded_df = jobs.load_folder(
        str(input_dir), None, warehouse, "raw.seeds", jobs.load_evolving
    ).drop("file_name")
    assert loaded_df.dtypes == [
        ("line", "int"),
        ("unit.price", "double"),
        ("opened at", "timestamp_ntz"),
        ("reason", "boolean"),
        ("month", "string"),
        ("`", "string"),
    ]
    assert to_multiset(loaded_df) == to_multiset(
        [
            (1, 2.0, "2025-01-01 00:00:00", True, "2025-01", None),
            (2, 2.5, "2025-01-02 03:04:05", None, None, None),
        ]
    )


@pytest.mark.parametrize("size", ["small", "large"])
def test_line_numbers_are_preserved_across_file_splits(request, spark, tmp_path, size):
    if size == "large":
        request.getfixturevalue("nothing_is_small")
    lines = [
        f"line {number} {'x' * (number * 7 % 90)}\r" if number % 50 else ""
        for number in range(1, 3001)
    ]
    content = "".join(f"{line}\n" for line in lines).encode()
    (tmp_path / "plain.csv").write_bytes(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "8192"):
        assert (
            csv_files.scan_text(spark.read, str(tmp_path))
            .select("block")
            .distinct()
            .count()
            > 10
        )
        actual = collect_with_basenames(csv_files.read_lines(spark, str(tmp_path)))
    assert actual == to_multiset(
        (name, *line)
        for name in ("plain.csv", "packed.csv.gz")
        for line in enumerate(lines, 1)
    )

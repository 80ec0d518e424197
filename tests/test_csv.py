"""Tests for CSV reading and writing. All edge-case and corrupt inputs are synthetic."""

import csv
import gzip
import io
import os
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal, collect_rows
from tests.faults import crash_at_export, settings
from tillbook.deliveries import archive
from tillbook.deliveries.extract import (
    ExtractError,
    load_file,
    read_file,
    read_timed_purchases,
)
from tillbook.deliveries.inference import read_inferred
from tillbook.deliveries.layouts import LAYOUTS
from tillbook.deliveries.queries import csv_extract_customers
from tillbook.functions import csv_fields
from tillbook.sources.csv_export import export_csv
from tillbook.sources.csv_files import read_records, with_numeric_row_numbers
from tillbook.sources.tables import SCHEMAS

TEXT_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "a",
    "ї",
    "🥐",
    "#",
    "\t",
]
INVALID_NUMBERS = [
    "",
    " ",
    "-",
    ".",
    "1e",
    "1 2",
    "1,5",
    "1d",
    "0x1",
    "inf",
    "1\n",
    "\t1",
    "١٢",
]
HEADER = "CustomerID,customer_type"


def generate_edge_case_rows(count, seed):
    rng = random.Random(seed)

    def random_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 6)))

    return [(row_id, random_text(), random_text()) for row_id in range(count)]


def to_csv_text(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def load_customers(spark, path):
    return collect_rows(
        read_file(spark, str(path), LAYOUTS["customers"]).sort("row_no").drop("row_no")
    )


@pytest.mark.parametrize(
    "convert, accepted, refused",
    [
        (
            csv_fields.to_whole,
            {
                **dict.fromkeys(["12", " +12 ", "012.", "12.000"], 12),
                **dict.fromkeys(["1.2E1", "1200e-2", ".12e+2"], 12),
                **dict.fromkeys(["-0", "0e99", "0.0e-999999999"], 0),
                "9007199254740993.0": 2**53 + 1,
                "-9.223372036854775808e18": -(2**63),
            },
            [
                *INVALID_NUMBERS,
                "0.5",
                "9223372036854775808",
                "1e999",
                "1e-999",
                f"1.{'0' * 60}1",
            ],
        ),
        (
            csv_fields.to_money,
            {
                "0.00005": Decimal("0.0001"),
                "-5e-5": Decimal("-0.0001"),
                f"0.00004{'9' * 60}": 0,
                "1e-999999999": 0,
                " 4.199999999999999 ": Decimal("4.2"),
                "99999999999999.99994": Decimal("99999999999999.9999"),
            },
            [*INVALID_NUMBERS, "99999999999999.99995", "1e999999999"],
        ),
        (
            csv_fields.to_day,
            {"2016-02-29": date(2016, 2, 29)},
            [
                "2015-02-29",
                "2015-2-3",
                "2015-02-03 ",
                "2015-02-03T00:00",
                "0000-01-01",
                "2015",
            ],
        ),
    ],
)
def test_field_type_conversion(spark, convert, accepted, refused):
    cases = [*accepted.items(), *((text, None) for text in refused)]
    input_df = spark.createDataFrame([case[:1] for case in cases], "text string")
    assert_rows_equal(input_df.withColumn("value", convert(col("text"))), cases)


def test_multiline_records_are_reassembled_across_splits(spark, tmp_path):
    rows = [*generate_edge_case_rows(300, seed=1), (300, 'line "\n' * 400, "x")]
    path = tmp_path / "products.csv"
    path.write_bytes(
        to_csv_text([("product_id", "item", "category", "price"), *rows]).encode()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        loaded_df = read_file(spark, str(path), LAYOUTS["products"])
    expected = [
        (row_id, item or None, category or None, None)
        for row_id, item, category in rows
    ]
    assert collect_rows(loaded_df.sort("row_no").drop("row_no")) == expected


def test_plain_file_is_partitioned_and_preserves_row_order(spark, tmp_path):
    rows = [(i * 7 % 500, "private") for i in range(500)]
    path = tmp_path / "customers.csv"
    path.write_bytes(f"\n{HEADER}\r\n{to_csv_text(rows)}".encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert read_records(spark, str(path)).rdd.getNumPartitions() > 10
        assert load_customers(spark, path) == rows
        loaded_df = read_file(spark, str(path), LAYOUTS["customers"])
    assert (
        collect_rows(with_numeric_row_numbers(loaded_df).sort("row_no").drop("row_no"))
        == rows
    )


def test_part_files_map_columns_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"\ufeff{HEADER}\n1,private", encoding="utf-8")
    (tmp_path / "b.csv").write_text('"x,y",customer_type,"CustomerID"\n,NA,2.0\n\n')
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(f"{HEADER}\n3\n".encode()))
    (tmp_path / "d.csv").write_text("")
    assert load_customers(spark, tmp_path) == [(1, "private"), (2, None), (3, None)]


def test_long_field_is_not_truncated(spark, tmp_path):
    rows = [(1, 'a "b", ' * 100_000)]
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{to_csv_text(rows)}")
    assert load_customers(spark, tmp_path) == rows


def test_header_only_file_loads_with_warning(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n\n")
    assert load_customers(spark, tmp_path) == []
    assert "has no records" in caplog.text


@pytest.mark.parametrize(
    "text, problem",
    [
        (None, "absent"),
        ("", "absent"),
        ("customerid,customer_type\n1,private\n", "bad_header"),
        (f"{HEADER}\n1,private,\n", "bad_records"),
        (f"{HEADER}\n1,private\n{HEADER}\n", "bad_records"),
        (f'{HEADER}\n1,"never closed\n2,private\n', "unbalanced quotes"),
        (f'{HEADER}\n1,12" wide\n2,private\n3,14" wide\n', "unbalanced quotes"),
    ],
)
def test_missing_or_malformed_file_is_rejected(spark, tmp_path, text, problem):
    if text is not None:
        (tmp_path / "a.csv").write_text(text)
    with pytest.raises(ExtractError, match=f"a.csv: {problem}"):
        load_customers(spark, tmp_path / "a.csv")


def test_failed_archive_files_are_logged(spark, awkward_dir, caplog):
    csv_extract_customers(spark, awkward_dir)
    assert "customers.csv of 2016-01-01 failed: bad_records" in caplog.text
    assert "customers.csv of 2016-01-03 failed: bad_header" in caplog.text


def test_schema_is_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id,unit.price,day,note\n1,2,2015-01-02,NA\nnull,2.5,3\n"
    )
    df = read_inferred(spark, str(tmp_path))
    assert df.columns == ["id", "unit.price", "day", "note"]
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "string", "string"]
    assert_rows_equal(df, [(1, 2.0, "2015-01-02", None), (None, 2.5, "3", None)])

    (tmp_path / "b.csv").write_text("id,unit.price,day,note\n1,2,3,4,5\n")
    with pytest.raises(ExtractError, match="more fields"):
        read_inferred(spark, str(tmp_path))


def test_export_overwrites_previous_export_and_round_trips(spark, tmp_path):
    schema = "id bigint, item string, category string"
    rows = generate_edge_case_rows(300, seed=2)
    rows += [(2**63 - 1, "NA", "null"), (None, "", ""), (-1, "x" * 99_999, "")]
    for batch in ([(7000, "stale", "stale")], rows):
        export = export_csv(
            spark, {"products": spark.createDataFrame(batch, schema)}, tmp_path
        )
    assert_rows_equal(
        export.read("products"),
        [(n, item or None, category or None) for n, item, category in rows],
    )
    assert export.read("products").count() == len(rows)

    stdlib_records = []
    for part_file in (tmp_path / "products").rglob("*.csv"):
        header, *records = csv.reader(
            io.StringIO(part_file.read_bytes().decode(), newline="")
        )
        assert header == ["id", "item", "category"]
        stdlib_records += records
    assert sorted(stdlib_records) == sorted(
        ["" if n is None else str(n), *fields] for n, *fields in rows
    )


def test_failed_export_preserves_previous_export(spark, tmp_path):
    old_df, new_df = spark.range(1), spark.range(5, 6)
    export = export_csv(spark, {"a": old_df, "b": old_df}, tmp_path)
    with pytest.raises(Exception, match="no space"):
        export_csv(
            spark,
            {"a": new_df, "b": new_df.selectExpr("int(raise_error('no space'))")},
            tmp_path,
        )
    with crash_at_export("b"):
        export_csv(spark, {"a": new_df, "b": new_df}, tmp_path)
    for name in "ab":
        assert_rows_equal(export.read(name), [(0,)])


def test_export_does_not_replace_unmanaged_directory(spark, tmp_path):
    (tmp_path / "products").mkdir()
    with pytest.raises(FileExistsError, match="not an earlier export"):
        export_csv(spark, {"products": spark.range(1)}, tmp_path)


def test_plain_file_is_parsed_once_without_checkpointing(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1,private\n2,private\n")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    saved_batches = []
    files_before = os.listdir(checkpoint_dir)

    def save(df):
        saved_batches.append(collect_rows(df.drop("row_no")))
        return df

    _, record_count = load_file(spark, str(tmp_path), LAYOUTS["customers"], save)
    assert (record_count, saved_batches) == (2, [[(1, "private"), (2, "private")]])
    assert os.listdir(checkpoint_dir) == files_before


@pytest.mark.parametrize(
    "record, loads",
    [
        ('7,Mug 12" wide,K,2', False),
        ('7,The "big" mug,K,2', True),
        ('7,a"b"c,"K\nL",2', False),
    ],
)
def test_validation_and_load_agree_on_stray_quotes(spark, record, loads):
    row = 1, date(2016, 1, 1), "products.csv", "product_id,item,category,price", record
    records_df = spark.createDataFrame([row], SCHEMAS["csv_records"])
    assert_rows_equal(
        archive.bad_records(records_df).select("reason"),
        [] if loads else [("stray_quote",)],
    )
    path = f"{archive.restore_files(records_df)}/2016-01-01/products.csv"
    if loads:
        assert read_file(spark, path, LAYOUTS["products"]).count() == 1
    else:
        with pytest.raises(ExtractError, match="quote"):
            read_file(spark, path, LAYOUTS["products"])


def test_dates_parse_with_declared_format_regardless_of_time_zone(spark, tmp_path):
    path = tmp_path / "purchases.csv"
    # This timestamp falls in New York's daylight saving time gap.
    records = "1,3/8/2015 2:30,5,7,2\n" * 2
    path.write_text(f"InvoiceID,date,CustomerID,product_id,quantity\n{records}")
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        purchases_df = read_timed_purchases(spark, {str(path): "M/d/yyyy H:mm"}).drop(
            "date_format"
        )
        assert_rows_equal(
            purchases_df, [(1, 7, datetime(2015, 3, 8, 2, 30), 5, date(2015, 3, 8), 4)]
        )
    with pytest.raises(ExtractError, match="bad_value date 3/8/2015 2:30"):
        read_timed_purchases(spark, {str(path): "dd.MM.yyyy"})

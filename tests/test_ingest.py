"""Test CSV ingestion, using Python's csv module as the reference parser."""

import csv
import io
import os
import random
import re
import shutil
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date
from pathlib import Path

import pytest

from starloom.functions.csv import NULL_MARKERS
from starloom.ingest.inspection import infer_csv_schemas, landing_file_audit
from starloom.ingest.mapped_exports import load_mapped_exports
from starloom.ingest.text_tables import load_csv_folders, load_detected_tables
from starloom.ingest.typed_tables import (
    NoKnownFilesError,
    load_orders_validated,
    load_report,
    load_reviews_text,
)
from starloom.plans.rebuild import csv_to_growth_report, full_refresh
from starloom.quality.stored_star import star_integrity
from starloom.quality.tables import grain_audit, raw_column_profile
from starloom.sources import landing
from starloom.sources.raw import open_raw
from starloom.sources.schemas import (
    ARRIVAL,
    ITEMS,
    ORDERS,
    RAW_TABLE_SPECS,
    REVIEWS,
    TableSpec,
)
from starloom.sources.warehouse import Warehouse
from starloom.streaming.files import stream_csv_ingest
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    index_by,
    read_source,
    settings,
    stopping_at,
    write_source,
)


@dataclass
class LandingFile:
    id: int
    folder: str
    stem: str
    header: list[str]
    records: list[list[str]]

    def named(self, record: list[str]) -> dict[str, str]:
        return {
            name: cell
            for name, cell in zip(self.header, record)
            if cell not in NULL_MARKERS
        }

    @property
    def rows(self) -> list[dict[str, str]]:
        return [
            self.named(record)
            for record in self.records
            if len(record) <= len(self.header)
        ]


def get_loadable_files(source: str) -> dict[str, list[LandingFile]]:
    files_by_stem = defaultdict(list)
    for file_row in read_source(source)["landing_files"]:
        if name_match := re.fullmatch(r"(\w+)\.csv", file_row["file_name"], re.ASCII):
            buffer = io.StringIO(file_row["body"].removeprefix("\ufeff"), newline="")
            header, *records = filter(None, csv.reader(buffer))
            stem = name_match[1].lower()
            files_by_stem[stem].append(
                LandingFile(
                    file_row["file_id"], file_row["folder"], stem, header, records
                )
            )
    return files_by_stem


def try_cast(cell: str | None, sql_type: str):
    if cell is None or sql_type == "string":
        return cell
    pattern, convert = {
        "timestamp": (r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d", at),
        "bigint": (r"\d{1,18}", int),
        "double": (r"-?\d+(\.\d+)?", float),
    }[sql_type]
    try:
        return convert(cell) if re.fullmatch(pattern, cell, re.ASCII) else None
    except ValueError:
        return None


def validate_records(source: str, spec: TableSpec) -> list[dict]:
    validated_rows = []
    for file in get_loadable_files(source)[spec.stem]:
        for record in file.records:
            cells = file.named(record)
            row = {
                name: try_cast(cells.get(name), dtype)
                for name, dtype in spec.columns.items()
            }
            failed_cast_types = {
                spec.columns[name] for name in row.keys() & cells if row[name] is None
            }
            violations = {
                "surplus_fields": len(record) > len(file.header),
                f"missing_{spec.required}": spec.required
                and spec.required not in cells,
                "bad_timestamp": "timestamp" in failed_cast_types,
                "bad_number": "double" in failed_cast_types,
            }
            reason = next(
                (rule for rule, is_violated in violations.items() if is_violated), None
            )
            validated_rows.append({"file_id": file.id, **row, "reject_reason": reason})
    return validated_rows


def get_parseable_records(source: str, spec: TableSpec) -> list[dict]:
    records = validate_records(source, spec)
    return [row for row in records if row["reject_reason"] != "surplus_fields"]


def unpack_archive(source: str, folder: Path) -> str:
    """Extract archived files into delivery folders and return a glob matching those folders."""
    for file_row in read_source(source)["landing_files"]:
        path = folder / file_row["folder"] / file_row["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file_row["body"].encode())
    return f"{folder}/*"


def collect_in_arrival_order(parsed: landing.Landing) -> list:
    return (
        parsed.records.coalesce(1).sortWithinPartitions(ARRIVAL).drop(ARRIVAL).collect()
    )


@pytest.fixture(params=["sample", "odd_source"])
def source(request):
    return request.getfixturevalue(request.param)


def test_text_load_preserves_values_and_reports_counts(spark, source, tmp_path):
    load_csv_folders(spark, source, tmp_path)
    report_df = load_csv_folders(spark, source, tmp_path)
    expected = []
    warehouse = Warehouse(spark, tmp_path)
    for stem, files in get_loadable_files(source).items():
        column_names = {name for file in files for name in file.header}
        rows = [row for file in files for row in file.rows]
        stored_df = warehouse.table(f"raw_{stem}").read().drop(ARRIVAL)
        headers = [re.sub(r"_[0-9a-f]{8}$", "", column) for column in stored_df.columns]
        stored_rows = [dict(zip(headers, row)) for row in stored_df.collect()]
        assert_same_rows(
            stored_rows, [dict.fromkeys(column_names) | row for row in rows]
        )
        expected.append(
            {
                "table_name": stem,
                "file_count": len(files),
                "column_count": len(column_names),
                "rows_loaded": len(rows),
                "rows_rejected": sum(len(file.records) for file in files) - len(rows),
                "null_cells": sum(len(column_names) - len(row) for row in rows),
            }
        )
    assert_same_rows(report_df, expected)
    assert warehouse.table("quarantine").read().count() == sum(
        t["rows_rejected"] for t in expected
    )


def test_types_are_inferred_from_all_cells(spark, source):
    integer_pattern = r"-?(0|[1-9][0-9]{0,17})"
    expected = []
    for stem, files in get_loadable_files(source).items():
        for name in {name for file in files for name in file.header}:
            cells = [row[name] for file in files for row in file.rows if name in row]
            n_integers = sum(
                bool(re.fullmatch(integer_pattern, cell)) for cell in cells
            )
            n_decimals = sum(
                bool(re.fullmatch(rf"{integer_pattern}\.[0-9]+", cell))
                for cell in cells
            )
            n_timestamps = sum(bool(try_cast(cell, "timestamp")) for cell in cells)
            type_counts = {
                "string": 0,
                "bigint": n_integers,
                "double": n_integers + n_decimals,
                "timestamp": n_timestamps,
            }
            dtype = next(
                (dtype for dtype, count in type_counts.items() if count == len(cells)),
                "string",
            )
            expected.append(
                (stem, name, dtype, len(cells), n_integers, n_decimals, n_timestamps)
            )
    assert sorted(infer_csv_schemas(spark, source).collect()) == sorted(expected)


def test_casting_to_inferred_types_preserves_values(
    spark, spread_out, sample, tmp_path
):
    report = index_by("table_name", load_detected_tables(spark, sample, tmp_path))
    assert "customer_zip_code_prefix string" in report["customers"]["column_types"]
    seen_types = set()
    for stem, files in get_loadable_files(sample).items():
        stored_df = Warehouse(spark, tmp_path).table(f"raw_{stem}").read().drop(ARRIVAL)
        assert report[stem]["column_types"] == ", ".join(
            sorted(map(" ".join, stored_df.dtypes))
        )
        rows = (row for file in files for row in file.rows)
        expected = [
            {name: try_cast(row.get(name), dtype) for name, dtype in stored_df.dtypes}
            for row in rows
        ]
        assert_same_rows(stored_df, expected)
        seen_types |= {dtype for _, dtype in stored_df.dtypes}
    assert seen_types == {"string", "bigint", "double", "timestamp"}


def test_audit_validates_headers_against_declared_schema(spark, source):
    file_rows = read_source(source)["landing_files"]
    expected = {file["file_id"]: (None, "skipped", None, None) for file in file_rows}
    declared_columns = {spec.stem: set(spec.columns) for spec in RAW_TABLE_SPECS}
    for stem, files in get_loadable_files(source).items():
        for file in files:
            header = set(file.header)
            expected_columns = declared_columns.get(stem, header)
            missing = ",".join(sorted(expected_columns - header)) or None
            extra = ",".join(sorted(header - expected_columns)) or None
            header_status = "missing_columns" if missing else "ok"
            status = header_status if stem in declared_columns else "unknown_table"
            expected[file.id] = (stem, status, missing, extra)
    assert {
        row[0]: row[1:] for row in landing_file_audit(spark, source).collect()
    } == expected


def test_each_order_is_either_loaded_or_quarantined(
    spark, spread_out, source, tmp_path
):
    expected = validate_records(source, ORDERS)
    assert_same_rows(load_orders_validated(spark, source, tmp_path), expected)
    reason_counts = Counter(row["reject_reason"] for row in expected)
    warehouse = Warehouse(spark, tmp_path)
    assert warehouse.table("raw_orders").read().count() == reason_counts.pop(None)
    quarantined = warehouse.table("quarantine").read().collect()
    assert Counter(row.reject_reason for row in quarantined) == reason_counts


def test_single_table_load_preserves_quarantine_of_other_tables(
    spark, odd_source, tmp_path
):
    load_report(spark, odd_source, tmp_path)
    load_orders_validated(spark, odd_source, tmp_path)
    for name in ("quarantine", "load_report"):
        table = Warehouse(spark, tmp_path).table(name)
        assert_same_rows(table.read(version=2), table.read(version=1))


def test_review_text_is_preserved_verbatim(spark, source):
    reviews_df = load_reviews_text(spark, source)
    parseable_rows = get_parseable_records(source, REVIEWS)
    assert_same_rows(
        reviews_df,
        [{name: row[name] for name in reviews_df.columns} for row in parseable_rows],
    )


def test_load_report_counts_every_declared_table(spark, odd_source):
    expected = []
    for spec in RAW_TABLE_SPECS:
        counts_by_rejected = Counter(
            bool(row["reject_reason"]) for row in validate_records(odd_source, spec)
        )
        expected.append(
            (spec.stem, counts_by_rejected[False], counts_by_rejected[True])
        )
    assert sorted(load_report(spark, odd_source).collect()) == sorted(expected)


@pytest.mark.parametrize("load", [load_csv_folders, load_detected_tables])
def test_downstream_jobs_can_read_loaded_warehouse(spark, sample, tmp_path, load):
    warehouse_path = str(tmp_path / "loaded")
    load(spark, sample, warehouse_path)
    tables = {
        spec.name: get_parseable_records(sample, spec) for spec in RAW_TABLE_SPECS
    }
    reference_source = write_source(tmp_path / "exported", **tables)
    assert_matches_sql(
        raw_column_profile(spark, warehouse_path),
        "raw_column_profile",
        reference_source,
    )
    assert_matches_sql(
        grain_audit(spark, warehouse_path), "grain_audit", reference_source
    )


def test_loaded_warehouse_is_deduplicated_for_downstream_jobs(
    spark, odd_source, tmp_path
):
    landing_glob = unpack_archive(odd_source, tmp_path / "landing")
    shutil.copytree(
        tmp_path / "landing" / "delivery-1", tmp_path / "landing" / "sent-again"
    )
    mart = str(tmp_path / "mart")
    load_report(spark, landing_glob, mart)
    full_refresh(
        spark, mart, mart, first_day=date(1969, 1, 1), last_day=date(2019, 12, 31)
    )
    assert {row.violations for row in star_integrity(spark, mart, mart).collect()} == {
        0
    }


def test_streaming_ingest_reports_counts_per_file(spark, source):
    expected = [
        (file.id, file.folder, stem, len(file.rows), len(file.records) - len(file.rows))
        for stem, files in get_loadable_files(source).items()
        for file in files
    ]
    assert sorted(stream_csv_ingest(spark, source).collect()) == sorted(expected)


def test_folder_load_matches_archive_load(spark, odd_source, tmp_path):
    landing_glob = unpack_archive(odd_source, tmp_path / "odd name+50%")
    assert_same_rows(
        load_csv_folders(spark, landing_glob), load_csv_folders(spark, odd_source)
    )


def test_split_reads_match_whole_file_reads(spark, spread_out, odd_source, tmp_path):
    landing_glob = unpack_archive(odd_source, tmp_path)
    unsplit = landing.parse_folders(spark, landing_glob)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "7000"}):
        split = landing.parse_folders(spark, landing_glob, large_file_bytes=30)
        assert_same_rows(split.files, unsplit.files)
        assert collect_in_arrival_order(split) == collect_in_arrival_order(unsplit)


def test_multiline_cell_can_span_input_splits(spark, tmp_path):
    records = [
        ["id", "two\nlines"],
        ["1", 'x\n\n""\r\n' * 30],
        ["2", "plain"],
        ["3", "\n" * 90],
    ]
    with open(tmp_path / "notes.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([[], *records])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "37"}):
        actual = landing.parse_folders(
            spark, tmp_path, large_file_bytes=1
        ).records.collect()
    assert sorted(row.cells for row in actual) == sorted(records)
    assert (
        [row.cells for row in actual if row.is_header]
        == [actual[-1].header]
        == records[:1]
    )


def test_large_cell_and_long_file_are_not_truncated(spark, tmp_path):
    message = 'a "quote", a line\r\n' * 100_000
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [["review_id", "review_comment_message"], ["long", message]]
    )
    csv.writer(buffer).writerows([i, "x\ny"] for i in range(9_000))
    file_row = {
        "file_id": 1,
        "file_name": "order_reviews.csv",
        "body": buffer.getvalue(),
    }
    reviews = load_reviews_text(
        spark, write_source(tmp_path, landing_files=[file_row])
    ).collect()
    assert Counter(row.review_comment_message for row in reviews) == {
        message: 1,
        "x\ny": 9_000,
    }


def test_malformed_quotes_parse_identically_in_split_reads(spark, tmp_path):
    disks_csv = "".join(
        f'{n},5" disk\n' if n == 1 else f"{n},plain\n" for n in range(1_000)
    )
    (tmp_path / "disks.csv").write_text(disks_csv)
    # Fuzz the parser with synthetic files containing misplaced quotes.
    rng = random.Random(0)
    tokens = ['"', '"', '""', ",", "\n", "\n", "\r\n", "\r", "a"]
    for i in range(150):
        text = "h\n" + "".join(rng.choices(tokens, k=rng.randrange(60)))
        (tmp_path / f"{'_' * (i % 50 == 0)}f{i}.csv").write_bytes(text.encode())
    (tmp_path / "long.csv").write_bytes(
        "".join(["h\n", *rng.choices(tokens, k=9_000)]).encode()
    )

    unsplit_rows = collect_in_arrival_order(landing.parse_folders(spark, tmp_path))
    assert sum(row.table_name == "disks" for row in unsplit_rows) == 1_000
    assert len({row.table_name for row in unsplit_rows}) == 152
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, split_conf):
        assert (
            collect_in_arrival_order(
                landing.parse_folders(spark, tmp_path, large_file_bytes=1)
            )
            == unsplit_rows
        )


def write_landing_file(folder: Path, name: str, *lines: str, day: int = 1) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join(lines))
    os.utime(folder / name, (0, at(f"2018-01-{day:02}").timestamp()))


def test_underscore_prefixed_files_load_in_batch_and_streaming(spark, tmp_path):
    landing_glob = f"{tmp_path}/in/*"
    warehouse = Warehouse(spark, tmp_path / "mart")
    write_landing_file(tmp_path / "in/day 1", "_extra.csv", "id", "1")
    assert landing_file_audit(spark, landing_glob).first().table_name == "_extra"
    assert load_csv_folders(spark, landing_glob, warehouse.path).first()[:4] == (
        "_extra",
        1,
        1,
        1,
    )
    write_landing_file(tmp_path / "in/day [2]", "_extra.csv", "id", "2")
    for _ in range(2):
        loaded_files_df = stream_csv_ingest(spark, landing_glob, warehouse.path)
        assert sorted(row.folder for row in loaded_files_df.collect()) == [
            "day 1",
            "day [2]",
        ]
    assert sorted(row.id for row in warehouse.table("raw__extra").read().collect()) == [
        "1",
        "2",
    ]


@pytest.mark.parametrize(
    ("load", "prices"),
    [
        (load_csv_folders, ["1.5", "2.5", "many"]),
        (load_detected_tables, [1.5, 2.5]),
        (load_report, [1.5, 2.5]),
    ],
)
def test_streaming_ingest_appends_only_new_files_after_batch_load(
    spark, tmp_path, load, prices
):
    landing_glob = f"{tmp_path}/in/*"
    warehouse = Warehouse(spark, tmp_path / "mart")
    write_landing_file(
        tmp_path / "in/day 1", "order_items.csv", "order_id,price", "a,1.5"
    )
    load(spark, landing_glob, warehouse.path)
    write_landing_file(
        tmp_path / "in/day 2", "order_items.csv", "price,order_id", "2.5,b", "many,c"
    )
    with stopping_at("loaded_files"):
        stream_csv_ingest(spark, landing_glob, warehouse.path)
    assert stream_csv_ingest(spark, landing_glob, warehouse.path).count() == 2
    items_df = warehouse.table("raw_order_items").read()
    assert sorted(row.price for row in items_df.collect()) == prices
    assert warehouse.table("quarantine").read().count() == 3 - len(prices)


@pytest.mark.parametrize("load", [load_csv_folders, load_orders_validated])
def test_deduplication_keeps_latest_record_per_order(spark, tmp_path, load):
    header = "order_id,order_status"
    write_landing_file(
        tmp_path / "in/z", "orders.csv", header, "a,shipped", "b,delivered", day=1
    )
    write_landing_file(
        tmp_path / "in/y",
        "orders.csv",
        header,
        "a,delivered",
        "b,shipped",
        "b,canceled",
        day=2,
    )
    load(spark, f"{tmp_path}/in/*", tmp_path / "mart")
    orders_df = open_raw(spark, str(tmp_path / "mart")).orders.select(
        "order_id", "order_status"
    )
    assert dict(orders_df.collect()) == {"a": "delivered", "b": "canceled"}


def test_custom_file_names_require_mapping_and_produce_same_report(
    spark, odd_source, tmp_path
):
    landing_glob = unpack_archive(odd_source, tmp_path / "in")
    target = tmp_path / "mart"
    for file in list(tmp_path.glob("in/*/*.csv")):
        file.rename(file.with_stem(f"shop_{file.stem}_dump"))
    with pytest.raises(NoKnownFilesError, match="shop_orders_dump"):
        csv_to_growth_report(spark, landing_glob, target)
    assert not target.exists()
    mapping = {f"shop_{spec.stem}_dump": spec.name for spec in RAW_TABLE_SPECS}
    report_df = csv_to_growth_report(spark, landing_glob, target, mapping=mapping)
    assert_same_rows(report_df, csv_to_growth_report(spark, odd_source))


def test_mapped_load_reports_every_stem_and_preserves_tables_without_files(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "mart")
    landing_dir = tmp_path / "in"
    write_landing_file(
        landing_dir,
        "Lines.csv",
        "order_id,order_item_id",
        "a,-1",
        "b,two",
        "c,",
        "d,1,surplus",
    )
    write_landing_file(landing_dir, "shops.csv", "seller_id", "s")
    unmapped_report_df = load_mapped_exports(spark, landing_dir, warehouse.path)
    assert Counter(row.status for row in unmapped_report_df.collect()) == {
        "unmatched": 2,
        "no_file": 9,
    }
    assert warehouse.table_names() == []

    load_mapped_exports(spark, landing_dir, warehouse.path, {"shops": "raw_sellers"})
    report = load_mapped_exports(
        spark, landing_dir, warehouse.path, {"lines": ITEMS.name}
    ).collect()
    assert len(report) == 10 and set(report) >= {
        ("lines", "raw_order_items", "loaded", 1, 1, 3),
        ("shops", None, "unmatched", 1, 0, 0),
        (None, "raw_sellers", "no_file", 0, 0, 0),
    }
    assert warehouse.table(ITEMS.name).read().first().order_item_id == -1
    assert warehouse.table("raw_sellers").read().count() == 1
    reasons = {
        row.reject_reason for row in warehouse.table("quarantine").read().collect()
    }
    assert reasons == {"bad_integer", "missing_order_item_id", "surplus_fields"}

from __future__ import annotations

import pytest

from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.plans.loading.dump import REJECTED_LINES, merge_dump
from tallyhouse.plans.loading.setup import (
    MARKET_SIZE_BANDS,
    BAND_STAFFING,
    DEFAULT_BANDS,
    bulk_load,
    create_tables,
    load_dump,
    load_extracts,
    build_load_report,
    initialize_from_extracts,
)
from tallyhouse.schemas import DUMP_LINES, MARKET_BANDS, RETAIL_TABLES, SHOPS, VENDORS
from tallyhouse.sources.sequences import sequence_value
from tallyhouse.sources.tables import (
    FORMAT_OPTIONS,
    SchemaMismatch,
    read_table,
    read_tables,
    table_path,
)
from tests.support import (
    assert_matches_definition,
    to_multiset,
    create_df,
    read_stored_rows,
    write_tables,
)


def test_load_dump_initializes_warehouse_idempotently(spark, odd_dir, warehouse):
    lines, bands = read_tables(spark, odd_dir, DUMP_LINES, MARKET_BANDS)
    for _ in range(2):
        with warehouse.transaction() as tx:
            load_dump(tx, lines, bands)

    snapshot = warehouse.snapshot()
    assert {"retail", "marts", "settings"} <= {
        table.namespace for table in snapshot.tables()
    }
    assert to_multiset(
        snapshot.read(MARKET_SIZE_BANDS).join(snapshot.read(BAND_STAFFING), "size_name")
    ) == to_multiset(bands)
    assert_matches_definition(
        build_load_report(snapshot), "warehouse_initial_load", odd_dir
    )
    rejected = snapshot.read(REJECTED_LINES).drop("line_text")
    assert_matches_definition(rejected, "dump_constraint_violations", odd_dir)


def test_create_tables_uses_default_bands(warehouse):
    with warehouse.transaction() as tx:
        create_tables(tx)
    bands = warehouse.read(MARKET_SIZE_BANDS).join(
        warehouse.read(BAND_STAFFING), "size_name"
    )
    assert to_multiset(bands) == to_multiset(DEFAULT_BANDS)


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_extract_round_trip_preserves_values(spark, warehouse, tmp_path, file_format):
    vendors = create_df(
        spark, VENDORS, [(1, ' ООО "А, Б" \\', "", 3), (2**62, "две\nстроки")]
    )
    path = table_path(str(tmp_path), VENDORS, file_format)
    vendors.write.options(**FORMAT_OPTIONS[file_format]).save(path, file_format)
    with warehouse.transaction() as tx:
        load_extracts(tx, str(tmp_path), file_format, [VENDORS])
    assert to_multiset(warehouse.read(VENDORS)) == to_multiset(vendors)
    with pytest.raises(ValueError, match="empty tables"), warehouse.transaction() as tx:
        load_extracts(tx, str(tmp_path), file_format, [VENDORS])


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_extract_with_missing_column_fails_before_any_write(
    spark, warehouse, tmp_path, file_format
):
    vendors = create_df(spark, VENDORS, [(1, "a", "b", 3)]).withColumnRenamed(
        "employers_count", "count"
    )
    path = table_path(str(tmp_path), VENDORS, file_format)
    vendors.write.options(**FORMAT_OPTIONS[file_format]).save(path, file_format)
    with pytest.raises(
        SchemaMismatch, match="employers_count .* absent"
    ), warehouse.transaction() as tx:
        load_extracts(tx, str(tmp_path), file_format, [VENDORS])
    assert not (tmp_path / "warehouse").exists()


def test_supplied_bands_override_defaults(warehouse, tmp_path):
    with warehouse.transaction() as tx:
        initialize_from_extracts(
            tx, write_tables(tmp_path / "in", market_bands=[("Склад", 9000, 7, 1)])
        )
    assert to_multiset(warehouse.read(MARKET_SIZE_BANDS)) == to_multiset(
        [("Склад", 9000)]
    )


def test_duplicate_key_in_one_extract_aborts_entire_load(warehouse, tmp_path):
    extract_dir = write_tables(
        tmp_path / "in", shops=[(1,)], deliv_vendors=[(1, "a"), (1, "b")]
    )
    with pytest.raises(
        ConstraintViolation, match="repeated_key"
    ), warehouse.transaction() as tx:
        load_extracts(tx, extract_dir)
    assert warehouse.snapshot().tables() == []


def test_bulk_load_quarantines_text_over_max_length(spark, odd_dir):
    expected = []
    for table in RETAIL_TABLES:
        stored_rows = read_stored_rows(odd_dir, table)
        valid_rows = [
            row for row in stored_rows if len(row.get("market_name") or "") <= 50
        ]
        null_count = sum(value is None for row in valid_rows for value in row.values())
        next_id = (
            max(row["id"] for row in valid_rows) + 1 if "id" in table.key else None
        )
        expected.append(
            (
                table.name,
                len(valid_rows),
                len(stored_rows) - len(valid_rows),
                null_count,
                next_id,
            )
        )
    assert to_multiset(bulk_load(spark, odd_dir)) == to_multiset(expected)


def test_merge_dump_advances_sequence_and_is_idempotent(spark, warehouse):
    # Synthetic dump lines; the last one is intentionally malformed.
    raw_lines = ["1\tпервое\t\\N\t\\N", "1\t\\N\t5\t\\N", "90\tновый\t\\N\t\\N", "x"]
    lines = create_df(
        spark, DUMP_LINES, [(n, "shops", text) for n, text in enumerate(raw_lines)]
    )
    with warehouse.transaction() as tx:
        tx.append(SHOPS, create_df(spark, SHOPS, [(1, "старое"), (2, "прежний")]))
        assert to_multiset(merge_dump(tx, lines, SHOPS), "id", "is_new") == to_multiset(
            [(1, False), (90, True)]
        )
    with warehouse.transaction() as tx:
        assert merge_dump(tx, lines, SHOPS).isEmpty()
    expected = [(1, None, 5.0), (2, "прежний", None), (90, "новый", None)]
    assert to_multiset(warehouse.read(SHOPS).drop("city")) == to_multiset(expected)
    assert sequence_value(warehouse.snapshot(), SHOPS) == 91
    assert to_multiset(warehouse.read(REJECTED_LINES)) == to_multiset(
        [(3, "shops", "x", "field_count")]
    )

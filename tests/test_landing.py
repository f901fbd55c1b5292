"""Tests for ingesting address files into the landing table. All addresses and data errors are synthetic."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from forecourt.errors import IncompleteFileError, MissingFileError, StepFailedError
from forecourt.jobs import address_book, landing
from forecourt.jobs.delivery import REJECTED_FILES, REJECTED_RECORDS
from forecourt.jobs.landing import LANDING_LOG, LANDING_TABLE
from tests.support import ADDRESS_CSV_HEADER, to_multiset, write_address_file

DAY = date(2026, 3, 2)
CREATED_AT = datetime(2026, 3, 1, 8)
COUNT_COLUMNS = ("rows_read", "rows_malformed", "rows_inserted", "rows_skipped")


def make_address_record(address_id, street="Jl. Satu", recorded=CREATED_AT):
    return f"{address_id},7,{street},BAU-BAU,jawa barat,{recorded}"


def test_daily_ingest_casts_types_normalizes_text_and_adds_lineage(warehouse, drop):
    file_name = write_address_file(
        drop,
        "20260302",
        '2026-03-01 08:00:00.012,x,\tDKI JAKARTA,bau-BAU ," Jl. ""A"", RT 1\nLt. 2\\",+7,1',
        f',,"NA", ,{"s" * 300},NULL,2',
        "",
        "2026-03-01 08:00:00",
        header='\ufeffcreated_at,note,"province",city,address,customer_id,id',
    )
    write_address_file(drop, "20260303", make_address_record(9))
    landing.ingest_daily_file(
        warehouse, drop, DAY, now=datetime(2026, 3, 2, 22, 0, 5, 999)
    )

    lineage = (datetime(2026, 3, 2, 22, 0, 5), file_name)
    created_at = CREATED_AT.replace(microsecond=12_000)
    assert to_multiset(warehouse.read(LANDING_TABLE)) == to_multiset(
        [
            (
                1,
                7,
                'Jl. "A", RT 1\nLt. 2\\',
                "Bau-Bau",
                "Dki Jakarta",
                created_at,
                *lineage,
            ),
            (2, None, "s" * 255, "", None, None, *lineage),
            (None, None, None, None, None, CREATED_AT, *lineage),
        ]
    )


def test_daily_ingest_defaults_to_today(warehouse, drop):
    with pytest.raises(MissingFileError, match=f"{date.today():%Y%m%d}"):
        landing.ingest_daily_file(warehouse, drop)


def test_daily_ingest_rejects_file_with_missing_columns(warehouse, drop):
    file_name = write_address_file(
        drop,
        "20260302",
        make_address_record(1),
        header="ID,customer_id,address,city,created_at",
    )
    with pytest.raises(
        IncompleteFileError, match=f"{file_name} lacks the columns id,province"
    ):
        landing.ingest_daily_file(warehouse, drop, DAY)
    assert warehouse.read(LANDING_TABLE).isEmpty()
    assert to_multiset(warehouse.read(REJECTED_FILES)) == to_multiset(
        [(file_name, "missing_columns", "id,province")]
    )

    write_address_file(drop, "20260302", make_address_record(1))
    landing.ingest_daily_file(warehouse, drop, DAY)
    assert warehouse.read(REJECTED_FILES).isEmpty()


def test_daily_ingest_is_idempotent_and_quarantines_malformed_records(warehouse, drop):
    malformed_records = {
        make_address_record(1) + ",": "too_many_fields",
        make_address_record("1.0"): "bad_id",
        "1,C7": "bad_customer_id",
        make_address_record(1, recorded="2026-02-30 08:00:00"): "bad_created_at",
        '1,7,"cut off': "unclosed_quote",
    }
    valid_records = [
        make_address_record(1, "First"),
        make_address_record(1, "Second"),
        make_address_record("", "First"),
        make_address_record("NA", "Second"),
    ]
    write_address_file(drop, "20260302", *malformed_records, *valid_records)
    first_run, second_run = (
        landing.ingest_daily_file(warehouse, drop, DAY) for _ in range(2)
    )

    assert to_multiset(warehouse.read(LANDING_TABLE), "id", "address") == to_multiset(
        [(1, "First"), (None, "First")]
    )
    assert to_multiset(
        warehouse.read(REJECTED_RECORDS), "record_text", "reason"
    ) == to_multiset(malformed_records.items())
    assert to_multiset(warehouse.read(LANDING_LOG), *COUNT_COLUMNS) == to_multiset(
        [(9, 5, 2, 2), (9, 5, 0, 4)]
    )
    assert to_multiset(first_run.stored_rows(), "is_new") == to_multiset([(1,), (1,)])
    assert to_multiset(second_run.stored_rows(), "is_new") == to_multiset([(0,), (0,)])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("records", [7, 1000])
def test_every_record_in_malformed_file_is_ingested_or_rejected(
    warehouse, drop, records
):
    unquoted_records = [
        make_address_record(address_id) for address_id in range(2, records)
    ]
    quoted_record = make_address_record(records, '"A, b"')
    bad_header_file = write_address_file(
        drop,
        "open",
        make_address_record(1),
        *unquoted_records,
        quoted_record,
        header=f'{ADDRESS_CSV_HEADER},"note',
    )
    records_with_note = [
        f"x,{record}"
        for record in (make_address_record(1), quoted_record, *unquoted_records)
    ]
    bom_file = write_address_file(
        drop, "marked", *records_with_note, header=f'\ufeff"note,",{ADDRESS_CSV_HEADER}'
    )
    truncated_record_file = write_address_file(
        drop, "cut", '1,7,"cut off', *unquoted_records, quoted_record
    )

    report_df = landing.land_files(warehouse, drop).report
    assert to_multiset(report_df, "source_file", *COUNT_COLUMNS) == to_multiset(
        [
            (bom_file, records, 0, records, 0),
            (truncated_record_file, records, 1, records - 1, 0),
        ]
    )
    assert to_multiset(warehouse.read(REJECTED_FILES)) == to_multiset(
        [(bad_header_file, "unclosed_quote", ADDRESS_CSV_HEADER)]
    )
    assert to_multiset(warehouse.read(REJECTED_RECORDS)) == to_multiset(
        [(truncated_record_file, '1,7,"cut off', "unclosed_quote")]
    )


def test_unreadable_file_name_is_rejected_without_stopping_backfill(warehouse, drop):
    colon_file = write_address_file(drop, "20260101 10:30", make_address_record(1))
    special_chars_file = write_address_file(
        drop, "a=b%20 [é]+#", make_address_record(2)
    )
    for _ in range(2):
        landing.backfill(warehouse, drop)
    assert to_multiset(
        warehouse.read(LANDING_TABLE), "id", "source_file"
    ) == to_multiset([(2, special_chars_file)])
    assert to_multiset(warehouse.read(REJECTED_FILES)) == to_multiset(
        [(colon_file, "unreadable_name", None)]
    )


def test_daily_ingest_does_not_read_data_files_of_other_days(warehouse, drop):
    other_day_file = write_address_file(drop, "20260301", make_address_record(1))
    write_address_file(drop, "20260302", make_address_record(1))
    landing.backfill(warehouse, drop)
    (data_file_uri,) = (
        path
        for path in warehouse.read(LANDING_TABLE).inputFiles()
        if other_day_file in path
    )
    Path(urlsplit(data_file_uri).path).write_bytes(
        b"spoilt on purpose, so that any read of it fails"
    )

    write_address_file(drop, "20260302", make_address_record(1), make_address_record(2))
    assert to_multiset(
        landing.ingest_daily_file(warehouse, drop, DAY).stored_rows(), "id", "is_new"
    ) == to_multiset([(1, 0), (2, 1)])
    landing.reload_files(warehouse, drop)
    assert data_file_uri not in warehouse.read(LANDING_TABLE).inputFiles()


def test_backfill_stops_at_invalid_file_and_can_be_resumed(warehouse, drop):
    earlier_file = write_address_file(
        drop, "20260301", make_address_record(1), make_address_record(1)
    )
    invalid_file = write_address_file(
        drop, "20260302", make_address_record(2), header="id"
    )
    later_file = write_address_file(drop, "fixes", make_address_record(1))
    header_only_file = write_address_file(drop, "none")

    partial_run = landing.backfill(warehouse, drop)
    assert list(partial_run.refused) == [invalid_file]
    assert to_multiset(warehouse.read(LANDING_TABLE), "source_file") == to_multiset(
        [(earlier_file,)]
    )

    reconciliation_df = landing.reconcile_restart(
        partial_run, landing.land_files(warehouse, drop)
    )
    assert to_multiset(reconciliation_df) == to_multiset(
        [
            (earlier_file, 2, 0, 1, 0, 1),
            (later_file, 1, 0, 0, 1, 0),
            (header_only_file, 0, 0, 0, 0, 0),
        ]
    )
    assert to_multiset(warehouse.read(LANDING_TABLE), "source_file") == to_multiset(
        [(earlier_file,), (later_file,)]
    )


def test_backfill_succeeds_with_no_matching_files(warehouse, drop):
    (drop / "customer_address_20260301.CSV").write_text("id\n1\n")
    result = landing.backfill(warehouse, drop)
    assert result.report.isEmpty()
    assert not result.refused


def test_append_does_not_deduplicate(warehouse, drop):
    write_address_file(drop, "20260301", make_address_record(1), make_address_record(1))
    for _ in range(2):
        assert to_multiset(
            landing.append_files(warehouse, drop).report, *COUNT_COLUMNS
        ) == to_multiset([(2, 0, 2, 0)])
    assert warehouse.read(LANDING_TABLE).count() == 4


def test_reload_overwrites_rows_only_for_files_with_required_columns(warehouse, drop):
    for suffix in ("changed", "emptied", "broken"):
        write_address_file(
            drop, suffix, make_address_record(1, suffix), make_address_record(2, suffix)
        )
    landing.land_files(warehouse, drop, now=CREATED_AT)
    write_address_file(drop, "changed", make_address_record(2, "corrected"))
    write_address_file(drop, "emptied")
    write_address_file(drop, "broken", make_address_record(3), header="id")

    reloaded_at = datetime(2026, 4, 1)
    landing.reload_files(warehouse, drop, now=reloaded_at)
    assert to_multiset(
        warehouse.read(LANDING_TABLE), "id", "address", "ingested_at"
    ) == to_multiset(
        [
            (2, "corrected", reloaded_at),
            (1, "broken", CREATED_AT),
            (2, "broken", CREATED_AT),
        ]
    )


def test_failed_run_leaves_landing_table_empty(warehouse, drop, monkeypatch):
    write_address_file(drop, "20260301", make_address_record(1))
    with monkeypatch.context() as patch:
        patch.setattr(landing, "set_aside", lambda *_: 1 / 0)
        with pytest.raises(StepFailedError):
            landing.land_files(warehouse, drop)
    assert warehouse.read(LANDING_TABLE).isEmpty()
    assert landing.land_files(warehouse, drop).added.count() == 1


def test_address_book_upsert_keeps_latest_version(warehouse, drop):
    write_address_file(
        drop,
        "a",
        make_address_record(1),
        make_address_record(2),
        make_address_record(3),
    )
    landing.land_files(warehouse, drop)
    newer = datetime(2026, 6, 1)
    older = datetime(2020, 1, 1)
    write_address_file(
        drop,
        "b",
        make_address_record(1, "New", newer),
        make_address_record(2, "Old", older),
        make_address_record(3),
        make_address_record(4),
        make_address_record(""),
    )

    merged_df = address_book.merge_files(warehouse, drop)
    assert to_multiset(merged_df, "id", "address", "outcome") == to_multiset(
        [
            (1, "New", "updated"),
            (2, "Jl. Satu", "unchanged"),
            (3, "Jl. Satu", "unchanged"),
            (4, "Jl. Satu", "inserted"),
        ]
    )
    assert set(to_multiset(address_book.merge_files(warehouse, drop), "outcome")) == {
        ("unchanged",)
    }
    assert to_multiset(warehouse.read(address_book.ADDRESS_BOOK)) == to_multiset(
        merged_df.drop("outcome")
    )
    assert warehouse.read(address_book.RECORDS_WITHOUT_ID).count() == 1

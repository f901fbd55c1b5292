"""Test the CLI commands, from warehouse setup to data mart export."""

import json

import pyarrow.parquet as pq
import pytest

from forecourt.cli import main
from forecourt.schemas import SALES_MART
from forecourt.streaming.sales import LIVE_SALES_SUMMARY
from tests import dealer
from tests.support import make_arrow_table, to_multiset, write_address_file


@pytest.fixture
def run(warehouse):
    return lambda *args: main(["--warehouse", warehouse.root, *map(str, args)])


def test_report_command_writes_output(warehouse_with, run, tmp_path):
    warehouse_with(**dealer.TABLES)
    assert run("report", "sales_summary_mart", "--output", tmp_path / "out") == 0
    assert to_multiset(pq.read_table(tmp_path / "out")) == to_multiset(
        dealer.EXPECTED_SALES_SUMMARY
    )


def test_follow_command_updates_streaming_table(warehouse, run, tmp_path):
    (tmp_path / "sales_raw").mkdir()
    pq.write_table(
        make_arrow_table("sales_raw", dealer.TABLES["sales_raw"]),
        tmp_path / "sales_raw" / "1.parquet",
    )
    assert run("follow", LIVE_SALES_SUMMARY, tmp_path) == 0
    assert to_multiset(
        warehouse.read(LIVE_SALES_SUMMARY), *SALES_MART.columns
    ) == to_multiset(dealer.EXPECTED_SALES_SUMMARY)


def test_expected_failures_return_nonzero_exit_code(run, drop, caplog):
    file_name = write_address_file(drop, "20260201", header="id")
    assert run("land", drop, "--date", "20260202") == 1
    assert run("audit") == 1
    assert run("land", drop, "--backfill") == 1
    assert file_name in caplog.records[-1].message

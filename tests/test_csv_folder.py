"""Test that CSV record parsing is independent of file splits. Malformed files are synthetic."""

import random
import re

import pytest

from forecourt.sources import csv_folder
from forecourt.sources.csv_folder import CsvFiles
from tests.support import settings


@pytest.fixture(params=["1m", "997", "61"])
def read(spark, drop, request):
    """Return a function that writes files and reads back each file's records in order."""
    split_conf = {
        f"spark.sql.files.{key}": request.param
        for key in ("maxPartitionBytes", "openCostInBytes")
    }

    def write_and_read(contents):
        for name, content in contents.items():
            (drop / name).write_bytes(content.encode())
        with settings(spark, split_conf):
            rows = CsvFiles(spark, drop, contents).records(contents).collect()
        rows.sort(key=lambda row: row.position)
        return {
            name: [row.record_text for row in rows if row.file_name == name]
            for name in contents
        }

    return write_and_read


def test_random_records_round_trip(read):
    rng = random.Random(4)

    def generate_field():
        if rng.random() < 0.5:
            return rng.choice(
                ["plain", "", "é🏠", "back\\", '5" pipe', 'a""b"', "cr\rinside"]
            )
        content = "".join(
            rng.choices(["\n", "\n", '""', ",", "text", "\\"], k=rng.randrange(8))
        )
        return f'"{content}"'

    records = {
        name: [
            ",".join(generate_field() for _ in range(rng.randrange(1, 4)))
            for _ in range(count)
        ]
        for name, count in {
            "first.csv": 150,
            "a b+c%20[é].csv": 60,
            "bare.csv": 0,
        }.items()
    }
    records["first.csv"][70] = (
        '1,"' + "a field longer than several blocks\n" * 10 + '",2'
    )
    contents = {
        name: "".join(f"{line}\n" for line in ["a,b", *lines])
        for name, lines in records.items()
    }
    assert read(contents) == {
        name: list(filter(None, lines)) for name, lines in records.items()
    }


def test_handles_line_endings_and_malformed_files(read):
    cases = {
        "no_final_line_end.csv": ('a\n1\n"2\n3"', ["1", '"2\n3"']),
        "windows.csv": (
            '\ufeff"a",b\r\n1,"x\r\ny"\r\n\r\n2,z\r\n',
            ['1,"x\r\ny"', "2,z"],
        ),
        "never_closed.csv": ('a\n1\n2,"cut off\n3\n4\n', ["1", '2,"cut off', "3", "4"]),
        "closed_by_another.csv": (
            'a\n1,"cut off\n2\n3,"x,y"\n4,"x\ny"\n',
            ['1,"cut off', "2", '3,"x,y"', '4,"x\ny"'],
        ),
        "marked.csv": ('\ufeff"a,",b\n1\n"2, 3"\n4\n', ["1", '"2, 3"', "4"]),
        "blank_record.csv": ("a\n\n \n", [" "]),
        "empty.csv": ("", []),
    }
    contents = {name: content for name, (content, _) in cases.items()}
    assert read(contents) == {name: records for name, (_, records) in cases.items()}


def test_malformed_quoting_matches_sequential_parse(read):
    field_pattern = (
        r'(?:"(?:[^"]|"")*+"(?=[,\n])|"(?:[^"\n]|"")*+"[^,\n]*|(?!")[^,\n]*)'
    )
    rng = random.Random(9)
    lines = [
        "plain",
        '"',
        'a,"',
        '",b',
        '","',
        '"x",y',
        'a,"b',
        'b"',
        'say ""hi""',
        '"x"y,"z',
    ]
    content = "".join(f"{rng.choice(lines)}\n" for _ in range(400))
    expected = re.findall(rf"({field_pattern}(?:,{field_pattern})*|.*)\n", content)
    assert read({"mess.csv": f"a\n{content}"}) == {"mess.csv": expected}


def test_quoted_field_exceeding_max_record_lines_drops_no_lines(read, monkeypatch):
    monkeypatch.setattr(csv_folder, "MAX_RECORD_LINES", 3)
    lines = ['1,"stray', *map(str, range(40)), 'end",2']
    records = [*lines, '"x\ny\nz"']
    assert read({"long.csv": "\n".join(["a", *records])}) == {"long.csv": records}

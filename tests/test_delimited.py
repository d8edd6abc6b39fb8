"""Delimited files against Python's csv writer. All records are made up for the test."""

import csv

import pytest

from gradwise.sources.delimited import CONTACTS_SCHEMA, load_contact_files, load_delimited

SCHEMA = "id bigint, name string, amount double, note string"
ROWS = [
    (1, "Ana", 1.5, "plain"),
    (2, 'says "hi"; then\nleaves\r\n', None, " blanks  "),
    (3, "", 2.0, None),
    (4, None, -0.25, 'ends with a backslash \\'),
    (5, "ÄÖ 東京", 1e300, '"'),
    (6, "a;b", 0.1, "\ttab"),
]


def line(row):
    quote = lambda v: '"' + v.replace('"', '""') + '"'
    return ";".join("" if v is None else quote(v) if isinstance(v, str) else str(v) for v in row)


def write(path, lines, header="id;name;amount;note"):
    path.write_bytes("\n".join([header, *lines, ""]).encode())


def test_fields_survive_and_broken_records_change_nothing(spark, tmp_path):
    broken = ["7;Bo;1.5", "8;Bo;1.5;x;y", "nine;Bo;1.5;x", "10;Bo;much;x", '11;"Bo\nB";1.0']
    write(tmp_path / "a.csv", [x for pair in zip(map(line, ROWS), [*broken, "12;;;;"]) for x in pair])
    write(tmp_path / "b.csv", [])
    rows, bad = load_delimited(spark, str(tmp_path / "*.csv"), SCHEMA, str(tmp_path / "tables"))
    assert sorted(map(tuple, rows.collect())) == ROWS
    assert sorted(r.record.strip("\n") for r in bad.collect()) == sorted([*broken, "12;;;;"])
    assert {r.file.rsplit("/", 1)[1] for r in bad.collect()} == {"a.csv"}


def test_other_columns_in_the_header_stop_the_job(spark, tmp_path):
    write(tmp_path / "a.csv", [line(ROWS[0])], "id;amount;name;note")
    with pytest.raises(Exception, match="(?i)header"):
        load_delimited(spark, str(tmp_path / "*.csv"), SCHEMA, str(tmp_path / "tables"))


def test_contacts_are_loaded_once(spark, tmp_path):
    names = [c.split()[0] for c in CONTACTS_SCHEMA.split(", ")]
    contact = [1, "train", 30, "admin", "single", "primary", "no", -5, " Yes", "no", "cellular", 31, "may", 60, 1, -1, 0, "unknown", 0.5, "no"]
    for name in ("a", "b"):
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            out = csv.writer(file, delimiter=";")
            out.writerows([names, contact, contact[:-1], contact])
    folder = tmp_path / "tables"
    assert [list(r) for r in load_contact_files(spark, str(tmp_path / "*.csv"), str(folder)).collect()] == [contact]
    assert spark.read.parquet(f"{folder}/quarantine").count() == 2

"""Sources other than the feeds: saved JSON responses and uploaded CSV sheets. All values are made up for the tests."""

import json

import pytest

from gridcast.plans import imports
from gridcast.sources.salary_csv import read_salary_csv
from gridcast.sources.store import TableStore

TEAM = {"league_id": 1, "team_id": 7, "abbreviation": "ÑU", "nickname": ' "Quoted", é\n', "location": ""}


@pytest.fixture
def store(spark, tmp_path):
    spark.conf.set("spark.gridcast.tables.dir", str(tmp_path / "tables"))
    yield TableStore(spark, "/uploads")
    spark.conf.unset("spark.gridcast.tables.dir")


HEADER = "sheet_id,uploaded_at,league_code,name,team,position,salary,game_date\n"
FILES = {
    "b/one.csv": HEADER + '1,2026-09-01T10:00:00.000001Z,PRM," A.J. ""Ace"" Ñu",abc,QB,5000,2026-09-03\n'
                          '1,2026-09-01T10:00:00.000001Z,PRM,"two\nlines, one name","",RB,6000,\n'
                          "TOTAL\n"
                          "1,2026-09-01T10:00:00Z,PRM,Bo,abc,RB,n/a,\n"
                          "1,2026-09-01T10:00:00Z,PRM,Cy,abc,RB,,2026-09-03\n"
                          "1,2026-09-01T10:00:00Z,PRM,Di,abc,RB,50.5,2026-09-03\n",
    "a.csv": HEADER + '2,2026-09-02T10:00:00Z,PRM,"",abc,WR,7000,\n2,2026-09-01T10:00:00Z,PRM,"",abc,WR,7000,\n',
    "empty.csv": HEADER,
}


def test_csv_sheets(spark, tmp_path, store):
    for name, text in FILES.items():
        path = tmp_path / "sheets" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    rows, rejected = read_salary_csv(spark, str(tmp_path / "sheets"))
    for _ in range(2):   # the second load changes nothing
        table = imports.load_salary_csv(rows, rejected, store).orderBy("sheet_id", "salary").collect()
        assert [(r.name, r.team, r.salary, str(r.game_date)) for r in table] == [
            (' A.J. "Ace" Ñu', "abc", 5000, "2026-09-03"), ("two\nlines, one name", "", 6000, "None"), ("", "abc", 7000, "None")]
        assert [r.uploaded_at.microsecond for r in table] == [1, 1, 0] and table[2].uploaded_at.day == 1
        lines = {r.line: r.reason for r in store.read("rejected_salary_lines").collect()}
    assert {k.split(",")[3] if "," in k else k: v for k, v in lines.items()} == {
        "TOTAL": "malformed", "Bo": "bad salary", "Cy": "no salary", "Di": "bad salary"}
    assert all(len(line.split(",")) in (1, 8) for line in lines)

"""CSV delivery of projects: quoting, NULL versus empty text, and the quarantine."""

import os

from pledgelens import jobs
from pledgelens.sources.csv import ingest_projects_csv, read_projects_csv, write_projects_csv
from pledgelens.sources.schemas import PROJECTS
from pledgelens.sources.store import read_latest

# Made-up titles that stress quoting: commas, quotes, line breaks, emoji,
# accents in composed and decomposed form, edge spaces, empty and NULL.
TITLES = [
    'Plain title',
    'Comma, inside',
    'She said "hello"',
    'Line one\nline two',
    'Rocket \U0001F680 launch',
    'Café and Café',
    '  padded  ',
    '',
    None,
    '"',
    'x' * 5000,
]


def _made_up_rows(spark):
    rows = []
    for i, t in enumerate(TITLES):
        rows.append(
            (
                10_000_000_000 + i,
                t,
                "successful" if i % 2 else "failed ",
                None if i == 3 else "123456789012345678.25",
                "0.00",
                "USD",
                None,
                "1.23456789",
                i,
                None,
                7,
                1_400_000_000 + i,
                None,
                1_500_000_000,
                -1,
            )
        )
    ddl = ", ".join(f"{f.name} {'string' if f.dataType.typeName() == 'decimal' else f.dataType.simpleString()}" for f in PROJECTS.fields)
    df = spark.createDataFrame(rows, ddl)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in PROJECTS.fields])


def test_round_trip_keeps_every_value(spark, scratch):
    df = _made_up_rows(spark)
    path = os.path.join(scratch, "csv")
    write_projects_csv(df, path)
    rows, quarantine = read_projects_csv(spark, path)
    assert rows.schema == PROJECTS or [f.dataType for f in rows.schema.fields] == [f.dataType for f in PROJECTS.fields]
    assert sorted(map(repr, rows.collect())) == sorted(map(repr, df.collect()))
    assert quarantine.count() == 0
    names = {r["id"]: r["name"] for r in rows.collect()}
    assert names[10_000_000_007] == ""
    assert names[10_000_000_008] is None


def test_round_trip_of_the_dirty_table(spark, scratch):
    p = jobs.projects(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    path = os.path.join(scratch, "csv")
    write_projects_csv(p, path)
    out = ingest_projects_csv(spark, path, os.path.join(scratch, "quarantine"))
    assert sorted(map(repr, out.collect())) == sorted(map(repr, p.collect()))
    assert read_latest(spark, os.path.join(scratch, "quarantine")).count() == 0


def test_unreadable_records_go_to_quarantine(spark, scratch):
    header = ",".join(f.name for f in PROJECTS.fields)
    good = '1,"ok, fine",successful,10.00,20.00,USD,US,1.00000000,3,1,2,100,100,200,300'
    bad_number = '2,title,failed,ten,20.00,USD,US,1.00000000,3,1,2,100,100,200,300'
    bad_count = '3,title,failed,10.00,20.00,USD,US,1.00000000,many,1,2,100,100,200,300'
    short = '4,too,few'
    long = '5,title,failed,10.00,20.00,USD,US,1.00000000,3,1,2,100,100,200,300,extra'
    spaced = '6," spaced, ""quoted"" ",failed, 10,20.0x,USD,US,1.00000000,3,1,2,100,100,200,300'
    third_place = '7,title,failed,10.009,20.00,USD,US,1.00000000,3,1,2,100,100,200,300'
    no_id = ',title,failed,10.00,20.00,USD,US,1.00000000,3,1,2,100,100,200,300'
    wrong = [bad_number, bad_count, short, long, long + ",more", spaced, third_place, no_id]
    os.makedirs(os.path.join(scratch, "in"))
    with open(os.path.join(scratch, "in", "projects.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join([header, good, *wrong]) + "\n")
    rows = ingest_projects_csv(spark, os.path.join(scratch, "in"), os.path.join(scratch, "q"))
    assert [r["id"] for r in rows.collect()] == [1]
    raw = [r["raw_record"] for r in read_latest(spark, os.path.join(scratch, "q")).collect()]
    assert sorted(r.rstrip("\n") for r in raw) == sorted(wrong)

"""Upload ingestion accounts for every record in files on disk. All data is synthetic, and some is deliberately malformed."""

import csv
import json
from datetime import date
from decimal import Decimal

import pytest

from tallyward.campaigns.uploads import with_quarter_spend
from tallyward.functions.times import Period
from tallyward.plans.defaults import TODAY
from tallyward.sources.uploads import ingest_uploads
from tests.support import collect_sorted_rows, table

SCHEMA = "id bigint, campaign_id bigint, text string"
TEXTS = [
    *[
        "plain",
        "",
        " ",
        "  outer\t ",
        "a,b",
        '"',
        '""',
        'say "hi"\n',
        "\n",
        "a\n\n\nb",
        "a\r\nb\rc\r",
        "back\\",
        '\\"',
    ],
    *[
        "null",
        "\\N",
        "# no comment",
        "id,campaign_id,text",
        "é 広告 📣 \ufeff",
        'nul\x00"\x00\x00',
    ],
    "long\n" * 30_000,
]


@pytest.fixture
def ingest(spark, tmp_path):
    upload_dir = tmp_path / "up loads+é"
    (upload_dir / "team=a").mkdir(parents=True)

    def write_and_ingest(files: dict[str, str]):
        for name, text in files.items():
            (upload_dir / name).write_text(text, newline="")
        return ingest_uploads(spark, str(upload_dir), SCHEMA, str(tmp_path / "out"))

    write_and_ingest.folder = upload_dir
    return write_and_ingest


def collect_rows_with_file_name(df, *columns: str) -> list[tuple]:
    return [
        (path.rpartition("/")[2], *rest)
        for path, *rest in collect_sorted_rows(df, "file_path", *columns)
    ]


def test_edge_case_strings_round_trip_through_csv_and_json(ingest):
    records = [
        {"text": text, "id": record_id, "campaign_id": record_id % 3 or None}
        for record_id, text in enumerate(TEXTS, 1)
    ]
    with open(ingest.folder / "a.csv", "w", newline="") as file:
        writer = csv.DictWriter(
            file, records[0], quoting=csv.QUOTE_STRINGS, lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(records)
    uploads = ingest({"team=a/b.JSON": json.dumps(records, indent=2)})
    actual = collect_rows_with_file_name(
        uploads.valid.select("*", "record.*"), "record_no", "id", "campaign_id", "text"
    )
    expected = [
        (record["id"], record["id"], record["campaign_id"], record["text"])
        for record in records
    ]
    assert actual == [(name, *row) for name in ("a.csv", "b.JSON") for row in expected]
    assert uploads.quarantine.isEmpty()


def test_invalid_records_and_files_are_quarantined_and_reported(spark, ingest):
    uploads = ingest(
        {
            "a.csv": '\ufeffID, Campaign_Id,text\r\n1,7,"x"\r\n2,n/a,"y\nz"\r\n3,1.5,w\r\n'
            "4,8\r\n5,8,v,extra\r\n6, 9 ,\r\n",
            "b.json": '[{"id": 7, "campaign_id": "n/a"},\n{"id": 8, "campaign_id": 8, "other": [1]}, {"id": 9}]',
            "c.json": '[{"id": 10}, {"id": 11, "text": "cut sho',
            "d.csv": "id,campaign,text\n12,7,x\n",
            "e.csv": "",
            "f.xlsx": "not read",
            "g.csv": "id,campaign_id,text\n",
        }
    )
    assert collect_rows_with_file_name(
        uploads.files, "read_records", "valid_records", "quarantined_records"
    ) == [
        ("a.csv", 6, 2, 4),
        ("b.json", 3, 2, 1),
        *((name, 0, 0, 0) for name in ("c.json", "d.csv", "e.csv", "f.xlsx", "g.csv")),
    ]
    assert collect_rows_with_file_name(uploads.quarantine, "record_no", "reason") == [
        ("a.csv", 2, "campaign_id is no bigint"),
        ("a.csv", 3, "campaign_id is no bigint"),
        ("a.csv", 4, "not exactly 3 fields"),
        ("a.csv", 5, "not exactly 3 fields"),
        ("b.json", 1, "campaign_id is no bigint"),
        ("c.json", None, "not a JSON array of objects"),
        ("d.csv", None, "the header does not name the declared fields"),
        ("e.csv", None, "empty, or neither CSV nor JSON"),
        ("f.xlsx", None, "empty, or neither CSV nor JSON"),
    ]

    campaigns = table(
        spark,
        "dim_campaign",
        [{"campaign_id": n, "campaign_name": f"C{n}"} for n in (7, 8)],
    )
    days = (date(2026, 3, 31), date(2026, 4, 1), TODAY, date(2026, 6, 19))
    spend_rows = [
        {"campaign_id": 7, "perf_date": day, "spend": Decimal(2)} for day in days
    ]
    facts = table(spark, "fact_daily_performance", spend_rows)
    joined = with_quarter_spend(
        uploads, "id", campaigns, facts, Period.quarter_to_date(TODAY)
    )
    assert collect_sorted_rows(joined.where("record_status <> 'INVALID'")) == [
        (1, "MATCHED", 7, "x", "C7", 4),
        (6, "UNMATCHED", 9, None, None, None),
        (8, "MATCHED", 8, None, "C8", 0),
        (9, "UNMATCHED", None, None, None, None),
    ]
    assert collect_sorted_rows(joined.where("record_status = 'INVALID'")) == [
        (n, "INVALID", *[None] * 4) for n in (2, 3, 4, 5, 7)
    ]


def test_empty_upload_dir_produces_empty_tables(ingest):
    uploads = ingest({})
    assert (
        uploads.valid.isEmpty()
        and uploads.quarantine.isEmpty()
        and uploads.files.isEmpty()
    )

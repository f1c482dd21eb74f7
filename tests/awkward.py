"""A small synthetic dataset of edge cases. Malformed records are intentional."""

import json

import pyarrow.parquet as pq

from quayside.queries.workspace import INPUT_TABLE_SCHEMAS
from quayside.schemas import ARTIST_CSV_SCHEMA
from tests.support import (
    create_arrow_table,
    make_notification_body,
    day,
    make_event_record,
)

HEADER = ",".join(["", *ARTIST_CSV_SCHEMA.names[1:]])
SWAPPED_HEADER = HEADER.replace("popularity,followers", "followers,popularity")
SESSIONS_HEADER = ',track title, "studio room",takes,length (s),tempo (bpm),master size (bytes),is_live'
LONG_KEY = "velmoran_" + "é/ +%" * 90


def make_csv_line(name, popularity="5", link="a/1", explicit="true", index="0"):
    return f"{index},{name},{popularity},7,{link},g,t,b,3,2020,9,{explicit},b/1,t/1"


def make_artist_row(name, popularity=5, link="a/1"):
    return (name, popularity, 7, link, "g", "t", "b", 3, "2020", 9, True, "b/1", "t/1")


def make_csv(*lines, header=HEADER, ending="\n"):
    return ending.join([header, *lines]) + ending


NULL_ARTIST_ROW = (None,) * 13
STORED_ROWS = [
    *[(*make_artist_row("Ana"), "velmoran", day(1))] * 2,
    *[(*make_artist_row("Ana"), "velmoran", day(2))] * 2,
    *[(*make_artist_row("Ana"), "velmoran", day(3))] * 7,
    (*make_artist_row("Ana"), "Velmoran", day(1)),
    (*make_artist_row("ana "), "velmoran ", day(1, microseconds=1)),
    (*make_artist_row("é", link="a/2"), "01", day(2)),
    (*make_artist_row("e\u0301", link="a/2"), "01", day(2)),
    (*make_artist_row("\U0001f3b5", link=None), "velmoran", day(4)),
    (*make_artist_row("\uffe0", link=None), "velmoran", day(4)),
    (*make_artist_row(""), "", day(4)),
    (*make_artist_row(None), "", day(5)),
    (*make_artist_row("NULL", None), "", day(30)),
    ("x", *NULL_ARTIST_ROW[1:], "2024/velmoran", day(5)),
    (*NULL_ARTIST_ROW[1:], "x", "2024/velmoran", day(6)),
    (*NULL_ARTIST_ROW, "velmoran", day(6)),
    (*NULL_ARTIST_ROW, "velmoran", day(7)),
]
SNAPSHOT_ROWS = [
    *STORED_ROWS[:6],
    *[STORED_ROWS[-1]] * 3,
    (*make_artist_row("Lost"), "gone", day(1)),
]

INTEGER_EDGE_CASES = [
    "+5",
    "-0",
    "007",
    "73.0",
    " 41",
    "41 ",
    "2147483647",
    "2147483648",
    "1e2",
    "٣",
    '"5"',
]
MALFORMED_LINES = [
    make_csv_line('"two\nlines"'),
    make_csv_line('a"b\\'),
    HEADER,
    ",,,",
    "0,x",
]
LANDED_FILES = [
    (
        "in",
        "velmoran_a.csv",
        day(1),
        make_csv(*[make_csv_line("Ana")] * 13, make_csv_line("Bo", link="a/2")),
    ),
    (
        "in",
        "velmoran_a.csv",
        day(9),
        make_csv(make_csv_line("Ana", "6"), ending="\r\n"),
    ),
    (
        "in",
        "velmoran_a.csv",
        day(9),
        make_csv(make_csv_line("Ana", "8"), make_csv_line("Cy", link=""), ending="\r"),
    ),
    (
        "other",
        "velmoran_a.csv",
        day(9),
        make_csv(make_csv_line("Ana", "6"), ending="\r\n"),
    ),
    (
        "in",
        "01_numbers.csv",
        day(2),
        make_csv(*(make_csv_line("N", number, "a/9") for number in INTEGER_EDGE_CASES)),
    ),
    (
        "in",
        "_flags.csv",
        day(2),
        make_csv(*(make_csv_line("F", explicit=flag) for flag in ["FALSE", "1", "t"])),
    ),
    (
        "in",
        "a b+c%20[1]_x.csv",
        day(3),
        "\ufeff \n\t\r\n" + make_csv(make_csv_line('"a, \\"b\\""'), " ", "\x01"),
    ),
    ("in", "2024/velmoran_b", day(3), make_csv(*MALFORMED_LINES)),
    (
        "in",
        "plain.txt",
        day(10),
        make_csv(
            make_csv_line("Long") + ",",
            make_csv_line("Bad", index="x"),
            make_csv_line('""'),
        ),
    ),
    (
        "in",
        LONG_KEY,
        day(10),
        make_csv(make_csv_line("Cut"), '1,"', '2,"open, end')[:-1],
    ),
    (
        "in",
        ".hidden_a.csv",
        day(4),
        make_csv(make_csv_line("Swap", "1"), header=SWAPPED_HEADER),
    ),
    ("in", "velmoran_gone.csv", day(4), make_csv(make_csv_line("Old"))),
    ("in", "velmoran_gone.csv", day(11), ""),
    ("in", "empty_a.csv", day(4), ""),
    ("in", "blank_a.csv", day(5), "\ufeff\r\n \n"),
    ("in", "head_a.csv", day(5), HEADER),
    ("in", "twice_a.csv", day(12), make_csv("0,a,b,c", header=",genres,genres,Genres")),
    ("in", "", day(12), "<html>\n<p>not a list</p>"),
]
MULTILINE_QUOTED_VALUE = '"say ""hi"",\r\nthen\n\ngo"'
QUOTED_FILES = [
    (
        "in",
        "q_a.csv",
        day(1),
        make_csv(
            make_csv_line(MULTILINE_QUOTED_VALUE), "", make_csv_line('"a\\"'), "1,short"
        ),
    ),
    (
        "in",
        "q_b.csv",
        day(1),
        make_csv(
            make_csv_line(MULTILINE_QUOTED_VALUE, '""'),
            header='\ufeff"a\nb",c',
            ending="\r\n",
        ),
    ),
    ("in", "q_c.csv", day(1), ""),
]
SPREADSHEET_FILES = [
    (
        "in",
        "s_a.csv",
        day(1),
        make_csv(f"0, a ,B,1,1.5,1e3,{2**63},TRUE", "1", header=SESSIONS_HEADER),
    ),
    (
        "in",
        "s_b.csv",
        day(1),
        "\ufeff" + make_csv("2,,,-2,2,,3,false,more", header=SESSIONS_HEADER),
    ),
    ("in", "s_c.csv", day(1), make_csv("1,2,3,4,5,6,7", header='a b,A_B," ",,a.b,É,é')),
    ("in", "s_d.csv", day(1), "only,a\theader"),
    ("in", "s_e.csv", day(1), " \n"),
]

PUT_EVENT_BODY = make_notification_body(
    make_event_record("velmoran_a.csv", time=day(9), sequencer="0a", size=5_000_000_000)
)
NOTIFICATION_BODIES = [
    (day(9), PUT_EVENT_BODY),
    (day(2), PUT_EVENT_BODY),
    (day(9), PUT_EVENT_BODY[:-1]),
    (day(9), PUT_EVENT_BODY + "x"),
    (day(9), f"[{PUT_EVENT_BODY}]"),
    (day(9), PUT_EVENT_BODY.replace("Records", "records")),
    (day(9), PUT_EVENT_BODY.replace('"', "'")),
    *((day(3), text) for text in [None, "", " ", "null", "7", "{}"]),
    *(
        (day(3), json.dumps({"Records": value}))
        for value in [None, [], "x", make_event_record("plain.txt")]
    ),
    (
        day(3),
        make_notification_body(
            {},
            {"s3": {"bucket": {}, "object": {}}},
            make_event_record("01_numbers.csv"),
            indent=2,
        ),
    ),
    (
        day(3),
        make_notification_body(
            {"s3": {"bucket": {"ownerIdentity": {}}, "object": {"key": None}}}
        ),
    ),
    (
        day(3),
        make_notification_body(
            *[make_event_record("_flags.csv", time=day(2), sequencer="F")] * 2
        ),
    ),
    (
        day(4),
        make_notification_body(
            make_event_record(
                "_flags.csv", "ObjectRemoved:Delete", time=day(3), sequencer="010"
            )
        ),
    ),
    (
        day(12),
        make_notification_body(
            make_event_record("_flags.csv", sequencer="0000f"),
            make_event_record("x", sequencer="xyz"),
        ),
    ),
    (
        day(12),
        make_notification_body(
            make_event_record(
                "velmoran_a.csv", "ObjectRemoved:Delete", time=day(2), sequencer="A"
            )
        ),
    ),
    (
        day(12),
        make_notification_body(
            make_event_record("a+b%2Bc%2520%5B1%5D_x.csv"),
            make_event_record("100%_x"),
            make_event_record("empty_a.csv"),
        ),
    ),
    (
        day(12),
        make_notification_body(
            make_event_record("plain.txt", "objectcreated:Put"),
            make_event_record(LONG_KEY, sequencer="f" * 40),
        ),
    ),
    (
        day(12),
        make_notification_body(
            {**make_event_record("head_a.csv"), "eventTime": "2024-06-31T00:00:00.000Z"}
        ),
    ),
    (
        day(12),
        make_notification_body(
            {**make_event_record(".hidden_a.csv"), "eventTime": "2024-06-20"}
        ),
    ),
]

BUCKET_JSON = '{"name": "in"}'
JOB_RUNS = [
    (1, day(1, seconds=-1), BUCKET_JSON, '{"key": "velmoran_a.csv"}'),
    *[(2, day(4), BUCKET_JSON, '{"size": 0, "key": "empty_a.csv"}')] * 2,
    *[(3, day(4), BUCKET_JSON, '{"key": "velmoran\\u005fa.csv"}')] * 2,
    (4, day(9), BUCKET_JSON, '{"key": "velmoran_a.csv"}'),
    (5, day(9), "in", '{"key": "velmoran_a.csv"}'),
    (6, day(9), BUCKET_JSON, '{"key": "velmoran_a.csv"'),
    (7, day(9), None, '{"Key": "velmoran_a.csv"}'),
    (8, day(20), BUCKET_JSON, json.dumps({"key": LONG_KEY})),
    (9, day(20), BUCKET_JSON, '{"key": ""}'),
]


def add_row_ids(rows):
    return [(row_id, *row) for row_id, row in enumerate(rows, start=-2)]


TABLES = {
    "stored_artists": STORED_ROWS,
    "snapshot_artists": SNAPSHOT_ROWS,
    "landed_files": add_row_ids(LANDED_FILES),
    "quoted_files": add_row_ids(QUOTED_FILES),
    "sheet_files": add_row_ids(SPREADSHEET_FILES),
    "notifications": add_row_ids(NOTIFICATION_BODIES),
    "job_runs": JOB_RUNS,
}


def write_data_set(folder, tables):
    """Write each input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)

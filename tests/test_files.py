"""Test CSV and XML exports and the recovery of legacy export files. All malformed files are synthetic."""

import csv
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import raise_error

from tagtrail import schemas
from tagtrail.feeds import ITEM, THRESHOLD
from tagtrail.sources.csv_files import CsvExport, parse_legacy_csv
from tagtrail.sources.tables import BatchToken
from tagtrail.sources.xml_files import XmlExport, recover_xml_records
from tests.support import at, make_crossing, create_df, read, collect_sorted_tuples

TEXTS = [
    None,
    " ",
    " a ",
    "a,b",
    '"',
    '""',
    "\\",
    '\\"',
    "a\r\nb",
    "\r",
    "\n",
    "#",
    "null",
    "<&>]]>",
    "雑貨😀",
]
TEXTS += ["\0\x01\uffff", "\ufdd0", "😀\ufdd0b\0\ufdd1\ufdd0\ufdd0a"]
RECEIPT = BatchToken("stream", 0)


@pytest.mark.parametrize(
    ("export_type", "empty_text"), [(CsvExport, None), (XmlExport, "")]
)
def test_export_round_trip_preserves_values(spark, tmp_path, export_type, empty_text):
    def make_crossings(texts):
        rows = [
            make_crossing(f"{text}", i + 1e-6, text, confidence=1 / 3, job_name=text)
            for i, text in enumerate(texts)
        ]
        return [
            *rows,
            make_crossing("epc", -at(0).timestamp() - 0.5, confidence=-1e-300),
        ]

    export = export_type(spark, str(tmp_path / "export"), THRESHOLD)
    assert export.read().isEmpty()
    for _ in range(2):
        export.append(
            create_df(
                spark,
                [*make_crossings(TEXTS), make_crossing("empty", 0, "")],
                THRESHOLD.schema,
            ),
            RECEIPT,
        )
    expected_df = create_df(
        spark,
        [*make_crossings(TEXTS), make_crossing("empty", 0, empty_text)],
        THRESHOLD.schema,
    )
    assert collect_sorted_tuples(
        export.read(), *THRESHOLD.columns
    ) == collect_sorted_tuples(expected_df)


def test_failed_append_leaves_no_partial_output(spark, tmp_path):
    failing_df = (
        create_df(spark, [read("a", 0)], ITEM.schema)
        .repartition(2)
        .withColumn("job_id", raise_error("simulated"))
    )
    with pytest.raises(Exception, match="simulated"):
        CsvExport(spark, str(tmp_path), ITEM).append(
            schemas.conform_to_schema(failing_df, ITEM.schema), RECEIPT
        )
    assert list(tmp_path.iterdir()) == []


def test_csv_export_is_readable_by_standard_parser(spark, tmp_path):
    events_df = create_df(spark, [read("a", 0.5, 'x,"y"', to_x=1.5)], ITEM.schema)
    CsvExport(spark, str(tmp_path), ITEM).append(events_df, RECEIPT)
    (path,) = tmp_path.rglob("*.csv")
    header, row = csv.reader(path.read_text().splitlines())
    assert (
        header
        == (
            "epc tag_id job_id from_zone from_floor to_zone to_floor from_facility to_facility "
            "from_x from_y to_x to_y observation_time"
        ).split()
    )
    assert row == [
        "a",
        "",
        "",
        "",
        "",
        'x,"y"',
        "1",
        "",
        "S",
        "",
        "",
        "1.5",
        "",
        "2025-03-15T00:00:00.500000Z",
    ]


def test_xml_export_is_readable_by_standard_parser(spark, tmp_path):
    crossings_df = create_df(
        spark, [make_crossing("a", 0, "", job_name="R&D")], THRESHOLD.schema
    )
    XmlExport(spark, str(tmp_path), THRESHOLD).append(crossings_df, RECEIPT)
    (path,) = tmp_path.rglob("*.xml")
    root = ElementTree.parse(path).getroot()
    assert [root.tag, *(record.tag for record in root)] == [
        "DocumentElement",
        "is_thresh",
    ]
    assert [(child.tag, child.text) for child in root[0]] == [
        ("epc", "a"),
        ("observationTime", "2025-03-15T00:00:00.000000Z"),
        ("toZone", "IN"),
        ("threshold", None),
        ("dockDoor", "R&D"),
    ]


def test_recovers_complete_records_from_malformed_xml(spark):
    text = f"""<?xml version="1.0"?><DocumentElement>
        <is_thresh><epc>a</epc><toZone/><confidence> 0.5 </confidence><extra><epc>nested</epc></extra></is_thresh>
        <is_thresh><epc>cut off in the middle of the file</epc><toZ
        <is_thresh id="2"><epc>b</epc><toZone> &#x41;&amp;lt;<![CDATA[<]]></toZone><confidence>n/a</confidence>
            {"<padding>x</padding>" * 20_000}</is_thresh >
        <is_thresh />
        <is_threshold><epc>another element</epc></is_threshold>
        <is_thresh><epc>cut off at the end</epc></is_thre"""
    files_df = create_df(
        spark,
        [{"file_text": content} for content in (text, None, "", "not XML")],
        schemas.EXPORT_FILE,
    )
    assert collect_sorted_tuples(
        recover_xml_records(files_df, THRESHOLD), "epc_nbr", "to_zone", "confidence"
    ) == [
        (None, None, None),
        ("a", "", 0.5),
        ("b", " A&lt;<", None),
    ]


def test_legacy_csv_lines_are_parsed_strictly(spark):
    expected_time_by_line = {
        "a,3/15/2025 12:00:01 AM,,,,,,": at(1),
        '"a",03/15/2025 12:00:00 PM,,,,.5,,': at(43_200),
        "a,2/29/2025 1:00:00 AM,,,,,,": None,
        "a,3/15/2025 13:00:00 PM,,,,,,": None,
        "a,3/15/2025 1:00:00 AM,,,,n/a,,": None,
        "a,3/15/2025 1:00:00 AM,,,,,,one,too many": None,
        ",3/15/2025 1:00:00 AM,,,,,,": None,
        "a,3/15": None,
    }
    files_df = create_df(
        spark,
        [
            {
                "file_id": 1,
                "file_text": "header\n\n" + "\r\n".join(expected_time_by_line),
            }
        ],
        schemas.EXPORT_FILE,
    )
    assert collect_sorted_tuples(
        parse_legacy_csv(files_df, THRESHOLD), "line_no", "line", "observation_time"
    ) == [
        (line_no, *case)
        for line_no, case in enumerate(expected_time_by_line.items(), start=3)
    ]

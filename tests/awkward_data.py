"""Generate a small test dataset with a high proportion of edge cases.

All data is synthetic, including the deliberately malformed tags, messages and files. Timestamps lie on a coarse
grid with up to a microsecond of jitter, so that ties and exact boundary values occur frequently.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow.parquet as pq

from tagtrail.feeds import FEEDS, ITEM, THRESHOLD, Feed
from tagtrail.sources.dataset import TABLE_SCHEMAS
from tests.support import Record, arrow, at

HOT_TAG = "30340789000C0E42DFDC1C35"
TAGS = [
    HOT_TAG,
    HOT_TAG.lower(),
    HOT_TAG + " ",
    HOT_TAG + "\n",
    "3034 0789 000C 0E42 DFDC 1C35",
    "urn:epc:tag:sgtin-96:1.0123456.012345.012345678901",
    "0001.0123456.012345.7",
    "1.0123456.012345." + "9" * 30,
    "9" * 30 + ".0123456.012345.1",
    "1.0123456.12345.1",
    "1x.0123456.012345.1",
    "3020000000C0E40000000000",
    "3020000000C0E64000000000",
    "30380C0E4000018000000006",
    "30340789006DB64000000001",
    "30344B5A040C0E4000000001",
    "30F7FFFFFFFFFFFFFFFFFFFF",
    "303C0789000C0E42DFDC1C35",
    "31340789000C0E42DFDC1C35",
    "30340789000C0E42DFDC1CZZ",
    "E20012345670000000000009",
    "E20112345670000000000019",
    "E200",
    "E2",
    "😀😀😀😀 on a label",
]
PRODUCT_CODES = [
    "123456123458",
    "00123456123458",
    "123456123459",
    "96385074",
    "4006381333931",
    "E200",
    "12-34",
    "１２３",
    "",
    "7",
]
MISSING_VALUES = [None, "", "ABSENT"]
EDGE_CASE_ZONES = ["denim", "DENIM ", " ", 'TV <55">, & \\', "a\r\nb", "～", "😀" * 128]
ZONES = ["STOCKROOM", "CHECKOUT", "DENIM"] * 4 + EDGE_CASE_ZONES + MISSING_VALUES
FACILITIES = ["S1"] * 12 + ["S2", "S2", "OUT", *MISSING_VALUES]
FLOORS = ["1"] * 6 + ["2", *MISSING_VALUES]
DOORS = ["DC-CENTRAL/SHIP-1", "S1/DOCK", "S1/EXIT"] * 3 + ["s1/exit", *MISSING_VALUES]
SIDES = ["IN", "OUT"] * 5 + ["in", *MISSING_VALUES]
NUMBERS = [0.0, 3.0, -0.5, 0.1 + 0.2, 12.25, 1e-7, None]
EXTREME_FLOATS = [float("nan"), float("inf"), 3e38]
SECONDS_PER_DAY = 86_400
ARRIVAL_TIMES = [
    at(second) for second in (0, 10, 24.999999, 25, 25, 110, 119.999999, 120, 120, 124)
]
SNAPSHOT_TIMES = [
    None,
    at(0),
    at(-7 * SECONDS_PER_DAY),
    at(-7 * SECONDS_PER_DAY - 1e-6),
    at(-7 * SECONDS_PER_DAY + 120),
    at(-30 * SECONDS_PER_DAY),
    at(SECONDS_PER_DAY),
]
SNAPSHOT_COLUMN_VALUES = {
    "upc_nbr": PRODUCT_CODES[:1] * 4 + ["E200", "unlisted", "ABSENT"],
    "zone_name": ["STOCKROOM", "DENIM", "CHECKOUT", ""],
    "facility": ["S1", "S1", "OUT", ""],
}
ITEM_LINES = [
    "a,E2001234567",
    "b,E200",
    '"c,d",E201',
    "c,E201,x",
    "d,E20112345",
    "e,E200",
    "",
    "E2",
    ",",
    "f,😀😀😀😀",
]
DEPARTMENT_ZONES = ["DENIM", "DENIM", "CHECKOUT", None]
CONDITION_VALUES = {
    "job_id": ["J1"],
    "epc": [HOT_TAG],
    "from_zone": ["DENIM"],
    "to_zone": ["DENIM ", "ABSENT"],
    "from_facility": ["S1"],
    "to_facility": ["S2"],
    "threshold": ["S1/EXIT", "s1/exit"],
}


def write_edge_case_data(data_dir: Path, seed: int = 1) -> str:
    """Generate edge-case data for every table and write it to `data_dir`."""
    return write_tables(data_dir, _TestDataGenerator(seed).tables())


def write_tables(data_dir: Path, tables: dict[str, list[Record]]) -> str:
    """Write every table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _deduplicate(rows: list[Record], *key_columns: str) -> list[Record]:
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


class _TestDataGenerator(random.Random):
    def row(self, **column_values: list) -> Record:
        """Build a row by picking a random candidate value for each column."""
        return {name: self.choice(values) for name, values in column_values.items()}

    def time(self) -> datetime:
        base_seconds = self.choice(
            [
                0,
                0,
                0,
                0,
                100,
                -120,
                -600,
                -1800,
                -SECONDS_PER_DAY,
                -7 * SECONDS_PER_DAY,
                -9 * SECONDS_PER_DAY,
            ]
        )
        return at(base_seconds + 2 * self.randint(-15, 15)) + timedelta(
            microseconds=self.choice([0, 0, 0, 1, -1])
        )

    def event(self, feed: Feed, numeric_values: list) -> Record:
        zones = ZONES if feed is ITEM else SIDES
        column_values = {
            "epc_nbr": [HOT_TAG] * 12 + TAGS,
            "tag_id": ["chip1", "chip2", *MISSING_VALUES],
            "job_id": ["J1", "J2", None, ""],
            "job_name": ['doors, "night"', *FLOORS],
            "threshold": DOORS,
            feed.time: [self.time()],
        }
        for prefix in ("from", "to"):
            column_values |= {
                f"{prefix}_zone": zones,
                f"{prefix}_floor": FLOORS,
                f"{prefix}_fac": FACILITIES,
            }
        return self.row(
            **{
                column: column_values.get(column, numeric_values)
                for column in feed.columns
            }
        )

    def members(self, feed: Feed, event: Record) -> Record:
        tz = timezone(timedelta(minutes=self.choice([0, 120, -210])))
        timestamps = [
            event[feed.time].astimezone(tz).isoformat(),
            f"{event[feed.time]:%Y-%m-%dT%H:%M:%S.%f}9",
        ]
        payload = {field.json_member: event[field.column] for field in feed.fields}
        return payload | {"observationTime": self.choice(timestamps)}

    def messages(self, feed: Feed, history: list[Record]) -> list[Record]:
        events = [self.event(feed, NUMBERS) for _ in range(150)]
        overrides = [{}] * 20 + [
            {"toX": "1.5", "confidence": "-2e-1"},
            {"toX": "NaN", "confidence": " 1"},
            {"toY": [1], "confidence": True},
            {
                "toZone": 2,
                "jobId": False,
                "reader": {"epc": "nested"},
                "EPC": "other case",
            },
            {"epc": ""},
            {"epc": None, "observationTime": None},
            {"observationTime": "2025-02-30T00:00:00Z"},
            {"observationTime": "2025-03-15 00:00:00"},
            {"toZone": "x" * 129},
            {"jobName": "x" * 129},
        ]
        bodies = [
            json.dumps(
                self.members(feed, event) | self.choice(overrides),
                indent=self.choice([None, 1]),
            )
            for event in events + events[:30] + history[:30]
        ]
        valid_body = json.dumps(self.members(feed, events[0]))
        bodies += [None, "", "null", "7", "{}"]
        bodies += [
            f"[{valid_body}]",
            valid_body[:-9],
            valid_body + valid_body,
            valid_body + "]}",
            valid_body.replace('"', "'"),
        ]
        self.shuffle(bodies)
        return [
            self.row(msg_id=[msg_id], received_at=ARRIVAL_TIMES, body=[body])
            for msg_id, body in enumerate(bodies)
        ]

    def csv_file(self, feed: Feed, events: list[Record]) -> str:
        def format_field(value: object) -> str:
            if isinstance(value, datetime):
                return f"{value.month}/{value.day}/{value.year} {(value.hour - 1) % 12 + 1}:{value:%M:%S %p}"
            return "" if value is None else str(value)

        lines = [
            "header",
            "",
            *(",".join(map(format_field, event.values())) for event in events),
        ]
        return "".join(line + self.choice(["\n", "\r\n"]) for line in lines)

    def xml_file(self, feed: Feed, events: list[Record]) -> str:
        def format_element(name: str, value: object) -> str:
            text = (
                value.isoformat()
                if isinstance(value, datetime)
                else escape(str(value)).replace("\r", "")
            )
            return (
                ""
                if value is None
                else f"<{name}>{text}</{name}>" if text else f"<{name} />"
            )

        record_bodies = (
            "\n".join(
                format_element(field.xml_child, event[field.column])
                for field in feed.fields
            )
            for event in events
        )
        records = "".join(
            f"<{feed.xml_record}><extra>1</extra>{text}</{feed.xml_record}>\r\n"
            for text in record_bodies
        )
        return f"<DocumentElement>{records}</DocumentElement>"

    def export_files(self, histories: dict[Feed, list[Record]]) -> list[Record]:
        files = []
        for feed in FEEDS:
            new_events = [self.event(feed, NUMBERS + ["n/a"]) for _ in range(40)]
            text_by_format = {
                "csv": self.csv_file(feed, new_events + histories[feed][:20]),
                "xml": self.xml_file(feed, new_events),
            }
            for file_format, text in text_by_format.items():
                variants = [text, text, text[: len(text) // 2], "", None]
                files += [
                    {
                        "feed": feed.name,
                        "file_format": file_format,
                        "file_text": variant,
                    }
                    for variant in variants
                ]
        return [{"file_id": file_id, **file} for file_id, file in enumerate(files)]

    def history(self, feed: Feed, count: int) -> list[Record]:
        # Some tags are read only once or twice, so that their latest event can come from either feed.
        tag_overrides = [{}] * count + [{"epc_nbr": f"RARE{i % 25}"} for i in range(40)]
        return _deduplicate(
            [
                self.event(feed, NUMBERS * 15 + EXTREME_FLOATS) | override
                for override in tag_overrides
            ],
            *feed.key,
        )

    def master(self, events: list[Record]) -> list[Record]:
        latest_time_by_tag = {
            row["epc_nbr"]: row[ITEM.time]
            for row in sorted(events, key=lambda row: row[ITEM.time])
        }
        return [
            self.row(
                epc_nbr=[tag],
                last_obsv_time=SNAPSHOT_TIMES + [latest_time_by_tag.get(tag)] * 3,
                floor=FLOORS,
                **SNAPSHOT_COLUMN_VALUES,
            )
            for tag in TAGS[::2] + [f"RARE{i}" for i in range(10, 120)]
        ]

    def inventory(self) -> list[Record]:
        column_values = {
            "floor": ["1", "", "ABSENT"],
            "qty": [0, 5, None],
            "last_updt_time": SNAPSHOT_TIMES,
            **SNAPSHOT_COLUMN_VALUES,
        }
        return _deduplicate(
            [self.row(**column_values) for _ in range(80)],
            "floor",
            *SNAPSHOT_COLUMN_VALUES,
        )

    def catalog(self) -> list[Record]:
        jeans = {
            "upc_nbr": PRODUCT_CODES[0],
            "dept_nbr": 1,
            "retail_price": 9.99,
            "item_desc": "jeans",
            "shelf_qty": 20,
        }
        return [jeans] + [
            self.row(
                upc_nbr=[code],
                dept_nbr=[2, 3, 99, None],
                item_cost=NUMBERS,
                on_hand=[-1, 4, None],
            )
            | self.row(
                avg_rate_of_sale=NUMBERS + EXTREME_FLOATS, shelf_qty=[0, 9, None]
            )
            for code in PRODUCT_CODES[1:]
        ]

    def label_requests(self) -> list[Record]:
        return [
            self.row(
                order_no=[1, 2, 3, 70_000],
                barcode=PRODUCT_CODES[:2] * 9
                + PRODUCT_CODES
                + ["10123456123455", None],
            )
            | self.row(
                prefix_len=[5, 6, 7, 7, 7, 12, 13, None], requested_at=SNAPSHOT_TIMES
            )
            | self.row(
                serial_no=[None, None, None, 0, 7, 12345678901, -1, 2**38 - 3, 2**38]
            )
            for _ in range(400)
        ]

    def subscriptions(self) -> list[Record]:
        conditions = {
            name: [None] * 9 + ["", *values]
            for name, values in CONDITION_VALUES.items()
        }
        return [
            self.row(
                filter_id=[filter_id],
                feed=["item", "threshold", "other"],
                min_distance=[None, -1, 0, 3, 2**31 - 1],
            )
            | self.row(zone_transitions_only=[None, True, False], **conditions)
            for filter_id in range(40)
        ]

    def tables(self) -> dict[str, list[Record]]:
        histories = {
            ITEM: self.history(ITEM, 900),
            THRESHOLD: self.history(THRESHOLD, 300),
        }
        return {
            "item_event_hist": histories[ITEM],
            "threshold_hist": histories[THRESHOLD],
            "item_messages": self.messages(ITEM, histories[ITEM]),
            "threshold_messages": self.messages(THRESHOLD, histories[THRESHOLD]),
            "export_files": self.export_files(histories),
            "epc_master": self.master(histories[ITEM]),
            "upc_inv_loc": self.inventory(),
            "item_catalog": self.catalog(),
            "dept": [
                {"dept_nbr": dept_nbr, "zone_name": zone}
                for dept_nbr, zone in enumerate(DEPARTMENT_ZONES)
            ],
            "item_file": [
                {"line_no": line_no, "line": line}
                for line_no, line in enumerate(ITEM_LINES)
            ],
            "label_requests": self.label_requests(),
            "queue_filters": self.subscriptions(),
        }

"""Definitions of the two event feeds, with their field name mappings for tables, JSON, CSV and XML."""

from dataclasses import dataclass
from typing import Literal, NamedTuple

FieldType = Literal["string", "double", "timestamp"]

TAG = "epc_nbr"


class Field(NamedTuple):
    """An event field: its column name, data type and name in each serialization format."""

    column: str
    kind: FieldType
    json_member: str
    csv_header: str
    xml_child: str


@dataclass(frozen=True)
class Feed:
    """The definition of an event type, which drives parsing, storage and export."""

    name: str
    time: str
    xml_record: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> list[str]:
        """The primary key columns. A tag is observed at most once per timestamp."""
        return [TAG, self.time]

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return [field.column for field in self.fields]

    @property
    def schema(self) -> dict[str, str]:
        """The mapping of column names to Spark types."""
        return {field.column: field.kind for field in self.fields}

    def fields_of(self, field_type: FieldType) -> list[Field]:
        """Return the fields of the given type."""
        return [field for field in self.fields if field.kind == field_type]


ITEM = Feed(
    name="item",
    time="obsv_time",
    xml_record="is_item_event",
    fields=(
        Field("epc_nbr", "string", "epc", "epc", "epc"),
        Field("tag_id", "string", "tagId", "tag_id", "tagId"),
        Field("job_id", "string", "jobId", "job_id", "jobId"),
        Field("from_zone", "string", "fromZone", "from_zone", "fromZone"),
        Field("from_floor", "string", "fromFloor", "from_floor", "fromFloor"),
        Field("to_zone", "string", "toZone", "to_zone", "toZone"),
        Field("to_floor", "string", "toFloor", "to_floor", "toFloor"),
        Field("from_fac", "string", "fromFacility", "from_facility", "fromFacility"),
        Field("to_fac", "string", "toFacility", "to_facility", "toFacility"),
        Field("from_x", "double", "fromX", "from_x", "fromX"),
        Field("from_y", "double", "fromY", "from_y", "fromY"),
        Field("to_x", "double", "toX", "to_x", "toX"),
        Field("to_y", "double", "toY", "to_y", "toY"),
        Field(
            "obsv_time",
            "timestamp",
            "observationTime",
            "observation_time",
            "observationTime",
        ),
    ),
)

THRESHOLD = Feed(
    name="threshold",
    time="observation_time",
    xml_record="is_thresh",
    fields=(
        Field("epc_nbr", "string", "epc", "epc", "epc"),
        Field(
            "observation_time",
            "timestamp",
            "observationTime",
            "observation_time",
            "observationTime",
        ),
        Field("from_zone", "string", "fromZone", "from_zone", "fromZone"),
        Field("to_zone", "string", "toZone", "to_zone", "toZone"),
        Field("threshold", "string", "threshold", "threshold", "threshold"),
        Field("confidence", "double", "confidence", "confidence", "confidence"),
        Field("job_id", "string", "jobId", "job_id", "jobId"),
        # Existing XML exports store the job name in the `dockDoor` element.
        Field("job_name", "string", "jobName", "job_name", "dockDoor"),
    ),
)

FEEDS = (ITEM, THRESHOLD)

"""XML format for events: a `DocumentElement` root with one record element per event and one child element per field."""

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import btrim, col, explode, from_xml, lit, regexp_extract_all

from tagtrail.feeds import Feed
from tagtrail.functions.text import escaped, parse_decimal, unescaped
from tagtrail.functions.times import parse_iso_time
from tagtrail.operators.relational import with_pushdown_barrier
from tagtrail.schemas import to_ddl
from tagtrail.sources.exports import BATCH_SCHEMA, Export

_XML_OPTIONS = {
    "rootTag": "DocumentElement",
    "ignoreSurroundingSpaces": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Characters that are valid in JSON but not in XML 1.0, even as character references. They are escaped on write, so
# that a message containing one neither fails its batch nor loses text.
_INVALID_XML_CHARS = "".join(
    chr(code) for code in (*range(0x20), 0xFFFE, 0xFFFF) if chr(code) not in "\t\n\r"
)

_XML_WHITESPACE = " \t\r\n"


class XmlExport(Export):
    """Export to well-formed XML files. Nulls are omitted, and empty strings are written as empty elements."""

    def _writer(self, events: DataFrame) -> DataFrameWriter:
        string_columns = [field.column for field in self.feed.fields_of("string")]
        sanitized = events.withColumns(
            {name: escaped(name, _INVALID_XML_CHARS) for name in string_columns}
        )
        records = sanitized.select(
            *(col(field.column).alias(field.xml_child) for field in self.feed.fields),
            *BATCH_SCHEMA,
        )
        return records.write.format("xml").options(
            rowTag=self.feed.xml_record, **_XML_OPTIONS
        )

    def _load(self, path: str) -> DataFrame:
        schema = {
            field.xml_child: field.kind for field in self.feed.fields
        } | BATCH_SCHEMA
        records = (
            self._spark.read.schema(to_ddl(schema))
            .options(rowTag=self.feed.xml_record, **_XML_OPTIONS)
            .xml(path)
        )
        string_columns = [field.column for field in self.feed.fields_of("string")]
        return (
            records.select(*schema)
            .toDF(*self.feed.columns, *BATCH_SCHEMA)
            .withColumns(
                {name: unescaped(name, _INVALID_XML_CHARS) for name in string_columns}
            )
        )


def recover_xml_records(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse every complete record from XML exports (`file_id`, `file_text`) that may be truncated or corrupt.

    An XML parser stops at the first error in a document, so records are extracted with a regex and parsed
    individually. Missing child elements and unparseable numbers or timestamps become null.
    """
    open_tag = rf"<{feed.xml_record}(?:\s[^<>]*?)?"
    close_tag = rf"</{feed.xml_record}\s*>"
    # Stop at the next opening or closing record tag, so that a truncated record cannot consume the following one.
    content = rf"(?:[^<]++|<(?!/?{feed.xml_record}[\s/>]))*+"
    matches = regexp_extract_all(
        "file_text", lit(rf"{open_tag}(?:/>|>{content}{close_tag})"), 0
    )
    record_schema = to_ddl({field.xml_child: "string" for field in feed.fields})
    records = files.select("file_id", explode(matches).alias("text"))
    parsed = with_pushdown_barrier(
        records, "record", from_xml("text", record_schema, _XML_OPTIONS)
    )
    parsers = {
        "string": lambda text: text,
        "double": lambda text: parse_decimal(btrim(text, lit(_XML_WHITESPACE))),
        "timestamp": lambda text: parse_iso_time(btrim(text, lit(_XML_WHITESPACE))),
    }
    return parsed.select(
        "file_id",
        *(
            parsers[field.kind](col("record")[field.xml_child]).alias(field.column)
            for field in feed.fields
        ),
    )

"""Infer each CSV file's column layout from its header line."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.concurrency import map_concurrently
from ontime.functions.csv_fields import split_csv_line
from ontime.operators.joins import join_lookup
from ontime.operators.materialize import measure
from ontime.schema import FLIGHT_RECORD
from ontime.sources.flight_csv import LAYOUT
from ontime.sources.folders import Folder
from ontime.sources.positions import FILE_PARTITION_PREFIX
from ontime.sources.tables import create_local_dataframe

_MAX_CONCURRENT_READS = 32


@dataclass(frozen=True)
class FileHeader:
    """The first line of the file at the URI ``source``."""

    source: str
    first_line: str

    @property
    def file_name(self) -> str:
        """The original name of the source file."""
        name = unquote(self.source.rpartition("/")[2])
        return (
            unquote(name.removeprefix(FILE_PARTITION_PREFIX))
            if name.startswith(FILE_PARTITION_PREFIX)
            else name
        )

    @property
    def names(self) -> list[str]:
        """The first line's fields as trimmed, lowercase column names."""
        return [field.strip().lower() for field in split_csv_line(self.first_line)]

    @property
    def is_present(self) -> bool:
        """Whether the first line is a header, i.e. contains at least one flight column name."""
        return not set(self.names).isdisjoint(FLIGHT_RECORD.names)

    @property
    def columns(self) -> list[str]:
        """The file's column names, defaulting to the flight schema if there is no header."""
        return self.names if self.is_present else FLIGHT_RECORD.names


def read_headers(spark: SparkSession, file_uris: Iterable[str]) -> list[FileHeader]:
    """Read the header of each file, using one short read per file rather than a full scan."""

    def resolve_source(uri: str) -> str:
        parent_uri = uri.rpartition("/")[0]
        return (
            parent_uri
            if parent_uri.rpartition("/")[2].startswith(FILE_PARTITION_PREFIX)
            else uri
        )

    def read_header(source: str) -> FileHeader:
        source_path = Folder(spark, unquote(source))
        is_partition = source.rpartition("/")[2].startswith(FILE_PARTITION_PREFIX)
        first_file = (
            source_path / min(source_path.entries(), key=lambda name: (len(name), name))
            if is_partition
            else source_path
        )
        return FileHeader(source.replace(":///", ":/", 1), first_file.first_line())

    return map_concurrently(
        spark,
        read_header,
        sorted(set(map(resolve_source, file_uris))),
        _MAX_CONCURRENT_READS,
    )


def with_layouts(lines: DataFrame, headers: Sequence[FileHeader]) -> DataFrame:
    """Attach each line's column layout for the parser. Lines whose ``source`` is not in ``headers`` are dropped."""

    def to_layout_row(header: FileHeader) -> tuple:
        columns = header.columns
        indices = [
            columns.index(name) if name in columns else None
            for name in FLIGHT_RECORD.names
        ]
        return (
            header.source,
            indices,
            len(columns),
            header.first_line if header.is_present else None,
        )

    schema = "source string, places array<int>, field_count int, header string"
    layouts = create_local_dataframe(
        lines.sparkSession, list(map(to_layout_row, headers)), schema
    )
    layout_lookup = layouts.select(
        "source", F.struct("places", "field_count", "header").alias(LAYOUT)
    )
    return join_lookup(lines, measure(layout_lookup), ["source"], "inner")

"""Monthly CSV trip files, plain or gzip, named like ``green_tripdata_2019-01.csv.gz``.

A month may come in several files, which differ in what stands between the month and the suffix.
Every file is read in the same way: LF, CRLF and CR end a line, empty lines are passed over, and the
first other line is the header.
"""

from __future__ import annotations

import csv
import math
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit, regexp_extract, struct

from kerbline.feeds import STRING, TIMESTAMP_NTZ, Feed
from kerbline.functions import csv_lines
from kerbline.operators.services import union_by_name
from kerbline.session import run_concurrently
from kerbline.sources import filesystem
from kerbline.sources.filesystem import FileEntry

CSV_SUFFIX = r"\.csv(?:\.gz)?"
ALL_MONTHS = range(1, 13)
BAD_LINE_SCHEMA = "file_name string, reason string, field_no int, line_text string, source_month string"
LINE_SCHEMA = "line_text string"
OTHER_FIELDS_TYPE = "array<struct<name: string, value: string>>"

_MIN_TASK_BYTES = 2 * 2**20
_MAX_TASK_BYTES = 128 * 2**20
_LINE_BYTES = 128
_FILE_MONTH_PATTERN = r"_tripdata_(\d{4}-\d\d)"


class UnreadableTimeError(ValueError):
    """Raised when a strict load encounters an unparseable timestamp."""


def list_source_months(
    years: Iterable[int], months: Collection[int] = ALL_MONTHS
) -> list[str]:
    """Return a ``yyyy-MM`` string for every combination of ``years`` and ``months``."""
    if not set(months) <= set(ALL_MONTHS):
        raise ValueError(f"months run from 1 to 12, got {sorted(months)}")
    return [f"{year:04d}-{month:02d}" for year in years for month in months]


def parse_file_month(file: FileEntry) -> str | None:
    """Return the ``yyyy-MM`` in the file name, or None if there is none."""
    match = re.search(_FILE_MONTH_PATTERN, file.name)
    return match and match[1]


def file_glob(feed: Feed) -> str:
    """Return a Hadoop glob matching the feed's loadable file names."""
    return f"{feed.service}_tripdata_[0-9][0-9][0-9][0-9]-[0-9][0-9]*.{{csv,csv.gz}}"


def find_files(
    spark: SparkSession, folder: str, feed: Feed, months: Collection[str] | None = None
) -> list[FileEntry]:
    """List the feed's CSV files in ``folder`` for ``months`` (default: all), ignoring other extensions."""
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(folder)
    name_pattern = re.compile(f"{feed.service}{_FILE_MONTH_PATTERN}.*{CSV_SUFFIX}")
    files = [
        file
        for file in filesystem.entries(spark, folder)
        if name_pattern.fullmatch(file.name)
    ]
    return [
        file for file in files if months is None or parse_file_month(file) in months
    ]


def resolve_files(spark: SparkSession, paths: Iterable[str]) -> list[FileEntry]:
    """Resolve ``paths`` to file entries. Raise if a file is missing or is not ``.csv`` or ``.csv.gz``."""
    files = []
    for path in paths:
        if not re.fullmatch(f".*{CSV_SUFFIX}", path):
            raise ValueError(f"{path} is not a .csv or .csv.gz file")
        entries = filesystem.entries(spark, path)
        if not entries:
            raise FileNotFoundError(path)
        files += entries
    return files


def stream_new_files(
    spark: SparkSession, folder: str, feeds: Iterable[Feed], files_per_batch: int = 1000
) -> DataFrame:
    """Stream the ``path`` and ``length`` of the feeds' files as they arrive in ``folder``, regardless of file age."""
    name_glob = "{" + ",".join(map(file_glob, feeds)) + "}"
    reader = spark.readStream.options(
        pathGlobFilter=name_glob,
        maxFileAge="36500d",
        maxFilesPerTrigger=files_per_batch,
    )
    files = reader.load(
        folder,
        "binaryFile",
        "path string, modificationTime timestamp, length long, content binary",
    )
    return files.select("path", "length")


def _read_headers(
    spark: SparkSession, files: Iterable[FileEntry]
) -> dict[FileEntry, bytes]:
    non_empty_files = [file for file in files if file.size]
    headers = run_concurrently(
        spark,
        [partial(filesystem.first_line, spark, file.path) for file in non_empty_files],
    )
    return dict(zip(non_empty_files, headers, strict=True))


def _read_data_lines(
    spark: SparkSession,
    headers: Mapping[FileEntry, bytes],
    bytes_per_task: int | None = None,
) -> DataFrame:
    total_bytes = sum(file.size for file in headers)
    parallelism = spark.sparkContext.defaultParallelism
    bytes_per_task = bytes_per_task or min(
        max(total_bytes // parallelism, _MIN_TASK_BYTES), _MAX_TASK_BYTES
    )
    num_partitions = max(
        math.ceil(total_bytes / bytes_per_task), min(len(headers), parallelism), 1
    )
    raw_lines = (
        spark.read.schema(LINE_SCHEMA)
        .text([file.path for file in headers])
        .filter("line_text != ''")
    )
    numbered = raw_lines.selectExpr(
        "_metadata.*", "line_text", "monotonically_increasing_id() AS line_id"
    )

    # Repartition each file in chunks. Its header-like lines share one chunk, so only the first of them is dropped.
    header_literals = ", ".join(
        f"X'{header.hex()}'" for header in sorted({b"", *headers.values()})
    )
    flagged = numbered.withColumn(
        "like_header", expr(f"binary(line_text) IN ({header_literals})")
    )
    chunk_key_sql = f"xxhash64(file_path, IF(like_header, -1, line_id DIV {math.ceil(bytes_per_task / _LINE_BYTES)}))"
    repartitioned = flagged.withColumn("stretch", expr(chunk_key_sql)).repartition(
        num_partitions, "stretch"
    )
    row_number = expr(
        "row_number() OVER (PARTITION BY stretch ORDER BY file_block_start, line_id)"
    )
    lines = repartitioned.withColumn("place", row_number).filter(
        "place > 1 OR NOT like_header"
    )
    month = regexp_extract("file_name", _FILE_MONTH_PATTERN, 1)
    return lines.select("file_name", "line_text", month.alias("source_month"))


def read_lines(
    spark: SparkSession, files: Sequence[FileEntry], bytes_per_task: int | None = None
) -> DataFrame:
    """Return ``file_name``, ``line_text`` and ``source_month`` for every non-empty line after the header.

    Gzip files are not splittable, so lines are repartitioned before any further processing.
    ``bytes_per_task`` only controls the partition count. By default it is derived from the input size per core.
    """
    return _read_data_lines(spark, _read_headers(spark, files), bytes_per_task)


def resolve_file_layout(feed: Feed, header: bytes, by_header: bool) -> Feed:
    """Return the column layout of one of the feed's files, in file order.

    The header defines the layout if ``by_header`` is set or it lists exactly the feed's columns.
    Matching ignores ASCII case. Unknown columns and repeats of a column are typed as strings.
    """
    header_names = next(csv.reader([header.lower().decode(errors="replace")]))
    column_types = dict(feed.columns)
    if not (by_header and header_names) and sorted(header_names) != sorted(feed.names):
        return feed
    return replace(
        feed,
        columns=tuple((name, column_types.pop(name, STRING)) for name in header_names),
    )


def _with_validity_flag(lines: DataFrame, layout: Feed) -> DataFrame:
    if "is_good" in lines.columns:
        return lines
    return lines.withColumn(
        "is_good", expr(csv_lines.is_valid_line_sql("line_text", layout))
    )


def parse_valid_trips(
    lines: DataFrame, feed: Feed, layout: Feed | None = None, with_others: bool = False
) -> DataFrame:
    """Parse valid lines according to ``layout`` into the feed's typed columns plus ``source_month``.

    ``with_others`` adds ``other_fields``, holding the name and value of each field not mapped to a feed column.
    """
    layout = layout or feed
    parsed = (
        _with_validity_flag(lines, layout)
        .filter("is_good")
        .withColumn("record", expr(csv_lines.split_record_sql("line_text")))
    )
    columns = [*csv_lines.typed_columns_sql("record", feed, layout), "source_month"]
    if not with_others:
        return parsed.selectExpr(*columns)
    other_fields = [
        struct(
            lit(name).alias("name"),
            expr(csv_lines.typed_field_sql("record", position, STRING)).alias("value"),
        )
        for position, name in enumerate(layout.names)
        if name not in feed.names or name in layout.names[:position]
    ]
    parsed = parsed.withColumn(
        "other_fields", array(*other_fields).cast(OTHER_FIELDS_TYPE)
    )
    return parsed.selectExpr(*columns, "other_fields")


def valid_trips_sql(lines_table: str, feed: Feed) -> str:
    """Build a query that parses the valid lines in ``lines_table`` into typed trips.

    The ``explode`` prevents the validation filter from being pushed down below the rebalance.
    """
    return f"""
        SELECT {", ".join(csv_lines.typed_columns_sql("record", feed, feed))}
        FROM (
            SELECT {csv_lines.split_record_sql("line")} AS record
            FROM (SELECT explode(array(line_text)) AS line FROM (SELECT /*+ REBALANCE */ * FROM {lines_table}))
            WHERE {csv_lines.is_valid_line_sql("line", feed)}
        )"""


def _split_bad_lines(lines: DataFrame, layout: Feed) -> DataFrame:
    return (
        _with_validity_flag(lines, layout)
        .filter("NOT is_good")
        .withColumn("fields", csv_lines.split_fields("line_text"))
    )


def bad_lines(lines: DataFrame, layout: Feed) -> DataFrame:
    """Return the invalid lines, each with a ``reason`` and, for an invalid value, its ``field_no``."""
    validation_error = csv_lines.fault(
        "line_text", "fields", lit(",".join(layout.names)), layout
    )
    invalid_lines = _split_bad_lines(lines, layout).withColumn(
        "fault", validation_error
    )
    return invalid_lines.select("file_name", "fault.*", "line_text", "source_month")


@dataclass(frozen=True)
class ValidatedLines:
    """Lines from a feed's files, flagged as valid or invalid and grouped by file layout."""

    feed: Feed
    by_layout: Mapping[Feed, DataFrame]

    def trips(self, with_others: bool = False) -> DataFrame:
        """Return the union of `parse_valid_trips` over all files."""
        return union_by_name(
            parse_valid_trips(lines, self.feed, layout, with_others)
            for layout, lines in self.by_layout.items()
        )

    def bad_lines(self) -> DataFrame:
        """Return the union of `bad_lines` over all files."""
        return union_by_name(
            bad_lines(lines, layout) for layout, lines in self.by_layout.items()
        )

    def counts(self) -> tuple[int, int]:
        """Return the counts of valid and invalid lines."""
        return tuple(
            union_by_name(self.by_layout.values())
            .selectExpr("count_if(is_good)", "count_if(NOT is_good)")
            .first()
        )

    def require_readable_times(self) -> None:
        """Raise `UnreadableTimeError` if any timestamp field contains an unparseable value."""
        invalid_timestamp_lines = union_by_name(
            _split_bad_lines(lines, layout).filter(
                csv_lines.first_invalid_field_position(
                    "fields", layout, only=TIMESTAMP_NTZ
                ).isNotNull()
            )
            for layout, lines in self.by_layout.items()
        )
        if line := invalid_timestamp_lines.select("file_name", "line_text").first():
            raise UnreadableTimeError(
                f"unreadable time in {line.file_name}: {line.line_text}"
            )


@contextmanager
def checked_lines(
    spark: SparkSession, files: Sequence[FileEntry], feed: Feed, by_header: bool = False
) -> Iterator[ValidatedLines]:
    """Yield the validated data lines of ``files`` (see `read_lines`).

    The lines are cached for the duration of the ``with`` block, so they are decompressed and validated only once.
    """
    headers_by_layout = defaultdict(dict)
    for file, header in _read_headers(spark, files).items():
        headers_by_layout[resolve_file_layout(feed, header, by_header)][file] = header
    layouts = list(headers_by_layout) or [feed]
    lines_by_layout = {
        layout: _with_validity_flag(
            _read_data_lines(spark, headers_by_layout[layout]), layout
        ).persist()
        for layout in layouts
    }
    try:
        yield ValidatedLines(feed, lines_by_layout)
    finally:
        for lines in lines_by_layout.values():
            lines.unpersist()

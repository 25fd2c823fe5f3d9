"""Read and write the journal, stored as date-partitioned JSON Lines files."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType

from snapfold.operators.parsing import parse_lines, drop_blank_lines
from snapfold.schema import RECORD_SCHEMA, build_schema
from snapfold.sources import dated, filesystem
from snapfold.sources.literals import empty_table

# Sort key for the lines of a date: file name (numbered names in natural order), then file position.
LINE_POSITION = "line_position"
STRICT = "STRICT"
READ_MODES = (STRICT, "PERMISSIVE", "DROPMALFORMED", "FAILFAST")

_POSITION_SCHEMA = build_schema(
    name_length=IntegerType(), name=StringType(), split=LongType(), row=LongType()
)
_LINE_METADATA_SCHEMA = build_schema(
    journal_date=DateType(), **{LINE_POSITION: _POSITION_SCHEMA}
)
_TEXT_SCHEMA = build_schema(raw_line=StringType())
POSITIONED_LINE_SCHEMA = build_schema(_TEXT_SCHEMA, **{LINE_POSITION: _POSITION_SCHEMA})

_CODECS = {
    "gz": "gzip",
    "bz2": "bzip2",
    "deflate": "deflate",
    "lz4": "lz4",
    "snappy": "snappy",
}

# Partition dates to read. A None entry selects the null partition.
Days = Sequence[date | None]


@dataclass(frozen=True)
class Journal:
    """A journal at ``root`` whose records follow ``schema``.

    ``compression`` is the codec for writes. Reads handle both compressed and uncompressed files.
    """

    spark: SparkSession
    root: str
    schema: StructType = RECORD_SCHEMA
    compression: str | None = None

    def days(
        self, after: date | None = None, through: date | None = None
    ) -> list[date]:
        """List the partition dates, oldest first, optionally within (after, through]."""
        return [
            day
            for day in dated.list_days(self.spark, self.root)
            if (after is None or day > after) and (through is None or day <= through)
        ]

    def span(self, after: date | None = None, through: date | None = None) -> Days:
        """Return ``days``, preceded by the null partition if it has data and ``after`` is unset."""
        include_null = not after and filesystem.holds_data(
            self.spark, dated.partition_path(self.root, None)
        )
        return [*[None] * include_null, *self.days(after, through)]

    def newest_day(self) -> date | None:
        """Return the latest date that has a record, even a malformed one.

        Partitions are checked newest first, and each is read only up to its first record.
        """
        return next(
            (day for day in reversed(self.days()) if not self.lines([day]).isEmpty()),
            None,
        )

    def compression_of(self, day: date) -> str | None:
        """Infer a partition's codec from file extensions, or ``None`` unless they all agree."""
        file_names = filesystem.list_names(
            self.spark, dated.partition_path(self.root, day), "[!_.]*"
        )
        codecs = {_CODECS.get(name.rpartition(".")[2]) for name in file_names}
        return codecs.pop() if len(codecs) == 1 else None

    def lines(self, days: Days | None = None) -> DataFrame:
        """Read non-blank lines as ``raw_line``, with ``journal_date`` and ``line_position``."""
        return drop_blank_lines(self._scan("text", _TEXT_SCHEMA, days, lineSep="\n"))

    def records(self, days: Days | None = None, mode: str = STRICT) -> DataFrame:
        """Read one typed record per non-blank line, with ``journal_date`` and ``line_position``.

        ``STRICT`` uses ``parse_lines``. Any other mode is passed to Spark's built-in JSON
        reader, which is faster and equally accurate on files produced by ``write``.
        """
        if mode != STRICT:
            return self._scan("json", self.schema, days, mode=mode, lineSep="\n")
        return parse_lines(self.lines(days), self.schema).select(
            *self.schema.names, *_LINE_METADATA_SCHEMA.names
        )

    def stream_lines(self) -> DataFrame:
        """Stream non-blank lines from new files, with their ``journal_date``.

        New files are picked up regardless of modification time; by default Spark skips those over
        a week old. The date is parsed from the path because Spark cannot discover the partition
        column if the journal is empty when the stream starts.
        """
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        lines = reader.text(self.root, lineSep="\n", recursiveFileLookup=True)
        journal_date = dated.partition_date_from_path(
            F.col("_metadata.file_path")
        ).alias("journal_date")
        return drop_blank_lines(
            lines.select(F.col("value").alias("raw_line"), journal_date)
        )

    def write(
        self,
        records: DataFrame,
        order: Sequence[str],
        *,
        append: bool = False,
        across_files: bool = True,
    ) -> None:
        """Write records partitioned by ``journal_date``, sorted by ``order`` within each date.

        Partitions present in ``records`` are overwritten unless ``append`` is set. File names do
        not reflect write order, so appended records need a sequence number as a tiebreaker.

        Sorting ``across_files`` costs an extra pass over the records. Sorting within each file is
        enough if the records include a tiebreaker or have no ties.
        """
        sort_fn = dated.sort_by_day if across_files else dated.sort_within_files
        sorted_df = sort_fn(records, "journal_date", order)
        output_df = sorted_df.select(*self.schema.names, dated.PARTITION_COLUMN)
        writer = dated.dynamic_overwrite_writer(output_df).mode(
            "append" if append else "overwrite"
        )
        writer.json(self.root, compression=self.compression, ignoreNullFields=False)

    def write_lines(
        self, lines: DataFrame, order: Sequence[str], *, append: bool = False
    ) -> None:
        """Write ``raw_line`` as plain text, otherwise behaving like ``write``.

        Embedded line feeds would split a record, so they are replaced with carriage returns,
        which a JSON parser treats the same way.
        """
        text = F.replace(F.col("raw_line"), F.lit("\n"), F.lit("\r")).alias("raw_line")
        output_df = dated.sort_by_day(lines, "journal_date", order).select(
            text, dated.PARTITION_COLUMN
        )
        writer = dated.dynamic_overwrite_writer(output_df).mode(
            "append" if append else "overwrite"
        )
        writer.text(self.root, compression=self.compression)

    def empty(self, days: Iterable[date]) -> None:
        """Truncate the partitions for the given dates."""
        dated.truncate_partitions(self.spark, self.root, days, _TEXT_SCHEMA, "text")

    def _scan(
        self, file_format: str, schema: StructType, days: Days | None, **options: str
    ) -> DataFrame:
        days = self.span() if days is None else days
        if not days:
            return empty_table(self.spark, build_schema(schema, _LINE_METADATA_SCHEMA))
        df = self.spark.read.load(
            [dated.partition_path(self.root, day) for day in days],
            format=file_format,
            schema=build_schema(schema, **{dated.PARTITION_COLUMN: DateType()}),
            basePath=self.root,
            **options,
        )
        journal_date = F.col(dated.PARTITION_COLUMN).alias("journal_date")
        return df.select(
            *schema.names, journal_date, _line_position().alias(LINE_POSITION)
        )


def _line_position() -> Column:
    """Build the line sort key. Splits are read sequentially, so the order is stable on retry."""
    file_name = F.col("_metadata.file_name")
    fields = (
        F.length(file_name),
        file_name,
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return F.struct(*fields).cast(_POSITION_SCHEMA)

"""The trade archive: headed CSV files in UTC trade-date folders.

Layout: ``root/year=Y/month=M/day=D/stamp=S/part-*.csv`` with unpadded
numbers, where ``S`` is the epoch second in which the files were written, so
stamps only grow.  Every file starts with the header
``Symbol,Price,Quantity,Trade time``.  Date and stamp are partition columns, so
a day or a cursor filter prunes folders before any file is opened.  Trades whose
time has no calendar date lie in folders without one.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickpulse.functions.timefn import epoch_ms_to_time
from tickpulse.schemas import ARCHIVE_CSV, ARCHIVE_PARTITIONS
from tickpulse.sources.store import NewestEntry, read_if_there

PARTITION_COLUMNS = ("year", "month", "day", "stamp")
MAX_LINES_PER_FILE = 100_000

# A symbol may hold a line break.  Multi-line reads turn column pruning off, without which
# Spark looks for the folder columns inside the files of a streaming sink.
_READ_OPTIONS = {"header": True, "multiLine": True, "columnPruning": True, "mode": "FAILFAST"}
_FOLDERS = T.ArrayType(T.StructType([T.StructField("day", T.IntegerType()), T.StructField("stamp", T.LongType()),
                                     T.StructField("folder", T.StringType())]))
_SUBSTITUTES = T.StructType([T.StructField("lines", _FOLDERS), T.StructField("written", _FOLDERS)])
_READ_SCHEMA = T.StructType(ARCHIVE_CSV.fields + ARCHIVE_PARTITIONS.fields)
_FOLDER_VALUES = [f"cast({field.name} as {field.dataType.simpleString()}) as {field.name}"
                  for field in ARCHIVE_PARTITIONS]


def archive_rows(trades: DataFrame, stamp: Column | None = None) -> DataFrame:
    """Archive columns of decoded trades.

    ``stamp`` is the epoch second that names the files, the time of writing
    unless given.
    """
    trade_time = epoch_ms_to_time(F.col("trade_time_ms"))
    stamp = F.unix_seconds(F.current_timestamp()) if stamp is None else stamp
    return trades.select(F.col("symbol").alias("Symbol"),
                         F.col("price").alias("Price"),
                         F.col("quantity").alias("Quantity"),
                         F.col("trade_time_ms").alias("Trade time"),
                         F.year(trade_time).alias("year"),
                         F.month(trade_time).alias("month"),
                         F.dayofmonth(trade_time).alias("day"),
                         stamp.cast("long").alias("stamp"))


def write_archive(rows: DataFrame, root: str,
                  max_lines: int = MAX_LINES_PER_FILE) -> None:
    """Batch-append archive rows, at most ``max_lines`` data lines per file.

    Range partitioning on the folder columns plus trade time keeps each
    folder in few files while a busy day still spreads over several tasks.
    """
    (rows.repartitionByRange(*PARTITION_COLUMNS, "Trade time")
     .write.mode("append")
     .option("header", True)
     .option("maxRecordsPerFile", max_lines)
     .partitionBy(*PARTITION_COLUMNS)
     .csv(root))


def folder_number() -> Column:
    """A number for each day folder, 0 for the folder without a date."""
    return F.coalesce(F.col("year") * 10_000 + F.col("month") * 100 + F.col("day"), F.lit(0))


def _of_day(values: dict[int, int]) -> Column:
    """The value of the row's day, null for other days."""
    table = F.map_from_arrays(F.array(*map(F.lit, values)), F.array(*(F.lit(v).cast("long") for v in values.values())))
    return F.try_element_at(table, folder_number())


def _first_files(spark: SparkSession, root: str, read) -> DataFrame:
    """``read(spark, root, paths)`` of the files first written, those of every day folder.

    Spark lists day folders that it is given in one job, but starts a job for each day
    with many stamps if it has to find them below the root.  Where a stream writes
    the archive, the stream's own log names its files, and Spark looks for that in the root.
    """
    if read_if_there(spark, ARCHIVE_CSV, f"{root}/_spark_metadata") is None:
        try:
            return read(spark, root, [f"{root}/year=*/month=*/day=*"])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return read(spark, root, [root])


class _Substitutes:
    """Folders that stand in place of the files first written for some days.

    Each covers the files of its day up to a stamp; later files still count.
    ``lines`` holds what readers open.  ``written`` leaves merges out, which only
    rearrange lines, and keeps what replaced wrong lines.  One log entry names all
    of them, so readers see the old or the new files of a day, never both.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = NewestEntry(spark, f"{self.root}/_merged/log", _SUBSTITUTES)
        newest = self.log.read()
        self.version = newest[0] if newest else 0
        self.lines, self.written = ({row["day"]: row for row in (newest[1][name] if newest else [])}
                                    for name in ("lines", "written"))

    def files(self, read, folders) -> DataFrame:
        """``read(spark, base, paths)`` of the files in force, given ``lines`` or ``written``."""
        first = _first_files(self.spark, self.root, read)
        if not folders:
            return first
        upto = _of_day({day: row["stamp"] for day, row in folders.items()})
        rest = first.where(F.col("stamp") > F.coalesce(upto, F.lit(-1)))
        paths = [f"{self.root}/{row['folder']}" for row in folders.values() if row["folder"]]
        return rest.unionByName(read(self.spark, f"{self.root}/_merged", paths)) if paths else rest

    def land(self, trades: DataFrame, stamps: dict[int, int], max_lines: int) -> dict[int, tuple]:
        """Write all lines of the days in ``stamps`` to new folders that nobody reads yet."""
        folder = f"{self.root}/_merged/set={uuid.uuid4().hex}"
        rows = archive_rows(trades, F.lit(0)).withColumn("stamp", _of_day(stamps)).where("stamp is not null")
        write_archive(rows, folder, max_lines)
        found = {}
        for file in self.spark.read.schema(_READ_SCHEMA).csv(folder).inputFiles():
            below = re.search("_merged/set=.*(?=/)", file)[0]
            date = [int(number) for number in re.findall(r"(?:year|month|day)=(\d+)", below)]
            found[date[0] * 10_000 + date[1] * 100 + date[2] if len(date) == 3 else 0] = below
        return {day: {"day": day, "stamp": stamp, "folder": found.get(day)} for day, stamp in stamps.items()}

    def publish(self, folders: dict, rewritten: bool) -> None:
        """Put landed folders in force; ``rewritten`` if their lines differ from those before."""
        written = {**self.written, **folders} if rewritten else self.written
        entry = [[tuple(row[name] for name in ("day", "stamp", "folder")) for row in kind.values()]
                 for kind in ({**self.lines, **folders}, written)]
        self.log.add(self.version + 1, *entry)


def _read_lines(spark: SparkSession, base: str, paths: list[str]) -> DataFrame:
    return _typed(spark.read.schema(_READ_SCHEMA).options(**_READ_OPTIONS).option("basePath", base).csv(paths))


def _typed(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("Symbol").alias("symbol"),
                      F.col("Price").alias("price"),
                      F.col("Quantity").alias("quantity"),
                      F.col("Trade time").alias("trade_time_ms"),
                      *PARTITION_COLUMNS)


def _list_files(spark: SparkSession, base: str, paths: list[str]) -> DataFrame:
    """``file`` (its path below the archive), date and stamp of each file."""
    # Files read as wholes, but without their content, are only listed.
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("basePath", base).load(paths)
    below = F.regexp_extract("path", "((_merged/set=[^/]*/)?year=[^/]*/month=[^/]*/day=[^/]*/stamp=[^/]*/[^/]*)$", 1)
    return listed.withColumn("file", below).selectExpr("file", *_FOLDER_VALUES)


def scan_archive(spark: SparkSession, root: str) -> DataFrame:
    """All archive lines with typed columns and their folder values.

    The schema is fixed (no inference pass); a malformed line fails the
    read rather than being skipped.
    """
    now = _Substitutes(spark, root)
    return now.files(_read_lines, now.lines)


def archive_folders(spark: SparkSession, root: str) -> DataFrame:
    """Date and stamp of each archive file, from the file list alone."""
    now = _Substitutes(spark, root)
    return now.files(_list_files, now.lines).drop("file")


def written_files(spark: SparkSession, root: str) -> DataFrame:
    """``file`` (its path below ``root``), date and stamp of each file as first written or mended.

    Merging small files changes nothing here, so a file's name tells for good
    whether its trades have been seen.
    """
    now = _Substitutes(spark, root)
    return now.files(_list_files, now.written)


def scan_files(spark: SparkSession, root: str, files: list[str]) -> DataFrame:
    """The lines of some of the ``written_files``, and of no others."""
    root = root.rstrip("/")
    mended = [f"{root}/{name}" for name in files if name.startswith("_merged/")]
    first = [f"{root}/{name}" for name in files if not name.startswith("_merged/")]
    parts = [_read_lines(spark, base, paths) for base, paths in ((root, first), (f"{root}/_merged", mended)) if paths]
    return reduce(DataFrame.unionByName, parts)


def merge_small_files(spark: SparkSession, root: str, upto: int,
                      max_lines: int = MAX_LINES_PER_FILE) -> None:
    """Merge the files stamped up to ``upto``, folder by folder, into few large ones.

    Only days with files that no merge has taken in yet are written again.  Merged
    lines carry the largest stamp among them, so a cursor from ``upto`` on finds the
    same lines as before.  They are written beside the archive, and one log row puts
    them in place of the small files: readers see either, and a merge that dies
    before it changes nothing.  The small files are no longer opened but stay on
    disk.  No more files may arrive with such a stamp.
    """
    now, old = _Substitutes(spark, root), F.col("stamp") <= upto
    listed = now.files(_list_files, now.lines).where(old & ~F.col("file").startswith("_merged/"))
    stamps = dict(listed.groupBy(folder_number()).agg(F.max("stamp")).collect())
    if stamps:
        lines = now.files(_read_lines, now.lines).where(old & _of_day(stamps).isNotNull())
        now.publish(now.land(lines, stamps, max_lines), rewritten=False)


class DayMend:
    """Days of an archive written anew, to be put in place of their present files.

    ``trades`` are all trades of the archive's days as they should be; those of
    other ``days`` are left out.  Nothing changes for readers until ``publish``.
    """

    def __init__(self, spark: SparkSession, root: str, trades: DataFrame, days: list[int],
                 max_lines: int = MAX_LINES_PER_FILE):
        self.now = _Substitutes(spark, root)
        listed = archive_folders(spark, root)
        last = dict(listed.groupBy(folder_number()).agg(F.max("stamp")).collect())
        # A day that was lost whole gets the newest stamp, so that no later file is covered by it.
        stamps = {day: last.get(day, max(last.values(), default=0)) for day in days}
        self.folders = self.now.land(trades, stamps, max_lines)

    def files(self) -> DataFrame:
        """``file``: names of the new files, as ``written_files`` will give them."""
        paths = [f"{self.now.root}/{row['folder']}" for row in self.folders.values() if row["folder"]]
        spark = self.now.spark
        return (_list_files(spark, f"{self.now.root}/_merged", paths).select("file") if paths
                else spark.createDataFrame([], "file string"))

    def publish(self) -> None:
        self.now.publish(self.folders, rewritten=True)


def stream_archive(spark: SparkSession, root: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive files as a stream: each file is read once, in any folder."""
    reader = (spark.readStream.schema(_READ_SCHEMA)
              .options(**_READ_OPTIONS))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.csv(root)
    return _typed(raw)


def with_folder_number(trades: DataFrame) -> DataFrame:
    """Decoded trades with ``day``, the ``folder_number`` of the folder that each belongs to."""
    at = epoch_ms_to_time(F.col("trade_time_ms"))
    number = F.year(at) * 10_000 + F.month(at) * 100 + F.dayofmonth(at)
    return trades.withColumn("day", F.coalesce(number, F.lit(0)))


def folder_date():
    return F.make_date("year", "month", "day")


def day_lines(archive: DataFrame, day: dt.date) -> DataFrame:
    """Lines of one UTC day's folder only (pruned by the partition filter)."""
    return archive.where((F.col("year") == day.year)
                         & (F.col("month") == day.month)
                         & (F.col("day") == day.day))


def lines_since(archive: DataFrame, start: dt.date) -> DataFrame:
    """Lines of the day folders from ``start`` on."""
    return archive.where(folder_date() >= F.lit(start))


def lines_after(archive: DataFrame, cursor: int | None) -> DataFrame:
    """Lines of files stamped strictly after ``cursor`` (all if None)."""
    if cursor is None:
        return archive
    return archive.where(F.col("stamp") > F.lit(int(cursor)))


def next_cursor(folders: DataFrame, cursor: int | None = None) -> int | None:
    """Largest stamp among the folders read, the cursor for the next run."""
    top = folders.agg(F.max("stamp").alias("stamp")).first()["stamp"]
    return cursor if top is None else int(top)

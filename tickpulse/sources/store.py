"""Keyed tables kept as immutable Parquet folders.

Rows lie in slices: one folder for each month, within each grain where the table
has grains.  A write lands the slices it changes in new folders and then logs one
entry naming all folders of the table.  Readers open the folders of the newest
entry, so they see the old table or the new one, never a mix, and a write never
overwrites a path it reads.  One writer per table is assumed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tickpulse.schemas import RECENT_POST, ROLLUP_KEY, STORED_CANDLE, TREND

_LOG = T.StructType([
    T.StructField("slices", T.ArrayType(T.StringType())),
    # Folders that list the input files folded into the table.
    T.StructField("inputs", T.ArrayType(T.StringType())),
])
_INPUT = T.StructType([T.StructField("file", T.StringType())])
#: Input lists are joined into one when there are so many.
INPUT_LISTS = 16


def read_if_there(spark: SparkSession, schema: T.StructType, *paths: str) -> DataFrame | None:
    """The Parquet rows under ``paths``, or None if they do not exist yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _plain(value, kind: T.DataType):
    """``value`` with each struct, given as a tuple in field order, as a dict."""
    if value is None:
        return None
    if isinstance(kind, T.StructType):
        return {field.name: _plain(part, field.dataType) for field, part in zip(kind, value)}
    return [_plain(item, kind.elementType) for item in value] if isinstance(kind, T.ArrayType) else value


class NewestEntry:
    """A log of which only the newest entry counts.

    Every entry is a small file under its number, so finding the newest one lists
    names and opens one file, however long the log has grown.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def read(self):
        """``(number, entry)`` of the newest entry, or None."""
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", True)
                 .option("pathGlobFilter", "*.parquet"))
        try:
            newest = files.load(self.path).agg(F.max("path")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if newest is None:
            return None
        return int(newest.split("/")[-2].partition("=")[2]), self.spark.read.schema(self.schema).parquet(newest).first()

    def at(self, number: int):
        """The entry with this number."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/entry={number:012d}").first()

    def add(self, number: int, *entry) -> None:
        # Rows made in Python would start a Python worker, which takes longer than the write.
        text = F.lit(json.dumps(_plain(entry, self.schema)))
        # Appending also works where an earlier try left an empty folder.
        (self.spark.range(0, 1, 1, 1).select(F.from_json(text, self.schema).alias("entry")).select("entry.*")
         .write.mode("append").parquet(f"{self.path}/entry={number:012d}"))


class KeyedTable:
    """A table with a primary key, of which a write replaces only the slices it touches.

    ``partition_by`` lays slices out by column (for example the grain) before
    the month of ``time``; all these columns belong to the key.  Rows are sorted
    by symbol and newest time within each file.
    """

    def __init__(self, spark: SparkSession, root: str, key, schema: T.StructType,
                 partition_by=(), time="recorded_time"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.schema = schema
        self.partition_by = list(partition_by)
        self.time = time
        self.log = NewestEntry(spark, f"{self.root}/_versions", _LOG)

    def current(self):
        """Latest logged ``(version, slices, inputs)``, or None if empty."""
        newest = self.log.read()
        return None if newest is None else (newest[0], newest[1]["slices"], newest[1]["inputs"])

    def inputs(self) -> DataFrame:
        """``file``: the input files that upserts have folded into the table."""
        head = self.current()
        return self._listed_inputs(head[2] if head else [])

    def _listed_inputs(self, lists) -> DataFrame:
        return (self.spark.read.schema(_INPUT).parquet(*(f"{self.root}/_inputs/{name}" for name in lists)) if lists
                else self.spark.createDataFrame([], _INPUT))

    def _open(self, slices) -> DataFrame:
        if not slices:
            return self.spark.createDataFrame([], self.schema)
        df = (self.spark.read.schema(self.schema).option("basePath", self.root)
              .parquet(*(f"{self.root}/{name}" for name in slices)))
        return df.select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        head = self.current()
        return self._open(head and head[1])

    def changes_since(self, version: int) -> tuple[int, DataFrame, DataFrame]:
        """The newest version, the rows of slices it no longer has and the rows of slices new in it.

        A rewritten slice counts as both, so rows that did not change appear on both
        sides.  ``version`` 0 is the empty table.
        """
        head = self.current()
        if head is None:
            return 0, self._open([]), self._open([])
        before, now = set(self.log.at(version)["slices"] if version else []), set(head[1])
        return head[0], self._open(sorted(before - now)), self._open(sorted(now - before))

    def _land(self, rows: DataFrame) -> list[str]:
        """Write rows to a new folder; returns the slices in it, as paths below the root."""
        # A write that died before its log row left a folder that nobody reads.
        folder = f"{self.root}/write=w{uuid.uuid4().hex}"
        columns = [*self.partition_by, "month"]
        (rows.select(*self.schema.fieldNames(), F.date_format(self.time, "yyyyMM").alias("month"))
         .hint("rebalance", *map(F.col, columns))  # few files for each slice, large slices in several tasks
         .sortWithinPartitions(*columns, "symbol", F.desc(self.time))
         .write.partitionBy(*columns).parquet(folder))
        below = F.regexp_extract("_metadata.file_path", "(write=w.*)/", 1)
        return [row[0] for row in self.spark.read.schema(self.schema).parquet(folder).select(below).distinct().collect()]

    def _log(self, head, slices, inputs=()) -> int:
        version = 1 if head is None else head[0] + 1
        self.log.add(version, sorted(slices), list(inputs))
        return version

    def replace(self, rows: DataFrame) -> int:
        """Write ``rows`` as the whole new table; returns its version."""
        head = self.current()
        return self._log(head, self._land(rows))

    def _with_inputs(self, lists: list[str], files: DataFrame) -> list[str]:
        """The input lists after ``files`` were folded in too."""
        if len(lists) >= INPUT_LISTS:
            lists, files = [], self._listed_inputs(lists).unionByName(files)
        name = uuid.uuid4().hex
        files.select("file").write.parquet(f"{self.root}/_inputs/{name}")
        return [*lists, name]

    def upsert(self, rows: DataFrame, merge=None, files: DataFrame | None = None, remove: str | None = None) -> int:
        """Replace rows sharing a key with ``rows``, one for each key, and add the others.

        Stored rows without a new counterpart stay.  With ``merge``, stored and
        new rows are folded by it instead.  Repeating the same upsert gives the
        same table if ``merge`` does not add up.  Only slices that ``rows`` fall
        into are read and written again.  ``files`` (column ``file``) are the input
        files that ``rows`` come from; the table lists them from the same moment on.
        Of ``rows`` that meet the condition ``remove``, only the key counts: its
        stored row goes.
        """
        head = self.current()
        slice_of = lambda path: path.partition("/")[2]
        landed = self._land(rows)
        touched = set(map(slice_of, landed))
        stored = head[1] if head else []
        kept = [path for path in stored if slice_of(path) not in touched]
        changed = [path for path in stored if slice_of(path) in touched]
        if changed or remove:
            old, new = self._open(changed), self._open(landed)
            both = (merge(old.unionByName(new)) if merge else
                    old.join(new.select(*self.key), self.key, "left_anti").unionByName(new))
            landed = self._land(both.where(~F.coalesce(F.expr(remove), F.lit(False))) if remove else both)
        inputs = list(head[2] or []) if head else []
        return self._log(head, kept + landed, inputs if files is None else self._with_inputs(inputs, files))


def create_tables(spark: SparkSession, root: str) -> dict[str, KeyedTable]:
    """The keyed tables of the application under ``root``.

    Candles and trends are keyed by (symbol, frequency, recorded_time) and
    laid out by grain and month; recent posts are keyed by (symbol, recorded_time).
    Every file is sorted by symbol and newest time first.
    """
    root = root.rstrip("/")
    return {
        "candles": KeyedTable(spark, f"{root}/candles", ROLLUP_KEY, STORED_CANDLE,
                              partition_by=("frequency",)),
        "trends": KeyedTable(spark, f"{root}/trends", ROLLUP_KEY, TREND,
                             partition_by=("frequency",)),
        "trend_history": KeyedTable(spark, f"{root}/trend_history", ROLLUP_KEY, TREND,
                                    partition_by=("frequency",)),
        "recent_posts": KeyedTable(spark, f"{root}/recent_posts",
                                   ("symbol", "recorded_time"), RECENT_POST),
    }

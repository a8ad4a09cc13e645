"""Reading the raw landing tables.

A report takes its inputs as a mapping from table name to DataFrame.  Callers
can pass that mapping directly (for example stand-in tables built in a test),
or a folder path, in which case each table is read lazily from
``<folder>/<name>.parquet`` with its declared schema, never an inferred one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Union

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.sources.schema import LOAD_ORDER, SPECS


class RawTables(Mapping):
    """Lazily opened raw tables of one folder, one Parquet file or folder per table."""

    ending = "parquet"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        spec = SPECS.get(name)
        return f"{self.folder}/{spec and spec.feed or name}.{self.ending}"

    def read(self, name: str, paths: list[str]) -> DataFrame:
        """Rows of some of a table's files."""
        reader = self.spark.read
        if name in SPECS:
            reader = reader.schema(SPECS[name].schema)
        return reader.parquet(*paths)

    def files(self, name: str) -> DataFrame:
        """The table's files without their content: ``path`` and ``state``, which changes with the file."""
        listed = self.spark.read.format("binaryFile").load(self.path(name))
        return listed.select("path", F.concat_ws(" ", "path", "length", F.unix_micros("modificationTime")).alias("state"))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.read(name, [self.path(name)])
        return self._frames[name]

    def __iter__(self):
        return iter(LOAD_ORDER)

    def __len__(self) -> int:
        return len(LOAD_ORDER)


#: Comma-separated text: quotes inside a value are doubled, and a null is written as \N.
TEXT_FORMAT = {
    "header": True,
    "nullValue": "\\N",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class TextTables(RawTables):
    """Tables of one folder as text files with a header line, every value as the text received.

    A value may hold line breaks, so Spark reads a file in one task; keep single
    files to the size of a usual part.
    """

    ending = "csv"

    def read(self, name: str, paths: list[str]) -> DataFrame:
        columns = T.StructType([T.StructField(c, T.StringType()) for c in SPECS[name].column_names])
        return self.spark.read.schema(columns).options(**TEXT_FORMAT).csv(paths)


Source = Union[str, Mapping]


def tables_from(spark: SparkSession, source: Source) -> Mapping:
    """Return a table mapping for a folder path or pass a mapping through."""
    if isinstance(source, str):
        return RawTables(spark, source)
    return source


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table of a folder with its declared schema."""
    return RawTables(spark, folder)[name]


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or None if its folder does not exist yet."""
    try:
        return read()
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None

"""Readers for the landed documents and the two lookups.

All readers take a folder or path as an argument.  The landed-documents
table may be Parquet (one row per landed file, as a feed exports it) or a
folder of raw JSON match files; both come out in the same shape:
``path, received_at, bad_record, info, innings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_match_docs(spark: SparkSession, folder: str) -> DataFrame:
    """The landed-documents table ``match_docs`` of ``folder``, read with its declared schema."""
    return spark.read.schema(schemas.LANDED_DOCUMENTS).parquet(table_path(folder, "match_docs"))


def read_venues(spark: SparkSession, folder: str) -> DataFrame:
    """The city -> country lookup ``venue_map`` (``city, country``)."""
    return spark.read.parquet(table_path(folder, "venue_map")).select("city", "country")


def read_roster(spark: SparkSession, folder: str) -> DataFrame:
    """The roster of national sides (``team, position``)."""
    return spark.read.parquet(table_path(folder, "roster")).select("team", "position")


def read_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Upcoming matches (``fixture_id, team_a, team_b, date, city``)."""
    return spark.read.parquet(table_path(folder, "fixtures")).select("fixture_id", "team_a", "team_b", "date", "city")


def _decoded(uri: Column) -> Column:
    """A file's path from its URI, where a space is ``%20`` but a plus sign stands for itself."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _document_rows(reader, folder: str, pattern: str) -> DataFrame:
    """One row per raw JSON match file, from a batch or streaming ``reader``."""
    schema = T.StructType([*schemas.DOCUMENT.fields, T.StructField("bad_record", T.StringType())])
    raw = (
        reader.schema(schema)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "bad_record")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
        .json(folder)
    )
    return raw.select(
        _decoded(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        "bad_record",
        F.when(F.col("bad_record").isNull(), F.col("info")).alias("info"),
        F.when(F.col("bad_record").isNull(), F.col("innings")).alias("innings"),
    )


def read_document_files(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """Read a folder of raw JSON match files, one match per file.

    Each file becomes one row with its path and modification time as
    ``received_at``.  The schema is declared, never inferred.  A file that does
    not parse keeps its raw text in ``bad_record`` and has null ``info`` and
    ``innings``.  Only file names matching ``pattern`` are read, so partly
    written ``.json.part`` files are skipped; the folder is read recursively so
    drop sub-folders are picked up.
    """
    return _document_rows(spark.read, folder, pattern)


def stream_document_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.json",
    files_per_batch: int = 100_000,
    remembered: str = "3650d",
) -> DataFrame:
    """The rows of ``read_document_files`` as a stream of the files dropped into ``folder``, oldest first.

    Every file is read whole and once, also across restarts from a checkpoint.  A file
    must be complete when it gets its name (write it under another name, then
    rename it).  ``remembered`` is how far a file's modification time may lie before the
    newest one seen without being ignored; the stream keeps the names of files that recent in memory.
    Every batch rewrites the tables that it is folded into, so ``files_per_batch`` is large: a backlog takes few batches.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", int(files_per_batch)).option("maxFileAge", remembered)
    return _document_rows(reader, folder, pattern)


def read_venue_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a venue lookup stored as one JSON object ``{city: country, ...}``."""
    text = spark.read.text(path, wholetext=True)
    return text.select(
        F.explode(F.from_json("value", "map<string,string>")).alias("city", "country")
    )


def read_roster_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a roster stored as one JSON array of team names."""
    text = spark.read.text(path, wholetext=True)
    return text.select(
        F.posexplode(F.from_json("value", "array<string>")).alias("position", "team")
    ).select("team", (F.col("position") + 1).cast("int").alias("position"))

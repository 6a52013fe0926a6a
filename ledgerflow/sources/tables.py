"""Tables in a folder and the per-topic archive.

A folder of tables holds one ``<name>.parquet`` (a file or a folder of part
files) per table. The archive keeps one folder per topic; its files are Avro,
as the archive jobs have always written them, or Parquet, which scans
vectorized and prunes columns and row groups.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

# The Avro data source under its class name; the short name "avro" needs the
# separate spark-avro package, while the class itself ships with Spark.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

_FORMATS = {"avro": AVRO, "parquet": "parquet", "json": "json", "orc": "orc"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and ``path`` as one of its paths."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (any Hadoop file system) exists."""
    fs, hadoop_path = filesystem(spark, path)
    return fs.exists(hadoop_path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table: it exists and lists a file or folder that is not hidden."""
    fs, hadoop_path = filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return False
    return any(not status.getPath().getName().startswith(("_", "."))
               for status in fs.listStatus(hadoop_path))


def numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers of the folders ``<name>=<number>`` under ``path``."""
    fs, hadoop_path = filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [int(n.split("=")[1]) for n in names if n.startswith(f"{name}=")]


def newest_number(spark: SparkSession, path: str, name: str, before: int | None = None) -> int | None:
    """The greatest number (below ``before``) of the completely written folders ``<name>=<number>`` under ``path``.

    Only folder names are read, no data.
    """
    newest_first = sorted(numbers(spark, path, name), reverse=True)
    return next((n for n in newest_first if (before is None or n < before) and path_exists(spark, f"{path}/{name}={n}/_SUCCESS")), None)


def write_version(df: DataFrame, path: str) -> None:
    """Write ``df`` as the newest version of the table at ``path``; earlier versions stay for those still reading them."""
    df.write.parquet(f"{path}/version={time.time_ns()}")


def read_newest(spark: SparkSession, path: str, name: str = "version", before: int | None = None) -> DataFrame | None:
    """The newest ``<name>=<number>`` part of the table at ``path`` (below ``before``), or None."""
    newest = newest_number(spark, path, name, before)
    return None if newest is None else spark.read.parquet(f"{path}/{name}={newest}")


def _is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = filesystem(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int = 16 << 30) -> DataFrame:
    """Table ``name`` as a file stream: every file already there, then each new one.

    A micro-batch takes files of ``max_bytes_per_trigger`` together, or
    ``max_files_per_trigger`` of them where that is given.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if _is_directory(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(folder)


def read_archive(spark: SparkSession, root: str, topic: str, fmt: str = "avro") -> DataFrame:
    """All files of one topic's archive folder."""
    return spark.read.format(_FORMATS.get(fmt, fmt)).load(f"{root.rstrip('/')}/{topic}")


def write_archive(df: DataFrame, root: str, topic: str, fmt: str = "avro",
                  max_records: int | None = None, mode: str = "append") -> None:
    """Append (or overwrite) a batch of rows to one topic's archive folder.

    ``max_records`` caps the rows per file; files are otherwise as large as the
    task's rows, so small caps make many small files.
    """
    writer = df.write.mode(mode).format(_FORMATS.get(fmt, fmt))
    if max_records:
        writer = writer.option("maxRecordsPerFile", int(max_records))
    writer.save(f"{root.rstrip('/')}/{topic}")

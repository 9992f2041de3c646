"""Where jobs write: result datasets, snapshots and lineage cuts.

On a cluster the shared folder is the one the session names as its
checkpoint directory; jobs write their datasets below it so every executor
can reach them and a lost executor never loses a written table.  Only when
the session names none (a local session, as in tests) is a fresh local
folder created and registered as the checkpoint directory.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Where ``write_and_read`` put the tables that are still in use.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_dir(spark: SparkSession) -> str:
    """The folder that driver and executors share: the session's checkpoint directory.

    A purely local session without one gets a new local folder.  Any other
    session must name one in ``spark.checkpoint.dir``: each machine would
    otherwise write to its own disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that the driver and all executors share; "
            "results cannot be written to machine-local folders on a cluster"
        )
    local = tempfile.mkdtemp(prefix="surveyspark-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, below the shared directory."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_and_read(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared directory and read back.

    Cuts the lineage: a lost executor costs a read of the written files, not
    the work behind them.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    _WRITTEN[back] = path
    return back


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself, on any file system Spark knows."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def is_written(table: DataFrame) -> bool:
    """Whether the files of a table that ``write_and_read`` returned are still there."""
    spark, path = table.sparkSession, _WRITTEN.get(table)
    if path is None:
        return False
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``write_and_read`` wrote, once nothing reads them any more."""
    for table in tables:
        delete_folder(table.sparkSession, _WRITTEN.pop(table))


def folder_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, files and time of change of a table's folder; another state means other data."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    content = system.getContentSummary(place)
    return (content.getLength(), content.getFileCount(),
            system.getFileStatus(place).getModificationTime())


def has_rows(spark: SparkSession, path: str) -> bool:
    """Whether a dataset written by survey exists and has a survey's folder."""
    folders = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/survey_id=*")
    found = folders.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folders)
    return found is not None and len(found) > 0


def replace_surveys(df: DataFrame, path: str, surveys: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` by survey; of ``surveys`` no earlier row stays, also where ``df`` has none.

    Other surveys' files are not touched.
    """
    spark = df.sparkSession
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    earlier = {}
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        # File paths are encoded as in a URI.
        folder = F.url_decode(F.regexp_replace(F.regexp_replace("_metadata.file_path", "/[^/]*$", ""), "[+]", "%2B"))
        old = spark.read.schema("survey_id string").format(fmt).load(path).select(
            "survey_id", folder.alias("folder")).distinct()
        earlier = dict(old.filter(F.col("survey_id").isin(surveys)).collect())  # a row a survey
    write_partitioned(df, path, fmt=fmt)
    written = {r[0] for r in df.select("survey_id").distinct().collect()} if earlier else set()
    for survey in earlier.keys() - written:
        df.limit(0).drop("survey_id").write.mode("overwrite").format(fmt).save(earlier[survey])


def write_partitioned(df: DataFrame, path: str, partition_by: str = "survey_id",
                      fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df`` (dynamic overwrite), so
    re-running one survey replaces that survey's files and nothing else."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .format(fmt)
        .save(path)
    )

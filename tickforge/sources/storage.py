"""Working folders and file-system helpers.

Jobs that store tables or stream checkpoints put them under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException


def workspace_root(spark: SparkSession) -> str:
    """The shared working folder of this session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        # Core settings cannot change at run time; the context's checkpoint folder can.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickforge-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of job ``name`` (not created yet)."""
    return f"{workspace_root(spark)}/tickforge/{name}/{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back: a fixed copy that survives lost executors."""
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created earlier in the same run (staging data)."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def table_exists(spark: SparkSession, location: str) -> bool:
    """True when ``location`` holds a readable Parquet table (possibly with no rows)."""
    if not path_exists(spark, location):
        return False
    if path_exists(spark, location.rstrip("/") + "/_SUCCESS"):
        return True
    try:
        spark.read.parquet(location).schema
    except AnalysisException:
        return False
    return True


def single_file_glob(path: str) -> str:
    """A glob that matches exactly one file, for file-stream sources that need a pattern."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below ``path``."""
    fs, hpath = _fs(spark, path)
    return fs.getContentSummary(hpath).getLength()


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the Parquet files right in a folder, in order (none when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = (st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile())
    return sorted(name for name in names if name.endswith(".parquet") and name[0] not in "._")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    fs, from_path = _fs(spark, source)
    jvm = spark.sparkContext._jvm
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, from_path, fs, jvm.org.apache.hadoop.fs.Path(target), False, fs.getConf())


def put_in_place(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file; an older version of it at ``target`` is replaced in the same step."""
    fs, to_path = _fs(spark, target)
    fs.mkdirs(to_path.getParent())
    jvm = spark.sparkContext._jvm
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    files.rename(jvm.org.apache.hadoop.fs.Path(source), to_path, options)


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None when there is none."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small text file, such as a marker or a parameter record."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()

"""Session helpers: shared folders and a local session for tools and tests."""

from __future__ import annotations

import datetime as _dt
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether the path is an existing folder."""
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    p, fs = _jvm_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)).decode()
    finally:
        stream.close()


def write_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file, whole and in one step, unless it exists: of several writers one succeeds."""
    jvm = spark.sparkContext._jvm
    target, fs = _jvm_path(spark, path)
    fs.mkdirs(target.getParent())
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if fs.getScheme() == "file":
            local = [jvm.java.io.File(p.toUri().getPath()).toPath() for p in (target, draft)]
            jvm.java.nio.file.Files.createLink(*local)
            fs.delete(draft, False)
        else:
            target = fs.makeQualified(target)
            context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
            keep = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
            context.rename(fs.makeQualified(draft), target, keep)
    except Py4JJavaError as e:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" in str(e.java_exception):
            return False
        raise
    return True


def data_files(spark: SparkSession, path: str) -> tuple[int, int]:
    """How many Parquet files a file or folder holds, and their bytes."""
    p, fs = _jvm_path(spark, path)
    count = size = 0
    files = fs.listFiles(p, True)
    while files.hasNext():
        f = files.next()
        if f.getPath().getName().endswith(".parquet"):
            count, size = count + 1, size + f.getLen()
    return count, size


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    It is ``spark.checkpoint.dir`` when the cluster names one. Only where it is unset (as in
    local runs and tests) does a folder under the SQL warehouse stand in. The checkpoint
    folder of the context is registered there too if none is set, so ``checkpoint()`` works.
    """
    folder = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_vaultweave"
    folder = folder.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder + "/checkpoints")
    return folder


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job run, under the shared folder; never reused."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "vaultweave") -> SparkSession:
    """A local session tuned like the cluster one: AQE on, UI off, UTC wall clock."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )

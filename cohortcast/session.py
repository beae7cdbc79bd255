"""Session and shared-storage helpers.

Jobs that write tables, checkpoints or models need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; we read
it from the session and only fall back to a fresh local folder when it is unset
(local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "cohortcast",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library assumes."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_CHOSEN: dict[int, str] = {}


def use_shared_dir(spark: SparkSession, path: str) -> str:
    """Direct this session's checkpoints and written tables to ``path``."""
    spark.sparkContext.setCheckpointDir(path)
    _CHOSEN[id(spark.sparkContext)] = path.rstrip("/")
    return _CHOSEN[id(spark.sparkContext)]


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    A folder chosen with ``use_shared_dir`` wins; otherwise ``spark.checkpoint.dir``
    (or the context's checkpoint folder). When neither is set, as in local tests,
    a fresh temporary folder is created and registered as the checkpoint folder.
    """
    chosen = _CHOSEN.get(id(spark.sparkContext))
    if chosen:
        return chosen
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        return use_shared_dir(spark, tempfile.mkdtemp(prefix="cohortcast-"))
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/cohortcast/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used before operators that read their input several times, so the upstream
    plan (often a shuffle of raw rows) runs once; reliable checkpoints survive
    executor loss.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names an existing folder; a pattern names none."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or pointer file through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small marker or pointer file; None when it does not exist."""
    if not path_exists(spark, path):
        return None
    return "\n".join(r.value for r in spark.read.text(path).collect())


def ship_by_value(module) -> None:
    """Pickle the functions of ``module`` by value when Spark sends them to workers.

    Grouped pandas functions then run on executors without the package being
    installed there; they may only use NumPy, pandas and their own module's values.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of every file under ``paths``: name, size and modification time.

    Changes to the inputs change the digest, so derived snapshots keyed by it are
    rebuilt instead of reused.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            parts.append(f"{path}:missing")
            continue
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:20]


def reuse_or_build(spark: SparkSession, name: str, key: str, build) -> DataFrame:
    """Read the snapshot ``name``/``key`` from the shared folder, building it first if absent.

    The snapshot is written to a fresh folder and published by a pointer file, so
    a half-written snapshot is never read.
    """
    base = f"{shared_dir(spark)}/cohortcast/snapshots/{name}/{key}"
    pointer = f"{base}/COMPLETE"
    if not path_exists(spark, pointer):
        target = f"{base}/{uuid.uuid4().hex}"
        build().write.parquet(target)
        write_text(spark, pointer, target)
    return spark.read.parquet(read_text(spark, pointer).strip())

"""Where jobs keep their output, and how they publish it safely.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session, never a machine-local temporary folder).  Tables that
must change atomically are stored as versions: each write goes to a fresh
attempt folder and becomes visible only when a small commit file naming it is
created, so a reader never sees a half-written version and a rerun after a
crash never mixes with the leftovers of the failed attempt.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared output folder of this session (``spark.checkpoint.dir``).

    The Spark context's checkpoint folder is set to a subfolder when it is
    unset, so ``DataFrame.checkpoint()`` writes to the same shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = posixpath.dirname(current.rstrip("/"))
        else:
            root = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "petrolens-work")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(posixpath.join(root, "rdd-checkpoints"))
    return root.rstrip("/")


RUN_CONF = "petrolens.run"


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Output folder of a job.

    ``source`` (the input folder) keeps the state of runs over different
    inputs apart, and the library version keeps state written by an older
    release from being resumed.  A session may set ``petrolens.run`` to give
    a run its own namespace (for example a fresh benchmark run).
    """
    from petrolens import __version__

    parts = [work_root(spark), "petrolens"]
    run = spark.conf.get(RUN_CONF, None)
    if run:
        parts.append(f"run-{run}")
    parts.append(job)
    if source is not None:
        ident = f"{__version__}|{source.rstrip('/')}"
        parts.append(hashlib.sha1(ident.encode("utf-8")).hexdigest()[:12])
    return posixpath.join(*parts)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted entry names of a folder (empty when it does not exist)."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def write_text_file(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Create a small text file whole or not at all; with ``overwrite=False`` an existing file raises.

    The text goes to a file with a name of its own, which then takes the final
    name.  A stop in between leaves only the former, whose name starts with a dot.
    """
    folder, name = posixpath.split(path)
    draft = posixpath.join(folder, f".{name}-{uuid.uuid4().hex}")
    fs, hpath, jvm = _fs(spark, draft)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    _rename(spark, draft, path, overwrite)


def _rename(spark: SparkSession, source: str, target: str, overwrite: bool) -> None:
    fs, hpath, jvm = _fs(spark, source)
    how = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(how, 1)
    options[0] = how.OVERWRITE if overwrite else how.NONE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(hpath, jvm.org.apache.hadoop.fs.Path(target), options)


def remove_own(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling run made itself."""
    fs, hpath, _ = _fs(spark, folder)
    fs.delete(hpath, True)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Contents of a small text file."""
    fs, hpath, jvm = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


class VersionedTable:
    """A Parquet table published in numbered versions.

    ``write`` stores a DataFrame under a fresh attempt folder and then creates
    ``_commits/<version>``; the version exists only once that file does.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commit_dir(self) -> str:
        return posixpath.join(self.path, "_commits")

    def versions(self) -> list[int]:
        return sorted(int(n) for n in list_names(self.spark, self._commit_dir()) if n.isdigit())

    def latest(self) -> int | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def location(self, version: int) -> str:
        marker = posixpath.join(self._commit_dir(), str(version))
        return read_text_file(self.spark, marker).strip()

    def read(self, version: int | None = None) -> DataFrame:
        if version is None:
            version = self.latest()
        if version is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        return self.spark.read.parquet(self.location(version))

    def write(self, df: DataFrame, version: int | None = None, partition_by=None) -> int:
        """Write ``df`` as ``version`` (default: latest + 1) and commit it."""
        if version is None:
            latest = self.latest()
            version = 0 if latest is None else latest + 1
        attempt = posixpath.join(self.path, "_data", f"{version}-{uuid.uuid4().hex}")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(attempt)
        write_text_file(self.spark, posixpath.join(self._commit_dir(), str(version)), attempt)
        return version

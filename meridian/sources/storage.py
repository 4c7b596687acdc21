"""Small helpers over the Hadoop file system that Spark itself writes to.

Jobs that resume after a stop keep numbered, committed versions of their state.
A version counts only once its ``_SUCCESS`` markers exist, so a run stopped in
the middle of a write is simply ignored on restart.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def committed(spark: SparkSession, *table_paths: str) -> bool:
    """True when every table path carries Spark's ``_SUCCESS`` marker."""
    return all(exists(spark, f"{p.rstrip('/')}/_SUCCESS") for p in table_paths)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a manifest or marker) atomically enough for a
    marker: create, write, close."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def version_name(n: int) -> str:
    return f"v={n:08d}"


def latest_version(spark: SparkSession, root: str, *tables: str, at_most: int | None = None) -> int | None:
    """Highest committed version number under ``root`` (up to ``at_most``) whose
    tables all committed."""
    best = None
    for name in list_children(spark, root):
        if not name.startswith("v="):
            continue
        n = int(name[2:])
        if at_most is not None and n > at_most:
            continue
        if committed(spark, *[f"{root}/{name}/{t}" for t in tables]) and (best is None or n > best):
            best = n
    return best


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short key for the current contents of ``path``: names, sizes and
    modification times of the files under it.  Stored results derived from an
    input are kept under this key, so a changed input is never served stale."""
    import hashlib
    fs, jpath = _fs_and_path(spark, path)
    h = hashlib.sha1(str(fs.makeQualified(jpath).toString()).encode())
    it = fs.listFiles(jpath, True)
    entries = []
    while it.hasNext():
        st = it.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    for e in sorted(entries):
        h.update(e.encode())
    return h.hexdigest()[:16]

"""Session helpers: a tuned SparkSession for command-line runs and tests, and shared
scratch folders for jobs that write intermediate files."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording the Python call site of every expression takes longer than planning them.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Archive contents travel to Python workers in Arrow batches; cap them by bytes too.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
}


def get_session(master: str | None = None, app_name: str = "paylens", **conf: str) -> SparkSession:
    """Build or reuse a session with adaptive execution and UTC time.

    ``conf`` entries override the defaults; keys use underscores for dots
    (``spark_sql_shuffle_partitions="8"``) or may be passed through ``**{"a.b": v}``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    for key, value in conf.items():
        settings[key.replace("_", ".") if "." not in key else key] = str(value)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When a local session names none, a folder under the system temp directory is created
    and registered as the checkpoint folder. On a cluster that would be a different disk
    for every executor, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        import tempfile

        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="paylens-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder.

    The folder is not created; writers create it. Every call returns a new path, so
    concurrent or repeated runs never share scratch space.
    """
    return f"{checkpoint_root(spark)}/paylens/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``paylens`` importable in Python workers, once per application.

    Operators that run Python on executors (``mapInArrow``, pandas UDFs, stateful
    streaming functions) call this before building their plan. The package is zipped in
    memory, written under the shared checkpoint folder and added with
    ``SparkContext.addPyFile``, which distributes it to every executor, including ones
    started later.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, names in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    from paylens.sources import files

    target = f"{work_dir(spark, 'pyfiles')}/paylens.zip"
    try:
        fs, path = files.filesystem(target)
        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        files.write_bytes(fs, path, buf.getvalue())
    except (OSError, ValueError):
        # The shared folder is not writable from Python on this driver: ship a file of
        # the driver's own, which Spark serves to the executors itself.
        import tempfile

        handle, target = tempfile.mkstemp(prefix="paylens-", suffix=".zip")
        with os.fdopen(handle, "wb") as out:
            out.write(buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(key)

"""A store of tables that readers see change all at once.

Every table version is a folder that never changes once written. One small
file, the pointer, names the current folder of each table. A load writes fresh
folders and then replaces the pointer in a single rename: until then readers
see all earlier tables, afterwards all new ones. Folders of a load that stopped
midway are named by no pointer, so a repeated load starts from the same state.
Folders of earlier versions stay, for readers that still use them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

POINTER = "_current.json"


@dataclass
class Snapshot:
    """The folder of each table, and the names of the deliveries they hold."""
    tables: dict[str, str] = field(default_factory=dict)
    deliveries: list[str] = field(default_factory=list)


def _file_system(spark: SparkSession, path: str):
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, hadoop_path, hadoop_path.getFileSystem(conf)


def read_snapshot(spark: SparkSession, store: str) -> Snapshot:
    """The current tables of ``store``; none for a new store."""
    jvm, _, path, fs = _file_system(spark, f"{store}/{POINTER}")
    if not fs.exists(path):
        return Snapshot()
    stream = fs.open(path)
    try:
        return Snapshot(**json.loads(bytes(stream.readAllBytes()).decode()))
    finally:
        stream.close()


def publish_snapshot(spark: SparkSession, store: str, snapshot: Snapshot) -> None:
    """Make ``snapshot`` what readers of ``store`` see, in one step."""
    jvm, conf, path, fs = _file_system(spark, f"{store}/{POINTER}")
    fresh = jvm.org.apache.hadoop.fs.Path(f"{store}/.{POINTER}-{uuid.uuid4().hex}")
    stream = fs.create(fresh)
    try:
        stream.write(bytearray(json.dumps(asdict(snapshot)).encode()))
    finally:
        stream.close()
    rename = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(
        fs.makeQualified(fresh), fs.makeQualified(path), rename)


def fresh_folder(store: str, table: str) -> str:
    return f"{store}/{table}/{uuid.uuid4().hex[:16]}"

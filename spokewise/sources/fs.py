"""Listing the partitioned dataset through Hadoop's FileSystem.

Listing directories answers which days and hours are stored without opening any data
file. It goes through the JVM gateway of a classic Spark session. Nothing here
deletes: partitions that a load leaves without rows are moved to a hidden folder.
"""

import datetime as dt
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from spokewise.schema import PARTITION_DATE, PARTITION_HOUR

REPLACED = "_replaced"
_PARTITION = re.compile(rf"{PARTITION_DATE}=([0-9-]+)/{PARTITION_HOUR}=([0-9]+)(?=[,}}])")


def _path(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _path(spark, path)
    return bool(fs.exists(jpath))


def folder_names(spark: SparkSession, pattern: str) -> list:
    """Last path component of every directory matching a glob."""
    jpath, fs = _path(spark, pattern)
    statuses = fs.globStatus(jpath)
    if statuses is None:
        return []
    return [st.getPath().getName() for st in statuses if st.isDirectory()]


def stored_days(spark: SparkSession, root: str) -> list:
    """Days that have a folder under ``root``, sorted; a cleared day has none."""
    return stored_days_by(spark, root, PARTITION_DATE)


def stored_days_by(spark: SparkSession, root: str, column: str) -> list:
    """Days that have a ``column=YYYY-MM-DD`` directory under ``root``, sorted."""
    days = re.findall(rf"/{column}=([0-9-]+)(?=[,}}])", matching_paths(spark, f"{root}/{column}=*"))
    return sorted(dt.date.fromisoformat(d) for d in days)


def stored_hours(spark: SparkSession, root: str, days, chunk: int = 500) -> list:
    """(day, hour) partitions of the given days, sorted; other days' folders are not listed."""
    days = sorted(set(days))
    found = set()
    for i in range(0, len(days), chunk):
        names = ",".join(d.isoformat() for d in days[i : i + chunk])
        names = f"{{{names}}}" if "," in names else names
        text = matching_paths(spark, f"{root}/{PARTITION_DATE}={names}/{PARTITION_HOUR}=*")
        found.update((dt.date.fromisoformat(d), int(h)) for d, h in _PARTITION.findall(text))
    return sorted(found)


def matching_paths(spark: SparkSession, pattern: str) -> str:
    """All paths matching a glob as one text, which crosses the gateway in one call."""
    jpath, fs = _path(spark, pattern)
    statuses = fs.globStatus(jpath)
    if statuses is None:
        return ""
    return spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(
        spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )


def set_aside(spark: SparkSession, root: str, folder: str, label: str) -> None:
    """Move the partition ``folder`` of ``root`` below its hidden folder ``_replaced/label``."""
    source, fs = _path(spark, f"{root}/{folder}")
    target, _ = _path(spark, f"{root}/{REPLACED}/{label}/{folder}")
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not set aside {source.toString()}")


def swap_in(spark: SparkSession, root: str, folder: str, staged: str, label: str) -> None:
    """Let ``folder`` of ``root/staged`` take the place of the same folder of ``root``.

    The old one goes below ``_replaced/label``. An empty folder there says that there was none, so
    a repeated call never sets aside what an earlier one has put in place.
    """
    aside, fs = _path(spark, f"{root}/{REPLACED}/{label}/{folder}")
    place, _ = _path(spark, f"{root}/{folder}")
    source, _ = _path(spark, f"{root}/{staged}/{folder}")
    if not fs.exists(aside):
        if fs.exists(place):
            set_aside(spark, root, folder, label)
        else:
            fs.mkdirs(aside)
    if fs.exists(source):
        fs.mkdirs(place.getParent())
        if not fs.rename(source, place):
            raise OSError(f"could not put {source.toString()} in place")


def stored_bytes(spark: SparkSession, root: str, days) -> int:
    """Size of all files of the given days, which must exist."""

    def size(day) -> int:
        jpath, fs = _path(spark, f"{root}/{PARTITION_DATE}={day.isoformat()}")
        return fs.getContentSummary(jpath).getLength()

    with ThreadPoolExecutor(max_workers=16) as pool:
        return sum(pool.map(size, days))


def move_partitions(spark: SparkSession, staged: str, root: str) -> None:
    """Move the data files of a partitioned folder into the same partitions of ``root``.

    A day or hour that ``root`` lacks moves as one folder, so the number of moves need not grow
    with that of files. Names are unique, so a move that was stopped is completed by calling this
    again. Both folders must be on one file system.
    """

    def move(name: str) -> None:
        source, fs = _path(spark, f"{staged}/{name}")
        target, _ = _path(spark, f"{root}/{name}")
        if not fs.exists(target):
            fs.mkdirs(target.getParent())
            if not fs.rename(source, target):
                raise OSError(f"could not move {source.toString()} to {target.toString()}")
        elif fs.getFileStatus(source).isDirectory():
            for status in fs.listStatus(source):
                move(f"{name}/{status.getPath().getName()}")

    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(move, folder_names(spark, f"{staged}/{PARTITION_DATE}=*")))


def mkdirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents if missing."""
    jpath, fs = _path(spark, path)
    fs.mkdirs(jpath)


def partition_file_counts(spark: SparkSession, root: str, first=None, last=None) -> list:
    """(day, hour, number of visible data files) of every partition, within the days given.

    The listing is Spark's own file index, which skips hidden and staging folders and
    lists many directories in parallel on the cluster; paths come back in one call.
    """
    from spokewise.sources.dataset import read_partitioned

    counts = {}
    for path in read_partitioned(spark, root, first, last).inputFiles():
        day_dir, hour_dir = path.rsplit("/", 3)[-3:-1]
        if not (day_dir.startswith(f"{PARTITION_DATE}=") and hour_dir.startswith(f"{PARTITION_HOUR}=")):
            continue
        key = (dt.date.fromisoformat(day_dir.split("=", 1)[1]), int(hour_dir.split("=", 1)[1]))
        counts[key] = counts.get(key, 0) + 1
    return sorted((d, h, n) for (d, h), n in counts.items())

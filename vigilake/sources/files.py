"""Directory and small-file operations for any Hadoop-compatible file system."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from vigilake.session import WRITE_SETTINGS, preferring

# Directories created by this process. Nothing outside them is ever deleted.
_made_here: set[str] = set()

# The same for numbered directories created by its streams: path prefix -> callbacks returning the owned ranges.
_numbered_here: dict[str, list[Callable[[], range]]] = {}

# Supported storage formats and the options each needs for a lossless round trip.
FORMATS: dict[str, dict[str, str]] = {
    "parquet": {},
    "orc": {},
    "json": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
        "mode": "FAILFAST",
        # Unlike Parquet and ORC, JSON is uncompressed by default. Use gzip for broad tool support.
        "compression": "gzip",
        "zlib.compress.level": "THREE",
    },
}


def write_files(
    rows: DataFrame,
    path: str,
    split_by: str | None = None,
    storage_format: str = "parquet",
) -> None:
    """Write `rows` to a new directory, optionally partitioned by the `split_by` column. Fail if it already exists."""
    with preferring(rows.sparkSession, WRITE_SETTINGS):
        rows.write.options(**FORMATS[storage_format]).save(
            path, storage_format, partitionBy=split_by
        )


class Folder:
    """A directory on HDFS, an object store or local disk. `name` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str):
        return self._new_path(self / name)

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._locate(name))

    def is_empty(self, name: str) -> bool:
        """Return whether the directory is missing or empty."""
        return (
            not self.exists(name)
            or len(self._system.listStatus(self._locate(name))) == 0
        )

    def subfolders(self, name: str) -> list[str]:
        entries = self._system.listStatus(self._locate(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def files(self, name: str) -> list[str]:
        """List a directory's file names, non-recursively. Return an empty list if it does not exist."""
        entries = (
            self._system.listStatus(self._locate(name)) if self.exists(name) else ()
        )
        return sorted(entry.getPath().getName() for entry in entries if entry.isFile())

    def size(self, name: str) -> int:
        return self._system.getContentSummary(self._locate(name)).getLength()

    def partitions(self, name: str, column: str) -> list[str]:
        """List the partition values of `column` in the directory `name`."""
        return [
            folder.partition("=")[2]
            for folder in self.subfolders(name)
            if folder.startswith(f"{column}=")
        ]

    def ensure(self, name: str) -> None:
        self._system.mkdirs(self._locate(name))

    def fresh_name(self, prefix: str) -> str:
        """Generate a unique directory name and register it as owned by this process."""
        name = f"{prefix}{uuid4().hex}"
        _made_here.add(self / name)
        return name

    def reserve_numbered(self, prefix: str, get_range: Callable[[], range]) -> None:
        """Register a stream in this process as the sole writer of a range of `<prefix><number>` directories."""
        _numbered_here.setdefault(self / prefix, []).append(get_range)

    def own_numbers(self, prefix: str) -> list[range]:
        return [get_range() for get_range in _numbered_here.get(self / prefix, ())]

    def own_names(self) -> list[str]:
        """List the relative paths that `fresh_name` has registered under this directory."""
        return [
            path.removeprefix(self / "")
            for path in tuple(_made_here)
            if path.startswith(self / "")
        ]

    def is_own(self, name: str) -> bool:
        """Return whether `name` is, or is inside, a directory created by this process."""
        parts = (self / name).split("/")
        if ".." in parts:
            return False
        prefix = name.rstrip("0123456789")
        if prefix != name and any(
            int(name.removeprefix(prefix)) in id_range
            for id_range in self.own_numbers(prefix)
        ):
            return True
        return any(
            "/".join(parts[: depth + 1]) in _made_here for depth in range(len(parts))
        )

    def delete_own(self, name: str, at_exit: bool = False) -> None:
        """Delete a directory now or at application exit. Raise PermissionError if this process does not own it."""
        if not self.is_own(name):
            raise PermissionError(f"{self / name} was not made by this process")
        if at_exit:
            self._system.deleteOnExit(self._locate(name))
        elif not self._system.delete(self._locate(name), True) and self.exists(name):
            raise OSError(f"could not delete {self / name}")

    @property
    def scheme(self) -> str:
        return self._system.getUri().getScheme()

    @property
    def moves_atomically(self) -> bool:
        """Whether directory renames are atomic. Object stores copy each file instead."""
        return self.scheme in ("file", "hdfs")

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Fail if the destination already exists."""
        if self.exists(new_name) or not self._system.rename(
            self._locate(name), self._locate(new_name)
        ):
            error_type = FileExistsError if self.exists(new_name) else OSError
            raise error_type(f"could not move {self / name} to {self / new_name}")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, so readers never see a partial write. Fail if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._system.create(self._locate(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_name, name)

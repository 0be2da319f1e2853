"""Package distribution and shared file system access for Python code running on executors."""

import io
import threading
import zipfile
from importlib.resources import files
from importlib.resources.abc import Traversable
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from coverstar.paths import ScratchDirectory
from coverstar.scratch import scratch_root

ARCHIVE = "coverstar.zip"

_distribution_lock = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on every executor, unless `--py-files` or an earlier call has done so."""
    sc = spark.sparkContext
    with _distribution_lock:
        if any(path.endswith(f"/{ARCHIVE}") for path in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_sources(archive, files("coverstar"), "coverstar")
        archive_path = ScratchDirectory(scratch_root(spark), "library") / ARCHIVE
        archive_path.create(buffer.getvalue())
        sc.addPyFile(str(archive_path))


def get_task_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a `SharedPath` URI to an Arrow file system and path, since tasks have no JVM gateway."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())

"""Downloading files into shared storage, each distinct content once."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from inflight.functions.service import file_pieces
from inflight.operators.calls import call_concurrent
from inflight.operators.groups import spread_distinct
from inflight.operators.sinks import read_output
from inflight.plans.common import call_tasks
from inflight.session import new_table_path
from inflight.sources.tables import read_table

MANIFEST = "page_id long, n_bytes long, sha256 string, path string"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there; ``file:/x`` and plain paths are local."""
    local = re.fullmatch(r"(?:file:)?/+(.*)", folder)
    return (fs.LocalFileSystem(), f"/{local[1]}") if local else fs.FileSystem.from_uri(folder)


def store_once(pieces: Iterable[bytes], folder: str, incoming: str) -> dict:
    """Write a file below ``folder`` under a name made of its contents, and return its row of the manifest.

    The pieces go to a file in the subfolder ``incoming`` first. It is moved to its place when it is complete,
    or deleted if the same contents are there already.
    """
    storage, root = open_folder(folder)
    arriving = f"{root}/{incoming}/{uuid.uuid4().hex}"
    digest, n_bytes = hashlib.sha256(), 0
    storage.create_dir(f"{root}/{incoming}", recursive=True)
    with storage.open_output_stream(arriving) as out:
        for piece in pieces:
            digest.update(piece)
            n_bytes += len(piece)
            out.write(piece)
    name = digest.hexdigest()
    path = f"files/{name[:2]}/{name}"
    if storage.get_file_info(f"{root}/{path}").type == fs.FileType.NotFound:
        storage.create_dir(f"{root}/files/{name[:2]}", recursive=True)
        storage.move(arriving, f"{root}/{path}")
    else:
        storage.delete_file(arriving)
    return {"n_bytes": n_bytes, "sha256": name, "path": path}


def download_files(
    spark: SparkSession,
    base_dir: str,
    service: Callable[[str], Iterable[bytes] | None] = file_pieces,
    address: str = "html",
    max_workers: int = 32,
    n_tasks: int | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Store the file of every page below ``output_path``, and return the manifest of what is stored where.

    ``service`` takes a page's ``address`` column and delivers the file's bytes in pieces, or None if there is
    no such file; only one piece per download is in memory. A run with the ``output_path`` of an earlier one
    downloads only pages that its manifest doesn't list. What failed or repeated tasks leave behind
    lies in a folder of this run, which is deleted at its end.
    """
    folder = (output_path or new_table_path(spark, "downloads")).rstrip("/")
    manifest, incoming = f"{folder}/manifest", f"incoming-{uuid.uuid4().hex[:12]}"
    pages = read_table(spark, base_dir, "pages").select("page_id", address)
    missing = pages.join(read_output(spark, manifest, MANIFEST), "page_id", "left_anti")

    def download(where: str) -> dict | None:
        pieces = service(where)
        return None if pieces is None else store_once(pieces, folder, incoming)

    called = call_concurrent(
        spread_distinct(missing, call_tasks(spark, n_tasks), "page_id"), download, address, "file",
        "n_bytes long, sha256 string, path string", max_workers,
    )
    try:
        called.select("page_id", "file.*").write.mode("append").parquet(manifest)
    finally:
        left = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{incoming}")
        left.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(left, True)
    return read_output(spark, manifest, MANIFEST)

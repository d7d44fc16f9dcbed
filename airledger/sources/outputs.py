"""Publish outputs through a staging folder, so that any reader of the output path sees one complete result.

Spark's overwrite mode deletes the target first, so a failed run leaves no output and a mistyped path destroys data.
Instead, results are staged under ``_versions/<name>/`` next to the output and then renamed into place. The previous
version is archived in the same folder, hidden from readers, until the owner deletes it. Only outputs published this
way are ever replaced, and each output supports only one writer at a time.
"""

import json
import logging
import posixpath
import uuid
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from airledger.errors import InputError
from airledger.sources import files

METADATA_FILE = "_published.json"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublicationMetadata:
    """The parameters that produced an output and the metadata needed to read it."""

    parameters: dict[str, Any] = field(default_factory=dict)
    schema: dict[str, Any] | None = None
    n_bytes: int | None = None
    multi_line: bool = False


def published(spark: SparkSession, path: str) -> PublicationMetadata | None:
    """Return the output's publication metadata, or None if no write has completed yet."""
    if not files.exists(spark, f"{path}/{METADATA_FILE}"):
        return None
    return PublicationMetadata(
        **json.loads(files.read_first_line(spark, f"{path}/{METADATA_FILE}"))
    )


def require_published(spark: SparkSession, path: str) -> PublicationMetadata:
    """Return the output's publication metadata, or raise ``InputError`` if it has not been published."""
    metadata = published(spark, path)
    if metadata is None:
        raise InputError(f"nothing is published at {path}")
    return metadata


def is_current(spark: SparkSession, path: str, parameters: dict[str, Any]) -> bool:
    """Return whether the output's published parameters include ``parameters`` and its total size is unchanged."""
    metadata = published(spark, path)
    if (
        metadata is None
        or metadata.parameters | json.loads(json.dumps(parameters))
        != metadata.parameters
    ):
        return False
    n_bytes = files.size_in_bytes(spark, path) - files.size_in_bytes(
        spark, f"{path}/{METADATA_FILE}"
    )
    return metadata.n_bytes in (None, n_bytes)


def new_staging_folder(spark: SparkSession, path: str) -> str:
    """Return a unique staging path for the output. Raise ``InputError`` if ``path`` holds unpublished files."""
    if not files.is_missing_or_empty(spark, path) and not files.exists(
        spark, f"{path}/{METADATA_FILE}"
    ):
        raise InputError(
            f"{path} holds files that weren't published there, and is left as it is"
        )
    return _new_version_path(path, "draft")


def publish(
    spark: SparkSession, staging_path: str, path: str, metadata: PublicationMetadata
) -> None:
    """Add metadata to a fully written staging folder and move it to the output path."""
    files.create_text(
        spark, f"{staging_path}/{METADATA_FILE}", json.dumps(asdict(metadata))
    )
    _swap_folder(spark, staging_path, path, _new_version_path(path, "replaced"))
    logger.info("published %s", path)


def publish_folders(
    spark: SparkSession, staging_path: str, path: str, folder_names: list[str]
) -> None:
    """Replace the named output subfolders one at a time, removing from the output any with no staged version."""
    archive_path = _new_version_path(path, "replaced")
    for name in folder_names:
        _swap_folder(
            spark, f"{staging_path}/{name}", f"{path}/{name}", f"{archive_path}/{name}"
        )


def superseded(spark: SparkSession, path: str) -> list[str]:
    """List previous versions and abandoned staging folders, oldest first. Do not call while a job writes the output."""
    return [
        f"{_versions(path)}/{name}" for name in files.list_names(spark, _versions(path))
    ]


def _swap_folder(
    spark: SparkSession, staging_path: str, target_path: str, archive_path: str
) -> None:
    if files.exists(spark, target_path):
        files.make_folder(spark, posixpath.dirname(archive_path))
        files.move(spark, target_path, archive_path)
    if files.exists(spark, staging_path):
        files.move(spark, staging_path, target_path)


def _versions(path: str) -> str:
    folder, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(folder, "_versions", name)


def _new_version_path(path: str, kind: str) -> str:
    return f"{_versions(path)}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{kind}-{uuid.uuid4().hex[:8]}"

"""Versioned CSV exports that are replaced atomically, so one is always available to readers."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from placewise.sources.csv_files import read_csv, write_csv
from placewise.workspace import hadoop_path, list_subdirs


class CsvExport:
    """A CSV export versioned in numbered subdirectories. The latest complete version is current.

    A superseded version is deleted only if this instance wrote it. Versions from earlier runs may
    still have readers and are left for a retention policy to clean up.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._own_folder: str | None = None

    def folder(self) -> str | None:
        """Return the directory of the latest complete version, or None if there is none."""
        for version_dir in reversed(self._versions()):
            file_system, success_marker = hadoop_path(
                self.spark, f"{version_dir}/_SUCCESS"
            )
            if file_system.exists(success_marker):
                return version_dir
        return None

    def read(self) -> DataFrame:
        """Read the current version with all columns as strings."""
        version_dir = self.folder()
        if version_dir is None:
            raise ValueError(f"nothing has been exported to {self.location}")
        return read_csv(self.spark, version_dir)

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` as a new version that replaces the current one."""
        latest_version = max(
            (int(version_dir[-6:]) for version_dir in self._versions()), default=0
        )
        output_dir = f"{self.location}/version-{latest_version + 1:06d}"
        write_csv(rows, output_dir)
        previous_dir, self._own_folder = self._own_folder, output_dir
        if previous_dir:
            file_system, path = hadoop_path(self.spark, previous_dir)
            file_system.delete(path, True)

    def _versions(self) -> list[str]:
        subdirs = list_subdirs(self.spark, self.location)
        return [subdir for subdir in subdirs if re.search(r"/version-\d{6}$", subdir)]

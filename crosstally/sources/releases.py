"""Versioned releases of a whole warehouse. Readers see the latest published version.

Each release is written to its own directory and is never modified or moved. A single empty marker
file publishes all its tables atomically, even on file systems without atomic renames.
"""

from dataclasses import dataclass

from crosstally import files
from crosstally.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ReleaseStore:
    """Releases stored under the root of ``home``. Concurrent writers are not supported."""

    home: Warehouse

    def start(self) -> int:
        """Reserve the next version number. Versions of failed releases are never reused."""
        version = max(self._numbers("releases"), default=0) + 1
        files.write_text(self.home.spark, f"{self.tables(version).root}/_STARTED", "")
        return version

    def publish(self, version: int) -> None:
        """Make a fully written release visible to readers."""
        files.write_text(self.home.spark, f"{self.home.root}/published/{version:d}", "")

    def latest(self) -> int:
        """Return the latest published version. Call once per reader to avoid mixing releases."""
        if published_versions := self._numbers("published"):
            return max(published_versions)
        raise FileNotFoundError(f"no release has been published in {self.home.root}")

    def tables(self, version: int) -> Warehouse:
        """Return the warehouse containing the given release's tables."""
        return Warehouse(self.home.spark, f"{self.home.root}/releases/{version:d}")

    def _numbers(self, subdir: str) -> list[int]:
        names = files.list_matching_names(
            self.home.spark, f"{self.home.root}/{subdir}/*"
        )
        return [int(name) for name in names if name.isdecimal()]

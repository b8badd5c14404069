"""Versioned outputs with atomic commits."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from dialbook.files import Journal, Location, RunFolder

# Retain a superseded folder for this many more versions, since readers may still be using it.
_RETAINED_VERSIONS = 4


class VersionedOutput:
    """An output folder whose contents are defined by its latest version manifest.

    Each run writes its files to a separate folder and then commits a small manifest. Until then readers
    see the previous version, so an interrupted run never exposes partial output. No data is
    renamed or overwritten, so the same guarantees hold on object stores.
    """

    def __init__(self, location: Location):
        self.location = location
        self.spark = location.spark
        self._journal = Journal(location / "_versions")
        self._own: dict[RunFolder, int] = {}

    @property
    def version(self) -> int:
        """The number of committed versions."""
        return len(self._journal)

    def exists(self) -> bool:
        return self.version > 0

    def current(self) -> dict[str, Any]:
        """Return the latest version manifest."""
        version = self.version
        if not version:
            raise FileNotFoundError(f"nothing has been written to {self.location.path}")
        return self._journal.read(version)

    def current_folders(self) -> list[str]:
        """Return the data folder paths of the current version."""
        return [self._path(name) for name in self.current()["folders"]]

    def unused_folders(self) -> list[str]:
        """List folders from earlier versions and unfinished runs, for the owner's retention policy to expire."""
        data_paths = (
            self._path(name)
            for name in self.location.names()
            if name.startswith("data-")
        )
        return sorted(set(data_paths) - set(self.current_folders()))

    @contextmanager
    def _new_folder(self) -> Iterator[RunFolder]:
        folder = RunFolder(self.location, "data")
        try:
            yield folder
        except Exception:
            folder.discard()
            raise
        self._own[folder] = self.version

    def _discard_own_leftovers(self) -> None:
        """Delete folders written by this instance that recent versions no longer reference."""
        manifest = self.current()
        for folder, last_used_version in list(self._own.items()):
            if folder.name in manifest["folders"]:
                self._own[folder] = manifest["version"]
            elif last_used_version + _RETAINED_VERSIONS < manifest["version"]:
                folder.discard()
                del self._own[folder]

    def _commit(self, version: int, folders: list[str], **metadata: Any) -> None:
        """Commit ``folders`` as ``version``. Fails if a concurrent run has already committed that version."""
        self._journal.write(
            version, {"version": version, "folders": folders, **metadata}
        )

    def _path(self, folder: str) -> str:
        return f"{self.location.path}/{folder}"

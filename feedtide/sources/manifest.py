"""Versioned manifests that track which data folders belong to a table."""

import json
from dataclasses import asdict, dataclass, field

from feedtide.sources.files import Folder


class ConcurrentWriteError(RuntimeError):
    """The table changed after it was opened, so the write may be based on stale data."""


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. Version 0 means the table does not exist.

    ``loads`` maps each load folder to its active date partitions. ``batches`` maps each writer to
    its last committed batch number.
    """

    version: int = 0
    layout: str = ""
    loads: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def latest(cls, table_folder: Folder) -> "Manifest":
        """Read the latest manifest. Versions count up from 1, so binary search avoids a listing."""
        low, high = 0, 1
        while table_folder.holds(_manifest_path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if table_folder.holds(_manifest_path(mid)) else (low, mid)
            )
        return (
            cls(**json.loads(table_folder.read_text(_manifest_path(low))))
            if low
            else cls()
        )

    def publish(self, table_folder: Folder) -> None:
        try:
            table_folder.publish_text(
                _manifest_path(self.version), json.dumps(asdict(self))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another job has written to {table_folder.path}"
            ) from error


def _manifest_path(version: int) -> str:
    return f"_manifests/{version:08d}.json"


def unused_folders(table_folder: Folder) -> list[str]:
    """List overwritten partitions and uncommitted loads, for a retention policy to expire."""
    manifest = Manifest.latest(table_folder)
    if not manifest.version:
        return []
    paths = []
    for load, folder in table_folder.partitions().items():
        if active_days := manifest.loads.get(load):
            paths += [
                part.path
                for day, part in folder.partitions().items()
                if day not in active_days
            ]
        else:
            paths.append(folder.path)
    return paths

"""Track a table's streaming consumers and their read progress.

Each consumer registers its checkpoint path with the table. Progress is read from that checkpoint, so it stays
accurate after a crash. Deleting the checkpoint deregisters the consumer.
"""

import re
from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

from vigilake.sources.files import Folder
from vigilake.sources.versions import Version, VersionLog

_REGISTRY_DIR = "_followers"


class ConsumerBacklog(NamedTuple):
    """A consumer's unread data: the directories in `folders` and ingested batches with IDs above `after_batch`."""

    folders: Sequence[str]
    after_batch: int


def _last_committed_inputs(checkpoint_dir: Folder) -> list[str] | None:
    """Return each file source's metadata log as of the last committed micro-batch, or None before the first commit."""
    committed_ids = [
        int(name) for name in checkpoint_dir.files("commits") if name.isdigit()
    ]
    if not committed_ids:
        return None
    logs = []
    # Spark's offset log has two header lines followed by one line per source.
    for source_id, offset in enumerate(
        checkpoint_dir.read_text(f"offsets/{max(committed_ids)}").splitlines()[2:]
    ):
        if offset_match := re.fullmatch(r'\{"logOffset":(\d+)}', offset):
            log_path = f"sources/{source_id}/{offset_match[1]}"
            logs.append(
                checkpoint_dir.read_text(
                    log_path
                    if checkpoint_dir.exists(log_path)
                    else f"{log_path}.compact"
                )
            )
    return logs


class ConsumerRegistry:
    """Registry of consumers of the table in `folder`, whose ingested batches are stored in `<batch_prefix><number>`."""

    def __init__(self, folder: Folder, versions: VersionLog, batch_prefix: str):
        self._folder, self._versions = folder, versions
        name = folder.path.rpartition("/")[2]
        self._note = f"start_of_{name}"
        self._batch = re.compile(re.escape(f"/{name}/{batch_prefix}") + r"(\d+)/")

    def enrol(self, checkpoint: str) -> Version:
        """Register a consumer if it is not already registered, and return its starting table version."""
        checkpoint_dir = Folder(self._folder.spark, checkpoint)
        entry = f"{_REGISTRY_DIR}/{sha256(checkpoint.encode()).hexdigest()}"
        if not self._folder.exists(entry):
            self._folder.create_text(entry, checkpoint)
        if not checkpoint_dir.exists(self._note):
            checkpoint_dir.create_text(self._note, str(self._versions.current().number))
        return self._start(checkpoint_dir)

    def unread_by(self, checkpoint: str) -> ConsumerBacklog:
        checkpoint_dir = Folder(self._folder.spark, checkpoint)
        start_version = self._start(checkpoint_dir)
        logs = _last_committed_inputs(checkpoint_dir)
        consumed_ids = [
            int(batch_id) for log in logs or () for batch_id in self._batch.findall(log)
        ]
        return ConsumerBacklog(
            start_version.folders if logs is None else (),
            max([start_version.landed_through, *consumed_ids]),
        )

    def unread(self) -> list[ConsumerBacklog]:
        """Return the backlog of every registered consumer, whether running or stopped."""
        entries = [name for name in self._folder.files(_REGISTRY_DIR) if name.isalnum()]
        checkpoints = [
            self._folder.read_text(f"{_REGISTRY_DIR}/{name}") for name in entries
        ]
        return [
            self.unread_by(path)
            for path in checkpoints
            if Folder(self._folder.spark, path).exists(self._note)
        ]

    def _start(self, checkpoint_dir: Folder) -> Version:
        return self._versions[int(checkpoint_dir.read_text(self._note))]

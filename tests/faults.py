"""Fault injection that simulates an application crash at a specific commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from paysieve.sources.tables import CommitFolder


@contextmanager
def stopped_at(table: str, tag: object = "", committed: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before the job commits `tag` to `table`, or just after if `committed`."""
    original_finish = CommitFolder.finish

    def finish_with_fault(self: CommitFolder, folder: str, metadata: dict) -> None:
        is_target = self.path.endswith(table.replace(".", "/")) and folder.endswith(
            f".{tag}" if tag != "" else ""
        )
        if committed or not is_target:
            original_finish(self, folder, metadata)
        if is_target:
            raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(CommitFolder, "finish", finish_with_fault)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield

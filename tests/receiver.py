"""A fake graph database that records statements and rows without executing them."""

import json
import re
import time
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

LABEL = re.compile(r"MERGE (?:\(n:|\(a\)-\[:)(\w+)")


class FakeGraphDatabase:
    """``connect`` opens a recording session. Edge writes fail while the ``refusal`` file exists."""

    def __init__(self, log_dir: Path):
        log_dir.mkdir()
        self._folder, self._taken = log_dir, set()
        self.refusal = failure_marker = log_dir / "refusal"

        def run(statement, rows=()):
            if "MATCH" in statement and failure_marker.exists():
                raise ConnectionError("refused")
            (log_dir / f"{time.time_ns()}-{uuid4()}.json").write_text(
                json.dumps([statement, rows])
            )

        self.connect = lambda: nullcontext(SimpleNamespace(run=run))

    def take(self) -> list[tuple[str, str, dict]]:
        """Return ``(label, change, fields)`` for each row received since the last call, in order."""
        files = sorted(set(self._folder.glob("*.json")) - self._taken)
        self._taken.update(files)
        return [
            (LABEL.search(statement)[1], row["change"], row["fields"])
            for statement, rows in (json.loads(file.read_text()) for file in files)
            for row in rows
        ]

"""Where request bodies go.  A transport is a small picklable object used inside tasks.

``FileTransport`` writes each request body to a file (for offline runs and tests);
``HttpTransport`` posts it to a URL with bounded retries.  ``SentRequests`` remembers what was sent, so that a
repeated batch sends only what is missing.
"""

from __future__ import annotations

import json
import time
import urllib.request
import uuid

from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from telemetra.schemas import POSITION

REQUEST_ID = "X-Request-Id"


def _open(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder) if ":/" in folder else (LocalFileSystem(), folder)


def _write(folder: str, name: str, content: bytes) -> None:
    """Write a file that readers see whole or not at all."""
    files, folder = _open(folder)
    files.create_dir(folder, recursive=True)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with files.open_output_stream(draft) as out:
        out.write(content)
    files.move(draft, f"{folder}/{name}")


class FileTransport:
    """Records each request as one file in ``folder``, a path or URI that all executors share.

    A request with an id takes the place of an earlier one with the same id.
    """

    def __init__(self, folder: str, fail_first: int = 0):
        self.folder = folder
        self.fail_first = fail_first  # inject failures: the first N sends of each task fail

    def send(self, body: bytes, headers: dict, attempt: int) -> None:
        if attempt < self.fail_first:
            raise IOError("injected transport failure")
        _write(self.folder, f"req-{headers.get(REQUEST_ID) or uuid.uuid4().hex}.bin", body)


class HttpTransport:
    """POSTs request bodies to ``url``."""

    def __init__(self, url: str, timeout: float = 30.0):
        self.url = url
        self.timeout = timeout

    def send(self, body: bytes, headers: dict, attempt: int) -> None:
        req = urllib.request.Request(self.url, data=body, headers=headers, method="POST")
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            if resp.status >= 300:
                raise IOError(f"HTTP {resp.status}")


def send_with_retries(transport, body: bytes, headers: dict, retries: int, backoff_s: float = 0.2) -> int:
    """Send one request, retrying up to ``retries`` times; returns the attempts used."""
    attempt = 0
    while True:
        try:
            transport.send(body, headers, attempt)
            return attempt + 1
        except Exception:
            if attempt >= retries:
                raise
            time.sleep(backoff_s * (2 ** attempt))
            attempt += 1


class SentRequests:
    """The requests of one batch that were sent, one small file each in ``folder``/``load``/``batch``.

    The first attempt at a batch fixes how its lines are dealt and cut; later attempts follow it, whatever their own
    limits, so each request has the same lines and number every time.  A task that stops between sending a request
    and recording it sends that one again, under the same id, by which a receiver can tell.
    ``folder`` is a path or URI that all executors can write; ``load`` names the run of batches that the number
    belongs to, so that a load started afresh is sent in full.
    """

    def __init__(self, folder: str, batch: int, load: str = "load"):
        self.folder, self.batch = f"{folder.rstrip('/')}/{load}/{int(batch)}", f"{load}-{int(batch)}"

    def _read(self, name: str):
        files, folder = _open(self.folder)
        if files.get_file_info(f"{folder}/{name}").type == FileType.NotFound:
            return None
        with files.open_input_stream(f"{folder}/{name}") as file:
            return json.loads(file.read())

    def deal(self, lines: DataFrame, max_lines: int, max_bytes: int | None = None) -> tuple[DataFrame, int, int | None]:
        """The lines in the tasks and order of the first attempt, and its limits for a request."""
        plan = self._read("plan.json")
        if plan is None:
            tasks = min(-(-lines.count() // max_lines), 4 * lines.sparkSession.sparkContext.defaultParallelism)
            plan = [max(1, tasks), max_lines, max_bytes]
            _write(self.folder, "plan.json", json.dumps(plan).encode())
        return lines.repartition(plan[0], *POSITION).sortWithinPartitions(*lines.columns), plan[1], plan[2]

    def send(self, number: int, headers: dict, send) -> tuple:
        """The report of this task's request ``number``: as recorded, or as returned by ``send(headers)``."""
        name = f"{self.batch}-{TaskContext.get().partitionId()}-{number}"
        report = self._read(f"{name}.json")
        if report is None:
            report = send(headers | {REQUEST_ID: name})
            _write(self.folder, f"{name}.json", json.dumps(report).encode())
        return tuple(report)

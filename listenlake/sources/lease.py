"""File-based leases that prevent concurrent runs of a job on the same lake."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from listenlake.sources.filesystem import Folder
from listenlake.sources.lake import Lake


class AlreadyRunningError(RuntimeError):
    """Raised when another run of the job holds the lease."""


@contextmanager
def exclusive_run(lake: Lake, job: str, lease_seconds: float = 120) -> Iterator[None]:
    """Hold the job's lease while the block runs, or raise `AlreadyRunningError`.

    Each run writes a lease file, renews it with a heartbeat, and aborts if it finds another active lease.
    A killed run's lease expires after `lease_seconds`, so no manual lock cleanup is needed.
    """
    folder = Folder(lake.spark, f"{lake.root}/_runs/{job}")
    run_id = uuid.uuid4().hex
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 4):
            folder.write_text(run_id, "")

    folder.write_text(run_id, "")
    threading.Thread(target=renew_lease, daemon=True).start()
    try:
        mtimes = folder.modified_times()
        unfinished_runs = {
            name
            for name in mtimes
            if not name.endswith(".ended") and f"{name}.ended" not in mtimes
        }
        if any(
            mtimes[run_id] - mtimes[other_id] < lease_seconds
            for other_id in unfinished_runs - {run_id}
        ):
            raise AlreadyRunningError(f"{job} is already running on {lake.root}")
        yield
    finally:
        stop_event.set()
        folder.write_text(f"{run_id}.ended", "")

"""An advisory lease that serializes a table's writers to avoid writes wasted on conflicts.

The lease does not guarantee mutual exclusion. Conflicts are still resolved at commit time, so a
lease that expires too early only costs a retried write.
"""

from __future__ import annotations

import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from tailrace.sources.folders import Folder

RENEW_SECONDS = 10
# A lease expires if it is not renewed for this long, and its holder is presumed dead.
LAPSE_SECONDS = 60
MAX_WAIT_SECONDS = 0.1


@contextmanager
def turn(folder: Folder) -> Iterator[None]:
    """Wait until no live writer holds the lease in `folder`, then hold it within the block."""
    with folder.draft() as claim:
        (claim / "claimed").create()
        generation = 0
        while not claim.publish(lease := folder / f"turn-{generation}"):
            if lease.idle_seconds() >= LAPSE_SECONDS:
                generation += 1
            time.sleep(random.uniform(0, MAX_WAIT_SECONDS))
            claim.touch()
        stop_event = threading.Event()

        def renew_lease() -> None:
            while not stop_event.wait(RENEW_SECONDS):
                lease.touch()

        threading.Thread(target=renew_lease, daemon=True).start()
        try:
            yield
        finally:
            stop_event.set()
            claim.remove()

"""Track which stages of a run have started and finished."""

import logging
import time
from collections.abc import Callable
from datetime import UTC, datetime

from coverstar.errors import CoverstarError, RetriesExhaustedError
from coverstar.paths import SharedPath

log = logging.getLogger(__name__)

MAX_RETRIES = 2


class RunJournal:
    """Records each event as a marker file in a shared directory, so run state survives process restarts."""

    def __init__(self, folder: SharedPath, retry_delay_seconds: float = 0):
        self.folder = folder
        self.retry_delay_seconds = retry_delay_seconds

    def attempts(self, stage: str) -> int:
        """Return the number of times the stage has been started, across all processes."""
        return sum(name.startswith(f"{stage}.started.") for name in self.folder.names())

    def is_finished(self, stage: str) -> bool:
        return (self.folder / f"{stage}.finished").exists()

    def run(self, stage: str, stage_fn: Callable[[], object]) -> None:
        """Run `stage_fn` unless the stage has finished. Attempts by earlier processes count towards the retry limit.

        Missing input and constraint violations are raised immediately, since a retry would fail the same way.
        """
        if self.is_finished(stage):
            log.info("stage %s is already finished", stage)
            return
        last_error = None
        for attempt in range(self.attempts(stage) + 1, MAX_RETRIES + 2):
            if last_error:
                time.sleep(self.retry_delay_seconds)
            self._record(f"{stage}.started.{attempt}")
            try:
                stage_fn()
            except CoverstarError:
                raise
            except Exception as error:
                log.warning("attempt %d at stage %s failed: %s", attempt, stage, error)
                last_error = error
            else:
                self._record(f"{stage}.finished")
                return
        raise RetriesExhaustedError(
            f"stage {stage} failed {MAX_RETRIES + 1} times; see {self.folder}"
        ) from last_error

    def _record(self, event: str) -> None:
        (self.folder / event).create_json({"at": datetime.now(UTC)})

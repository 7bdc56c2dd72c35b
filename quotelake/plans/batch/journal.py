"""Persistent journal of a run's completed stages and their outputs."""

import json
import logging
import time
from collections.abc import Callable
from typing import Any
from urllib.parse import quote

from quotelake.lake import Lake

logger = logging.getLogger(__name__)

# Retry a failed stage up to twice, three minutes apart.
MAX_RETRIES = 2
RETRY_DELAY_SECONDS = 180


class RunJournal:
    """Executes the stages of a run, skipping those completed by a previous attempt."""

    def __init__(
        self, lake: Lake, run_id: str, retry_delay: float = RETRY_DELAY_SECONDS
    ):
        self.run_id = run_id
        self._retry_delay = retry_delay
        self._folder = lake.root / "runs" / f"run={quote(run_id, safe='')}"

    def run(self, stage: str, stage_fn: Callable[[], Any]) -> Any:
        """Run a stage unless it is already recorded, and return its JSON-serializable output.

        `stage_fn` must be idempotent, since a run can fail before a finished stage is recorded.
        """
        if not (self._folder / f"{stage}.json").exists():
            self.record(stage, self._with_retries(stage, stage_fn))
        return json.loads(self._folder.read_text(f"{stage}.json"))

    def record(self, stage: str, output: Any) -> None:
        """Mark a stage as complete and persist its output."""
        self._folder.create_text(f"{stage}.json", json.dumps(output))
        logger.info("run %s finished stage %s", self.run_id, stage)

    def _with_retries(self, stage: str, stage_fn: Callable[[], Any]) -> Any:
        for _ in range(MAX_RETRIES):
            try:
                return stage_fn()
            except Exception:
                logger.exception("retrying stage %s of run %s", stage, self.run_id)
                time.sleep(self._retry_delay)
        return stage_fn()

"""Retries and checkpointing for pipeline steps."""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from time import sleep

from pyspark.sql import SparkSession

from tripmart.runtime import storage

log = logging.getLogger(__name__)

# A step must be idempotent. It may return counts, which are stored in its checkpoint.
Step = Callable[[], Mapping[str, int] | None]


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed step and the delay before each retry."""

    retries: int = 2
    delay: timedelta = timedelta(minutes=5)

    def run(self, name: str, step: Step) -> Mapping[str, int] | None:
        for _ in range(self.retries):
            try:
                return step()
            except Exception as error:
                log.warning(
                    "step %s failed, trying again in %s: %s", name, self.delay, error
                )
                sleep(self.delay.total_seconds())
        return step()


DEFAULT_RETRY = RetryPolicy()
IMMEDIATE_RETRY = RetryPolicy(delay=timedelta(0))


@dataclass(frozen=True)
class StepLog:
    """Persistent checkpoints for one run: a small JSON file per completed step in ``folder``."""

    spark: SparkSession
    folder: str

    def run_once(
        self, name: str, step: Step, retry_policy: RetryPolicy
    ) -> dict[str, int]:
        """Run a step unless it has already completed, and return its counts in either case."""
        checkpoint_path = f"{self.folder}/{name}.json"
        temp_path = f"{self.folder}/_{name}.json"
        if storage.exists(self.spark, checkpoint_path):
            log.info("step %s has finished before", name)
            return json.loads(storage.read_text(self.spark, checkpoint_path))
        counts = dict(retry_policy.run(name, step) or {})
        storage.write_text(self.spark, temp_path, json.dumps(counts))
        storage.move(self.spark, temp_path, checkpoint_path)
        log.info("step %s finished: %s", name, counts)
        return counts

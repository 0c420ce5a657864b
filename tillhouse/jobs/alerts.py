"""Alerting for failed job steps."""

from __future__ import annotations

import json
import logging
import urllib.request
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from tillhouse.functions.dates import ONE_DAY

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Failure:
    """Details of a failed step attempt."""

    job: str
    step: str
    days: Sequence[date]
    error: Exception
    will_retry: bool

    def __str__(self) -> str:
        """Format the alert with only the exception type, since the exception message may contain customer data."""
        start = min(self.days) + ONE_DAY
        end = max(self.days) + ONE_DAY
        date_label = (
            f"logical date {start}"
            if start == end
            else f"logical dates {start} to {end}"
        )
        retry_status = (
            "it will be tried again" if self.will_retry else "later steps will not run"
        )
        return f"{self.job}: step {self.step} failed for {date_label} with {type(self.error).__name__}; {retry_status}"


Alert = Callable[[Failure], None]


def log_alert(failure: Failure) -> None:
    """Write the failure to the application log."""
    log.error("%s", failure, exc_info=failure.error)


def make_webhook_alert(url: str, **fields: str) -> Alert:
    """Create an alert that logs the failure and posts ``{"text": ..., **fields}`` as JSON to a chat webhook ``url``."""

    def send_alert(failure: Failure) -> None:
        log_alert(failure)
        body = json.dumps({"text": str(failure), **fields}).encode()
        request = urllib.request.Request(
            url, body, {"Content-Type": "application/json"}
        )
        urllib.request.urlopen(request, timeout=10).close()

    return send_alert

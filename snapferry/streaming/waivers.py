"""Track the polls and files that a service skips, on an operator's request or after a timeout."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import quote, unquote, urlparse

from pyspark.sql import SparkSession

from snapferry.runtime import utc_now
from snapferry.sources.files import Journal, Record

# Characters that Spark does not percent-encode in the paths it reports.
_URI_SAFE_CHARS = "/=+,:;@!$&'()*"


class SkipLog:
    """A log of skipped polls and inbox files. Entries can be appended while the service is running."""

    def __init__(self, spark: SparkSession, log_dir: str):
        self._entries = Journal(spark, log_dir)
        self._read: list[Record] = []

    def give_up_poll(self, poll_number: int) -> None:
        """Skip this poll permanently so that later polls can proceed."""
        self._entries.append(
            {"poll_no": poll_number, "given_up_at": utc_now().isoformat()}
        )

    def time_out_poll(self, poll_number: int, missing: Mapping[str, int]) -> None:
        """Skip a poll that timed out, recording the number of rows still missing from each table."""
        self._entries.append(
            {
                "poll_no": poll_number,
                "missing_rows": dict(missing),
                "given_up_at": utc_now().isoformat(),
            }
        )

    def give_up_file(self, path: str) -> None:
        """Skip the file with this path or path suffix. Its polls stay incomplete until its rows are redelivered."""
        suffix = quote(unquote(urlparse(path).path), _URI_SAFE_CHARS).lstrip("/")
        self._entries.append(
            {"file": f"/{suffix}", "given_up_at": utc_now().isoformat()}
        )

    def polls(self) -> set[int]:
        return {entry["poll_no"] for entry in self._all() if "poll_no" in entry}

    def timed_out(self) -> dict[int, dict[str, int]]:
        """Return the subset of `polls` that timed out, each with its missing row counts."""
        return {
            entry["poll_no"]: entry["missing_rows"]
            for entry in self._all()
            if "missing_rows" in entry
        }

    def files(self) -> list[str]:
        return [entry["file"] for entry in self._all() if "file" in entry]

    def _all(self) -> list[Record]:
        self._read += map(
            self._entries.get,
            range(len(self._read) + 1, self._entries.last_number() + 1),
        )
        return self._read

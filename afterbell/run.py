"""Logical run time for jobs."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Run:
    """The logical timestamp of a job run.

    Operators never read the wall clock, so retries and backfills write the same rows as the first attempt.
    """

    time: datetime

    def __post_init__(self) -> None:
        if self.time.tzinfo is None:
            raise ValueError(f"the run time {self.time} needs a time zone")

    @classmethod
    def at(cls, iso_string: str) -> "Run":
        """Create a run from an ISO 8601 date or timestamp, defaulting to UTC if no time zone is given."""
        time = datetime.fromisoformat(iso_string)
        return cls(time if time.tzinfo else time.replace(tzinfo=UTC))

    @classmethod
    def now(cls) -> "Run":
        """Create a run at the current time."""
        return cls(datetime.now(UTC))

    @property
    def day(self) -> date:
        """The UTC date of the run."""
        return self.time.astimezone(UTC).date()

    @property
    def timestamp(self) -> Column:
        """The run time as a literal column."""
        return F.lit(self.time)

    def stamp(self, df: DataFrame) -> DataFrame:
        """Set ``processed_at`` to the run time."""
        return df.withColumn("processed_at", self.timestamp)

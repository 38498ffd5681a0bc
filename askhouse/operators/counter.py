"""Row counts that cost no job of their own."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class RowCounter:
    """Counts rows while they are written, instead of computing them a second time.

    Watch rows after their last shuffle. There a retried task is counted once, and the optimizer
    cannot prune the counter together with an input that turns out to be empty.
    """

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, rows: DataFrame, where: str | None = None) -> DataFrame:
        """The same rows, now counted; only those with a true ``where`` column, if one is named."""
        return rows.observe(
            self._observation, F.count_if(where or F.lit(True)).alias("rows")
        )

    @property
    def total(self) -> int:
        """The count, once the action has finished."""
        return self._observation.get["rows"]

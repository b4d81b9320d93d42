"""Console sink for tailing a log."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tillstream import schemas


@dataclass(frozen=True)
class ConsoleSink:
    """Prints the ``text`` of every record in arrival order, fetching one partition at a time."""

    text: Column

    def append(self, df: DataFrame, batch_id: int) -> None:
        for (text,) in (
            df.orderBy(*schemas.ARRIVAL_ORDER).select(self.text).toLocalIterator()
        ):
            print(text, flush=True)

"""Helpers for capturing a job's writes and inspecting their shuffles."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


@contextmanager
def written_as(file_format: str) -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written in `file_format` while the context is active."""
    written_dfs = []
    write = getattr(DataFrameWriter, file_format)

    def capture_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        written_dfs.append(writer._df)
        write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, file_format, capture_and_write):
        yield written_dfs


def count_column_shuffles(column: str, dfs: list[DataFrame]) -> int:
    """Count the shuffles in the DataFrames' plans that include `column`, directly or in an aggregation buffer."""
    assert dfs
    with redirect_stdout(io.StringIO()) as plans:
        for df in dfs:
            df.explain("formatted")
    exchanges = re.findall(r"\(\d+\) Exchange\nInput .*", plans.getvalue())
    return sum(
        bool(re.search(rf"\b({column}|buf|valueWithExtremumOrdering)#", exchange))
        for exchange in exchanges
    )

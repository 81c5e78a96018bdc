"""Helpers for capturing and inspecting the query plans a job executes."""

import re
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

ACTIONS = (
    (DataFrame, "checkpoint"),
    (DataFrame, "collect"),
    (DataFrame, "count"),
    (DataFrameWriter, "csv"),
    (DataFrameWriter, "parquet"),
)


@contextmanager
def plans_run() -> Iterator[list[str]]:
    """Capture the formatted plan of each DataFrame that is written, checkpointed, counted or collected in any thread."""
    plans = []

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(target: DataFrame | DataFrameWriter, *args, **kwargs):
            df = target if isinstance(target, DataFrame) else target._df
            plans.append(
                df._sc._jvm.PythonSQLUtils.explainString(
                    df._jdf.queryExecution(), "formatted"
                )
            )
            return action(target, *args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for cls, method_name in ACTIONS:
            patches.enter_context(
                patch.object(
                    cls, method_name, with_plan_capture(getattr(cls, method_name))
                )
            )
        yield plans


def count_column_scans(column: str, plans: list[str]) -> int:
    """Count the file scans in `plans` that read `column`."""
    return len(re.findall(rf"ReadSchema: .*\b{column}:", "".join(plans)))

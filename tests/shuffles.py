"""Helper for measuring how many rows a query shuffles at runtime."""

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Run the query and return each shuffle stage's row count, to three significant digits."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue())
    return [int(float(count)) for count in counts]

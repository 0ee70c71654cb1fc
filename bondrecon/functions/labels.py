"""Axis labels for the weekly price chart."""

import textwrap

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, pandas_udf

LABEL_GAP = " " * 5
LABEL_WIDTH = 15
LINE_BREAK = "<br>"


def bond_label(name: Column | str, status: Column | str) -> Column:
    """Concatenate a bond's name and status with ``LABEL_GAP``, skipping nulls."""
    return concat_ws(LABEL_GAP, name, status)


def wrap_label(
    label: Column, width: int = LABEL_WIDTH, separator: str = LINE_BREAK
) -> Column:
    """Word-wrap ``label`` to ``width`` characters and join the lines with ``separator``.

    This is the only expression that uses a Python UDF, because a regex cannot handle breaks at
    hyphens and inside long words. The UDF is a closure, so executors do not need this package.
    """

    @pandas_udf("string")
    def wrap(labels: pd.Series) -> pd.Series:
        wrapper = textwrap.TextWrapper(width)
        return labels.map(
            lambda text: separator.join(wrapper.wrap(text)), na_action="ignore"
        )

    return wrap(label)

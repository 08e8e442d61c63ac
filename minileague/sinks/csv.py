"""Spreadsheet CSV exports.

Dialect: ``;`` separator, decimal comma, text quoted when needed with inner
quotes doubled, empty fields for nulls, UTF-8. A file with a header starts
with a byte-order mark. Output is a folder of part files, each a complete
file with its own header, so exports scale with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minileague.functions import decimal_comma

BOM = "﻿"


def _double_text(c: str):
    """A double as plain decimal text (never exponent notation), trailing zeros trimmed."""
    text = F.col(c).cast(T.DecimalType(38, 9)).cast(T.StringType())
    trimmed = F.regexp_replace(text, r"(\.[0-9]*?[0-9])0+$", "$1")
    return F.translate(trimmed, ".", ",")


def spreadsheet_frame(df: DataFrame, bom: bool = True) -> DataFrame:
    """Columns rendered for the dialect; integers and text stay as they are."""
    cols = []
    for i, field in enumerate(df.schema.fields):
        name = field.name
        if isinstance(field.dataType, T.DecimalType):
            expr = decimal_comma(name)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            expr = _double_text(name)
        else:
            expr = F.col(name)
        header = BOM + name if bom and i == 0 else name
        cols.append(expr.alias(header))
    return df.select(*cols)


def _writer(df: DataFrame, mode: str, header: bool):
    return (
        df.write.mode(mode)
        .option("sep", ";")
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headed, BOM-prefixed export of ``df``."""
    _writer(spreadsheet_frame(df, bom=True), "overwrite", True).csv(path)


def append_csv(df: DataFrame, path: str) -> None:
    """Append ``df`` to ``path`` without header or BOM; a rerun repeats rows."""
    _writer(spreadsheet_frame(df, bom=False), "append", False).csv(path)

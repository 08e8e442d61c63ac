"""Parse response bodies that must hold exactly one JSON value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: By default Spark also reads texts in single quotes and numbers such as NaN, which are not JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parsed_body(schema: T.DataType, body: str = "body") -> Column:
    """The body's value, or null if it is cut off, followed by more text, or of another kind.

    The body is read as the only element of an array, which text after it would
    break. The column is a generator with one row for each body, so filters on
    its fields stay above it and a body is parsed once.
    """
    found = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), T.ArrayType(schema), STRICT)
    return F.explode(F.transform(F.array(found), lambda values: F.when(F.size(values) == 1, F.get(values, F.lit(0)))))

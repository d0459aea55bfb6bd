"""Checks on JSON text that Spark's lenient parser leaves out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE_SPACE = " \t\r\n"


def is_json_object(text: Column) -> Column:
    """Whether text is one JSON object with nothing but white space around it;
    false for null.  Its members are left to the parser, which reads the first
    value and ignores what follows."""
    # trimming goes through the whole text, and most text needs none
    bare = text.startswith("{") & text.endswith("}")
    inner = F.when(bare, text).otherwise(F.trim(text, F.lit(_WHITE_SPACE)))
    # the bare tokens NaN and Infinity, which the parser takes, count as numbers
    plain = F.regexp_replace(inner, r"\b(NaN|Infinity|INF)\b", "0")
    # text can only go on behind the object if it has a closing brace before its end
    alone = (F.locate("}", inner) == F.char_length(inner)) | (
        F.json_array_length(F.concat(F.lit("["), plain, F.lit("]"))) == 1
    )
    return F.coalesce(inner.startswith("{") & inner.endswith("}") & alone, F.lit(False))

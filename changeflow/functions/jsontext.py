"""JSON text that must be one complete object."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete_object(text: Column) -> Column:
    """A variant of ``text`` if it is one complete JSON object, else NULL.

    The JSON parser stops after the first value, so text behind it would go unseen. The
    text is therefore parsed as the first element of an array whose second
    element is its checksum: text that holds more or less than one value does
    not leave the checksum in second place.
    """
    checksum = F.md5(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), checksum, F.lit('"]')))
    value = F.try_variant_get(pair, "$[0]", "variant")
    whole = F.try_variant_get(pair, "$[1]", "string") == checksum
    return F.when(whole & F.schema_of_variant(value).startswith("OBJECT"), value)


def infer_shape(rows: DataFrame, column: str) -> str:
    """The type that holds every complete JSON object in ``column``, found in one pass over all rows.

    A member that is null everywhere, or whose values have no common type, is text.
    """
    found = rows.agg(F.schema_of_variant_agg(complete_object(F.col(column)))).first()[0]
    types = {"OBJECT": "STRUCT", "VOID": "STRING", "VARIANT": "STRING"}
    # a quoted name, or a word before a colon, is a member's name and stays as it is
    return re.sub(r"`(?:[^`]|``)*`|\b(?:OBJECT|VOID|VARIANT)\b(?!:)", lambda m: types.get(m[0], m[0]), found)

"""JSON payload access.

A payload is parsed once into a ``map<string,string>``: each top-level key maps to the
field's text. Strings give their content, numbers and booleans their literal, nested
objects and arrays their JSON text, and JSON null gives a NULL value while the key stays
present. Spark keeps every entry of a repeated key, which is how repeated keys are found.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAYLOAD_MAP = "map<string,string>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Spark rewrites some numbers: 1.10, 1e2 and -0. As strings they stay as written. Strings are stepped over, and so are
# objects and arrays that are a field's value. Only functions that Spark compiles are used, as every load runs this.
_REWRITTEN = r":\s*(?:-?[0-9]+[.eE]|-0)"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NESTED = rf':\s*[\[{{][^\[\]{{}}"]*+(?:{_STRING}[^\[\]{{}}"]*+)*+[\]}}]'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?=[\s,}\]])"
_SIGN = "\x01"
_LAST = "\ue000"
_BLANKS = " \t\r\n"


def _numbers_as_strings(text: Column) -> Column:
    # What is stepped over comes out with two signs behind it, a number between two signs.
    split = F.regexp_replace(text, f"({_STRING}|{_NESTED})|({_NUMBER})", f"$1{_SIGN}$2{_SIGN}")
    return F.replace(F.replace(split, F.lit(_SIGN * 2), F.lit("")), F.lit(_SIGN), F.lit('"'))


def is_one_object(text: Column | str) -> Column:
    """True when nothing but blanks follows the object that the text begins with.

    Spark's parser ignores what follows. A text whose only closing brace is its last character needs no
    check. To any other a last element is added, which is the second one only if nothing lies between.
    """
    t = _col(text)
    flat = F.locate("}", t) == F.length(F.rtrim(t, F.lit(_BLANKS)))
    return flat | (F.get_json_object(F.concat(F.lit("["), t, F.lit(f',"{_LAST}"]')), "$[1]") == _LAST)


def json_object_map(text: Column | str) -> Column:
    """Top-level fields of a JSON object as text; NULL when the text is not one JSON object.

    Number literals stay as they are written.
    """
    t = _col(text)
    one = F.when(is_one_object(t), F.when(t.rlike(_REWRITTEN), _numbers_as_strings(t)).otherwise(t))
    return F.from_json(one, PAYLOAD_MAP)


def canonical_json(text: Column | str) -> Column:
    """The text of a JSON value with sorted keys at every depth, or NULL where a key repeats.

    Equal values give equal texts: order of keys and blanks do not count, but 7 and "7" differ.
    """
    return F.to_json(F.try_parse_json(_col(text)))


def top_level_keys(m: Column) -> Column:
    """Keys of a parsed payload in document order, repeats included."""
    return F.map_keys(m)


def is_clean_object(m: Column) -> Column:
    """True when the payload parsed as a JSON object and no top-level key repeats."""
    return F.coalesce(
        m.isNotNull() & (F.size(F.array_distinct(F.map_keys(m))) == F.size(m)), F.lit(False)
    )


def has_key(m: Column, key: str) -> Column:
    """True when the object has ``key`` at top level, even with a JSON null value."""
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def field_text(m: Column, key: str) -> Column:
    """The field's text, NULL when the key is absent or its value is JSON null."""
    return m.getItem(key)

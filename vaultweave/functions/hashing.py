"""Hash keys and hash diffs.

Keys are the lower-case hex MD5 of the key's UTF-8 text, exactly as written: no trimming,
case folding or number normalising, and NULL stays NULL. A hash diff joins its attribute
texts with no separator, skipping NULLs, so ``("ab", NULL)`` and ``("a", "b")`` collide;
``unambiguous=True`` gives a length-prefixed encoding that cannot collide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(text: Column | str) -> Column:
    """MD5 hex of the text's UTF-8 bytes; NULL for NULL."""
    return F.md5(_col(text).cast("string"))


def hash_diff(*attrs: Column | str, unambiguous: bool = False) -> Column:
    """Fingerprint of satellite attributes, in the given order."""
    cols = [_col(a).cast("string") for a in attrs]
    if unambiguous:
        parts = [
            F.when(c.isNull(), F.lit("-")).otherwise(F.concat(F.length(c).cast("string"), F.lit(":"), c))
            for c in cols
        ]
        return F.md5(F.concat_ws("|", *parts))
    return F.md5(F.concat_ws("", *cols))

"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from donorflow.settings import MISSING_VALUE_TOKENS

# Characters with the Unicode White_Space property: the ASCII controls
# tab to carriage return, space, next line, no-break space, ogham space mark,
# the en quad to hair space block, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (like Python's strip)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def null_if_token(c: Column, tokens=MISSING_VALUE_TOKENS) -> Column:
    """Null when the whole value is one of the missing-value tokens."""
    return F.when(~c.isin(*tokens), c)

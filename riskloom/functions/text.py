"""Free-text normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. By default, Spark's trim strips only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_label(text: Column) -> Column:
    """Lowercase text and trim leading and trailing whitespace."""
    return F.lower(F.btrim(text, F.lit(WHITE_SPACE)))

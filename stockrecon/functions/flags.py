"""Stock sign of a movement cause.

Character 4 of a cause's ``flags`` says how a movement of that cause changes stock:
``-`` removes, ``+`` adds, a digit d multiplies by 10d+1 (the ERP's lenient
``CONCAT(flag, '1')`` cast), any other letter makes the movement count zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGN_POSITION = 4


def fourth_char(flags: Column) -> Column:
    return F.substring(flags, SIGN_POSITION, 1)


def counts_for_stock(flags: Column) -> Column:
    """True when the sign character exists and is not a space; null flags give False."""
    ch = fourth_char(flags)
    return F.coalesce((F.length(flags) >= SIGN_POSITION) & (ch != F.lit(" ")), F.lit(False))


def stock_sign(flags: Column) -> Column:
    """Sign of the fourth flag character as an INT.

    '-' -> -1; '+', a space or no fourth character -> 1; digit d -> 10d+1;
    anything else -> 0; null flags -> null.
    """
    ch = fourth_char(flags)
    return (
        F.when(flags.isNull(), F.lit(None).cast("int"))
        .when(F.length(flags) < SIGN_POSITION, F.lit(1))
        .when(ch == "-", F.lit(-1))
        .when((ch == "+") | (ch == " "), F.lit(1))
        .when(ch.rlike("^[0-9]$"), ch.cast("int") * 10 + 1)
        .otherwise(F.lit(0))
    )

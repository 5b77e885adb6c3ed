"""Vote arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide


def estimated_downvotes(ups: Column, upvote_ratio: Column) -> Column:
    """Estimate downvotes from the upvote count and upvote ratio, truncating toward zero.

    Listings do not expose the real downvote count. Do not reorder the floating-point operations:
    algebraically equivalent forms truncate differently, and new rows must stay comparable with
    stored ones. The result is null for a zero ratio and on overflow.
    """
    ups = ups.cast("double")
    return try_divide(ups - ups * upvote_ratio, upvote_ratio).try_cast("int")

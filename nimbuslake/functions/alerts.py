"""Expressions over alert elements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An alert is identified by where it applies, who issued it, what it is and its period.
ALERT_IDENTITY = ["capital", "sender_name", "event", "start", "end"]


def join_tags(tags) -> Column:
    """Non-NULL tags joined with one space in array order; NULL or empty gives ''."""
    c = F.col(tags) if isinstance(tags, str) else tags
    return F.concat_ws(" ", F.coalesce(c, F.array().cast("array<string>")))

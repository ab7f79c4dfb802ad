"""Wall-clock timestamps (without zone) as UTC instants and back.

Landed times are stored without a zone.  Event-time operators (watermarks,
windows) need instants, so a wall-clock value is read as UTC; converting back
gives the same wall-clock value whatever the session time zone is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_to_instant(col: Column) -> Column:
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), col))


def instant_to_ntz(col: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), _epoch())

"""IPv4 text to an unsigned 32-bit number held in a bigint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four dot-separated groups of one to three ASCII digits, nothing else.
IPV4_RE = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ip_number(ip: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a valid dotted IPv4 text, else NULL.

    A group above 255 or any other character makes the address invalid.
    """
    parts = [F.regexp_extract(ip, IPV4_RE, i).try_cast("bigint") for i in range(1, 5)]
    valid = ip.rlike(IPV4_RE)
    for p in parts:
        valid = valid & (p <= 255)
    number = (F.shiftleft(parts[0], 24) + F.shiftleft(parts[1], 16)
              + F.shiftleft(parts[2], 8) + parts[3])
    return F.when(valid, number)

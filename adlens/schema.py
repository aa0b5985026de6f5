"""Fixed schemas of the bid log.

The landed log has 89 named fields (``LOG_FIELDS``) followed by the landing day.
The raw delimited log has 85 positional fields (``DELIMITED_FIELDS``); its
integers are widened to 64 bits so both forms share types.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, LongType, StringType,
                               StructField, StructType)

S, L, D = "string", "bigint", "double"

# The 85 fields of the comma-separated log, in line order, with their types.
DELIMITED_FIELDS: list[tuple[str, str]] = [
    ("sessionid", S), ("advertisersid", L), ("adorderid", L), ("adcreativeid", L),
    ("adplatformproviderid", L), ("sdkversion", S), ("adplatformkey", S),
    ("putinmodeltype", L), ("requestmode", L), ("adprice", D), ("adppprice", D),
    ("requestdate", S), ("ip", S), ("appid", S), ("appname", S), ("uuid", S),
    ("device", S), ("client", L), ("osversion", S), ("density", S), ("pw", L),
    ("ph", L), ("long", S), ("lat", S), ("provincename", S), ("cityname", S),
    ("ispid", L), ("ispname", S), ("networkmannerid", L), ("networkmannername", S),
    ("iseffective", L), ("isbilling", L), ("adspacetype", L), ("adspacetypename", S),
    ("devicetype", L), ("processnode", L), ("apptype", L), ("district", S),
    ("paymode", L), ("isbid", L), ("bidprice", D), ("winprice", D), ("iswin", L),
    ("cur", S), ("rate", D), ("cnywinprice", D), ("imei", S), ("mac", S),
    ("idfa", S), ("openudid", S), ("androidid", S), ("rtbprovince", S),
    ("rtbcity", S), ("rtbdistrict", S), ("rtbstreet", S), ("storeurl", S),
    ("realip", S), ("isqualityapp", L), ("bidfloor", D), ("aw", L), ("ah", L),
    ("imeimd5", S), ("macmd5", S), ("idfamd5", S), ("openudidmd5", S),
    ("androididmd5", S), ("imeisha1", S), ("macsha1", S), ("idfasha1", S),
    ("openudidsha1", S), ("androididsha1", S), ("uuidunknow", S), ("userid", S),
    ("iptype", L), ("initbidprice", D), ("adpayment", D), ("agentrate", D),
    ("lomarkrate", D), ("adxrate", D), ("title", S), ("keywords", S), ("tagid", S),
    ("callbackdate", S), ("channelid", S), ("mediatype", L),
]

# The landed log: ip first, then the delimited fields without ip, then four
# personal fields.
LOG_FIELDS: list[tuple[str, str]] = (
    [("ip", S)]
    + [f for f in DELIMITED_FIELDS if f[0] != "ip"]
    + [("email", S), ("tel", S), ("sex", S), ("age", S)]
)

DAY = "log_day"

# Strings that stay NULL when missing; every other string defaults to ''.
NULLABLE_STRINGS = ("ip", "requestdate", "callbackdate")

# The fifteen device-id columns, family by family: raw, md5, sha1.
ID_FAMILIES = ("imei", "mac", "idfa", "openudid", "androidid")
ID_COLUMNS: list[str] = [f"{fam}{kind}" for fam in ID_FAMILIES for kind in ("", "md5", "sha1")]

_TYPES = {S: StringType(), L: LongType(), D: DoubleType()}


def struct_of(fields: list[tuple[str, str]]) -> StructType:
    return StructType([StructField(n, _TYPES[t], True) for n, t in fields])


LOG_SCHEMA = struct_of(LOG_FIELDS)
LANDED_LOG_SCHEMA = StructType(LOG_SCHEMA.fields + [StructField(DAY, DateType(), True)])
DELIMITED_SCHEMA = struct_of(DELIMITED_FIELDS)

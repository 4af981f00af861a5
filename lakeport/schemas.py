"""Declared schemas of the raw inputs and of the lake tables.

Raw inputs are read with these schemas (never inferred), so a drifting source
fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()


def _struct(pairs):
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


# Admission records as the monthly binary files deliver them: numbers are
# doubles, everything else text, in file order.
ARRIVALS = _struct([
    ("cicid", _D), ("i94yr", _D), ("i94mon", _D), ("i94cit", _D), ("i94res", _D),
    ("i94port", _S), ("arrdate", _D), ("i94mode", _D), ("i94addr", _S), ("depdate", _D),
    ("i94bir", _D), ("i94visa", _D), ("count", _D), ("dtadfile", _S), ("visapost", _S),
    ("occup", _S), ("entdepa", _S), ("entdepd", _S), ("entdepu", _S), ("matflag", _S),
    ("biryear", _D), ("dtaddto", _S), ("gender", _S), ("insnum", _S), ("airline", _S),
    ("admnum", _D), ("fltno", _S), ("visatype", _S),
])

AIRPORT_CODES = _struct([(c, _S) for c in (
    "ident", "type", "name", "elevation_ft", "continent", "iso_country", "iso_region",
    "municipality", "gps_code", "iata_code", "local_code", "coordinates")])

CITY_DEMOGRAPHICS = _struct([(c, _S) for c in (
    "city", "state", "median_age", "male_population", "female_population",
    "total_population", "number_of_veterans", "foreign_born", "average_household_size",
    "state_code", "race", "count")])

COUNTRY_CODES = _struct([("name", _S), ("code", _S)])

SUBDIVISIONS = _struct([(c, _S) for c in ("country_code", "subdivision_name", "code", "category")])

# Later entries of admitted travellers, one row per entry.
REENTRIES = _struct([("reentry_id", T.LongType()), ("cicid", T.LongType()), ("arrdate", _D),
                     ("i94port", _S), ("i94mode", _D)])

LABEL_FILES = _struct([("file_name", _S), ("content", _S)])

RAW = {
    "arrivals": ARRIVALS,
    "airport_codes": AIRPORT_CODES,
    "city_demographics": CITY_DEMOGRAPHICS,
    "country_codes": COUNTRY_CODES,
    "subdivisions": SUBDIVISIONS,
    "label_files": LABEL_FILES,
    "reentries": REENTRIES,
}

# Conformed raw arrivals: ids bigint, codes and counts int, day numbers and
# text dates as dates, other text unchanged.
ARRIVALS_CONFORMED = _struct([
    ("cicid", T.LongType()), ("i94yr", T.IntegerType()), ("i94mon", T.IntegerType()),
    ("i94cit", T.IntegerType()), ("i94res", T.IntegerType()), ("i94port", _S),
    ("arrdate", T.DateType()), ("i94mode", T.IntegerType()), ("i94addr", _S),
    ("depdate", T.DateType()), ("i94bir", T.IntegerType()), ("i94visa", T.IntegerType()),
    ("count", T.IntegerType()), ("dtadfile", T.DateType()), ("visapost", _S), ("occup", _S),
    ("entdepa", _S), ("entdepd", _S), ("entdepu", _S), ("matflag", _S),
    ("biryear", T.IntegerType()), ("dtaddto", T.DateType()), ("gender", _S), ("insnum", _S),
    ("airline", _S), ("admnum", T.LongType()), ("fltno", _S), ("visatype", _S),
])

# Lake tables.
AIRPORT = _struct([
    ("airport_id", _S), ("airport_name", _S), ("airport_type", _S), ("region", _S),
    ("municipality", _S), ("coordinate_x", _D), ("coordinate_y", _D)])

COUNTRY = _struct([("country_name", _S), ("country_code", _S)])

REGION = _struct([("state_name", _S), ("state_code", _S), ("country_code", _S), ("country_state", _S)])

DEMOGRAPHICS = _struct([
    ("id", T.LongType()), ("city_name", _S), ("state_code", _S), ("median_age", _D),
    ("male_population", T.IntegerType()), ("female_population", T.IntegerType()),
    ("total_population", T.IntegerType()), ("foreign_born", T.IntegerType()),
    ("avg_household_size", _D), ("race", _S), ("race_population", T.IntegerType())])

IMMIGRATION = _struct([
    ("immi_id", T.LongType()), ("residency", T.IntegerType()), ("entry_port", _S),
    ("arrival_date", T.DateType()), ("transportation", T.IntegerType()), ("arrival_state", _S),
    ("departure_date", T.DateType()), ("age", T.IntegerType()), ("travel_purpose", T.IntegerType()),
    ("birth_year", T.IntegerType()), ("gender", _S), ("airline", _S), ("flight_number", _S),
    ("visa_type", _S)])

CODE_LIST = _struct([("source", _S), ("format_name", _S), ("code", _S), ("label", _S)])

DATES = _struct([
    ("date", T.DateType()), ("day", T.IntegerType()), ("week", T.IntegerType()),
    ("month", T.IntegerType()), ("year", T.IntegerType()), ("weekday", T.IntegerType())])

IMMIGRATION_COLUMNS = [f.name for f in IMMIGRATION.fields]

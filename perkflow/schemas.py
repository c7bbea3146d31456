"""Declared schemas of the inputs, the stored tables and the change envelope."""

from pyspark.sql import types as T

HR_SHEET = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("id_employee", T.LongType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("bu", T.StringType()),
    T.StructField("hire_date", T.DateType()),
    T.StructField("income", T.IntegerType()),
    T.StructField("contract_type", T.StringType()),
    T.StructField("vacation_days", T.IntegerType()),
    T.StructField("address", T.StringType()),
    T.StructField("movement_means", T.StringType()),
])

SPORT_SHEET = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("id_employee", T.LongType()),
    T.StructField("sport", T.StringType()),
])

# The next edition of both workbooks, under their own headers spelled plainly.
HR_WORKBOOK = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("id_salarie", T.LongType()),
    T.StructField("nom", T.StringType()),
    T.StructField("prenom", T.StringType()),
    T.StructField("date_de_naissance", T.DateType()),
    T.StructField("bu", T.StringType()),
    T.StructField("date_d_embauche", T.DateType()),
    T.StructField("salaire_brut", T.IntegerType()),
    T.StructField("type_de_contrat", T.StringType()),
    T.StructField("nombre_de_jours_de_cp", T.IntegerType()),
    T.StructField("adresse_du_domicile", T.StringType()),
    T.StructField("moyen_de_deplacement", T.StringType()),
])

SPORT_WORKBOOK = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("id_salarie", T.LongType()),
    T.StructField("pratique_d_un_sport", T.StringType()),
])

COORD = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())])

GEOCODES = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("candidates", T.ArrayType(COORD)),
])

ROUTES = T.StructType([
    T.StructField("origin_lat", T.DoubleType()),
    T.StructField("origin_lng", T.DoubleType()),
    T.StructField("dest_lat", T.DoubleType()),
    T.StructField("dest_lng", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("distance_m", T.LongType()),
])

ACTIVITIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_employee", T.LongType()),
    T.StructField("id_sport", T.IntegerType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("end_date", T.TimestampNTZType()),
    T.StructField("comment", T.StringType()),
])

ACTIVITY_CHANGES = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

FEED_RESPONSES = T.StructType([
    T.StructField("id_employee", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

INPUTS = {
    "hr_sheet": HR_SHEET,
    "sport_sheet": SPORT_SHEET,
    "hr_workbook": HR_WORKBOOK,
    "sport_workbook": SPORT_WORKBOOK,
    "geocodes": GEOCODES,
    "routes": ROUTES,
    "activities": ACTIVITIES,
    "activity_changes": ACTIVITY_CHANGES,
    "feed_responses": FEED_RESPONSES,
}

# Row image inside a change envelope: an activity with both dates as epoch
# microseconds of their wall-clock time.
ROW_IMAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_employee", T.LongType()),
    T.StructField("id_sport", T.IntegerType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("start_date", T.LongType()),
    T.StructField("end_date", T.LongType()),
    T.StructField("comment", T.StringType()),
])

# Envelope of one change message; the ``schema`` part is not read.
ENVELOPE = T.StructType([
    T.StructField("payload", T.StructType([
        T.StructField("before", ROW_IMAGE),
        T.StructField("after", ROW_IMAGE),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ])),
])

DIMENSION = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

EMPLOYEES = T.StructType([
    T.StructField("id_employee", T.LongType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("hire_date", T.DateType()),
    T.StructField("income", T.IntegerType()),
    T.StructField("vacation_days", T.IntegerType()),
    T.StructField("address", T.StringType()),
    T.StructField("id_bu", T.IntegerType()),
    T.StructField("id_movement_means", T.IntegerType()),
    T.StructField("id_contract_type", T.IntegerType()),
    T.StructField("id_sport", T.IntegerType()),
])

LAKE_ACTIVITIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_employee", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("start_date", T.LongType()),
    T.StructField("end_date", T.LongType()),
    T.StructField("comment", T.StringType()),
])

BENEFITS = T.StructType([
    T.StructField("id_employee", T.LongType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("movement_means", T.StringType()),
    T.StructField("home_office_distance_km", T.DoubleType()),
    T.StructField("bonus", T.DoubleType()),
    T.StructField("movement_means_anomaly", T.BooleanType()),
    T.StructField("extra_days", T.LongType()),
])

# Tables of the store, in load order.
STORE_TABLES = {
    "business_units": DIMENSION,
    "movement_means": DIMENSION,
    "contract_types": DIMENSION,
    "sports": DIMENSION,
    "employees": EMPLOYEES,
    "activities": ACTIVITIES,
}

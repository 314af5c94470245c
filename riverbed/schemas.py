"""Declared table layouts: staging, star, lake zones and keyed tables."""

from pyspark.sql.types import (DoubleType, FloatType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _struct(spec: str) -> StructType:
    types = {"string": StringType(), "int": IntegerType(), "bigint": LongType(),
             "double": DoubleType(), "float": FloatType(), "timestamp_ntz": TimestampNTZType()}
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


# Staging table of the app's play log, in the log's own column order and spelling.
STAGING_EVENTS = _struct(
    "artist string, auth string, firstName string, gender string, itemInSession int, "
    "lastName string, length double, level string, location string, method string, "
    "page string, registration double, sessionId int, song string, status int, ts bigint, "
    "userAgent string, userId string")

# Staging table of the song catalogue.
STAGING_SONGS = _struct(
    "num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
    "artist_location string, artist_name string, song_id string, title string, "
    "duration double, year int")

SONG_FILE = _struct(
    "song_id string, num_songs int, artist_id string, artist_latitude double, "
    "artist_longitude double, artist_location string, artist_name string, title string, "
    "duration double, year int")

SONGPLAYS_MATCHED = _struct(
    "songplay_id bigint, start_time timestamp_ntz, user_id string, level string, "
    "song_id string, artist_id string, session_id int, location string, user_agent string")

SONGPLAYS_ALL = _struct(
    "songplay_id string, start_time timestamp_ntz, userid string, level string, "
    "song_id string, artist_id string, sessionid int, location string, useragent string")

USERS = _struct("user_id string, first_name string, last_name string, gender string, level string")
USERS_DAG = _struct("userid string, firstname string, lastname string, gender string, level string")
SONGS = _struct("song_id string, title string, artist_id string, year int, duration double")
ARTISTS = _struct("artist_id string, name string, location string, latitude double, longitude double")
TIME = _struct("start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int")

CUSTOMER = _struct(
    "customername string, email string, phone string, birthday string, serialnumber string, "
    "registrationdate bigint, lastupdatedate bigint, sharewithresearchasofdate bigint, "
    "sharewithpublicasofdate bigint, sharewithfriendsasofdate bigint")
ACCELEROMETER = _struct("user string, timestamp bigint, x float, y float, z float")
STEP_TRAINER = _struct("sensorreadingtime bigint, serialnumber string, distancefromobject int")

# The daily CSV export: seventeen text fields, no user agent.
EVENT_CSV_COLUMNS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName",
                     "length", "level", "location", "method", "page", "registration",
                     "sessionId", "song", "status", "ts", "userId"]
EVENT_CSV = StructType([StructField(c, StringType(), True) for c in EVENT_CSV_COLUMNS])

# The consolidated play file keeps eleven of them, in this order.
CONSOLIDATED_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length",
                        "level", "location", "sessionId", "song", "userId"]

SONGS_BY_SESSION = _struct(
    "sessionId int, itemInSession int, artist string, length float, song_title string")
SONGS_BY_USER_SESSION = _struct(
    "userId int, sessionId int, itemInSession int, artist string, song_title string, "
    "first_name string, last_name string")
LISTENERS_BY_SONG = _struct("song_title string, userId int, first_name string, last_name string")

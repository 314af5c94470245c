"""DuckDB statements of the lakehouse zone tables and sensor reports."""

CUSTOMER_COLS = ("customername, email, phone, birthday, serialnumber, registrationdate, "
                 "lastupdatedate, sharewithresearchasofdate, sharewithpublicasofdate, "
                 "sharewithfriendsasofdate")

CUSTOMER_TRUSTED_SQL = f"""
SELECT {CUSTOMER_COLS} FROM customer_landing
WHERE sharewithresearchasofdate IS NOT NULL AND sharewithresearchasofdate <> 0
"""

CUSTOMER_TRUSTED_LITERAL_SQL = f"""
SELECT {CUSTOMER_COLS} FROM customer_landing WHERE sharewithresearchasofdate IS DISTINCT FROM 0
"""

ACCELEROMETER_TRUSTED_SQL = f"""
SELECT a."user", a."timestamp", a.x, a.y, a.z
FROM accelerometer_landing a JOIN ({CUSTOMER_TRUSTED_SQL}) c ON c.email = a."user"
"""

CUSTOMER_CURATED_SQL = f"""
SELECT DISTINCT * FROM ({CUSTOMER_TRUSTED_SQL}) c
WHERE EXISTS (SELECT 1 FROM accelerometer_landing a WHERE a."user" = c.email)
"""

STEP_COLS = ("s.serialnumber, s.sensorreadingtime, s.distancefromobject, c.customername, c.email, "
             "c.birthday, c.sharewithpublicasofdate, c.sharewithresearchasofdate, "
             "c.sharewithfriendsasofdate, c.lastupdatedate, c.phone")

STEP_TRAINER_TRUSTED_SQL = f"""
SELECT {STEP_COLS} FROM step_trainer_landing s
JOIN ({CUSTOMER_TRUSTED_SQL}) c ON s.serialnumber = c.serialnumber
"""

STEP_TRAINER_TRUSTED_CURATED_SQL = f"""
SELECT {STEP_COLS} FROM step_trainer_landing s
JOIN ({CUSTOMER_CURATED_SQL}) c ON s.serialnumber = c.serialnumber
"""

MACHINE_LEARNING_CURATED_SQL = f"""
SELECT st.*, a."user", a."timestamp", a.x, a.y, a.z
FROM ({STEP_TRAINER_TRUSTED_SQL}) st JOIN ({ACCELEROMETER_TRUSTED_SQL}) a
  ON st.sensorreadingtime = a."timestamp"
"""

MACHINE_LEARNING_CURATED_SAME_USER_SQL = f"""
SELECT st.*, a."user", a."timestamp", a.x, a.y, a.z
FROM ({STEP_TRAINER_TRUSTED_SQL}) st JOIN ({ACCELEROMETER_TRUSTED_SQL}) a
  ON st.sensorreadingtime = a."timestamp" AND st.email = a."user"
"""

PHONE_SESSION_STATS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({ACCELEROMETER_TRUSTED_SQL}) t)
SELECT "user", DATE '1970-01-01' + CAST("timestamp" // 86400000 AS INTEGER) AS day,
  count(*) AS readings, min("timestamp") AS first_ms, max("timestamp") AS last_ms,
  avg(sqrt(CAST(x AS DOUBLE) * x + CAST(y AS DOUBLE) * y + CAST(z AS DOUBLE) * z)) AS mean_magnitude
FROM r GROUP BY 1, 2
"""

DEVICE_DAILY_USAGE_SQL = """
SELECT serialnumber, DATE '1970-01-01' + CAST(sensorreadingtime // 86400000 AS INTEGER) AS day,
  count(*) AS readings, min(distancefromobject) AS min_distance, max(distancefromobject) AS max_distance,
  avg(distancefromobject) AS avg_distance, count(*) FILTER (WHERE distancefromobject IS NULL) AS null_distance
FROM step_trainer_landing GROUP BY 1, 2
"""

CONSENT_SUMMARY_SQL = """
WITH s AS (
  SELECT email, 'research' AS purpose, sharewithresearchasofdate AS v FROM customer_landing
  UNION ALL SELECT email, 'public', sharewithpublicasofdate FROM customer_landing
  UNION ALL SELECT email, 'friends', sharewithfriendsasofdate FROM customer_landing),
t AS (SELECT email, purpose, CASE WHEN v IS NULL THEN 'unknown' WHEN v = 0 THEN 'declined'
        ELSE 'granted' END AS state FROM s),
g AS (SELECT p.purpose, st.state FROM (VALUES ('research'), ('public'), ('friends')) p(purpose),
        (VALUES ('granted'), ('declined'), ('unknown')) st(state))
SELECT g.purpose, g.state, count(t.purpose) AS records, count(DISTINCT t.email) AS emails
FROM g LEFT JOIN t ON g.purpose = t.purpose AND g.state = t.state GROUP BY 1, 2
"""

DUPLICATE_SERIAL_REPORT_SQL = """
WITH c AS (SELECT serialnumber, count(DISTINCT email) AS emails, count(*) AS records
           FROM customer_landing WHERE serialnumber IS NOT NULL GROUP BY 1 HAVING count(DISTINCT email) >= 2),
s AS (SELECT serialnumber, count(*) AS n FROM step_trainer_landing GROUP BY 1)
SELECT c.serialnumber, c.emails, c.records, coalesce(s.n, 0) AS device_readings
FROM c LEFT JOIN s ON c.serialnumber = s.serialnumber
"""

CUSTOMER_LATEST_RECORD_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY lastupdatedate DESC NULLS LAST,
      customername DESC NULLS LAST, phone DESC NULLS LAST, birthday DESC NULLS LAST,
      serialnumber DESC NULLS LAST, registrationdate DESC NULLS LAST,
      sharewithresearchasofdate DESC NULLS LAST, sharewithpublicasofdate DESC NULLS LAST,
      sharewithfriendsasofdate DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY email) AS versions
  FROM customer_landing)
SELECT {CUSTOMER_COLS}, versions FROM r WHERE rn = 1
"""

CUSTOMER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE pairs AS (
  SELECT DISTINCT email, serialnumber FROM customer_landing
  WHERE email IS NOT NULL AND serialnumber IS NOT NULL),
edges AS (
  SELECT DISTINCT a.email AS src, b.email AS dst FROM pairs a JOIN pairs b USING (serialnumber)),
nodes AS (SELECT DISTINCT email FROM customer_landing WHERE email IS NOT NULL),
reach(src, dst) AS (
  SELECT email, email FROM nodes
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
comp AS (SELECT src AS email, min(dst) AS group_id FROM reach GROUP BY src)
SELECT email, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM comp
"""

JSON_ZONE_APPEND_SQL = f"""
SELECT * FROM ({ACCELEROMETER_TRUSTED_SQL}) a UNION ALL SELECT * FROM ({ACCELEROMETER_TRUSTED_SQL}) b
"""

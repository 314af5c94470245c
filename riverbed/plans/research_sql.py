"""DuckDB statements of the research jobs."""

_TRUE_DEVICES = """
people AS (SELECT DISTINCT lower(trim(email)) AS person FROM customer_landing WHERE email IS NOT NULL),
pairs AS (
  SELECT p.person, s.serialnumber AS serial, count(DISTINCT a."timestamp") AS n
  FROM people p JOIN accelerometer_landing a ON lower(trim(a."user")) = p.person
  JOIN step_trainer_landing s ON s.sensorreadingtime = a."timestamp"
  WHERE s.serialnumber IS NOT NULL GROUP BY ALL),
assigned AS (
  SELECT * FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM pairs o WHERE o.person = p.person AND o.serial <> p.serial AND o.n >= p.n)
    AND NOT EXISTS (SELECT 1 FROM pairs o WHERE o.serial = p.serial AND o.person <> p.person AND o.n >= p.n))
"""

CUSTOMER_DEVICE_REPAIR_SQL = f"""
WITH {_TRUE_DEVICES}
SELECT p.person, a.serial, coalesce(a.n, 0),
  CASE WHEN a.serial IS NOT NULL THEN EXISTS (
    SELECT 1 FROM customer_landing c WHERE lower(trim(c.email)) = p.person AND c.serialnumber = a.serial) END
FROM people p LEFT JOIN assigned a USING (person)
"""

_RELEASED = f"""{_TRUE_DEVICES},
newest AS (
  SELECT lower(trim(email)) AS person, sharewithresearchasofdate AS consent FROM customer_landing
  QUALIFY rank() OVER (PARTITION BY lower(trim(email)) ORDER BY lastupdatedate DESC) = 1),
consenting AS (SELECT person FROM newest GROUP BY person HAVING bool_and(coalesce(consent, 0) <> 0)),
released AS (
  SELECT DISTINCT person, s.sensorreadingtime, s.distancefromobject, a.x, a.y, a.z
  FROM assigned JOIN consenting USING (person)
  JOIN step_trainer_landing s ON s.serialnumber = serial
  JOIN accelerometer_landing a ON lower(trim(a."user")) = person AND a."timestamp" = s.sensorreadingtime)
"""

#: Without the subject's id, which is free.
RESEARCH_TRAINING_SET_SQL = f"""
WITH {_RELEASED} SELECT sensorreadingtime, distancefromobject, x, y, z FROM released
"""

#: Without the subject's id, which is free.
TRAINING_FEATURE_WINDOWS_SQL = f"""
WITH {_RELEASED},
r AS (SELECT *, sqrt(x::DOUBLE * x::DOUBLE + y::DOUBLE * y::DOUBLE + z::DOUBLE * z::DOUBLE) AS m FROM released)
SELECT sensorreadingtime // 1000 * 1000, count(*), avg(x::DOUBLE), avg(y::DOUBLE), avg(z::DOUBLE), avg(m), stddev_pop(m),
  avg(distancefromobject) FROM r GROUP BY person, sensorreadingtime // 1000
"""

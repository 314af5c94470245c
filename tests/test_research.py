"""True devices and the research release, against SQL and on hand-written records."""

import pytest

from riverbed import schemas
from riverbed.plans import research, research_sql
from conftest import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(research.customer_device_repair_job(spark, root),
                     duck(root, research_sql.CUSTOMER_DEVICE_REPAIR_SQL))
    assert_same_rows(research.research_training_set_job(spark, root).drop("subject_id"),
                     duck(root, research_sql.RESEARCH_TRAINING_SET_SQL))
    assert_same_rows(research.training_feature_windows_job(spark, root).drop("subject_id"),
                     duck(root, research_sql.TRAINING_FEATURE_WINDOWS_SQL))


# Made-up customer records and readings.
@pytest.fixture
def inputs(spark):
    customers = [(" Ann@x", "S2", 1, 5), ("ann@x", "S9", 2, 7), ("bob@x", "S2", 1, 5), ("bob@x", "S2", 2, 0),
                 ("cat@x", "S3", 1, 5), ("dan@x", "S3", 1, 5), ("eve@x", "S5", 3, 5), ("eve@x", "S5", 3, None)]
    phones = [("ann@x", 1), ("ANN@x ", 2), ("ann@x", 2), ("bob@x", 2), ("bob@x", 3), ("bob@x", 4),
              ("cat@x", 10), ("dan@x", 10), ("eve@x", 20), ("nobody@x", 1), (None, 1)]
    steps = [(1, "S1", 100), (2, "S1", 101), (2, "S1", 101), (2, "S2", 102), (3, "S2", 103), (4, "S2", None),
             (10, "S3", 104), (20, "S5", 105), (1, None, 106)]
    return (spark.createDataFrame([("n", e, "555", None, s, 1, at, share, None, None) for e, s, at, share in customers],
                                  schemas.CUSTOMER),
            spark.createDataFrame([(u, t, 0.5, 0.0, 0.0) for u, t in phones], schemas.ACCELEROMETER),
            spark.createDataFrame(steps, schemas.STEP_TRAINER))


def test_devices_by_shared_instants(inputs):
    got = {tuple(r) for r in research.customer_device_repair(*inputs).collect()}
    assert got == {("ann@x", "S1", 2, False), ("bob@x", "S2", 3, True), ("eve@x", "S5", 1, True),
                   ("cat@x", None, 0, None), ("dan@x", None, 0, None)}  # both share one instant with S3


def test_readings_are_counted_before_people_are_looked_up(inputs):
    """A person may hold a large share of all readings, so these must not be gathered by person."""
    plan = research.true_devices(*inputs)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert ["person#" in line for line in joins] == [True, False], plan  # the outer join comes first


def test_release_needs_present_consent_and_hides_people(inputs):
    rows = research.research_training_set(*inputs, key="k").collect()
    assert sorted((r.sensorreadingtime, r.distancefromobject) for r in rows) == [(1, 100), (2, 101)]
    assert len({r.subject_id for r in rows}) == 1 and "ann" not in rows[0].subject_id
    again = research.research_training_set(*inputs).first()
    assert again.subject_id != rows[0].subject_id


def test_features_sort_no_readings_by_device(inputs):
    """A busy device's readings would all be sorted in one task."""
    plan = research.feature_windows(research.research_training_set(*inputs))._jdf.queryExecution().optimizedPlan().toString()
    by_device = [line for line in plan.splitlines() if "Join Inner" in line and "serialnumber#" in line]
    assert len(by_device) == 1 and "strategy=shuffle_hash" in by_device[0], plan


def test_feature_windows_keep_people_and_seconds_apart(spark):
    """Made-up readings: two of one second, one of the next, and one of another subject."""
    rows = [("a", 1000, 4, 3.0, 4.0, 0.0), ("a", 1999, None, 0.0, 0.0, 1.0), ("a", 2000, None, 1.0, 0.0, 0.0),
            ("b", 1000, 8, 0.0, 2.0, 0.0)]
    training = spark.createDataFrame(rows, "subject_id string, sensorreadingtime long, distancefromobject int, "
                                           "x float, y float, z float")
    assert sorted(tuple(r) for r in research.feature_windows(training).collect()) == [
        ("a", 1000, 2, 1.5, 2.0, 0.5, 3.0, 2.0, 4.0), ("a", 2000, 1, 1.0, 0.0, 0.0, 1.0, 0.0, None),
        ("b", 1000, 1, 0.0, 2.0, 0.0, 2.0, 0.0, 8.0)]


def test_readings_are_spread_before_repeats_are_removed(inputs):
    """Removing repeats where files are read would hold all rows of a file in one task."""
    plan = research.research_training_set(*inputs)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    instants = [below for line, below in zip(plan, plan[1:]) if "Aggregate [" in line and
                any(f"{at}#" in line.split("],")[0] for at in ("at", "sensorreadingtime"))]
    assert len(instants) == 4 and all("RepartitionByExpression" in line for line in instants), "\n".join(plan)

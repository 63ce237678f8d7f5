"""Overlapping stays against a comparison of all pairs (all stays are made up for the tests)."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from carelake.operators import claims
from carelake.sources import raw
from carelake.streaming import stay_alerts


def brute(stays):
    """First conflict of each stay: tuples of claim, person, provider, start and end."""
    found = {}
    for claim, person, provider, start, end in stays:
        others = [(s, c, e) for c, p, q, s, e in stays if p == person and q != provider and s < end and start < e]
        if others:
            s, other, e = min(others)
            found[claim] = (person, provider, other, (min(end, e) - max(start, s)).days)
    return found


def as_dict(rows):
    return {r["claim_id"]: (r["beneficiary_id"], r["provider_number"], r["conflict_claim_id"], r["overlap_days"]) for r in rows}


def random_stays(n, seed):
    rng = random.Random(seed)
    stays = []
    for i in range(n):
        start = dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(60))
        stays.append((f"c{i}", rng.choice("ppppqr"), rng.choice("ABC"), start, start + dt.timedelta(days=rng.choice([0, 0, 1, 3, 40]))))
    return stays


@pytest.mark.parametrize("count", [20, 60, 300])
def test_first_conflicts_equal_all_pairs(spark, count):
    for seed in range(3):
        stays = random_stays(count, seed)
        table = spark.createDataFrame(stays, "claim_id string, beneficiary_id string, provider_number string, "
                                             "claim_start_date date, claim_end_date date")
        assert as_dict(stay_alerts.overlapping_stays(table).collect()) == brute(stays)


def test_alerts_of_the_lake(spark, lake):
    headers = claims.claim_headers_job(spark, lake)
    stays = stay_alerts.stays(headers, raw.claim_type_codes(spark, lake)).collect()
    assert as_dict(stay_alerts.overlapping_stay_alerts_job(spark, lake).collect()) == brute([tuple(s) for s in stays])


def test_late_stays_change_alerts_once(spark, lake_small):
    """In batches, with one that is repeated after a stop, the last alerts are those of all lines."""
    lines = raw.claim_raw(spark, lake_small).where("CLM_ID is not null").limit(0)
    codes = raw.claim_type_codes(spark, lake_small)
    stays, base = random_stays(60, 7), tempfile.mkdtemp(prefix="carelake-alerts-")
    raised = []
    for batch in [0, 1, 1, 2]:
        part = [(i, s) for i, s in enumerate(stays) if i % 3 == batch]
        rows = spark.createDataFrame([(i, "pqr".index(s[1]), s[2], str(s[3]), str(s[4]), "60") for i, s in part],
                                     "CLM_ID long, BENE_ID long, PRVDR_NUM string, CLM_FROM_DT string, CLM_THRU_DT string, NCH_CLM_TYPE_CD string")
        given = lines.unionByName(rows, allowMissingColumns=True)
        raised.append(as_dict(stay_alerts.raise_alerts(given, batch, base, codes).collect()))
    assert raised[1] == raised[2] and all(raised)
    want = brute([(str(i), str("pqr".index(s[1])), *s[2:]) for i, s in enumerate(stays)])
    alerts = stay_alerts._table(spark, f"{base}/alerts", stay_alerts.CONFLICT_SCHEMA)
    assert as_dict(stay_alerts.current_alerts(alerts).collect()) == want
    assert alerts.groupBy("claim_id", "conflict_claim_id").count().where(F.col("count") > 1).count() == 0

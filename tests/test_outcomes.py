"""Survival, excess cost, last months of life and polypharmacy against plain Python over whole lakes."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from carelake.operators import claims, drugs, enrollment, outcomes, silver, staging
from carelake.sources import raw


def day(text):
    return dt.date.fromisoformat(text)


@pytest.fixture
def people(spark, lake):
    rows = silver.silver_from_raw(raw.beneficiary_raw(spark, lake)).collect()
    return {r["beneficiary_id"]: r for r in rows if r["beneficiary_id"] is not None}


def _categories(spark, lake):
    """(beneficiary, start of service, category) of all claim lines."""
    for r in staging.claim_lines(raw.claim_raw(spark, lake)).collect():
        for i in (1, 2, 3):
            code = (r[f"diagnosis_code_{i}"] or "").replace(".", "").replace(" ", "").upper()
            if len(code) >= 3 and r["beneficiary_id"] is not None and r["claim_start_date"]:
                yield r["beneficiary_id"], r["claim_start_date"], code[:3]


def test_survival(spark, lake, people):
    onset = {}
    for person, start, category in _categories(spark, lake):
        onset[person, category] = min(start, onset.get((person, category), start))
    followed = defaultdict(list)
    for (person, category), start in onset.items():
        p = people.get(person)
        end = p and (p["death_date"] or (p["enrollment_year"] and dt.date(p["enrollment_year"], 12, 31)))
        if end and start <= end:
            followed[category].append(((end - start).days, p["death_date"] is not None))
    want = {}
    for category, rows in followed.items():
        alive = 1.0
        for days in sorted({d for d, died in rows if died}):
            at_risk, deaths = sum(d >= days for d, _ in rows), sum(d == days and died for d, died in rows)
            alive *= 1 - deaths / at_risk
            want[category, days] = (at_risk, deaths, pytest.approx(alive))
    got = {(r["category"], r["days"]): (r["at_risk"], r["deaths"], r["survival"])
           for r in outcomes.survival_after_diagnosis_job(spark, lake).collect()}
    assert got == want and got


def test_excess_cost(spark, lake, people):
    events = staging.settled_drug_events(raw.drug_event_raw(spark, lake))
    cost = {(r["beneficiary_id"], r["year"]): float(r["medical_paid"] + r["drug_cost"])
            for r in enrollment.annual_cost(claims.headers_from_lake(spark, lake), events).collect()}
    having = defaultdict(set)
    for person, start, category in _categories(spark, lake):
        having[person, start.year].add(category)
    groups = defaultdict(list)
    for r in staging.person_years(staging.stg_beneficiaries(raw.beneficiary_raw(spark, lake))).collect():
        key, p = (r["beneficiary_id"], r["enrollment_year"]), people[r["beneficiary_id"]]
        age = p["birth_date"] and math.floor((key[1] - p["birth_date"].year) / 10)
        groups[key[1], p["gender"], age].append((cost.get(key, 0.0), having[key]))
    found = defaultdict(list)
    for (year, _, _), members in groups.items():
        for category in set().union(*[c for _, c in members]):
            peers = [paid for paid, c in members if category not in c]
            if peers:
                found[year, category] += [(paid, sum(peers) / len(peers)) for paid, c in members if category in c]
    want = {k: (len(v), *[pytest.approx(x, abs=1e-6) for x in (
        sum(a for a, _ in v) / len(v), sum(b for _, b in v) / len(v), sum(a - b for a, b in v) / len(v))]) for k, v in found.items()}
    got = {(r["enrollment_year"], r["category"]): (r["people"], r["mean_cost"], r["peer_cost"], r["excess_cost"])
           for r in outcomes.condition_excess_cost_job(spark, lake).collect()}
    assert got == want and got


def test_end_of_life(spark, lake, people):
    services = enrollment.services(claims.headers_from_lake(spark, lake),
                                   staging.settled_drug_events(raw.drug_event_raw(spark, lake)), raw.claim_type_codes(spark, lake))
    facts = [r for r in services.collect() if r["service_date"]]
    first = min(r["service_date"] for r in facts)
    died = {i: p["death_date"] for i, p in people.items() if p["death_date"] and (p["death_date"] - first).days >= 359}
    deaths, spent = Counter(d.year for d in died.values()), defaultdict(lambda: [set(), 0])
    for r in facts:
        if r["beneficiary_id"] in died:
            death = died[r["beneficiary_id"]]
            days = (death - r["service_date"]).days
            if 0 <= days <= 359:
                cell = spent[death.year, days // 30 + 1, r["category"]]
                cell[0].add(r["beneficiary_id"])
                cell[1] += r["amount"] or 0
    want = {k: (len(ids), paid, deaths[k[0]], pytest.approx(float(paid) / deaths[k[0]])) for k, (ids, paid) in spent.items()}
    got = {(r["death_year"], r["month"], r["category"]): (r["people"], r["amount"], r["deaths"], r["mean_amount"])
           for r in outcomes.end_of_life_spending_job(spark, lake).collect()}
    assert got == want


def _periods(events, at_least):
    taken = defaultdict(lambda: defaultdict(set))
    for r in events:
        if r["beneficiary_id"] is not None and r["product_service_id"] is not None and r["service_date"] and (r["days_supply"] or 0) > 0:
            for i in range(int(r["days_supply"])):
                taken[r["beneficiary_id"]][r["service_date"] + dt.timedelta(i)].add(r["product_service_id"])
    out = set()
    for person, days in taken.items():
        run = []
        for d in [*sorted(d for d, products in days.items() if len(products) >= at_least), None]:
            if run and (d is None or d != run[-1] + dt.timedelta(1)):
                out.add((person, run[0], run[-1], max(len(days[x]) for x in run), tuple(sorted(set().union(*[days[x] for x in run])))))
                run = []
            run.append(d)
    return out


@pytest.mark.parametrize("at_least", [1, 2, 5])
def test_polypharmacy(spark, lake, at_least):
    events = staging.settled_drug_events(raw.drug_event_raw(spark, lake))
    got = [(*r[:4], tuple(r[4])) for r in drugs.polypharmacy_periods(events, at_least).collect()]
    assert len(got) == len(set(got)) and set(got) == _periods(events.collect(), at_least)


def test_periods_on_adjoining_days(spark):
    # Made-up fills: products change within a period, and one ends on the day before the next period begins.
    fills = [("p", "a", "2020-12-30", 4), ("p", "b", "2020-12-30", 2), ("p", "c", "2021-01-01", 2), ("p", "a", "2021-01-03", 1),
             ("p", "d", "2021-01-04", 2), ("p", "e", "2021-01-04", 1), ("q", "a", "2020-01-01", 9), ("q", "a", "2020-01-02", 1),
             (None, "a", "2020-01-01", 9), ("q", None, "2020-01-01", 9), ("q", "b", None, 9), ("q", "b", "2020-01-01", 0)]
    events = spark.createDataFrame([(p, x, t and day(t), n) for p, x, t, n in fills],
                                   "beneficiary_id string, product_service_id string, service_date date, days_supply bigint")
    got = [tuple(r) for r in drugs.polypharmacy_periods(events, 2).orderBy("period_start").collect()]
    assert got == [("p", day("2020-12-30"), day("2021-01-02"), 2, ["a", "b", "c"]),
                   ("p", day("2021-01-04"), day("2021-01-04"), 2, ["d", "e"])]
    assert drugs.polypharmacy_periods(events.limit(0)).collect() == []

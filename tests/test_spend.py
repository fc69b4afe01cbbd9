"""Cost reports on a few hand-built postings and deals, with the expected rows written out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlens.operators import spend


@pytest.fixture()
def tables(spark):
    def build(postings, leads, campaigns=(("A", "email"), ("B", None))):
        costs = [(i, c, day, None if amount is None else Decimal(amount)) for i, c, day, amount in postings]
        return (spark.createDataFrame(list(campaigns), "campaign_id string, channel string"),
                spark.createDataFrame(costs, "cost_id bigint, campaign_id string, cost_date string, amount decimal(18,2)"),
                spark.createDataFrame(leads, "lead_id string, campaign_id string, created_at string, converted int, converted_at string, deal_value double"))

    return build


def test_each_measure_has_a_date_of_its_own(tables):
    postings = [(1, "A", "2024-01-01", "10.5"), (1, "A", "2024-01-01", "10.5"), (2, "A", "2024-01-07", "-0.5"), (3, "A", "2024-01-08", None),
                (4, "A", "08/01/2024", "99"), (5, "B", "2024-01-02", "3"), (6, "X", "2024-01-02", "7"), (7, None, "2024-01-02", "7")]
    leads = [("1", "A", "2024-01-03", 1, "2024-01-09", 5.0), ("2", "A", "n/a", 1, "2024-01-10", 5.0), ("3", "A", "2024-01-15 00:30:00+02:00", 0, None, 0.0),
             ("4", "B", "", 1, "soon", 1.0)]
    got = {(r.channel, str(r.week)): (r.spend, r.leads, r.conversions, r.cac) for r in spend.weekly_efficiency(*tables(postings, leads)).collect()}
    # the third lead was created on Sunday the 14th, UTC
    assert got == {("email", "2024-01-01"): (10.0, 1, 0, 0.0), ("email", "2024-01-08"): (0.0, 1, 2, 0.0), (None, "2024-01-01"): (3.0, 0, 0, 0.0)}


def test_a_dip_after_recovery_moves_the_payback_date(tables):
    postings = [(1, "A", "2024-01-02", "100"), (2, "A", "2024-02-01", "50"), (3, "B", "2024-01-05", "10")]
    leads = [("1", "A", "", 1, "2024-01-10", 120.0), ("2", "A", "", 1, "2024-03-01", 30.0), ("3", "B", "", 1, "2024-01-01", 10.0), ("4", "B", "", 0, "2024-01-01", 90.0)]

    def run(*more):
        return {r.campaign_id: (r.spend, r.income, r.payback_date and str(r.payback_date), r.payback_days)
                for r in spend.payback(*tables([*postings, *more], leads)).collect()}

    # A is ahead from 10 January, falls behind on 1 February and recovers on 1 March; B earned its cost before it arose
    assert run() == {"A": (150.0, 150.0, "2024-03-01", 59), "B": (10.0, 10.0, "2024-01-05", 0)}
    assert run((4, "A", "2024-04-01", "0.01"))["A"] == (150.01, 150.0, None, None)


def test_all_posted_cost_is_accounted_for(spark, tables):
    _, costs, leads = tables(
        [(1, "A", "x", "90"), (2, "B", None, "10"), (3, None, None, "5"), (4, "C", None, "7")],
        [("l1", "A", "", 0, None, 0.0), ("l2", "A", "", 0, None, 0.0), ("l3", "A", "", 0, None, 0.0), ("l4", "B", "", 0, None, 0.0)])
    groups = spark.createDataFrame(
        [("lead", "l1", "g"), ("lead", "l2", "g"), ("customer", "c1", "g"), ("customer", "c2", "g"), ("lead", "l4", "h"), ("customer", "c3", "i")],
        "id_kind string, id_value string, group_key string")
    customers = spark.createDataFrame([("c1", "Champions", Decimal(120)), ("c2", "Lost", Decimal(0)), ("c3", "Lost", Decimal(8))],
                                      "customer_id string, segment string, monetary decimal(38,2)")
    got = {r.segment: (r.customers, r.cost, r.revenue, r.roas) for r in spend.acquisition_return(costs, leads, groups, customers).collect()}
    # two of A's three leads belong to c1 and c2: each takes 30 of its 90; c3 matches no lead
    assert got == {"Champions": (1, 30.0, 120.0, 4.0), "Lost": (1, 30.0, 0.0, 0.0), None: (0, 52.0, 0.0, 0.0)}
    assert sum(cost for _, cost, _, _ in got.values()) == 112
    assert spend.acquisition_return(costs.limit(0), leads, groups, customers.limit(0)).collect()[0].cost == 0

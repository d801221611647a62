"""Orders cut to a budget, against a plain loop with exact decimals."""

from decimal import Decimal

from tillwise.operators.purchasing import order_within_budget

LINES = [  # site, ingredient, packs, pack cost, reason, revenue
    (1, "A", 3, 0.1, None, 50.0), (1, "B", 2, 0.7, None, 90.0), (1, "C", 5, 0.0, None, 1.0), (1, "D", 4, 0.25, None, 50.0),
    (1, "E", 9, 1.0, "Capacity", 99.0), (2, "A", 0, 0.1, None, None), (2, "B", 1, 5.0, None, 7.0), (3, "A", 3, 0.1, None, 2.0),
]


def plain(budgets):
    funded = {}
    for site in {line[0] for line in LINES}:
        own = [x for x in LINES if x[0] == site and x[4] is None]
        left = Decimal(str(budgets.get(site, sum(x[2] * Decimal(str(x[3])) for x in own) / 2)))
        for _, ingredient, packs, cost, _, _ in sorted(own, key=lambda x: (-(x[5] or 0), x[1])):
            cost = Decimal(str(cost))
            bought = packs if not cost else min(packs, int(left // cost))
            left -= bought * cost
            funded[site, ingredient] = (bought, float(bought * cost))
    return funded


def test_orders_within_their_budgets(spark):
    checked = spark.createDataFrame([x[:5] for x in LINES],
                                    "site_id long, ingredient_id string, packs long, purchase_unit_cost double, reason string")
    revenue = spark.createDataFrame([(x[0], x[1], x[5]) for x in LINES if x[5]],
                                    "site_id long, ingredient_id string, revenue double")
    for budgets in ({}, {3: 0.3}, {1: 100.0, 2: 5.0}, {1: 0.0, 2: 4.99}):
        given = spark.createDataFrame(list(budgets.items()), "site_id long, budget double") if budgets else None
        got = order_within_budget(checked, revenue, given).collect()
        assert {(r.site_id, r.ingredient_id): (r.funded_units, r.funded_cost) for r in got} == plain(budgets)
        assert len(got) == 7

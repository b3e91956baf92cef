"""Reports sum facts per dimension key before any join, so joins do not move single facts."""

import re

import pytest

from tillroll.plans import reports

JOBS = ["revenue_by_category", "revenue_by_brand", "top_products", "top_products_per_category", "customer_segments",
        "revenue_by_state", "revenue_by_country", "discount_by_category", "brand_share_in_category",
        "revenue_category_date_rollup", "revenue_geo_rollup", "customer_version_coverage", "customer_lifetime_value",
        "new_vs_returning_customers", "cohort_retention", "top_customers", "revenue_by_state_as_of"]


def operators_above_facts(plan: str) -> list[str]:
    """For every scan of the facts, the first join or aggregate above it in the plan."""
    found, above = [], []
    for line in plan.splitlines():
        depth = re.search(r"[A-Za-z]", line)
        if not depth:
            continue
        name = line[depth.start():]
        above = [(d, n) for d, n in above if d < depth.start()]
        if name.startswith("Relation") and "order_item_id" in name:
            found.append(next(n for _, n in reversed(above) if n.startswith(("Join", "Aggregate"))))
        above.append((depth.start(), name))
    return found


@pytest.mark.parametrize("name", JOBS)
def test_facts_are_aggregated_below_joins(spark, sf001, name):
    plan = getattr(reports, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    above = operators_above_facts(plan)
    assert above and all(n.startswith("Aggregate") for n in above)

"""List price in force at a time, against a brute-force Python lookup."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from tillspark.operators.asof import price_as_of, price_intervals

from .builders import frame


def test_price_as_of_matches_brute_force(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2025, 1, 1)
    products = [(p, f"P{p}", "B", None if p == 7 else Decimal(f"{p}0.00"), 1001)
                for p in range(1, 9)]
    changes, seen = [], set()
    while len(changes) < 40:
        p, day = rnd.randint(1, 8), rnd.randint(0, 60)
        if (p, day) in seen:
            continue  # one price per product and start time, as the feed promises
        seen.add((p, day))
        changes.append((p, Decimal(f"{rnd.randint(1, 300)}.99"), t0 + dt.timedelta(days=day)))
    changes += changes[:5]  # re-sent copies
    changes.append((99, Decimal("1.00"), t0))  # change of a product not in the catalog
    lines = [("retail", i, rnd.randint(1, 10), 1,
              t0 + dt.timedelta(days=rnd.randint(-5, 70), hours=rnd.randint(0, 23)))
             for i in range(400)]
    for i, (p, _, at) in enumerate(changes[:10]):
        lines.append(("online", 1000 + i, p, 1, at))  # exactly at a change
    df = spark.createDataFrame(lines, "channel string, doc_id bigint, product_id bigint, "
                                      "quantity int, loaded_at timestamp")
    iv = price_intervals(frame(spark, "products", products),
                         frame(spark, "price_changes", changes))
    got = {(r.channel, r.doc_id): (r.base_price, r.product_known)
           for r in price_as_of(df, iv).collect()}
    catalog = {p[0]: p[3] for p in products}
    for channel, doc, product, _, at in lines:
        if product not in catalog:
            want = (None, False)
        else:
            earlier = [c for c in changes if c[0] == product and c[2] <= at]
            price = max(earlier, key=lambda c: c[2])[1] if earlier else catalog[product]
            want = (price, True)
        assert got[(channel, doc)] == want, (channel, doc, product, at)

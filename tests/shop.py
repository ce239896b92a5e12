"""Made-up invoice lines of a small shop, with the odd rows that real exports have."""

import random
from decimal import Decimal

from basketwise.operators.cleaning import clean_lines
from tests.edge_rows import edge_frame


def made_up_lines(seed: int, lines: int = 3000, codes: int = 12, customers: int = 40):
    """Raw rows of seven months; customer ``hot`` has a third of them, and many rows tie in time."""
    r = random.Random(seed)
    rows = []
    while len(rows) < lines:
        customer = "hot" if r.random() < 0.33 else r.choice([None, " ", *map(str, range(customers))])
        month, day = r.choice([(11, 23), (12, 23), (1, 24), (2, 24), (4, 24), (5, 24), (6, 24)]), r.randint(1, 28)
        when = f"{month[0]}/{day}/{month[1]} {r.choice([8, 9])}:00" if r.random() > 0.02 else r.choice([None, "not recorded"])
        returned = r.random() < 0.25
        invoice = r.choice([("C" if returned else "") + str(len(rows)), None]) if r.random() < 0.1 else ("C" if returned else "") + str(len(rows))
        for _ in range(r.randint(1, 4)):
            quantity = r.choice([0, 1, 2, 3, 10]) * (-1 if returned and r.random() < 0.8 else 1) if r.random() < 0.98 else None
            price = r.choice([Decimal("0.0072"), Decimal("1.25"), Decimal("3"), Decimal("0.005"), Decimal("0")]) if r.random() < 0.98 else None
            rows.append((invoice, r.choice([None, *[f"P{i}" for i in range(codes)]]), "THING", quantity, when, price, customer, "X"))
    return rows + rows[:40]


def clean_shop(spark, seed: int, **sizes):
    return clean_lines(edge_frame(spark, made_up_lines(seed, **sizes)))

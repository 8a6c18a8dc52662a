"""Ranking of products for a customer's next order. All rows are made up for the tests."""

import math
import random
from collections import defaultdict

import pytest
from keelson.operators.reorders import reorder_candidates
from keelson.plans import retail

ORDERS = "order_id long, user_id long, eval_set string, order_number int"
LINES = "order_id long, product_id long"


def shop(users, rule, seed=1):
    """Orders and lines of customers whose last order holds an earlier product with the chance ``rule(times)``."""
    rng, orders, lines = random.Random(seed), [], []
    for user in range(users):
        n, times = rng.randint(1, 8), defaultdict(int)
        for number in range(1, n + 1):
            orders.append((len(orders), user, "prior", number))
            for product in set(rng.choices(range(30), k=6)):
                times[product] += 1
                lines.append((len(orders) - 1, product))
        orders.append((len(orders), user, "test" if user % 3 == 0 else "train", n + 1))
        lines += [(len(orders) - 1, p) for p, k in times.items() if rng.random() < rule(k)]
    return orders, lines


def plain_candidates(orders, lines):
    baskets = defaultdict(set)
    for order, product in lines:
        baskets[order].add(product)
    out = {}
    for order, user, kind, number in orders:
        earlier = [(n, baskets[o]) for o, u, k, n in orders if (u, k) == (user, "prior") and n < number]
        for product in set().union(*(b for _, b in earlier)) if kind != "prior" else ():
            held = [n for n, b in earlier if product in b]
            out[order, product] = (len(held), len(held) / len(earlier), 1 / (number - max(held)), product in baskets[order])
    return out


def usual_loss(scored, wanted):
    """Mean log loss on test orders: of the model, and of the share bought among equally frequent train products."""
    rows = [(kind, *wanted[key][::3], p) for key, (kind, p) in scored.items()]
    train = [r for r in rows if r[0] == "train"]
    share = sum(r[2] for r in train) / len(train)
    seen, bought = defaultdict(int), defaultdict(int)
    for _, times, hit, _ in train:
        seen[times] += 1
        bought[times] += hit
    test = [r for r in rows if r[0] == "test"]

    def loss(chance):
        return -sum(math.log(chance(r) if r[2] else 1 - chance(r)) for r in test) / len(test)

    return loss(lambda r: r[3]), loss(lambda r: (bought[r[1]] + share) / (seen[r[1]] + 1)), len(test)


@pytest.mark.parametrize("rule", [lambda k: 0.3, lambda k: 0.9 if k % 2 else 0.1, lambda k: min(0.95, k / 5)])
def test_ranking_beats_purchase_counts(spark, tmp_path, rule):
    orders, lines = shop(500, rule)
    tables = spark.createDataFrame(orders, ORDERS), spark.createDataFrame(lines, LINES)
    found = retail.next_basket(*tables, str(tmp_path)).collect()
    wanted = plain_candidates(orders, lines)
    scored = {(r.order_id, r.product_id): (r.eval_set, r.probability) for r in found}
    assert set(scored) == set(wanted) and len(found) == len(wanted)
    own, usual, n = usual_loss(scored, wanted)
    assert n >= 1000 and own <= usual + 0.005
    quality = spark.read.parquet(f"{tmp_path}/quality").first()
    assert quality.rows == n and math.isclose(quality.log_loss, own, rel_tol=1e-6)
    by_order = defaultdict(list)
    for r in found:
        by_order[r.order_id].append((-r.probability, r.product_id, r["rank"]))
    assert all([r[2] for r in sorted(rows)] == list(range(1, len(rows) + 1)) for rows in by_order.values())

    tests = {o for o, _, kind, _ in orders if kind == "test"}
    unseen = spark.createDataFrame([r for r in lines if r[0] not in tests], LINES)
    for again in (retail.next_basket(tables[0], unseen, f"{tmp_path}/again"), retail.rank_next_baskets(tables[0], unseen, str(tmp_path))):
        same = {(r.order_id, r.product_id): r.probability for r in again.collect()}
        assert set(same) == set(scored) and all(abs(p - scored[k][1]) < 0.001 for k, p in same.items())


def test_candidates_of_odd_orders(spark):
    orders = [
        (1, 7, "prior", 1), (2, 7, "prior", 3), (3, 7, "prior", 3), (4, 7, "train", 3), (5, 7, "test", 4), (6, 7, "prior", 9),
        (7, 8, "train", 1), (8, 9, "prior", 1), (9, 9, "test", 2),
    ]  # equal numbers, two targets, a later prior order, a customer without history, an order without lines
    lines = [(1, 10), (1, 10), (1, 11), (2, 10), (3, 10), (3, 12), (4, 11), (6, 13), (7, 10), (99, 10)]
    rows = reorder_candidates(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(lines, LINES)).collect()
    assert {(r.order_id, r.product_id): (r.times, r.share, r.recency, r.bought) for r in rows} == plain_candidates(orders, lines)
    assert len(rows) == 5


def test_without_train_orders(spark, tmp_path):
    orders = spark.createDataFrame([(1, 1, "prior", 1), (2, 1, "test", 2)], ORDERS)
    found = retail.next_basket(orders, spark.createDataFrame([(1, 5), (1, 3)], LINES), str(tmp_path)).collect()
    assert sorted((r.product_id, r.probability, r["rank"]) for r in found) == [(3, 0.5, 1), (5, 0.5, 2)]

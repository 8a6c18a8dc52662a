import random

import numpy as np
import pytest
from keelson.llm.pii import KINDS, PATTERNS, UNITS, find_personal_data, find_spans, luhn_valid, pattern_spans, train, train_on
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, base string"


# All personal data here is made up for the test.
def card(rng):
    digits = "4" + "".join(str(rng.randrange(10)) for _ in range(14))
    return next(digits + str(c) for c in range(10) if luhn_valid(digits + str(c)))


def phone(rng):
    return f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(10000):04d}"


def samples(seed, n=40):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        ip = ".".join(str(rng.randrange(1, 256)) for _ in range(4))
        out += [("card", card(rng)), ("phone", phone(rng)), ("ip", ip), ("email", f"user{i}.x@mail{i}.example.com")]
    return out


@pytest.fixture(scope="module")
def model():
    return train(samples(1))


def test_patterns_alone():
    rng = random.Random(2)
    c, p = card(rng), phone(rng)
    text = f"é {c} and {p}, 10.0.0.255 or 10.0.0.256, a@b.example. 1234567890123"
    base, added = find_spans(text, None)
    assert [(k, text[a:b]) for k, a, b in base] == [("email", "a@b.example"), ("ip", "10.0.0.255"), ("card", c), ("phone", p)]
    assert added == []


def test_emails_are_those_of_the_pattern():
    rng = random.Random(8)
    for _ in range(3000):
        text = "".join(rng.choice("ab.@@_- ") for _ in range(rng.randint(1, 25)))
        want = [("email", m.start(), m.end()) for m in PATTERNS["email"].finditer(text)]
        assert pattern_spans(text) == want


def test_model_parts_numbers_that_run_together(model):
    right = total = 0
    for kind, span in samples(9):
        rng = random.Random(span)
        if kind == "phone":
            other = card(rng)
            text = f"word {span} {other} word"
            base, added = find_spans(text, model)
            total += 2
            right += sum((text[a:b] in (span, other)) for _, a, b in base + added)
            short = span[3:]
            text = f"call {short} now"
            total += 1
            right += [text[a:b] for k, a, b in find_spans(text, model)[1] if k == "phone"] == [short]
    assert right / total > 0.95


def test_other_numbers_are_left_alone(model):
    for text in ["on 2024-05-17 at 12", "version 2.0.1", "1234 5678", "3.14159265", "order 20240001", "me @ home", "x@y", "10,000,000", "1 2 3 4 5 6 7 8 9", ""]:
        assert find_spans(text, model) == ([], [])


def test_long_places_are_divided_as_a_whole(model):
    rng = random.Random(6)
    numbers = [f"({rng.randrange(200, 999)}) 555-{rng.randrange(10000):04d}" for _ in range(600)]
    text = " ".join(numbers)
    assert [text[a:b] for _, a, b in find_spans(text, model)[1]] == numbers
    assert find_spans("7" * 2000 + card(rng), model) == ([], [])


def test_numbers_of_any_length(model):
    for text in ["9" * 5000 + ".1.1.1", "1.1.1." + "7" * 5000, "call " + "1 2" * 3000]:
        assert find_spans(text, model)[0] == []
    padded = "0" * 5000 + "12.1.1.1"
    assert find_spans(padded, None)[0] == [("ip", 0, len(padded))]


def every_division(n):
    """All ways to cut ``n`` units into neighbouring intervals."""
    if n == 0:
        yield []
    for first in range(1, n + 1):
        for rest in every_division(n - first):
            yield [(0, first), *((i + first, j + first) for i, j in rest)]


def test_best_division_of_all(model):
    rng = random.Random(12)
    texts = ["1.2.3.4 5.6", "a@b.c d", "10.1.1.1.2", "(212) 555-0123 4", "x@y.z@q.r"]
    texts += ["".join(rng.choice(["10", "7", ".", "@", "a", " "]) for _ in range(9)) for _ in range(25)]
    for text in texts:
        units = [m.span() for m in UNITS.finditer(text)]
        edges, features = model.lattice(text, units)
        scores = dict(zip(edges, model._scores(edges, features)))

        def total(spans):
            labels = {(a, b): 1 + KINDS.index(kind) for kind, a, b in spans}
            cuts, last, value = [], 0, 0.0
            starts = {units[i][0]: i for i in range(len(units))}
            ends = {units[i][1]: i + 1 for i in range(len(units))}
            inside = {i for a, b in labels for i in range(starts[a], ends[b])}
            cuts = sorted([(starts[a], ends[b], label) for (a, b), label in labels.items()] + [(i, i + 1, 0) for i in range(len(units)) if i not in inside])
            for i, j, label in cuts:
                value += model.moves[last, label] + scores[i, j][label]
                last = label
            return value

        best = -np.inf
        for division in every_division(len(units)):
            if all(edge in scores for edge in division):
                values = np.array([0.0] + [-np.inf] * len(KINDS))
                for edge in division:
                    values = (values[:, None] + model.moves).max(axis=0) + scores[edge]
                best = max(best, values.max())
        assert abs(total(model.divide(text)) - best) < 1e-9


def test_rare_data_in_a_large_table_is_trained_on(spark):
    made_up = F.when(F.col("id") == 31_000, "call +1 (212) 555-0123").otherwise("nothing here")
    model = train_on(spark.range(40_000).select(made_up.alias("text")))
    text = "call 213-555-0188 now"
    assert [text[a:b] for _, a, b in find_spans(text, model)[1]] == ["213-555-0188"]


def test_table(spark, model):
    rng = random.Random(4)
    rows = [(i, f"text {span} end", "x") for i, (_, span) in enumerate(samples(3, 10))]
    rows += [(None, None, None), (900, "", None), (901, "9" * 30_000, None), (902, f"{phone(rng)} {card(rng)}", None)]
    table = spark.createDataFrame(rows, SCHEMA)
    out = {r.doc_id: r for r in find_personal_data(table).collect()}
    assert all(len(out[i].base) == 1 for i in range(40)) and len(out) == len(rows)
    assert [s.kind for s in out[902].added] == ["card", "phone"]
    assert out[None].base == out[900].base == out[901].added == []
    assert find_personal_data(table.limit(0)).count() == 0

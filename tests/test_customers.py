import random
import re

from carlake.jobs import analytics
from carlake.plans import customers
from tests.oracle import duck


def _norm(text):
    if text is None:
        return None
    return re.sub(r"\s+", " ", text.lower().strip())


def brute_force_groups(rows):
    """Union-find over every pair of linked customers (quadratic; for small test data)."""
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, (a, name_a, addr_a, dealer_a) in enumerate(rows):
        for b, name_b, addr_b, dealer_b in rows[i + 1:]:
            same_addr = _norm(addr_a) and _norm(addr_a) == _norm(addr_b)
            same_name = _norm(name_a) and _norm(name_a) == _norm(name_b) and dealer_a is not None and dealer_a == dealer_b
            if same_addr or same_name:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    return {m: (min(g), len(g)) for g in groups.values() if len(g) > 1 for m in g}


def test_groups_match_brute_force(spark, sf01):
    _, rows = duck("SELECT id_clientes, cliente, endereco, id_concessionarias FROM clientes", sf01)
    expected = brute_force_groups(rows)
    got = {r[0]: (r[1], r[2]) for r in analytics.duplicate_customer_groups(spark, sf01).collect()}
    assert got == expected and len(got) > 0


def test_groups_on_odd_rows(spark, odd):
    _, rows = duck("SELECT id_clientes, cliente, endereco, id_concessionarias FROM clientes", odd)
    got = {r[0]: (r[1], r[2]) for r in analytics.duplicate_customer_groups(spark, odd).collect()}
    assert got == brute_force_groups(rows)


def test_chain_links_transitively(spark):
    # Made-up customers: 1-2 share an address, 2-3 share a name at one dealership, 4 shares nothing.
    rows = [(1, "ana", " Rua X ", 1), (2, "BIA", "rua  x", 1), (3, "bia ", "Rua Y", 1), (4, "bia", "", 2),
            (5, None, None, None)]
    df = spark.createDataFrame(rows, "id_clientes bigint, cliente string, endereco string, id_concessionarias bigint")
    got = sorted(map(tuple, customers.duplicate_customer_groups(df).collect()))
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_force_matches(typed, known):
    """Every registration against every customer; texts whose lengths differ too much are skipped."""
    found = []
    for key, name, address in typed:
        near = []
        for customer, *texts in known:
            pairs = [(_norm(a), _norm(b)) for a, b in zip((name, address), texts)]
            if all(a and b and abs(len(a) - len(b)) <= 2 for a, b in pairs):
                apart = [edits(a, b) for a, b in pairs]
                if max(apart) <= 2:
                    near.append((sum(apart), customer))
        found.append((key, len(near), *(min(near)[::-1] if near else (None, None))))
    return sorted(found)


def test_registrations_match_brute_force_on_odd_rows(spark, odd):
    typed = duck("SELECT id_cadastros, nome, endereco FROM cadastros", odd)[1][:400]
    known = duck("SELECT id_clientes, cliente, endereco FROM clientes", odd)[1]
    wanted = {row[0] for row in typed}
    got = [tuple(r) for r in analytics.match_typed_registrations(spark, odd).collect() if r[0] in wanted]
    assert sorted(got) == brute_force_matches(typed, known)


def test_registrations_with_random_typing_errors(spark):
    # Made-up customers; texts of few letters, so that many are two or three edits apart.
    pick = random.Random(5)

    def text(low, high):
        return "".join(pick.choices("aéB 😀", k=pick.randint(low, high)))

    def mistyped(value):
        for _ in range(pick.randint(0, 3)):
            at = pick.randint(0, len(value))
            value = value[:at] + pick.choice(["", "x", "é"]) + value[at + pick.randint(0, 1):]
        return value

    known = [(k, text(0, 14), text(0, 14)) for k in range(150)] + [(150, None, "a"), (151, "a", None)]
    typed = [(k, mistyped(name or ""), mistyped(address or "")) for k, name, address in known] + [(900, None, "a"), (901, "a", "")]
    got = customers.match_typed_registrations(
        spark.createDataFrame(typed, "id_cadastros bigint, nome string, endereco string"),
        spark.createDataFrame(known, "id_clientes bigint, cliente string, endereco string")).collect()
    expected = brute_force_matches(typed, known)
    assert sorted(map(tuple, got)) == expected and sum(row[1] > 0 for row in expected) > 50


def test_pieces_of_registrations_are_never_broadcast(spark):
    rows = spark.createDataFrame([(1, "Ana Lima", "Rua A, 10")], "id bigint, nome string, endereco string")
    found = customers.match_typed_registrations(rows.withColumnRenamed("id", "id_cadastros"), rows.toDF("id_clientes", "cliente", "endereco"))
    assert [tuple(r) for r in found.collect()] == [(1, 1, 1, 0)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()

import random

import pytest

from martwright.operators import linking
from martwright.plans.activity import queries
from tests.support import to_multiset, frame, sql_rows


def brute_force_connected_components(node_values):
    components = {node: {node} for node, _ in node_values}
    first_node_by_value = {}
    for node, value in node_values:
        if value is not None:
            merged = (
                components[node]
                | components[first_node_by_value.setdefault(value, node)]
            )
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder", "empty_folder"])
def test_linked_accounts_match_brute_force(request, spark, tables):
    folder = request.getfixturevalue(tables)
    account_emails = sql_rows(
        folder,
        "SELECT id, nullif(lower(trim(email, ' ')), '') FROM raw_customer_extracts",
    )
    assert to_multiset(queries.linked_accounts(spark, folder)) == to_multiset(
        brute_force_connected_components(account_emails)
    )


def test_long_chains_and_supernode_converge_in_few_iterations(spark, monkeypatch):
    rng = random.Random(2)
    ordered = list(range(500))
    shuffled = rng.sample(range(500, 1000), 500)
    node_values = [
        (node, f"{name}{position + offset}")
        for name, chain in {"ordered": ordered, "shuffled": shuffled}.items()
        for position, node in enumerate(chain)
        for offset in (0, 1)
    ]
    node_values += [(node, "placeholder") for node in range(1000, 2000)] + [
        (2000, None),
        (2001, None),
    ]

    iterations = []
    small_star = linking._small_star
    monkeypatch.setattr(
        linking, "_small_star", lambda edges: iterations.append(1) or small_star(edges)
    )
    components = linking.find_connected_components(
        frame(spark, "id int, email string", node_values), "id", "email"
    )
    assert to_multiset(components) == to_multiset(
        brute_force_connected_components(node_values)
    )
    assert len(iterations) <= 10

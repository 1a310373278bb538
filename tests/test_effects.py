"""Tests for the two-way regression with skewed keys, very large outcomes and broadcast joins disabled."""

import numpy as np
import pytest

from tests.support import make_file_backed_df
from vacantia.operators import effects

# Skewed on both keys: firm 0 has every role, and role 0 appears in every firm.
FIRM_ROLE_PAIRS = [
    *((0, role) for role in range(20)),
    *((firm, 0) for firm in range(8)),
    (3, 5),
    (3, 5),
]


def shuffles_cells(plan, below_shuffle: bool = False) -> bool:
    """Return whether the plan shuffles a cached table before joining or aggregating it."""
    name, children = plan.nodeName(), plan.children()
    if name == "InMemoryTableScan":
        return below_shuffle
    below_shuffle = name == "Exchange" or (
        below_shuffle and not name.endswith(("Join", "Aggregate"))
    )
    return any(
        shuffles_cells(children.apply(i), below_shuffle) for i in range(children.size())
    )


def test_solver_converges_to_float_precision_without_shuffling_cells(
    spark, tmp_path, monkeypatch, as_if_large, without_broadcasts
):
    firms, roles = np.array(FIRM_ROLE_PAIRS).T
    outcome = np.random.default_rng(0).normal(0, 1e30, len(FIRM_ROLE_PAIRS))
    design_matrix = np.hstack([np.eye(8)[firms], np.eye(20)[roles]])
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + 5 * np.eye(28),
        design_matrix.T @ (outcome - outcome.mean()),
    )

    plans = []
    salt_counts = []
    original_with_product = effects._with_product

    def spy_with_product(state, by_factor, by_control, *args):
        if not plans:
            hot_key_dfs = by_factor.filter("factor = 0"), by_control.filter(
                "control = 0"
            )
            salt_counts.extend(
                df.select("salt").distinct().count() for df in hot_key_dfs
            )
        product_df = original_with_product(state, by_factor, by_control, *args)
        plans.append(product_df._jdf.queryExecution().executedPlan().initialPlan())
        return product_df

    monkeypatch.setattr(effects, "_with_product", spy_with_product)
    monkeypatch.setattr(effects, "MAX_STEPS", 8)
    input_df = make_file_backed_df(spark, tmp_path, firm=firms, role=roles, y=outcome)
    actual = (
        effects.two_way_effects(input_df, "firm", "role", "y", penalty=5.0)
        .orderBy("firm")
        .collect()
    )
    assert [row.effect for row in actual] == pytest.approx(expected[:8], rel=1e-9)
    assert min(salt_counts) > 1
    assert "InMemoryTableScan" in plans[0].toString() and not any(
        map(shuffles_cells, plans)
    )

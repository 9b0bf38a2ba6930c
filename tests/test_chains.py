"""Reversal chains on invented links: a long chain, a fork, and activities on and before a cycle."""

import pytest

from drawline.operators.chains import cancellation_chains, in_effect


def test_long_chain_fork_and_cycle(spark):
    chain = [(i, i - 1 if i else None) for i in range(70)]  # each cancels the one before
    fork = [(100, None), (101, 100), (102, 100), (103, 101)]
    cycle = [(200, 201), (201, 202), (202, 200), (203, 200), (204, 203), (210, 210), (211, 210)]
    rows = [*chain, *fork, *cycle, (300, 999), (301, None)]
    found = {tuple(r) for r in cancellation_chains(spark.createDataFrame(rows, "activity_id long, cancels_activity_id long")).collect()}
    want = {(i, 0, i, (69 - i) % 2 == 0) for i in range(70)}
    want |= {(100, 100, 0, False), (101, 100, 1, False), (102, 100, 1, True), (103, 100, 2, True)}
    want |= {(203, None, None, False), (204, None, None, True), (211, None, None, True)}
    assert found == want


def test_members_on_a_cycle_are_an_error(spark):
    links = spark.createDataFrame([(1, 2), (2, 1)], "activity_id long, parent_id long")
    with pytest.raises(RuntimeError):
        in_effect(links.select("activity_id"), links)

"""Connected components and the fleets made of them, on links made up for the tests."""

from __future__ import annotations

import random

from catchrecon.operators.components import connected_components
from catchrecon.operators.fleets import licence_fleets


def test_components_label_chains_cycles_and_stars(spark):
    chain = [(k, k + 1) for k in range(10, 40)]
    links = spark.createDataFrame([*chain, (3, 2), (2, 1), (1, 3), (3, 3), (7, 7), (50, 51), (51, 50), (None, 4), *((60, k) for k in range(61, 90))], "a long, b long")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {**{k: 10 for k in range(10, 41)}, 1: 1, 2: 1, 3: 1, 50: 50, 51: 50, **{k: 60 for k in range(60, 90)}}
    assert connected_components(links.limit(0)).count() == 0


def test_long_random_chains_in_any_order(spark):
    order = random.Random(9).sample(range(5000), 3000)
    chains = [order[:2000], order[2000:]]
    links = spark.createDataFrame([pair for chain in chains for pair in zip(chain, chain[1:], strict=False)], "a long, b long").repartition(16)
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {node: min(chain) for chain in chains for node in chain}


def test_fleets(spark):
    fished = [(2022, 5, 100), (2022, 3, 100), (2022, 3, 101), (2022, 9, 101), (2022, 9, 102), (2022, 5, 102), (2022, 7, 200), (2022, 7, 200), (2022, 7, 201),
              (2023, 5, 100), (2023, 9, 101), (2023, 4, None)]
    rows = licence_fleets(spark.createDataFrame(fished, "calendar_year int, lic_id long, vessel_id long")).collect()
    assert sorted(map(tuple, rows)) == [(2022, 3, 3, 3, 3), (2022, 5, 3, 3, 3), (2022, 7, 7, 1, 2), (2022, 9, 3, 3, 3), (2023, 5, 5, 1, 1), (2023, 9, 9, 1, 1)]

import random

import numpy as np
from pyspark.sql import functions as F

from airledger.operators.components import (
    connected_components,
    label_lattice_components,
)
from airledger.operators.hierarchy import find_ancestors
from airledger.plans.inventory.releases import balance_to_release_totals
from tests.support import assert_same_rows, make_df, run_sql, sample_dir, collect_sorted


def flood_fill(points):
    """Return the connected components of the lattice points, using breadth-first search."""
    unvisited, components = set(points), []
    while unvisited:
        members = [unvisited.pop()]
        for time, row, column in members:
            neighbours = {(time + d, row, column) for d in (-1, 1)} | {
                (time, row + d, column) for d in (-1, 1)
            }
            neighbours = (
                neighbours | {(time, row, column + d) for d in (-1, 1)}
            ) & unvisited
            unvisited -= neighbours
            members += neighbours
        components.append(sorted(members))
    return sorted(components)


def group_members_by_component(df, member_col):
    groups = (
        df.groupBy("component").agg(F.sort_array(F.collect_list(member_col))).collect()
    )
    return sorted(group[1] for group in groups)


def test_connected_components_of_chain_star_and_pair(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((100, leaf) for leaf in range(101, 160)),
    ]
    edges += [(-1, -2), (-2, -1), (7, 7)]
    components = connected_components(make_df(spark, "a long, b long", edges))
    assert group_members_by_component(components, "node") == [
        [-2, -1],
        list(range(40)),
        list(range(100, 160)),
    ]


def test_adjacent_points_connect_across_tile_boundaries_at_any_coordinates(spark):
    is_set = np.random.default_rng(4).random((10, 12, 12)) < 0.33
    points = [
        tuple(point) for point in (np.argwhere(is_set) + (507, -6, 2**31 - 12)).tolist()
    ]
    labelled = label_lattice_components(
        make_df(spark, "t int, y int, x int", points), {"t": 8, "y": 1, "x": 4}
    )
    assert group_members_by_component(labelled, F.struct(*"tyx")) == flood_fill(points)


def test_finds_ancestors_at_any_depth_and_in_cycles(spark):
    edges = [
        *((node, node + 1) for node in range(19)),
        (50, 51),
        (51, 50),
        (52, 50),
        (52, 50),
        (53, None),
    ]
    chain = [(child, parent) for child in (0, 17) for parent in range(child + 1, 20)]
    cycle = [(child, parent) for child in (50, 52) for parent in (50, 51)]
    start_nodes = make_df(spark, "child int", [[0], [17], [50], [52], [53], [99]])
    assert (
        collect_sorted(
            find_ancestors(make_df(spark, "child int, parent int", edges), start_nodes)
        )
        == chain + cycle
    )


def test_balancing_matches_reference_sql_on_larger_sample(spark):
    data_dir = sample_dir("sf0.01")
    expected = run_sql(data_dir, "SELECT * FROM balance_to_release_totals")
    assert_same_rows(balance_to_release_totals(spark, data_dir).toArrow(), expected)

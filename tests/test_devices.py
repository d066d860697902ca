import random

from riskloom.operators import devices
from riskloom.operators.cleaning import clean_purchases
from riskloom.operators.components import connected_components
from riskloom.runtime import create_small_dataframe
from tests.support import column, make_raw_purchases, collect_records


def test_connected_components_for_long_chain_star_and_pairs(spark, either_limits):
    nodes = random.Random(5).sample(range(-(10**12), 10**12), 500)
    chain = nodes[:200]
    star = nodes[200:400]
    pairs = list(zip(nodes[400::2], nodes[401::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
        (7, 7),
    ]
    nodes_by_component = {}
    for row in collect_records(
        connected_components(create_small_dataframe(spark, edges, "a bigint, b bigint"))
    ):
        nodes_by_component.setdefault(row["component"], []).append(row["node"])
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def test_account_rings_link_shared_devices_and_ignore_blank_device_ids(spark):
    user_devices = [
        (4, "a"),
        (2, "A"),
        (2, "b"),
        (3, "b"),
        (5, "b "),
        (6, ""),
        (7, ""),
        (8, None),
        (None, "a"),
    ]
    raw_df = make_raw_purchases(
        spark,
        [
            {"user_id": user, "device_id": device, "class": 1}
            for user, device in user_devices
        ],
    )
    rings_df = devices.account_rings(clean_purchases(raw_df))
    assert column(rings_df, "ring_id", order="user_id") == [2, 2, 2, 5, 6, 7, 8]
    assert column(rings_df, "ring_frauds", order="user_id") == [4, 4, 4, 1, 1, 1, 1]


def test_last_fraud_is_strictly_earlier_and_breaks_ties_by_highest_row_id(spark):
    fraud = {"class": 1, "purchase_time": "2024-01-02 10:30:00"}
    no_device = {"device_id": None}
    overrides = [
        fraud,
        fraud | {"user_id": 2},
        {},
        {"purchase_time": None},
        fraud | no_device,
        no_device,
    ]
    matches_df = devices.last_fraud_on_device(
        clean_purchases(make_raw_purchases(spark, overrides))
    )
    assert column(matches_df, "fraud_row_id") == [None, None, 2, None, None, None]
    assert column(matches_df, "hours_since_fraud")[2] == 1.5

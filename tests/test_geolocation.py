from riskloom.operators import geolocation
from riskloom.runtime import create_small_dataframe
from tests.support import column, make_ip_ranges, make_raw_purchases, collect_records

RANGES = [
    ("0.0.0.100", "0.0.0.199", "A"),
    ("0.0.1.0", "0.0.1.99", "B"),
    ("0.0.1.20", "0.0.1.29", "C"),
    ("0.0.1.20", "0.0.1.29", None),
    ("0.0.1.20", "0.0.1.21", "D"),
    ("9.0.0.0", "200.0.0.0", None),
    ("201.0.0.9", "201.0.0.1", "Inverted"),
    ("0.0.0.1", None, "Unreadable"),
]

# Maps each IP address to its expected (country, lookup outcome).
EXPECTED = {
    "hidden": ("Unknown", "unreadable"),
    None: ("Unknown", "unreadable"),
    "0.0.0.50": (None, "below_all"),
    "0.0.0.100": ("A", "matched"),
    "0.0.0.199": ("A", "matched"),
    "0.0.0.200": ("Unknown", "uncovered"),
    "0.0.1.25": ("C", "matched"),
    "0.0.1.50": ("Unknown", "shadowed"),
    "100.1.2.3": (None, "no_country"),
    "255.255.255.255": ("Unknown", "uncovered"),
}


def make_purchases_with_ips(spark, addresses):
    return make_raw_purchases(spark, [{"ip_address": address} for address in addresses])


def test_lookup_checks_only_range_with_greatest_lower_bound(spark, either_limits):
    enriched = geolocation.enrich_purchases(
        make_purchases_with_ips(spark, EXPECTED), make_ip_ranges(spark, RANGES)
    )
    assert column(enriched, "country") == [country for country, _ in EXPECTED.values()]
    assert column(enriched, "lower_bound_ip_int")[:8] == [
        None,
        None,
        None,
        100,
        100,
        100,
        276,
        276,
    ]


def test_coverage_counts_purchases_by_lookup_outcome(spark):
    coverage = collect_records(
        geolocation.lookup_coverage(
            make_purchases_with_ips(spark, EXPECTED), make_ip_ranges(spark, RANGES)
        )
    )
    outcomes = [outcome for _, outcome in EXPECTED.values()]
    assert {row["outcome"]: row["purchases"] for row in coverage} == {
        name: outcomes.count(name) for name in outcomes
    }


def test_lookup_accepts_integer_ip_columns(spark):
    schema = (
        "lower_bound_ip_address bigint, upper_bound_ip_address bigint, country string"
    )
    lookup = geolocation.CountryLookup(
        create_small_dataframe(spark, [(10, 19, "A"), (2**40, 2**41, "B")], schema)
    )
    df = create_small_dataframe(
        spark, enumerate([15, -5, 2**40 + 1, None]), "row_id int, ip_address bigint"
    )
    assert column(lookup.locate(df), "country") == ["A", "Unknown", "B", "Unknown"]


def test_dual_stack_lookup_compares_all_128_bits(spark):
    ranges = make_ip_ranges(
        spark,
        [
            ("2001:db8::1", "2001:db8::2", "A"),
            ("2001:DB8::4", "2001:db8::4", "B"),
            *RANGES,
        ],
    )
    purchases = make_purchases_with_ips(
        spark,
        ["2001:db8::2", "2001:db8::3", "2001:db8:0:0:0:0:0:4", "::0.0.0.150", "::1"],
    )
    assert column(geolocation.locate_dual_stack(purchases, ranges), "country") == [
        "A",
        "Unknown",
        "B",
        "A",
        None,
    ]


def test_only_last_duplicate_range_is_in_effect(spark, either_limits):
    audit = geolocation.audit_ranges(
        make_ip_ranges(spark, [("1.0.0.0", "1.0.0.9", "A")] * 100 + RANGES[:1])
    )
    assert column(audit, "sort_position", order="sort_position") == list(range(1, 102))
    assert column(audit, "in_effect", order="sort_position") == [True] + [
        False
    ] * 99 + [True]
    assert (
        column(audit, "overlaps_earlier", order="sort_position")
        == [False, False] + [True] * 99
    )

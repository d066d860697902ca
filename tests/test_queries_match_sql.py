"""Check that queries with exact results return the same rows as their reference SQL."""

import re

import pytest

from riskloom.queries import (
    behaviour,
    behaviour_sql,
    cleaning,
    cleaning_sql,
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    geolocation,
    geolocation_sql,
)
from riskloom.runtime import BROADCAST_BYTES_KEY
from tests.support import assert_same_rows, run_sql, settings

# These queries split large groups, salt hot keys or stop broadcasting as the input grows.
SIZE_DEPENDENT = {
    cleaning.purchase_quality_findings: cleaning_sql.PURCHASE_QUALITY_FINDINGS,
    cleaning.infer_csv_column_types: cleaning_sql.CSV_COLUMN_TYPES,
    geolocation.prepare_ip_ranges: geolocation_sql.AUDITED_IP_RANGES,
    geolocation.enrich_purchases: geolocation_sql.ENRICHED_PURCHASES,
    geolocation.geolocate_dual_stack: geolocation_sql.DUAL_STACK_COUNTRIES,
    geolocation.geolocate_numeric_addresses: geolocation_sql.NUMERIC_ADDRESS_COUNTRIES,
    geolocation.geolocation_coverage: geolocation_sql.GEOLOCATION_COVERAGE,
    geolocation.export_enriched_csv: geolocation_sql.EXPORTED_PURCHASES,
    behaviour.user_features: behaviour_sql.USER_FEATURES,
    behaviour.purchase_gaps: behaviour_sql.PURCHASE_GAPS,
    behaviour.velocity_in_address_order: behaviour_sql.VELOCITY_IN_ADDRESS_ORDER,
    behaviour.purchases_with_user_features: behaviour_sql.PURCHASES_WITH_USER_FEATURES,
    behaviour.user_history_features: behaviour_sql.USER_HISTORY_FEATURES,
    behaviour.last_fraud_on_device: behaviour_sql.LAST_FRAUD_ON_DEVICE,
    behaviour.account_rings: behaviour_sql.ACCOUNT_RINGS,
    encoding.dummy_encode: encoding_sql.PURCHASE_INDICATORS,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.precision_recall_curve: evaluation_sql.PRECISION_RECALL_CURVE,
    evaluation.best_f1_threshold: evaluation_sql.BEST_F1_THRESHOLDS,
    evaluation.least_cost_threshold: evaluation_sql.LEAST_COST_THRESHOLDS,
    evaluation.metrics_by_country: evaluation_sql.METRICS_BY_COUNTRY,
}


def parametrize_queries(cases):
    return pytest.mark.parametrize(
        ("query", "sql"), cases.items(), ids=[query.__name__ for query in cases]
    )


@parametrize_queries(SIZE_DEPENDENT)
def test_large_input_plans_match_sql_on_skewed_and_edge_case_data(
    spark, hostile_tables, tight_limits, query, sql
):
    assert_same_rows(query(spark, hostile_tables), run_sql(sql, hostile_tables))

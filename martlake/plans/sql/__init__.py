"""Reference SQL (DuckDB dialect) stating what some queries return, over the
raw tables registered as views under their names; tests compare the Spark
jobs with it."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# query name -> reference SQL file stating what it returns
QUERY_SQL = {
    "load_retail_sales": "current_retail_sales",
    "load_grocery_sales": "current_grocery_sales",
    "load_retail_inventory": "current_retail_inventory",
    "classify_sales_rows": "retail_sales_classes",
    "feed_freshness": "feed_freshness",
    "top_categories": "commonest_retail_products",
    "confusion_matrix": "confusion_counts",
    "misclassification_cost": "misclassification_cost",
    "regression_metrics": "probability_errors",
    "customer_value_features": "customer_value_features",
    "polynomial_features": "customer_polynomial_terms",
    "high_value_labels": "high_value_labels",
    "tokenize_customer_ids": "customer_id_tokens",
    "redact_columns": "redacted_customer_columns",
    "lineage_summary": "order_lineage_counts",
    "purge_expired_alerts": "recent_alerts",
    "assign_variants": "variant_assignment",
    "moment_drift": "feature_moment_shift",
    "harmonized_sales_fact": "harmonized_sales",
    "sales_npv": "yearly_sales_npv",
    "period_to_date_totals": "sales_to_date_totals",
    "monthly_sales_by_category_region": "monthly_sales_by_category_region",
    "category_month_summary": "category_month_summary",
    "promotion_measures": "grocery_promotion_shares",
    "harmonized_inventory_fact": "harmonized_inventory",
    "distinct_counts": "fact_distinct_counts",
    "weekly_average_on_hand": "weekly_on_hand_by_region",
    "weeks_of_supply": "weeks_of_supply_by_category",
    "sales_inventory_slice": "december_sales_inventory_slice",
    "category_cagr": "category_sales_cagr",
    "prior_period_growth": "monthly_category_growth",
    "rank_products": "yearly_product_ranks",
    "rolling_sales": "rolling_category_sales",
    "clean_conform_sales": "cleaned_conformed_sales",
    "sales_rule_violations": "sales_rule_breaks",
    "sales_by_date_role": "sales_by_date_roles",
    "classification_metrics": "class_metrics_by_version",
    "daily_quality_anomalies": "daily_completeness_history",
    "ks_drift": "feature_ks_drift",
    "psi_drift": "feature_psi_drift",
    "confidence_quartiles": "probability_confidence_quartiles",
    "linear_trend": "daily_sales_trend",
    "feed_load_health": "feed_load_quality",
    "performance_trend": "batch_accuracy_trend",
    "alert_summary": "unique_alert_summary",
    "attach_outcomes": "attached_outcomes",
    "variant_metrics": "variant_conversion_metrics",
    "batch_performance": "batch_accuracy_alerts",
    "histogram": "numeric_histograms",
    "profile_numeric_columns": "numeric_column_profile",
    "top_products": "top_products_by_category",
    "category_share": "subcategory_sales_shares",
    "conditional_sales": "conditional_monthly_sales",
    "reconcile_load_counts": "load_count_reconciliation",
    "quality_trend": "feed_completeness_trend",
    "error_analysis": "misclassified_feature_gaps",
    "champion_challenger": "december_champion_challenger",
    "correlation_matrix": "pairwise_correlations",
    "dataset_overview": "customer_table_overview",
    "reconcile_sales_totals": "sales_totals_reconciliation",
    "run_expectations": "retail_sales_expectations",
    "validate_table": "feed_structure_checks",
    "ingestion_gate": "input_gate_scores",
    "load_product_masters": "current_product_masters",
    "load_store_masters": "current_store_masters",
    "load_grocery_inventory": "current_grocery_inventory",
}


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

"""Catalog of the ready-made reports and jobs by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillscope.plans import alerts, card_fraud, churn, commerce, fraud_release, monitoring, segmentation, streams

Report = Callable[[SparkSession, str], DataFrame]


def reports() -> dict[str, Report]:
    """Every report and job by name; each takes (spark, folder of tables) and returns a DataFrame."""
    return {
        "daily_fraud_kpis": monitoring.daily_fraud_kpis_report,
        "fraud_rate_drift": monitoring.fraud_rate_drift_report,
        "weekly_account_fraud_history": monitoring.weekly_account_fraud_history_report,
        "false_positive_breakdown": monitoring.false_positive_breakdown_report,
        "sla_compliance": monitoring.sla_compliance_report,
        "chargeback_anomalies": monitoring.chargeback_anomalies_report,
        "chargeback_anomalies_by_transaction": monitoring.chargeback_anomalies_by_transaction_report,
        "daily_fraud_kpis_stream": streams.daily_fraud_kpis_stream,
        "transactions_dedup_stream": streams.transactions_dedup_stream,
        "alert_score_drift": monitoring.alert_score_drift_report,
        "alert_case_backlog": monitoring.alert_case_backlog_report,
        "chargeback_recovery_by_month": monitoring.chargeback_recovery_by_month_report,
        "account_activity_features": monitoring.account_activity_features,
        "fraud_monitoring_job": monitoring.fraud_monitoring_job,
        "alert_threshold_sweep": alerts.alert_threshold_sweep,
        "alert_best_threshold": alerts.alert_best_threshold,
        "alert_threshold_tradeoff": alerts.alert_threshold_tradeoff,
        "alert_classifier_kpis": alerts.alert_classifier_kpis,
        "alert_roc_auc": alerts.alert_roc_auc,
        "alert_roc_auc_approx": alerts.alert_roc_auc_approx,
        "alert_classification_report": alerts.alert_classification_report,
        "alert_risk_tiers": alerts.alert_risk_tiers,
        "alert_risk_tiers_approx": alerts.alert_risk_tiers_approx,
        "alert_metrics_summary": alerts.alert_metrics_summary,
        "alert_score_calibration": alerts.alert_score_calibration,
        "card_quality_checks": card_fraud.card_quality_checks,
        "card_deduplicate": card_fraud.card_deduplicate,
        "card_class_distribution": card_fraud.card_class_distribution,
        "card_amount_histogram": card_fraud.card_amount_histogram,
        "card_stratified_split": card_fraud.card_stratified_split,
        "card_standardize": card_fraud.card_standardize,
        "card_class_weights": card_fraud.card_class_weights,
        "train_fraud_logistic": card_fraud.train_fraud_logistic,
        "train_fraud_forest": card_fraud.train_fraud_forest,
        "fraud_feature_importance": card_fraud.fraud_feature_importance,
        "fraud_model_job": card_fraud.fraud_model_job,
        "fraud_scores": card_fraud.fraud_scores,
        "fraud_model_classification_report": card_fraud.fraud_model_classification_report,
        "fraud_threshold_sweep": card_fraud.fraud_threshold_sweep,
        "fraud_threshold_tradeoff": card_fraud.fraud_threshold_tradeoff,
        "fraud_model_release_job": fraud_release.fraud_model_release_job,
        "fraud_feed_scoring_job": fraud_release.fraud_feed_scoring_job,
        "subscribers_total_charges_clean": churn.subscribers_total_charges_clean,
        "subscribers_overview": churn.subscribers_overview,
        "subscribers_missing_counts": churn.subscribers_missing_counts,
        "subscribers_describe_numeric": churn.subscribers_describe_numeric,
        "subscribers_describe_numeric_approx": churn.subscribers_describe_numeric_approx,
        "churn_class_distribution": churn.churn_class_distribution,
        "churn_rate_by_group": churn.churn_rate_by_group,
        "churn_rate_by_tenure_band": churn.churn_rate_by_tenure_band,
        "churn_exploration_job": churn.churn_exploration_job,
        "churn_stratified_split": churn.churn_stratified_split,
        "churn_class_weights": churn.churn_class_weights,
        "train_churn_boosted_trees": churn.train_churn_boosted_trees,
        "churn_scores": churn.churn_scores,
        "churn_threshold_sweep": churn.churn_threshold_sweep,
        "churn_feature_importance": churn.churn_feature_importance,
        "churn_contract_importance_share": churn.churn_contract_importance_share,
        "churn_risk_tiers": churn.churn_risk_tiers,
        "churn_model_job": churn.churn_model_job,
        "churn_targeting_job": churn.churn_targeting_job,
        "conversion_funnel": commerce.conversion_funnel_report,
        "conversion_funnel_approx": commerce.conversion_funnel_approx_report,
        "conversion_funnel_stream": streams.conversion_funnel_stream,
        "cart_abandonment": commerce.cart_abandonment_report,
        "sample_ratio_check": commerce.sample_ratio_report,
        "variant_metrics": commerce.variant_metrics_report,
        "two_proportion_ztest": commerce.ztest_report,
        "two_proportion_ztest_14d": commerce.ztest_14d_report,
        "repeat_purchase_rate": commerce.repeat_purchase_report,
        "repeat_purchase_rate_by_order": commerce.repeat_purchase_by_order_report,
        "repeat_purchase_overall": commerce.repeat_purchase_overall_report,
        "cohort_retention": commerce.cohort_retention_report,
        "cohort_retention_by_person": commerce.cohort_retention_by_person_report,
        "weekly_revenue": commerce.weekly_revenue_report,
        "seller_delivery": commerce.seller_delivery_report,
        "seller_delivery_by_order": commerce.seller_delivery_by_order_report,
        "seller_delivery_trend": commerce.seller_delivery_trend_report,
        "delivery_by_state": commerce.delivery_by_state_report,
        "weekly_funnel_trend": commerce.weekly_funnel_trend_report,
        "funnel_by_landing_week_cohort": commerce.funnel_by_landing_week_report,
        "order_master": commerce.order_master_report,
        "cohort_counts": commerce.cohort_counts_report,
        "retention_matrix": commerce.retention_matrix_report,
        "retention_long": commerce.retention_long_report,
        "order_export": commerce.order_export_report,
        "monthly_kpis": commerce.monthly_kpis_report,
        "monthly_revenue_growth": commerce.monthly_revenue_growth_report,
        "commerce_table_counts": commerce.commerce_table_counts_report,
        "commerce_exports_job": commerce.commerce_exports_job,
        "experiment_readout": commerce.experiment_readout_report,
        "shop_quality_job": commerce.shop_quality_job,
        "invoice_lines_clean": segmentation.invoice_lines_clean,
        "rfm_features": segmentation.rfm_features,
        "rfm_log_standardized": segmentation.rfm_log_standardized,
        "kmeans_sweep": segmentation.kmeans_sweep,
        "kmeans_segments": segmentation.kmeans_segments,
        "segment_labels": segmentation.segment_labels,
        "rfm_pca_projection": segmentation.rfm_pca_projection,
        "segment_profiles": segmentation.segment_profiles,
        "segment_silhouette": segmentation.segment_silhouette,
        "segment_silhouette_sampled": segmentation.segment_silhouette_sampled,
        "segment_silhouette_bounded": segmentation.segment_silhouette_bounded,
        "segmentation_job": segmentation.segmentation_job,
        "rfm_segment_migration": segmentation.rfm_segment_migration,
        "product_affinity": segmentation.product_affinity,
        "chargeback_matching_stream": streams.chargeback_matching_stream,
        "account_fraud_shift_stream": streams.account_fraud_shift_stream,
        "transaction_profiles_job": streams.transaction_profiles_job,
        "fraud_feature_drift": card_fraud.fraud_feature_drift,
        "experiment_daily_monitor": commerce.experiment_daily_monitor_report,
        "order_channel_attribution": commerce.channel_attribution_report,
        "review_complaint_words": commerce.review_complaint_words_report,
        "customer_lifetime_curve": segmentation.customer_lifetime_curve,
        "customer_purchase_forecast_job": segmentation.customer_purchase_forecast_job,
    }

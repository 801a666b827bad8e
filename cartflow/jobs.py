"""Every batch job of the library by name; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from cartflow.plans import baskets, evaluation, experiments, forecasts, monitoring, profile, quality, segments, training, tuning

JOBS = {
    # data preparation and features
    "typed_orders": training.typed_orders,
    "clean_orders": training.clean_orders,
    "order_items": training.order_items,
    "product_catalog": training.product_catalog,
    "basket_size": training.basket_size,
    "orders_with_basket": training.orders_with_basket,
    "items_with_category": training.items_with_category,
    "department_diversity": training.department_diversity,
    "user_order_stats": training.user_order_stats,
    "user_features": training.user_features,
    "order_labels": training.order_labels,
    "training_table": training.training_table,
    "drop_last_orders": training.drop_last_orders,
    "order_history": training.order_history,
    # validation
    "raw_table_checks": quality.raw_table_checks,
    "quarantine_order_lines": quality.quarantine_order_lines,
    # profiles
    "shopping_profile": profile.shopping_profile,
    "table_shapes": profile.table_shapes,
    "gap_summary": profile.gap_summary,
    "approx_gap_quartiles": profile.approx_gap_quartiles,
    "orders_by_dow": profile.orders_by_dow,
    "orders_by_hour": profile.orders_by_hour,
    "dow_hour_orders": profile.dow_hour_orders,
    "department_counts": profile.department_counts,
    "department_reorder_rates": profile.department_reorder_rates,
    "aisle_counts": profile.aisle_counts,
    "top_departments": profile.top_departments,
    "top_products": profile.top_products,
    "approx_top_products": profile.approx_top_products,
    "reorder_rate": profile.reorder_rate,
    "reorder_counts": profile.reorder_counts,
    "user_reorder_rates": profile.user_reorder_rates,
    "approx_department_diversity": profile.approx_department_diversity,
    "basket_size_histogram": profile.basket_size_histogram,
    "gap_histogram": profile.gap_histogram,
    "correlation_matrix": profile.correlation_matrix,
    "label_rate_by_dow": profile.label_rate_by_dow,
    "feature_summary": profile.feature_summary,
    "product_reorder_rates": profile.product_reorder_rates,
    "label_rate_by_hour": profile.label_rate_by_hour,
    "shopper_gap_profile": profile.shopper_gap_profile,
    # split and evaluation with the stand-in scores
    "stratified_split": evaluation.stratified_split,
    "balanced_class_weights": evaluation.balanced_class_weights,
    "stand_in_scores": evaluation.stand_in_scores,
    "predict_class": evaluation.predict_class,
    "confusion_matrix": evaluation.confusion_matrix,
    "roc_auc": evaluation.roc_auc,
    "average_precision": evaluation.average_precision,
    "approx_roc_auc": evaluation.approx_roc_auc,
    "classification_report": evaluation.classification_report,
    "classification_report_text": evaluation.classification_report_text,
    "threshold_metrics": evaluation.threshold_metrics,
    "model_comparison": evaluation.model_comparison,
    "model_quality_by_segment": evaluation.model_quality_by_segment,
    "score_density": evaluation.score_density,
    "feature_vs_score": evaluation.feature_vs_score,
    # models
    "logistic_experiment": experiments.logistic_experiment,
    "forest_experiment": experiments.forest_experiment,
    "boosted_experiment": experiments.boosted_experiment,
    "boosted_tuning": tuning.boosted_tuning,
    "logistic_coefficients": experiments.logistic_coefficients,
    "feature_importances": experiments.feature_importances,
    "all_models_run": experiments.all_models_run,
    "resume_experiment": experiments.resume_experiment,
    "stacked_predictions": experiments.stacked_predictions,
    "prediction_comparison": experiments.prediction_comparison,
    "csv_predictions": experiments.csv_predictions,
    # forecasts and segments
    "return_forecast": forecasts.return_forecast,
    "forecast_backtest": forecasts.forecast_backtest,
    "return_day_forecast": forecasts.return_day_forecast,
    "calibrated_forest": forecasts.calibrated_forest,
    "next_basket_forecast": baskets.next_basket_forecast,
    "basket_affinities": segments.basket_affinities,
    "shopper_segments": segments.shopper_segments,
    # monitoring
    "feature_drift": monitoring.feature_drift,
    "model_significance": monitoring.model_significance,
    "product_replenishment": monitoring.product_replenishment,
}

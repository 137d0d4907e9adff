"""Registry of CLI jobs, grouped by topic."""

from collections.abc import Callable

from deedmark.plans.accuracy import logged_scores
from deedmark.plans.cleaning import preparation, processed, release, selection
from deedmark.plans.datasets import encodings, model_table, stored_sales, time_splits
from deedmark.plans.estimates import drift, requests, scoring
from deedmark.plans.ingestion import deliveries, editions, interim, landing, workbooks
from deedmark.plans.market import figures, presentation, saved_filters
from deedmark.plans.modelling import candidates, evaluation, production, study, tuning
from deedmark.plans.profiling import extremes, frequencies, profiles, sketches
from deedmark.sources import exports
from deedmark.streaming import estimates, guides

JOB_GROUPS: dict[str, tuple[Callable, ...]] = {
    "ingestion": (
        landing.land_csv_exports,
        exports.land_csv_files,
        workbooks.ingest_workbooks,
        workbooks.rejected_workbooks,
        workbooks.union_sheets_by_name,
        editions.upsert_monthly_sheets,
        deliveries.workbook_inventory,
        deliveries.auxiliary_sheet_rows,
        deliveries.sheet_header_audit,
        deliveries.workbook_month_coverage,
        deliveries.cell_reject_counts,
        deliveries.code_dictionary_check,
        interim.source_month_counts,
        interim.interim_audit,
    ),
    "cleaning": (
        processed.build_processed_sales,
        processed.processed_audit,
        preparation.workbook_to_processed,
        release.gated_release,
        selection.record_funnel,
        selection.flag_crosstab,
        selection.payment_month_divergence,
        selection.zero_reference_counts,
    ),
    "profiling": (
        profiles.apartment_profile,
        profiles.quality_profile,
        profiles.price_location_profile,
        profiles.low_price_audit,
        frequencies.field_completeness,
        frequencies.top_districts,
        frequencies.suspicious_districts,
        frequencies.pattern_counts,
        frequencies.top_postal_prefixes,
        frequencies.prefix_group_sizes,
        extremes.value_area_extremes,
        extremes.value_m2_extremes,
        extremes.cheap_m2_listing,
        sketches.approx_price_quantiles,
        sketches.approx_location_counts,
    ),
    "market": (
        saved_filters.market_overview,
        saved_filters.filtered_sales,
        saved_filters.overview_monthly_trend,
        saved_filters.overview_price_bands,
        figures.monthly_market,
        figures.prefix_month_market,
        figures.approx_market_cube,
        presentation.filter_options,
        presentation.pattern_labels,
        presentation.sales_display_report,
    ),
    "datasets": (
        stored_sales.processed_to_datasets,
        stored_sales.deliver_datasets,
        stored_sales.model_date_gate,
        model_table.model_dataset,
        model_table.model_input_audit,
        model_table.model_data_profile,
        model_table.leakage_screen,
        time_splits.temporal_split,
        time_splits.selection_split,
        time_splits.split_audit,
        time_splits.backtest_windows,
        encodings.category_vocabulary,
        encodings.one_hot_features,
        encodings.scaled_features,
    ),
    "modelling": (
        candidates.train_baselines,
        candidates.train_random_forest,
        candidates.train_boosted_trees,
        candidates.month_ablation,
        candidates.model_comparison,
        tuning.grid_search,
        tuning.finalists_backtest,
        tuning.boosting_curve,
        evaluation.final_evaluation,
        evaluation.final_error_analysis,
        evaluation.permutation_importance,
        production.train_production_model,
        production.production_model_audit,
        study.reproduce_study,
    ),
    "accuracy": (
        logged_scores.regression_metrics,
        logged_scores.backtest_summary,
        logged_scores.error_quantiles,
        logged_scores.error_by_price_band,
        logged_scores.error_by_pattern,
        logged_scores.worst_errors,
        logged_scores.error_direction,
        logged_scores.high_value_errors,
        logged_scores.worst_error_areas,
    ),
    "estimates": (
        requests.validate_requests,
        requests.unseen_prefix_requests,
        drift.request_feature_drift,
        scoring.batch_estimates,
        scoring.estimate_display_report,
    ),
    "streams": (
        guides.stream_processed_sales,
        guides.stream_funnel_by_month,
        guides.stream_price_bands,
        estimates.stream_request_outcomes,
        estimates.stream_estimates,
        estimates.stream_error_monitor,
    ),
    "gates": (
        interim.audit_interim_table,
        processed.audit_processed_table,
        release.release_workbooks,
        stored_sales.audit_model_dates,
        time_splits.audit_split,
        production.audit_production_model,
    ),
}

JOBS: dict[str, Callable] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}

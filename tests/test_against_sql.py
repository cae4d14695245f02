"""Every job with reference SQL is compared with DuckDB over the same tables."""

import os

import pytest
from oracle import diff

from orderguard.plans import daily, investigations, master_data, messaging, models, screening, streams, warehouse_jobs

CASES = [
    (master_data.known_reference_keys, master_data.KNOWN_REFERENCE_KEYS_SQL),
    (master_data.vouchers_active_on, master_data.VOUCHERS_ACTIVE_ON_SQL),
    (master_data.stored_fraud_orders, master_data.STORED_FRAUD_ORDERS_SQL),
    (master_data.stored_orders_of_day, master_data.STORED_ORDERS_OF_DAY_SQL),
    (master_data.order_reference_check, master_data.ORDER_REFERENCE_CHECK_SQL),
    (master_data.ingest_user_feed, master_data.INGEST_USER_FEED_SQL),
    (master_data.ingest_product_feed, master_data.INGEST_PRODUCT_FEED_SQL),
    (master_data.ingest_voucher_feed, master_data.INGEST_VOUCHER_FEED_SQL),
    (master_data.feed_constraint_violations, master_data.FEED_CONSTRAINT_VIOLATIONS_SQL),
    (master_data.feed_creation_times, master_data.FEED_CREATION_TIMES_SQL),
    (master_data.orphan_orders_by_day, master_data.ORPHAN_ORDERS_BY_DAY_SQL),
    (master_data.voucher_usage_report, master_data.VOUCHER_USAGE_REPORT_SQL),
    (models.fraud_amount_by_country, models.FRAUD_AMOUNT_BY_COUNTRY_SQL),
    (models.fraud_count_by_country, models.FRAUD_COUNT_BY_COUNTRY_SQL),
    (models.fraud_rate_by_country, models.FRAUD_RATE_BY_COUNTRY_SQL),
    (models.totals_by_buyer, models.TOTALS_BY_BUYER_SQL),
    (models.fraud_countries_by_buyer, models.FRAUD_COUNTRIES_BY_BUYER_SQL),
    (models.products_with_fraud, models.PRODUCTS_WITH_FRAUD_SQL),
    (models.ranked_fraud_by_product, models.RANKED_FRAUD_BY_PRODUCT_SQL),
    (models.staging_orders, models.STAGING_ORDERS_SQL),
    (models.staging_products, models.STAGING_PRODUCTS_SQL),
    (models.staging_users, models.STAGING_USERS_SQL),
    (models.user_dimension, models.USER_DIMENSION_SQL),
    (models.product_dimension, models.PRODUCT_DIMENSION_SQL),
    (models.fact_with_users, models.FACT_WITH_USERS_SQL),
    (models.built_model_counts, models.BUILT_MODEL_COUNTS_SQL),
    (models.daily_fraud_trend, models.DAILY_FRAUD_TREND_SQL),
    (models.rule_overrides, models.RULE_OVERRIDES_SQL),
    (warehouse_jobs.load_orders_day, warehouse_jobs.LOAD_ORDERS_DAY_SQL),
    (warehouse_jobs.load_users_day, warehouse_jobs.LOAD_USERS_DAY_SQL),
    (warehouse_jobs.load_products_day, warehouse_jobs.LOAD_PRODUCTS_DAY_SQL),
    (warehouse_jobs.load_vouchers_day, warehouse_jobs.LOAD_VOUCHERS_DAY_SQL),
    (warehouse_jobs.daily_load_counts, warehouse_jobs.DAILY_LOAD_COUNTS_SQL),
    (warehouse_jobs.backfilled_orders, warehouse_jobs.BACKFILLED_ORDERS_SQL),
    (warehouse_jobs.operational_orders, warehouse_jobs.OPERATIONAL_ORDERS_SQL),
    (warehouse_jobs.loaded_database, warehouse_jobs.LOADED_DATABASE_SQL),
    (warehouse_jobs.vouchers_after_late_entries, warehouse_jobs.VOUCHERS_AFTER_LATE_ENTRIES_SQL),
    (messaging.encoded_orders, messaging.ENCODED_ORDERS_SQL),
    (screening.foreign_location_flags, screening.FOREIGN_LOCATION_FLAGS_SQL),
    (screening.night_quantity_flags, screening.NIGHT_QUANTITY_FLAGS_SQL),
    (screening.night_amount_flags, screening.NIGHT_AMOUNT_FLAGS_SQL),
    (screening.voucher_abuse_flags, screening.VOUCHER_ABUSE_FLAGS_SQL),
    (screening.message_fraud_reasons, screening.MESSAGE_FRAUD_REASONS_SQL),
    (screening.scored_messages, screening.SCORED_MESSAGES_SQL),
    (screening.prescreened_messages, screening.PRESCREENED_MESSAGES_SQL),
    (screening.fraud_alert_payloads, screening.FRAUD_ALERT_PAYLOADS_SQL),
    (screening.message_amounts, screening.MESSAGE_AMOUNTS_SQL),
    (screening.message_hours, screening.MESSAGE_HOURS_SQL),
    (screening.message_integers_for_warehouse, screening.MESSAGE_INTEGERS_FOR_WAREHOUSE_SQL),
    (screening.store_message_batch, screening.STORED_MESSAGE_BATCH_SQL),
    (screening.quarantine_by_day, screening.QUARANTINE_BY_DAY_SQL),
    (screening.duplicate_orders, screening.DUPLICATE_ORDERS_SQL),
    (screening.late_orders, screening.LATE_ORDERS_SQL),
    (screening.rule_hits_by_hour, screening.RULE_HITS_BY_HOUR_SQL),
    (streams.delivered_messages, streams.DELIVERED_MESSAGES_SQL),
    (streams.scored_stream, streams.SCORED_STREAM_SQL),
    (streams.stored_stream_orders, streams.STORED_STREAM_ORDERS_SQL),
    (streams.stream_alerts, streams.STREAM_ALERTS_SQL),
    (streams.decision_log, streams.DECISION_LOG_SQL),
    (streams.stream_reference_checks, streams.STREAM_REFERENCE_CHECKS_SQL),
    (streams.screened_message_outcomes, streams.SCREENED_MESSAGE_OUTCOMES_SQL),
    (streams.stream_savings, streams.STREAM_SAVINGS_SQL),
    (daily.refreshed_marts, daily.REFRESHED_MARTS_SQL),
    (daily.caught_up_orders, daily.CAUGHT_UP_ORDERS_SQL),
    (investigations.bursts_in_stream, investigations.BURSTS_IN_STREAM_SQL),
    (investigations.account_groups, investigations.ACCOUNT_GROUPS_SQL),
    (investigations.orders_with_product_history, investigations.ORDERS_WITH_PRODUCT_HISTORY_SQL),
    (investigations.tried_rule_limits, investigations.TRIED_RULE_LIMITS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small, job, sql):
    assert diff(job(spark, small), small, sql) == ""


def test_decoded_messages_match_sql(spark, small):
    got = screening.decoded_order_messages(spark, small)
    assert diff(got, small, screening.DECODED_ORDER_MESSAGES_SQL, ignore=("reject_reason",)) == ""
    assert got.where("is_valid = (reject_reason is null)").count() == got.count()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no table copy with odd rows")
    assert diff(job(spark, odd), odd, sql) == ""

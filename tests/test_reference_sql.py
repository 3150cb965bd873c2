"""Every job that has reference SQL returns the same rows as DuckDB running
that SQL over the same Parquet tables (floats compared to 1e-9)."""

import datetime
import math
import os

import pytest

from quarry.plans import reviews, reviews_sql, risk, risk_sql, streams, tabular, tabular_sql, text, text_sql

CASES = {
    "flights_by_count": (tabular.flights_by_count, tabular_sql.FLIGHTS_BY_COUNT_SQL),
    "flight_count_max": (tabular.flight_count_max, tabular_sql.FLIGHT_COUNT_MAX_SQL),
    "top_destinations": (tabular.top_destinations, tabular_sql.TOP_DESTINATIONS_SQL),
    "country_traffic_balance": (tabular.country_traffic_balance, tabular_sql.COUNTRY_TRAFFIC_BALANCE_SQL),
    "order_quantities": (tabular.order_quantities, tabular_sql.ORDER_QUANTITIES_SQL),
    "top_orders_by_quantity": (tabular.top_orders_by_quantity, tabular_sql.TOP_ORDERS_BY_QUANTITY_SQL),
    "top_customers_by_quantity": (tabular.top_customers_by_quantity, tabular_sql.TOP_CUSTOMERS_BY_QUANTITY_SQL),
    "order_lines": (tabular.order_lines, tabular_sql.ORDER_LINES_SQL),
    "top_ship_countries": (tabular.top_ship_countries, tabular_sql.TOP_SHIP_COUNTRIES_SQL),
    "revenue_by_country": (tabular.revenue_by_country, tabular_sql.REVENUE_BY_COUNTRY_SQL),
    "monthly_order_quantities": (tabular.monthly_order_quantities, tabular_sql.MONTHLY_ORDER_QUANTITIES_SQL),
    "shipping_delay_by_shipper": (tabular.shipping_delay_by_shipper, tabular_sql.SHIPPING_DELAY_BY_SHIPPER_SQL),
    "customer_order_summary": (tabular.customer_order_summary, tabular_sql.CUSTOMER_ORDER_SUMMARY_SQL),
    "product_sales": (tabular.product_sales, tabular_sql.PRODUCT_SALES_SQL),
    "customer_ship_countries": (tabular.customer_ship_countries, tabular_sql.CUSTOMER_SHIP_COUNTRIES_SQL),
    "products_bought_together": (tabular.products_bought_together, tabular_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "customer_retention": (tabular.customer_retention, tabular_sql.CUSTOMER_RETENTION_SQL),
    "business_category_cooccurrence": (reviews.business_category_cooccurrence, reviews_sql.BUSINESS_CATEGORY_COOCCURRENCE_SQL),
    "wide_reviews": (reviews.wide_reviews, reviews_sql.WIDE_REVIEWS_SQL),
    "dropped_review_lines": (reviews.dropped_review_lines, reviews_sql.DROPPED_REVIEW_LINES_SQL),
    "daily_orders_stream": (streams.daily_orders_stream, tabular_sql.DAILY_ORDERS_STREAM_SQL),
    "parse_business_strict": (reviews.parse_business_strict, reviews_sql.PARSE_BUSINESS_STRICT_SQL),
    "parse_business_positional": (reviews.parse_business_positional, reviews_sql.PARSE_BUSINESS_POSITIONAL_SQL),
    "load_reviews": (reviews.load_reviews, reviews_sql.LOAD_REVIEWS_SQL),
    "load_users": (reviews.load_users, reviews_sql.LOAD_USERS_SQL),
    "business_rating_summary": (reviews.business_rating_summary, reviews_sql.BUSINESS_RATING_SUMMARY_SQL),
    "user_rating_summary": (reviews.user_rating_summary, reviews_sql.USER_RATING_SUMMARY_SQL),
    "category_ratings": (reviews.category_ratings, reviews_sql.CATEGORY_RATINGS_SQL),
    "zip_code_ratings": (reviews.zip_code_ratings, reviews_sql.ZIP_CODE_RATINGS_SQL),
    "business_star_histogram": (reviews.business_star_histogram, reviews_sql.BUSINESS_STAR_HISTOGRAM_SQL),
    "review_quality_report": (reviews.review_quality_report, reviews_sql.REVIEW_QUALITY_REPORT_SQL),
    "palo_address_counts": (reviews.palo_address_counts, reviews_sql.PALO_ADDRESS_COUNTS_SQL),
    "ny_businesses": (reviews.ny_businesses, reviews_sql.NY_BUSINESSES_SQL),
    "top_zip_codes": (reviews.top_zip_codes, reviews_sql.TOP_ZIP_CODES_SQL),
    "best_rated_businesses": (reviews.best_rated_businesses, reviews_sql.BEST_RATED_BUSINESSES_SQL),
    "worst_rated_businesses": (reviews.worst_rated_businesses, reviews_sql.WORST_RATED_BUSINESSES_SQL),
    "top_rated_business_details": (reviews.top_rated_business_details, reviews_sql.TOP_RATED_BUSINESS_DETAILS_SQL),
    "named_user_average_rating": (reviews.named_user_average_rating, reviews_sql.NAMED_USER_AVERAGE_RATING_SQL),
    "stanford_review_ratings": (reviews.stanford_review_ratings, reviews_sql.STANFORD_REVIEW_RATINGS_SQL),
    "top_reviewers": (reviews.top_reviewers, reviews_sql.TOP_REVIEWERS_SQL),
    "texas_review_counts": (reviews.texas_review_counts, reviews_sql.TEXAS_REVIEW_COUNTS_SQL),
    "business_rating_stream": (streams.business_rating_stream, reviews_sql.BUSINESS_RATING_STREAM_SQL),
    "word_count_alnum": (text.word_count_alnum, text_sql.WORD_COUNT_ALNUM_SQL),
    "word_count_letters": (text.word_count_letters, text_sql.WORD_COUNT_LETTERS_SQL),
    "sentiment_lexicon": (text.sentiment_lexicon, text_sql.SENTIMENT_LEXICON_SQL),
    "sentiment_totals": (text.sentiment_totals, text_sql.SENTIMENT_TOTALS_SQL),
    "sentiment_by_book": (text.sentiment_by_book, text_sql.SENTIMENT_BY_BOOK_SQL),
    "sentiment_word_counts": (text.sentiment_word_counts, text_sql.SENTIMENT_WORD_COUNTS_SQL),
    "pos_lexicon_entries": (text.pos_lexicon_entries, text_sql.POS_LEXICON_ENTRIES_SQL),
    "pos_length_profile": (text.pos_length_profile, text_sql.POS_LENGTH_PROFILE_SQL),
    "palindrome_counts": (text.palindrome_counts, text_sql.PALINDROME_COUNTS_SQL),
    "untagged_long_words": (text.untagged_long_words, text_sql.UNTAGGED_LONG_WORDS_SQL),
    "top_words_per_book": (text.top_words_per_book, text_sql.TOP_WORDS_PER_BOOK_SQL),
    "book_line_stats": (text.book_line_stats, text_sql.BOOK_LINE_STATS_SQL),
    "approx_frequent_words": (text.approx_frequent_words, text_sql.APPROX_FREQUENT_WORDS_SQL),
    "word_count_stream": (streams.word_count_stream, text_sql.WORD_COUNT_STREAM_SQL),
    "sentiment_stream": (streams.sentiment_stream, text_sql.SENTIMENT_STREAM_SQL),
    "claim_class_counts": (risk.claim_class_counts, risk_sql.CLAIM_CLASS_COUNTS_SQL),
    "claim_label_index": (risk.claim_label_index, risk_sql.CLAIM_LABEL_INDEX_SQL),
    "feature_missing_rates": (risk.feature_missing_rates, risk_sql.FEATURE_MISSING_RATES_SQL),
    "category_claim_rates": (risk.category_claim_rates, risk_sql.CATEGORY_CLAIM_RATES_SQL),
    "train_test_drift": (risk.train_test_drift, risk_sql.TRAIN_TEST_DRIFT_SQL),
    "feature_auc_screen": (risk.feature_auc_screen, risk_sql.FEATURE_AUC_SCREEN_SQL),
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return (a is None and b is None) or (a is not None and b is not None
                                              and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))
    return a == b


_DUCK = {}


def _duck(tables_dir):
    import duckdb

    if tables_dir not in _DUCK:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for f in os.listdir(tables_dir):
            if f.endswith(".parquet"):
                con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
        _DUCK[tables_dir] = con
    return _DUCK[tables_dir]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    tables_dir = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, tables_dir).collect()), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in _duck(tables_dir).execute(sql).fetchall()), key=_key)
    assert len(got) == len(want)
    bad = [(a, b) for a, b in zip(got, want) if not all(_same(x, y) for x, y in zip(a, b))]
    assert not bad[:3]

"""Explicit table schemas. Schema inference is never used."""

INPUT_SCHEMAS = {
    "ticker_config": """
        ticker string, name string, sector string, active boolean, added_at timestamp, notes string""",
    "feed_responses": """
        response_id bigint, batch_id string, feed string, ticker string, run_date date,
        ingested_at timestamp, status int, body string""",
    "raw_companies": """
        batch_id string, run_date date, ticker string, name string, exchange string, market_cap double,
        description string, homepage_url string, total_employees bigint, list_date date, sic_code string,
        sic_description string, locale string, currency_name string, active boolean, type string,
        raw_json string, ingested_at timestamp""",
    "raw_price_snapshots": """
        batch_id string, run_date date, ticker string, snapshot_date date, open double, high double,
        low double, close double, volume double, vwap double, transactions bigint, timestamp_ms bigint,
        raw_json string, ingested_at timestamp""",
    "raw_news_articles": """
        batch_id string, run_date date, ticker string, article_id string, title string, author string,
        published_utc string, article_url string, description string, keywords string,
        publisher_name string, sentiment string, raw_json string, ingested_at timestamp""",
    "change_feed": """
        source_table string, _change_type string, _commit_version bigint, _commit_timestamp timestamp,
        ticker string, snapshot_date date, article_id string, name string, exchange string,
        market_cap double, open double, close double, title string, sentiment string""",
    "cdf_watermarks": "source_table string, last_version bigint, updated_at timestamp",
    "article_vectors": "article_id string, embedding array<float>",
    "tool_calls": """
        call_id bigint, user_email string, called_at timestamp, tool string, ticker string,
        tickers array<string>, watchlist_name string, content string, max_results int,
        threshold_pct string, query_vector array<float>""",
    "watchlists": "id string, user_email string, watchlist string, ticker string, added_at timestamp",
    "research_notes": "id string, user_email string, ticker string, note string, created_at timestamp",
    "analysis_reports": """
        id string, user_email string, ticker string, report_text string, agent_model string,
        generated_at timestamp""",
}

# Schemas for the lake tables that are read as empty DataFrames until their first write.
SCHEMAS = INPUT_SCHEMAS | {
    "cdf_events": """
        event_id string, source_table string, operation string, ticker string, record_key string,
        snapshot_date date, record_snapshot string, commit_version bigint, commit_ts timestamp,
        captured_at timestamp""",
    "workspace_events": """
        source_table string, origin string, operation string, call_id bigint, commit_ts timestamp,
        user_email string, ticker string, content string, captured_at timestamp""",
    "daily_change_counts": """
        source_table string, operation string, commit_date date, event_count bigint,
        last_event_ts timestamp, latest_version bigint""",
    "latest_prices": """
        ticker string, snapshot_date date, close double, daily_return_pct double, is_up_day boolean,
        flagged boolean""",
    "ticker_sentiment": """
        ticker string, news_count bigint, positive_count bigint, negative_count bigint, neutral_count bigint,
        avg_sentiment_score double, sentiment_signal string, sentiment_confidence string, last_batch int""",
}

# The natural key of each raw table.
RAW_KEYS = {
    "raw_companies": ("ticker", "run_date"),
    "raw_price_snapshots": ("ticker", "snapshot_date"),
    "raw_news_articles": ("ticker", "article_id"),
}

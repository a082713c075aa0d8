"""Test queries on small synthetic datasets against hand-calculated results."""

import json

import pytest

from afterbell.queries.catalog import QUERIES
from tests.support import at, day, values, write_inputs


@pytest.fixture
def run(spark, tmp_path):
    """Run a query over the given tables, and return its rows sorted, with nulls last."""

    def run_query(query_name, **tables):
        rows = values(
            QUERIES[query_name](spark, write_inputs(tmp_path / query_name, **tables))
        )
        return sorted(rows, key=lambda row: [(value is None, value) for value in row])

    return run_query


def raw(ticker, number, hour, **fields):
    return (
        dict(
            batch_id=f"run {hour}",
            run_date=day(number),
            ticker=ticker,
            ingested_at=at(number, hour),
        )
        | fields
    )


def make_bar(ticker, number, close, hour=1, opening=100.0):
    return raw(
        ticker, number, hour, snapshot_date=day(number), open=opening, close=close
    )


def make_profile(ticker, number, market_cap_billions=None, hour=1, **fields):
    return raw(
        ticker,
        number,
        hour,
        name=f"{ticker} Inc",
        market_cap=market_cap_billions and market_cap_billions * 1e9,
        **fields,
    )


def make_article(
    ticker, article_id, sentiment=None, published=None, number=20, hour=1, **fields
):
    return (
        raw(
            ticker,
            number,
            hour,
            article_id=article_id,
            title=article_id,
            sentiment=sentiment,
            published_utc=published,
        )
        | fields
    )


def news(ticker, sentiment_codes):
    sentiment_by_code = {"+": "positive", "-": "negative", "0": "neutral"}
    return [
        make_article(ticker, f"{ticker}{index}", sentiment_by_code[code])
        for index, code in enumerate(sentiment_codes)
    ]


def make_change_event(source_table, change_type, version, ticker, **fields):
    commit_metadata = dict(
        _change_type=change_type, _commit_version=version, _commit_timestamp=at(version)
    )
    return dict(source_table=source_table, ticker=ticker) | commit_metadata | fields


def make_watchlist_entry(entry_id, user_email, watchlist, ticker, number=1):
    return dict(
        id=entry_id,
        user_email=user_email,
        watchlist=watchlist,
        ticker=ticker,
        added_at=at(number),
    )


def vector(x, y):
    return [x, y] + [0.0] * 62


def test_news_lookback_starts_at_midnight_a_week_ago_and_keeps_first_version_of_top_ten(
    run,
):
    articles = [
        make_article("A", "edge", published="2025-02-13"),
        make_article("A", "edge", published="2025-02-19", hour=2),
        make_article("A", "early", published="2025-02-13T00:30:00+01:00"),
        make_article("A", "future", published="2025-02-27T01:00:00Z", title=None),
        make_article("A", "junk", published="soon"),
        make_article("A", None, published="2025-02-19"),
        *(
            make_article("B", article_id, published="2025-02-19")
            for article_id in "kjihgfedcba"
        ),
    ]
    assert run("news_lookback", raw_news_articles=articles * 2) == [
        ("A", 1, "future", None, at(27, 1)),
        ("A", 2, "edge", "edge", at(13)),
        *(
            ("B", rank, article_id, article_id, at(19))
            for rank, article_id in enumerate("abcdefghij", 1)
        ),
    ]


def test_payload_sentiment_uses_first_insight_matching_ticker(run):
    def make_payload(*insights):
        return json.dumps(
            {
                "insights": [
                    dict(ticker=ticker, sentiment=sentiment)
                    for ticker, sentiment in insights
                ]
            }
        )

    shared_payload = make_payload(
        ("B", "negative"), ("A", "POSITIVE"), ("A", "negative")
    )
    articles = [
        make_article("A", "shared", raw_json=shared_payload),
        make_article("B", "shared", raw_json=shared_payload),
        make_article("A", "edited", raw_json=make_payload(("A", "negative"))),
        make_article("A", "edited", hour=2, raw_json=make_payload(("A", " neutral"))),
        make_article("A", "broken", "positive", raw_json="{"),
        make_article(
            "C", "other", "positive", raw_json=make_payload(("c", "positive"))
        ),
        make_article("D", "untitled", title=None, raw_json=shared_payload),
    ]
    assert run("sentiment_from_raw_payloads", raw_news_articles=articles) == [
        ("A", 3, 2, 1, 0, 0, 0.3333),
        ("B", 1, 1, 0, 1, 0, -1.0),
        ("C", 1, 0, 0, 0, 0, 0.0),
    ]


def test_history_uses_point_in_time_market_cap_and_trailing_week_of_news(run):
    tables = dict(
        ticker_config=[
            dict(ticker=ticker, sector="Tech", active=True) for ticker in "AB"
        ],
        raw_companies=[
            make_profile("A", 9, 1),
            make_profile("A", 9, 2, hour=2),
            make_profile("A", 11),
            make_profile("B", 11, 5),
        ],
        raw_price_snapshots=[
            *(
                make_bar("A", 10, 101.0),
                make_bar("B", 10, 101.0),
                make_bar("C", 10, 5.0, opening=0.0),
            ),
            *(make_bar("A", 11, 99.0), make_bar("B", 11, 104.0)),
        ],
        raw_news_articles=[
            make_article("A", "oldest", "positive", "2025-02-03T00:00:00Z"),
            make_article("A", "too old", "negative", "2025-02-02T23:59:59Z"),
            make_article(
                "A", "next day in UTC", "negative", "2025-02-10T23:00:00-02:00"
            ),
            make_article("A", "mixed", "mixed", "2025-02-10"),
            make_article("B", "undated", "positive"),
        ],
    )
    assert run("ticker_summary_history", **tables) == [
        ("A", day(10), 101.0, 1.0, 2.0, 2, 0.5, 1),
        ("A", day(11), 99.0, -1.0, None, 2, -0.5, 2),
        ("B", day(10), 101.0, 1.0, None, None, None, 1),
        ("B", day(11), 104.0, 4.0, 5.0, None, None, 1),
        ("C", day(10), 5.0, None, None, None, None, 3),
    ]
    assert run("sector_rankings_history", **tables) == [
        (day(10), "Tech", 2, 2.0, 1.0, 0.5, 1),
        (day(10), None, 1, None, None, None, 2),
        (day(11), "Tech", 2, 5.0, 1.5, -0.5, 1),
    ]


def test_best_picks_are_pareto_optimal_within_confidence_level(run):
    closes = dict(
        A=105.0, B=102.0, C=102.0, D=104.0, E=101.0, F=100.0, G=109.0, H=109.0
    )
    sentiment_codes = dict(A="+0", B="+", C="++", D="+0", E="+000", F="+", G="+-")
    tables = dict(
        raw_price_snapshots=[
            make_bar(ticker, 10, close) for ticker, close in closes.items()
        ],
        raw_news_articles=[
            row
            for ticker, codes in sentiment_codes.items()
            for row in news(ticker, codes)
        ],
    )
    assert run("best_pick_candidates", **tables) == [
        ("A", None, 5.0, 0.5, 2, "LOW"),
        ("B", None, 2.0, 1.0, 1, "LOW"),
        ("C", None, 2.0, 1.0, 2, "LOW"),
        ("E", None, 1.0, 0.25, 4, "MEDIUM"),
    ]


def test_ingestion_gaps_start_from_date_ticker_was_added(run):
    ticker_config = [
        *[dict(ticker="A", active=True)] * 2,
        dict(ticker="B", active=True, added_at=at(4, 23)),
        dict(ticker="B", active=False, added_at=at(1)),
        dict(ticker="C", active=False),
    ]
    bars = [
        make_bar("A", 3, 1.0),
        make_bar("A", 4, 1.0),
        make_bar("A", 4, 0.0, hour=2),
        make_bar("B", 6, None),
        make_bar("b", 4, 1.0),
    ]
    assert run(
        "ingestion_gaps", ticker_config=ticker_config, raw_price_snapshots=bars
    ) == [
        ("A", day(4), "INVALID"),
        ("A", day(6), "MISSING"),
        ("B", day(4), "MISSING"),
        ("B", day(6), "INVALID"),
    ]


def test_audits_reconcile_all_raw_rows_and_report_cleanup_impact(run):
    tables = dict(
        raw_companies=[
            make_profile("A", 3),
            make_profile("A", 4, hour=2),
            make_profile("A", 4, hour=2),
        ],
        raw_price_snapshots=[
            *(make_bar("A", 5, 101.0), make_bar("A", 5, 102.0, hour=2)),
            *(
                make_bar("B", 5, 101.0),
                make_bar("B", 5, None, hour=2),
                make_bar("B", 5, None, hour=2),
            ),
            *(make_bar("C", 4, -1.0), make_bar("C", 4, 103.0, hour=2)),
            *(
                make_bar("D", 5, 7.0, opening=None),
                make_bar("D", 5, 7.00001, hour=2, opening=None),
            ),
        ],
        raw_news_articles=[
            make_article("A", "x"),
            make_article("B", "x"),
            make_article("A", "x", hour=2, title=None),
        ],
    )
    assert run("silver_reconciliation", **tables) == [
        ("raw_companies", "run 1", 1, 0, 0, 1),
        ("raw_companies", "run 2", 2, 1, 0, 1),
        ("raw_news_articles", "run 1", 2, 1, 0, 1),
        ("raw_news_articles", "run 2", 1, 0, 1, 0),
        ("raw_price_snapshots", "run 1", 4, 0, 0, 4),
        ("raw_price_snapshots", "run 2", 5, 3, 1, 1),
    ]
    assert run("batch_lineage", **tables) == [
        ("raw_companies", "run 1", day(3), 1),
        ("raw_companies", "run 2", day(4), 2),
        ("raw_news_articles", "run 1", day(20), 2),
        ("raw_news_articles", "run 2", day(20), 1),
        ("raw_price_snapshots", "run 1", day(4), 4),
        ("raw_price_snapshots", "run 2", day(4), 5),
    ]
    assert run("backlog_cleanup_impact", **tables) == [
        ("A", day(5), "CHANGED", 102.0, 101.0, 2.0, 1.0),
        ("B", day(5), "GAINED", None, 101.0, None, 1.0),
        ("C", day(4), "LOST", 103.0, None, 3.0, None),
    ]


def test_search_index_drift_classifies_missing_stale_and_unusable_vectors(run):
    embeddings = dict(
        fine=vector(1.0, 0.0),
        zero=vector(0.0, 0.0),
        short=[1.0],
        gone=[],
        company_B=vector(1.0, 0.0),
    )
    assert run(
        "search_index_drift",
        raw_news_articles=[
            make_article("A", article_id) for article_id in ("fine", "zero", "short")
        ],
        raw_companies=[make_profile("A", 3, description="Chips"), make_profile("B", 3)],
        article_vectors=[
            dict(article_id=article_id, embedding=embedding)
            for article_id, embedding in embeddings.items()
        ],
    ) == [
        ("company_A", "MISSING", "A"),
        ("company_B", "STALE", None),
        ("gone", "STALE", None),
        ("short", "UNUSABLE", "A"),
        ("zero", "UNUSABLE", "A"),
    ]


def test_cascade_delete_removes_users_without_calls_and_their_child_rows(run):
    user_watchlists = [
        ("ana", "Tech"),
        ("Ana", "Tech"),
        ("Ana", "Tech"),
        ("Ana", "tech"),
        ("bo", None),
    ]
    assert run(
        "cascade_delete_users",
        watchlists=[
            make_watchlist_entry(str(entry_id), user, name, "A")
            for entry_id, (user, name) in enumerate(user_watchlists)
        ],
        research_notes=[dict(id="n", user_email="bo", ticker="A")],
        tool_calls=[dict(call_id=1, user_email="ana", tool="unknown")],
    ) == [
        *(("list_tickers", "Ana", 2, 0), ("list_tickers", "ana", 1, 1)),
        *(("lists", "Ana", 2, 0), ("lists", "ana", 1, 1)),
        ("research_notes", "bo", 1, 0),
        *(("users", "Ana", 1, 0), ("users", "ana", 1, 1), ("users", "bo", 1, 0)),
    ]


def test_change_reports_skip_preimages_and_break_ties_by_name(run):
    feed = [
        *(
            make_change_event("companies", "insert", 1, ticker)
            for ticker in "ABCDEFGHIJKL"
        ),
        *(
            make_change_event("companies", change_type, 2, "A")
            for change_type in ("delete", "insert")
        ),
        make_change_event("companies", "update_preimage", 2, "L"),
        make_change_event("companies", "update_postimage", 2, "L", name=""),
        make_change_event("companies", "delete", 2, "C"),
        make_change_event("news_articles", "insert", 3, None, article_id="x"),
        *(
            make_change_event("news_articles", "insert", 3, "L", article_id=article_id)
            for article_id in "yz"
        ),
        make_change_event("news_for_search", "delete", 4, "B", article_id="x"),
    ]
    assert run("change_net_effect", change_feed=feed) == [
        ("companies", 1, 12, 0, 0, 0),
        ("companies", 2, 0, 1, 1, 1),
        ("news_articles", 3, 3, 0, 0, 0),
        ("news_for_search", 4, 0, 1, 0, 0),
    ]
    assert run("changes_by_ticker", change_feed=feed) == [
        *((1, "L", 4), (2, "A", 3), (3, "C", 2)),
        *((rank, ticker, 1) for rank, ticker in enumerate("BDEFGHI", 4)),
    ]
    assert run("recent_changes", change_feed=feed) == [
        (1, "news_articles", "INSERT", "L", 3, at(3)),
        (2, "news_articles", "INSERT", "L", 3, at(3)),
        (3, "news_articles", "INSERT", None, 3, at(3)),
        (4, "companies", "DELETE", "A", 2, at(2)),
        (5, "companies", "DELETE", "C", 2, at(2)),
        (6, "companies", "INSERT", "A", 2, at(2)),
        (7, "companies", "UPDATE", "L", 2, at(2)),
        *(
            (rank, "companies", "INSERT", ticker, 1, at(1))
            for rank, ticker in enumerate("ABC", 8)
        ),
    ]


def test_recent_writes_returns_latest_ten_rows_per_table(run):
    common_fields = dict(id="1", user_email="ana", ticker="A")
    assert run(
        "recent_writes",
        watchlists=[
            *(
                make_watchlist_entry(entry_id, "ana", "Tech", "A")
                for entry_id in "jihgfedcba"
            ),
            make_watchlist_entry("z", "bo", None, "B", 2),
        ],
        research_notes=[common_fields | dict(note="n" * 300, created_at=at(3))],
        analysis_reports=[
            common_fields | dict(report_text="😀" * 201, generated_at=at(4))
        ],
    ) == [
        ("analysis_reports", 1, "1", "ana", "A", "😀" * 200, at(4)),
        ("research_notes", 1, "1", "ana", "A", "n" * 300, at(3)),
        ("watchlists", 1, "z", "bo", "B", None, at(2)),
        *(
            ("watchlists", rank, entry_id, "ana", "A", "Tech", at(1))
            for rank, entry_id in enumerate("abcdefghi", 2)
        ),
    ]


def test_watchlist_digests_and_alerts_deduplicate_tickers(run):
    entries = [*(("Tech", ticker) for ticker in "AABCDEX"), (None, "E"), ("tech", "A")]
    tables = dict(
        watchlists=[
            make_watchlist_entry(str(entry_id), "ana", name, ticker)
            for entry_id, (name, ticker) in enumerate(entries)
        ],
        raw_price_snapshots=[
            *(
                make_bar("A", 4, 102.0),
                make_bar("B", 3, 102.0),
                make_bar("C", 4, 97.0),
                make_bar("D", 4, 101.9998),
                make_bar("D", 3, 150.0),
            ),
            make_bar("E", 4, 5.0, opening=None),
        ],
        raw_news_articles=news("A", "+") + news("C", "-0"),
    )
    assert run("watchlist_digest", **tables) == [
        ("ana", "Tech", 6, 5, 3, 1, 1, 1, 0.75, "A"),
        ("ana", "tech", 1, 1, 1, 0, 1, 0, 2.0, "A"),
        ("ana", None, 1, 1, 0, 0, 0, 0, None, None),
    ]
    assert run("watchlist_move_alerts", **tables) == [
        ("ana", "A", day(4), 102.0, 2.0, "UP", "BULLISH"),
        ("ana", "B", day(3), 102.0, 2.0, "UP", "NEUTRAL"),
        ("ana", "C", day(4), 97.0, -3.0, "DOWN", "BEARISH"),
    ]


def test_theme_search_ranks_only_companies_and_each_request_gets_a_status(run):
    company_embeddings = dict(
        company_A=vector(3.0, 4.0),
        company_B=vector(6.0, 8.0),
        company_C=vector(-1.0, 0.0),
    )
    calls = [
        dict(tool="search_news", query_vector=vector(1.0, 0.0), max_results=2),
        dict(tool="search_news", query_vector=vector(0.0, 0.0), content="nowhere"),
        dict(tool="get_price_data", ticker="a"),
        dict(tool="get_sentiment", ticker="B"),
        dict(tool="compare_tickers", tickers=["A", "C", "X", None]),
        dict(tool="get_top_movers"),
        dict(tool="get_sector_rankings"),
        dict(tool="flag_price_moves", threshold_pct="3"),
        dict(tool="Get_Top_Movers"),
        dict(tool="save_research_note", ticker="A"),
    ]
    tables = dict(
        raw_companies=[
            make_profile(ticker, 3, description="Chips") for ticker in "ABC"
        ],
        raw_price_snapshots=[make_bar("A", 4, 103.0), make_bar("C", 4, 99.0)],
        raw_news_articles=news("A", "+"),
        article_vectors=[
            dict(article_id=article_id, embedding=embedding)
            for article_id, embedding in (
                company_embeddings | {"A0": vector(1, 0)}
            ).items()
        ],
        tool_calls=[call | dict(call_id=call_id) for call_id, call in enumerate(calls)]
        * 2,
    )
    assert run("company_theme_search", **tables) == [
        (0, 1, "A", "A Inc", 0.6, 103.0, 3.0, "BULLISH"),
        (0, 2, "B", "B Inc", 0.6, None, None, None),
    ]
    assert [row[2:] for row in run("research_request_batch", **tables)] == [
        *(("OK", 2), ("NO_DATA", 0), ("OK", 1), ("NO_DATA", 0)),
        *(("OK", 2), ("OK", 2), ("OK", 1), ("OK", 1), ("UNKNOWN_TOOL", 0)),
    ]

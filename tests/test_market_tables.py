"""Test the market tables on a dataset small enough to verify by hand. All companies and users are fictional."""

from functools import partial

import pytest

from afterbell import Desk, Lake
from afterbell.plans.daily import refresh_lake
from afterbell.queries.catalog import QUERIES
from afterbell.plans.workspace import apply_write_calls
from afterbell.session import run_concurrently
from afterbell.sources.inbox import read_posted_calls
from afterbell.sources.inputs import Inputs
from tests.support import RUN, at, day, values, write_inputs

REGISTRY = [
    ("AAA", "Tech", True),
    ("BBB", "Tech", True),
    ("CCC", "Energy", False),
    ("EEE", "Energy", True),
]
PROFILES = [
    ("AAA", 1, 2e12),
    ("AAA", 2, 3e12),
    ("BBB", 1, 1e12),
    ("CCC", 1, 5e11),
    ("DDD", 1, 5e11),
]
BARS = [
    ("AAA", 2, 1, 100.0, 101.0),
    ("AAA", 2, 2, 100.0, 102.0),
    ("BBB", 1, 1, 50.0, 49.5),
    ("BBB", 2, 1, 50.0, 55.0),
    ("BBB", 2, 2, 50.0, 0.0),
    ("CCC", 2, 1, 200.0, 190.0),
    ("DDD", 2, 1, 10.0, 10.0),
    ("EEE", 2, 1, 0.0, 5.0),
]
LABELS = {
    "AAA": ["positive"] * 4 + ["negative"] + ["neutral"] * 3 + [None, "mixed"],
    "BBB": ["negative"] * 3 + ["neutral"],
}


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory):
    articles = [
        dict(
            ticker=ticker,
            article_id=f"{ticker}-{i}",
            title="Quarterly figures",
            sentiment=label,
        )
        for ticker, labels in LABELS.items()
        for i, label in enumerate(labels)
    ]
    shared_article = dict(
        article_id="shared", title="Pipeline financing agreed", sentiment="Positive"
    )
    articles += [dict(shared_article, ticker="CCC"), dict(shared_article, ticker="DDD")]
    return write_inputs(
        tmp_path_factory.mktemp("market"),
        ticker_config=[
            dict(ticker=ticker, sector=sector, active=active)
            for ticker, sector, active in REGISTRY
        ],
        raw_companies=[
            dict(
                ticker=ticker,
                run_date=day(1),
                ingested_at=at(3, hour),
                market_cap=market_cap,
                sic_description="Banks",
            )
            for ticker, hour, market_cap in PROFILES
        ],
        raw_price_snapshots=[
            dict(
                ticker=ticker,
                snapshot_date=day(day_number),
                ingested_at=at(3, hour),
                open=open_price,
                close=close_price,
            )
            for ticker, day_number, hour, open_price, close_price in BARS
        ],
        raw_news_articles=[
            dict(article, run_date=day(3), ingested_at=at(3)) for article in articles
        ],
    )


@pytest.fixture(scope="module")
def refreshed(spark, market_dir, tmp_path_factory):
    return refresh_lake(spark, market_dir, str(tmp_path_factory.mktemp("lake")), RUN)


@pytest.fixture
def desk(refreshed):
    return Desk(refreshed, "ana@example.com")


def test_top_movers_and_sentiment_signals(refreshed):
    movers_df = refreshed.read("top_movers").orderBy("return_rank")
    assert values(
        movers_df,
        "return_rank",
        "ticker",
        "snapshot_date",
        "sector",
        "daily_return_pct",
        "mover_type",
    ) == [
        (1, "AAA", day(2), "Tech", 2.0, "GAINER"),
        (2, "DDD", day(2), "Banks", 0.0, "FLAT"),
        (3, "BBB", day(1), "Tech", -1.0, "LOSER"),
        (4, "CCC", day(2), "Energy", -5.0, "LOSER"),
        (5, "EEE", day(2), None, None, "FLAT"),
    ]
    signals_df = refreshed.read("sentiment_summary").orderBy("ticker")
    assert values(
        signals_df,
        "news_count",
        "avg_sentiment_score",
        "sentiment_signal",
        "sentiment_confidence",
    ) == [
        (10, 0.3, "NEUTRAL", "HIGH"),
        (4, -0.75, "BEARISH", "MEDIUM"),
        (1, 1.0, "BULLISH", "LOW"),
        (None, None, "NEUTRAL", "LOW"),
        (None, None, "NEUTRAL", "LOW"),
    ]


def test_sector_ranking(refreshed):
    assert values(
        refreshed.read("sector_rankings").orderBy("sector_rank", "sector")
    ) == [
        ("Tech", 2, 4000.0, 2000.0, 0.5, -0.225, 14, ("AAA", "BBB"), 1, RUN.time),
        ("Banks", 1, 500.0, 500.0, 0.0, None, None, ("DDD",), 2, RUN.time),
        ("Energy", 1, 500.0, 500.0, -5.0, 1.0, 1, ("CCC",), 2, RUN.time),
        (None, 1, None, None, None, None, None, ("EEE",), 4, RUN.time),
    ]


def test_derived_tables_set_processed_at_to_run_time(refreshed):
    for name in (
        "companies",
        "price_snapshots",
        "news_articles",
        "top_movers",
        "sentiment_summary",
        "cdf_summary",
    ):
        df = refreshed.read(name)
        assert set(values(df, "processed_at")) == {(RUN.time,)}
        assert not {"raw_json", "batch_id", "response_id"} & set(df.columns)


def test_list_tickers_sorts_active_first_then_by_sector(spark, market_dir):
    assert values(QUERIES["list_tickers"](spark, market_dir), "ticker") == [
        ("EEE",),
        ("AAA",),
        ("BBB",),
        ("CCC",),
    ]


def test_desk_ticker_lookup_is_case_insensitive(desk):
    assert values(desk.get_price_data("aaa"), "close", "market_cap_billions") == [
        (102.0, 3000.0)
    ]
    assert values(desk.get_sentiment("bbb"), "sentiment_signal") == [("BEARISH",)]
    assert values(desk.get_price_data("ZZZ")) == []
    assert values(desk.compare_tickers(["ccc", "ZZZ", "AAA", "aaa"]), "ticker") == [
        ("AAA",),
        ("CCC",),
    ]
    assert values(desk.compare_tickers([])) == []


def test_desk_reports_price_moves(desk):
    expected_movers = [("gainers", "AAA"), ("losers", "BBB"), ("worst_losers", "CCC")]
    assert values(desk.get_top_movers(1), "list_name", "ticker") == expected_movers
    assert values(desk.flag_price_moves(), "ticker", "direction") == [
        ("CCC", "DOWN"),
        ("AAA", "UP"),
    ]
    assert values(desk.flag_price_moves("bbb", -1), "threshold", "flagged") == [
        (1.0, True)
    ]
    assert values(desk.market_summary(), "return_pct") == [
        (2.0,),
        (0.0,),
        (-1.0,),
        (-5.0,),
        (0.0,),
    ]


def test_desk_falls_back_when_rankings_or_search_index_are_missing(
    spark, desk, market_dir, tmp_path
):
    assert values(desk.get_sector_rankings(), "sector") == [
        ("Tech",),
        ("Banks",),
        ("Energy",),
        (None,),
    ]
    assert values(desk.get_sector_rankings(), "sector_rank", "tickers")[0] == (
        1,
        ("AAA", "BBB"),
    )
    assert values(
        desk.search_news("financing of a pipeline", 1), "article_id", "ticker"
    ) == [("shared", "CCC")]

    fallback_desk = Desk(Lake(spark, str(tmp_path)), desk.user_email)
    fallback_desk.lake.adopt(Inputs(spark, market_dir), "ticker_config")
    fallback_desk.lake.replace_all(
        desk.lake.read_all("ticker_daily_summary", "news_articles")
    )
    fallback_desk.lake.table("sector_rankings").replace(
        desk.lake.read("sector_rankings").limit(0)
    )
    fallback_rankings = values(
        fallback_desk.get_sector_rankings(), "sector", "total_market_cap_billions"
    )
    assert fallback_rankings == [("Tech", 4000.0), ("Energy", None)]
    assert values(fallback_desk.search_news("financing of a pipeline")) == []
    assert values(fallback_desk.search_news("LINE FIN"), "article_id") == [("shared",)]


def test_desk_writes_are_scoped_to_current_user(desk, refreshed):
    other_desk = Desk(refreshed, "bo@example.com")
    other_desk.add_to_watchlist("AAA")
    desk.add_to_watchlist("aaa")
    desk.add_to_watchlist("AAA", "Chips")
    assert values(desk.watchlist(), "ticker", "watchlist") == [
        ("AAA", "Chips"),
        ("AAA", "My Watchlist"),
    ]
    desk.remove_from_watchlist("aaa")
    assert values(desk.watchlist()) == [] and len(values(other_desk.watchlist())) == 1

    run_concurrently(
        refreshed.spark, [partial(desk.save_research_note, "bbb", "n" * 600)] * 4
    )
    desk.save_analysis_report("bbb", "Weak quarter.", "model-1")
    apply_write_calls(refreshed, read_posted_calls(refreshed), "another model")
    assert values(desk.watchlist()) == []
    assert values(refreshed.read("watchlists"), "user_email") == [("bo@example.com",)]
    assert (
        values(refreshed.read("research_notes"), "ticker", "note")
        == [("BBB", "n" * 500)] * 4
    )
    assert values(refreshed.read("analysis_reports"), "user_email", "agent_model") == [
        (desk.user_email, "model-1")
    ]

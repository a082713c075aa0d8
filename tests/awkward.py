"""Small input tables sampled from pools of edge-case values, so that nulls, ties and duplicates often occur together.

All companies, addresses and texts are synthetic test data, and the malformed payloads are intentional.
"""

import json
import random
import uuid

from tests.support import at, day

TICKERS = [
    *(f"T{i:02d}" for i in range(36)),
    "",
    " T01",
    "t02",
    "OVZUNT",
    "ÉCLAIR",
    "株式",
    "LONGNAME.WS.B",
]
SECTORS = ["Finance", "finance", "Energy", "", "Énergie", None]
EMAILS = [
    "ana@example.com",
    "Ana@example.com",
    "bo@example.com",
    "",
    "x" * 260 + "@example.com",
]
LISTS = ["My Watchlist", "my watchlist", "CAFÉ", "café", " Padded", "", None, "L" * 121]
SENTIMENTS = [
    "positive",
    "positive",
    "Positive",
    "negative",
    "NEGATIVE",
    "neutral",
    "mixed",
    " positive",
    "",
    None,
]
TEXTS = [
    "Solar margins up 5% in Q1",
    "solar MARGINS",
    "Café 😀 opens\nin 東京",
    "50\\50 split [q_4]",
    "a_b",
    "a😀b",
    "",
    " ",
    "?!",
    "chips " * 120 + "and a late needle",
    "😀" * 1100,
    'He said "no" | twice',
    None,
]
SEARCH_QUERIES = [
    "solar margins",
    "SOLAR",
    "5%",
    "%",
    "_",
    "a_b",
    "q1%solar",
    "opens_in",
    "50\\50",
    "\\",
    "[q_4]",
    "CAFÉ",
    "late needle",
    "東京",
    "",
    " ",
    "_" * 30,
    "nothing at all",
    ".*",
    None,
]
PUBLISHED_TIMESTAMPS = [
    "2025-02-20T14:05:00Z",
    "2025-02-20T14:05:00Z",
    "2025-02-21T01:30:00+09:00",
    "2025-02-17T23:30:00-05:00",
    "2025-02-18T00:00:00.250Z",
    " 2025-02-23 ",
    "2025-02-18",
    "2025-02-12T10:00:00",
    "2025-02-22T10:00",
    "2025-02-22T10:00+0100",
    "2025-03-09 08:00:00Z",
    "2025-02-30",
    "2025",
    "12:30",
    "20/02/2025",
    "",
    None,
]
PRICES = [
    10.0,
    10.0,
    10.2,
    9.8,
    11.0,
    10.00005,
    1.00115,
    12.34567891,
    0.00001,
    999999999.0,
    0.0,
    -1.0,
    None,
]
MARKET_CAPS = [1.005e9, 2.675e9, 5e9, 5e9, 123456789.0, 1e18, -4e9, None]
DAYS = [day(day_of_month) for day_of_month in (18, 19, 20, 21, 24, 25)]
TIMES = [at(19), at(21, 23), at(22), at(22, 0, 1), at(25, 16), at(26)]
ARTICLE_IDS = [*(f"a{i}" for i in range(140)), "", "A1", "é", "\uffee", "😀"]
RAW_NUMERIC_VALUES = [7, 3.0, "12", "15.0", 0, -2, 1740690000000.0, "n/a", "", None]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>Gateway timeout</html>",
    '{"results": [{"o": 1}',
    "{'results': []}",
    "{}",
    '{"results": null}',
    '{"results": []}',
    '{"results": {}}',
    '{"results": "[]"}',
    '{"results": "{}"}',
    '{"results": [{"c": 1}]} and more',
    '[{"results": [{"c": 1}]}]',
    '{"results": [null, 3, {}]}',
]


def generate_edge_case_tables(seed):
    """Generate all twelve input tables as lists of dicts, satisfying the input guarantees listed in the README."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_ticker():
        return "T00" if rng.random() < 0.2 else choice(TICKERS)

    def generate_rows(count, row_factory, unique_keys=(), duplicate_fraction=0.1):
        rows = [row_factory(i) for i in range(count)]
        if unique_keys:
            rows = list(
                {
                    tuple(row.get(column) for column in unique_keys): row
                    for row in rows
                }.values()
            )
        rows += rng.sample(rows, int(len(rows) * duplicate_fraction))
        rng.shuffle(rows)
        return rows

    def sample_fields(**fields):
        return {name: value for name, value in fields.items() if rng.random() < 0.85}

    def make_lineage():
        ingested_at = choice(TIMES)
        return {
            "batch_id": f"batch-{TIMES.index(ingested_at) // 2}",
            "run_date": choice(DAYS),
            "ingested_at": ingested_at,
        }

    def make_insights():
        return [
            sample_fields(ticker=random_ticker(), sentiment=choice(SENTIMENTS))
            for _ in range(choice([0, 1, 12]))
        ]

    def make_profile_payload():
        return sample_fields(
            name=choice(TEXTS),
            primary_exchange=choice(["XNAS", "xnas", None]),
            market_cap=choice([*RAW_NUMERIC_VALUES, 2.5e9]),
            description=choice(TEXTS),
            total_employees=choice(RAW_NUMERIC_VALUES),
            list_date=choice(["2001-02-03", "2001-02-30", "2001", "pending", "", None]),
            sic_code=choice(["0100", 3571, 3571.0, None]),
            active=choice([True, False, None]),
            lot_size=100,
        )

    def make_bar_payload():
        prices = {
            field: choice([*RAW_NUMERIC_VALUES, 1.5, "16.21"])
            for field in ("o", "h", "l", "c", "v", "vw")
        }
        return sample_fields(
            T="X",
            n=choice(RAW_NUMERIC_VALUES),
            t=choice(RAW_NUMERIC_VALUES),
            otc=choice([True, False, "true", 1, None]),
            **prices,
        )

    def make_article_payload():
        return sample_fields(
            id=choice([*ARTICLE_IDS[:12], "new", None]),
            publisher=choice([{"name": "Wire"}, {}, "Wire", None]),
            title=choice(TEXTS),
            published_utc=choice(PUBLISHED_TIMESTAMPS),
            insights=choice([make_insights(), [None], None]),
            keywords=choice([["solar", "café"], [], None]),
            description=choice(TEXTS),
        )

    def make_response_row(response_id):
        feed = choice(["companies", "prices", "prices", "news", "news", "News"])
        make_payload = make_bar_payload if feed == "prices" else make_article_payload
        results = (
            make_profile_payload()
            if feed == "companies"
            else [make_payload() for _ in range(choice([1, 1, 3]))]
        )
        body = (
            choice(MALFORMED_BODIES)
            if rng.random() < 0.3
            else json.dumps({"status": "OK", "results": results})
        )
        status = choice([200] * 8 + [429, None])
        return dict(
            make_lineage(),
            response_id=response_id,
            feed=feed,
            ticker=random_ticker(),
            status=status,
            body=body,
        )

    def make_ticker_config_row(_):
        added_at = choice([at(1), at(20, 23), at(28), None])
        return dict(
            ticker=choice(TICKERS),
            sector=choice(SECTORS),
            active=rng.random() < 0.7,
            added_at=added_at,
        )

    def make_profile_row(_):
        return dict(
            make_lineage(),
            ticker=random_ticker(),
            name=choice(TEXTS),
            exchange=choice(["XNAS", "XNYS", "XASE", "ARCX", "xnas", "V" * 21, None]),
            market_cap=choice(MARKET_CAPS),
            description=choice(TEXTS),
            sic_description=choice(["Banks", "Energy", None]),
            active=choice([True, False]),
            raw_json="{}",
        )

    def make_bar_row(_):
        prices = {
            column: choice(PRICES) for column in ("high", "low", "vwap", "volume")
        }
        open_price, close_price = choice(
            [(choice(PRICES), choice(PRICES[:9])), (choice(PRICES[:8]), choice(PRICES))]
        )
        row = dict(
            make_lineage(),
            ticker=random_ticker(),
            open=open_price,
            close=close_price,
            raw_json="{}",
            **prices,
        )
        return dict(row, snapshot_date=row["run_date"])

    def make_article_row(_):
        return dict(
            make_lineage(),
            ticker=random_ticker(),
            article_id=choice([*ARTICLE_IDS, *[None] * 10]),
            title=choice(TEXTS),
            published_utc=choice(PUBLISHED_TIMESTAMPS),
            description=choice(TEXTS),
            keywords="[]",
            sentiment=choice(SENTIMENTS),
            raw_json=json.dumps({"insights": make_insights()})[
                : choice([None, None, None, -1])
            ],
        )

    def make_change_row(_):
        source = choice(
            [
                "companies",
                "price_snapshots",
                "news_articles",
                "news_for_search",
                "Companies",
                "",
            ]
        )
        row = dict(
            source_table=source,
            _change_type=choice(
                ["insert", "delete", "update_preimage", "update_postimage"]
            ),
            _commit_version=choice([1, 2, 3, 4]),
            _commit_timestamp=choice(TIMES),
            ticker=choice([*TICKERS[-13:], None]),
        )
        if source == "price_snapshots":
            return dict(
                row,
                snapshot_date=choice([day(3), None]),
                open=choice([1.5, None]),
                close=choice([1e9, 1e9, 2.0]),
            )
        if source == "companies":
            return dict(row, name=choice(["A", "A", "", None]))
        return dict(
            row,
            article_id=choice(["a1", None]),
            title=choice(TEXTS[1:3]),
            sentiment=choice(["mixed", None]),
        )

    base_vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(60)]

    def random_vector():
        valid_vector = choice(
            [base_vectors[0], choice(base_vectors), choice(base_vectors)]
        )
        invalid_vectors = [
            [*valid_vector[1:], value]
            for value in (float("nan"), float("inf"), float("-inf"), None)
        ]
        return choice(
            [
                *[valid_vector] * 20,
                [2 * value for value in valid_vector],
                [0.0] * 64,
                valid_vector * 2,
                [],
                *invalid_vectors,
            ]
        )

    def make_tool_call_row(call_id):
        tool = choice(
            [
                "get_price_data",
                "get_sentiment",
                "compare_tickers",
                "get_top_movers",
                "get_sector_rankings",
                *(
                    "flag_price_moves",
                    "search_news",
                    "add_to_watchlist",
                    "remove_from_watchlist",
                )
                * 3,
                "save_research_note",
                "save_analysis_report",
                "Search_News",
                "",
            ]
        )
        return dict(
            call_id=call_id,
            user_email=choice(EMAILS[1:4]),
            called_at=choice(TIMES),
            tool=tool,
            ticker=choice(
                [
                    random_ticker(),
                    random_ticker().lower(),
                    random_ticker(),
                    "",
                    "UNKNOWN",
                    None,
                ]
            ),
            tickers=choice(
                [
                    [
                        choice([random_ticker().lower(), random_ticker(), None])
                        for _ in range(8)
                    ]
                ]
                * 3
                + [[], None]
            ),
            watchlist_name=choice(LISTS),
            content=choice(SEARCH_QUERIES if tool == "search_news" else TEXTS),
            max_results=choice([None, None, -1, 0, 1, 7, 20, 26, 2**31 - 1]),
            threshold_pct=choice(
                [
                    None,
                    "",
                    "0",
                    "-2",
                    " 2.0 ",
                    "1e1",
                    ".5",
                    "3%",
                    "2d",
                    "NaN",
                    "inf",
                    "1e999",
                ]
            ),
            query_vector=choice([random_vector(), random_vector(), None]),
        )

    def make_user_row_factory(time_column, **pools):
        return lambda _: {
            "id": str(uuid.UUID(int=rng.getrandbits(128))),
            "user_email": choice(EMAILS),
            "ticker": random_ticker(),
            time_column: choice(TIMES),
            **{column: choice(pool) for column, pool in pools.items()},
        }

    vector_ids = [
        *ARTICLE_IDS[15:],
        *(f"company_{ticker}" for ticker in TICKERS[3:]),
        "stale",
    ]
    watermarks = {
        "price_snapshots": 2,
        "news_articles": choice([1, 4, 9]),
        "news_for_search": 1,
        "retired": 3,
    }
    return {
        "ticker_config": [
            dict(ticker="T00", sector="Finance", active=True),
            *generate_rows(60, make_ticker_config_row),
        ],
        "feed_responses": generate_rows(500, make_response_row),
        "raw_companies": generate_rows(
            110, make_profile_row, ("ticker", "run_date", "ingested_at")
        ),
        "raw_price_snapshots": generate_rows(
            320, make_bar_row, ("ticker", "snapshot_date", "ingested_at")
        ),
        "raw_news_articles": generate_rows(
            450, make_article_row, ("article_id", "ticker", "ingested_at")
        ),
        "change_feed": generate_rows(
            1500,
            make_change_row,
            (
                "source_table",
                "_change_type",
                "_commit_version",
                "ticker",
                "snapshot_date",
                "article_id",
            ),
            duplicate_fraction=0,
        ),
        "cdf_watermarks": [
            dict(source_table=source, last_version=version, updated_at=at(1))
            for source, version in watermarks.items()
        ],
        "article_vectors": [
            dict(article_id=article_id, embedding=random_vector())
            for article_id in vector_ids
        ],
        "tool_calls": generate_rows(700, make_tool_call_row),
        "watchlists": generate_rows(
            200,
            make_user_row_factory("added_at", watchlist=LISTS),
            duplicate_fraction=0,
        ),
        "research_notes": generate_rows(
            40, make_user_row_factory("created_at", note=TEXTS), duplicate_fraction=0
        ),
        "analysis_reports": generate_rows(
            30,
            make_user_row_factory(
                "generated_at", report_text=TEXTS, agent_model=["m", "m" * 81]
            ),
            duplicate_fraction=0,
        ),
    }

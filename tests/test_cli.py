import pytest

from afterbell import Desk, Inputs
from afterbell.cli import main
from afterbell.plans.reports import logger
from afterbell.plans.search import EncoderMismatchError
from afterbell.queries.catalog import QUERIES
from afterbell.sources.landing import land_responses
from tests.onnx_model import save_lookup_model
from tests.support import assert_same_result, run_sql, values


@pytest.fixture(autouse=True)
def restore_log_level():
    level = logger.level
    yield
    logger.setLevel(level)


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES) and all(
        line.endswith(".") for line in lines
    )


def test_query_writes_result_to_parquet(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "write_summary",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_same_result(
        spark.read.parquet(str(tmp_path / "result")),
        run_sql("write_summary", awkward_dir),
    )


def test_refresh_uses_lake_registry_and_logs_reports(awkward_dir, lake, caplog):
    path_args = ["--input", awkward_dir, "--lake", lake.root]
    main(["load-registry", *path_args])
    main(["track", "off", "--lake", lake.root])
    main(["track", "on", "--lake", lake.root, "--ticker", "T00"])
    main(["refresh", *path_args, "--run-time", "2025-03-05"])
    assert set(
        values(
            lake.read("raw_price_snapshots").filter("response_id IS NOT NULL"), "ticker"
        )
    ) == {("T00",)}
    for expected_text in (
        "Inactive tickers",
        "outcome=inactive_ticker",
        "table_name=top_movers",
        "profile_documents=",
    ):
        assert expected_text in caplog.text


def test_request_backfill_and_training_commands_run_after_refresh(
    awkward_dir, lake, tmp_path
):
    path_args = ["--input", awkward_dir, "--lake", lake.root]
    (tmp_path / "landing").mkdir()
    main(
        [
            "refresh",
            *path_args,
            "--run-time",
            "2025-03-05",
            "--landing",
            str(tmp_path / "landing"),
        ]
    )
    assert_same_result(
        lake.read("silver_sizes"), run_sql("silver_transform", awkward_dir)
    )
    main(["answer-calls", *path_args])
    assert_same_result(
        lake.read("request_outcomes"), run_sql("research_request_batch", awkward_dir)
    )
    main(["backfill-history", "--lake", lake.root])
    assert_same_result(
        lake.read("ticker_summary_history"),
        run_sql("ticker_summary_history", awkward_dir),
    )
    main(["fill-sentiment", "--lake", lake.root, "--test-from", "2025-02-22"])
    assert sorted(values(lake.read("sentiment_accuracy"), "role")) == [
        ("test",),
        ("train",),
    ]
    main(["train-encoder", "--lake", lake.root])
    assert {
        len(vector) for (vector,) in values(lake.read("search_index"), "embedding")
    } == {64}
    (hit,) = values(
        Desk(lake, "ana@example.com").search_news("solar margins", 1),
        "title",
        "description",
    )
    assert "solar" in str(hit).lower()


def test_index_built_with_custom_encoder_rejects_mismatched_encoder(
    spark, awkward_dir, lake
):
    path_args = ["--input", awkward_dir, "--lake", lake.root]
    model_files = save_lookup_model(
        spark, {"solar": [1.0, 0.0], "chips": [0.0, 1.0]}, width=2
    )
    main(
        [
            "refresh",
            *path_args,
            "--run-time",
            "2025-03-05",
            "--encoder",
            "tiny",
            *model_files,
        ]
    )
    with pytest.raises(EncoderMismatchError, match="built by tiny"):
        main(["refresh", *path_args, "--run-time", "2025-03-06"])
    with pytest.raises(EncoderMismatchError):
        Desk(lake, "ana@example.com").search_news("solar")
    assert (
        lake.table("search_index").version()
        == lake.table("news_articles").version()
        == 1
    )


def test_version_before_delete_can_be_shown_and_restored(
    spark, awkward_dir, lake, capsys
):
    lake.adopt(Inputs(spark, awkward_dir), "ticker_config", "raw_companies")
    before_df = lake.read("raw_companies")
    main(["delete-untracked", "--lake", lake.root])
    assert lake.read("raw_companies").count() < before_df.count()
    main(
        ["show", "raw_companies", "--lake", lake.root, "--version", "1", "--rows", "2"]
    )
    assert "only showing top 2 rows" in capsys.readouterr().out
    main(["restore", "raw_companies", "--lake", lake.root, "--version", "1"])
    assert_same_result(lake.read("raw_companies"), before_df)


def test_external_change_feed_can_be_captured_and_queried_with_sql(
    awkward_dir, lake, capsys
):
    main(["capture-changes", "--input", awkward_dir, "--lake", lake.root])
    main(
        [
            "sql",
            "SELECT 'events: ' || count(*) AS line FROM cdf_events",
            "--lake",
            lake.root,
        ]
    )
    assert (
        f"|events: {len(run_sql('pending_events', awkward_dir))}|"
        in capsys.readouterr().out
    )


def test_stream_ingests_from_landing_directory(spark, awkward_dir, lake, tmp_path):
    landing_dir = str(tmp_path / "landing")
    land_responses(
        Inputs(spark, awkward_dir).read("feed_responses").filter("feed = 'prices'"),
        landing_dir,
    )
    main(
        [
            "stream",
            "ingest",
            "--input",
            awkward_dir,
            "--lake",
            lake.root,
            "--landing",
            landing_dir,
        ]
    )
    merged_df = lake.read("raw_price_snapshots").drop("raw_json", "response_id")
    assert_same_result(merged_df, run_sql("bronze_ingest_prices", awkward_dir))
    assert lake.read("raw_companies").filter("response_id IS NOT NULL").isEmpty()


def test_user_tables_support_streaming_writes_and_compaction(awkward_dir, lake):
    path_args = ["--input", awkward_dir, "--lake", lake.root]
    main(["apply-calls", *path_args, "--model", "model-1"])
    expected_df = lake.read("watchlists")
    main(["stream", "watchlists", *path_args])
    main(["compact", "watchlists", "--lake", lake.root])
    assert_same_result(lake.read("watchlists"), expected_df)
    assert len(lake.read("watchlists").inputFiles()) == 1

"""Jobs that require a caller-supplied model and are therefore excluded from the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.functions.models import TextModel
from afterbell.functions.onnx_encoder import onnx_encoder
from afterbell.plans.models import draft_reports
from afterbell.queries.defaults import DEFAULT_RUN
from afterbell.queries.models import ticker_fact_sheets
from afterbell.queries.search import search_index_build
from afterbell.run import Run
from afterbell.sources.lake import Lake


def pretrained_corpus_embeddings(
    spark: SparkSession, data_dir: str, model_file: str, tokenizer_file: str
) -> DataFrame:
    """Index the full corpus with a sentence encoder loaded from an ONNX file."""
    return search_index_build(
        spark, data_dir, onnx_encoder(spark, model_file, model_file, tokenizer_file)
    )


def analysis_report_drafts(
    spark: SparkSession,
    data_dir: str,
    writer: TextModel,
    author: str,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Generate and save a report from each watchlist ticker's fact sheet using a ``chat_writer`` model."""
    lake = Lake.scratch(spark)
    draft_reports(lake, ticker_fact_sheets(spark, data_dir, run), writer, author, run)
    return lake.read("analysis_reports")

"""Named queries over a folder of input tables, each a function of (spark, folder).

The folder holds ``payloads.parquet`` (raw files), ``manifest_csv.parquet`` (a stale
manifest as text) and ``quote_lines.parquet`` (the record feed). Every query reads the
whole tables it needs and returns a DataFrame; queries that exercise a sink or a stream
write below a new folder inside the session's shared folder (``spark.checkpoint.dir``)
and return what they read back.

The selection settings follow the documented usage of the selection step: at least 100
records and a first date on or before 2018-01-01.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.functions.text import file_name, ticker_from_path as ticker_of
from closeline.operators import comovement as com
from closeline.operators import market as mkt
from closeline.operators import normalize as norm
from closeline.operators import panel as pan
from closeline.operators import profile as prof
from closeline.operators import records as rec
from closeline.operators import reports as rep
from closeline.operators import returns as ret
from closeline.operators import risk
from closeline.operators import selection as sel
from closeline.operators.joins import checked_side
from closeline.schemas import UNIVERSE_COLUMNS
from closeline.session import configure, run_dir
from closeline.sources import sinks
from closeline.sources.tables import read_manifest_text, read_payloads, read_quote_lines, table_path
from closeline.streaming import ingest

# The exchange's local time, UTC+05:30, as minutes east of UTC.
EXCHANGE_OFFSET_MINUTES = 330
# The ticker inspected by hand in the returns.
INSPECTED_TICKER = "ZQVX.N0000"


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_payloads(spark, folder)


def _parsed(spark: SparkSession, folder: str, keep_text: bool = False) -> DataFrame:
    return prof.parse_payloads(prof.scan_payloads(_payloads(spark, folder)), keep_text)


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return rec.explode_records(_parsed(spark, folder))


def _typed_manifest(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return sel.read_manifest(read_manifest_text(spark, folder))


def _bars(spark: SparkSession, folder: str) -> DataFrame:
    return norm.normalize_bars(_payloads(spark, folder))


def _universe(spark: SparkSession, folder: str) -> DataFrame:
    return sel.select_universe(
        _typed_manifest(spark, folder), sel.USAGE_MIN_ROWS, sel.USAGE_LATEST_START
    )


def _included_bars(spark: SparkSession, folder: str, universe: DataFrame) -> DataFrame:
    """Bars of the tickers that ``universe`` includes; only their files are parsed."""
    included, _ = checked_side(pan.included_tickers(universe).withColumnRenamed("ticker", "_included"))
    payloads = _payloads(spark, folder)
    wanted = payloads.join(included, ticker_of(F.col("relative_path")) == F.col("_included"), "left_semi")
    return pan.conform_columns(norm.normalize_bars(wanted))


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return _included_bars(spark, folder, _universe(spark, folder))


def _returns(spark: SparkSession, folder: str) -> DataFrame:
    return ret.with_returns(_panel(spark, folder))


# --- scanning, decoding and parsing ---------------------------------------------------


def scan_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Files the ingest considers, with ticker, path and size."""
    return prof.scan_payloads(_payloads(spark, folder)).select(
        "relative_path", "ticker", "filesize_bytes"
    )


def ticker_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """Each scanned file's name and the ticker derived from it."""
    scanned = prof.scan_payloads(_payloads(spark, folder))
    return scanned.select("relative_path", file_name(F.col("relative_path")).alias("file_name"), "ticker")


def decode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded text of every readable scanned file."""
    return _parsed(spark, folder, keep_text=True).where(F.col("text").isNotNull()).select("relative_path", "text")


def _non_empty(spark: SparkSession, folder: str) -> DataFrame:
    return _parsed(spark, folder).where(F.col("has_text"))


def parse_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each file's decoded text is exactly one strict JSON value, and its kind."""
    return _non_empty(spark, folder).select("relative_path", "parses", "json_kind")


def salvage_array(spark: SparkSession, folder: str) -> DataFrame:
    """For files that fail strict parsing, whether an embedded array is recovered."""
    failed = _non_empty(spark, folder).where(~F.col("parses"))
    return failed.select("relative_path", "salvaged", "salvaged_length")


def locate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each file has a record list, and its element count."""
    return _non_empty(spark, folder).select(
        "relative_path",
        F.col("records").isNotNull().alias("has_list"),
        F.coalesce(F.size("records"), F.lit(0)).cast("bigint").alias("rows"),
    )


def classify_payload(spark: SparkSession, folder: str) -> DataFrame:
    """One status per scanned file."""
    return _parsed(spark, folder).select("relative_path", "status")


def file_date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per has_data file: dated object records and their first and last profile date."""
    covered = prof.date_coverage(_parsed(spark, folder), 0, "status")
    return covered.where(F.col("status") == "has_data").select(
        "relative_path", "dated_records", "start_date", "end_date"
    )


def profile_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the raw files, written as one CSV and returned as built."""
    path = f"{run_dir(spark, 'profile_payloads')}/manifest.csv"
    sinks.write_manifest(prof.build_manifest(_payloads(spark, folder)), path)
    return sinks.read_manifest_csv(spark, path)


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Files, listed records and bytes per file status."""
    return rep.status_summary(prof.build_manifest(_payloads(spark, folder)))


def stem_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers held by more than one scanned file, and which file supplies their bars."""
    return rep.stem_conflicts(prof.build_manifest(_payloads(spark, folder)))


def manifest_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The built manifest written as one CSV and read back."""
    path = f"{run_dir(spark, 'manifest_csv_round_trip')}/manifest.csv"
    sinks.write_manifest(prof.build_manifest(_payloads(spark, folder)), path)
    return sinks.read_manifest_csv(spark, path)


# --- records ----------------------------------------------------------------------------


def explode_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per object element of each has_data file's record list."""
    return rec.records_as_json(_records(spark, folder))


def resolve_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per object record, the key its trade date is read from."""
    return rec.resolve_date_keys(_records(spark, folder))


def record_trade_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Per object record, its date under the normalizer's and the profile's rule."""
    return rec.record_trade_dates(_records(spark, folder))


def resolve_close(spark: SparkSession, folder: str) -> DataFrame:
    """Per object record, the close before and after coercion."""
    return rec.resolve_closes(_records(spark, folder))


def project_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Per object record, the canonical bar fields and the two keep tests."""
    return rec.project_bars(_records(spark, folder))


def coerce_numerics(spark: SparkSession, folder: str) -> DataFrame:
    """Per object record, the five doubles and two nullable volumes."""
    return rec.coerce_numerics(rec.project_bars(_records(spark, folder)))


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Object records the normalizer drops, with the reason."""
    return rec.rejected_records(_records(spark, folder))


# --- normalization --------------------------------------------------------------------


def normalize_local_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Bars dated in the exchange's local time (UTC+05:30) instead of UTC."""
    return norm.normalize_bars(_payloads(spark, folder), EXCHANGE_OFFSET_MINUTES)


def usable_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The raw files the given manifest marks has_data, each once."""
    return norm.usable_payloads(_payloads(spark, folder), _typed_manifest(spark, folder))


def normalize_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per usable file, bars written and why a file wrote none."""
    return norm.normalize_report(_payloads(spark, folder))


def bar_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Each bar numbered within its ticker in bar order."""
    return ret.bar_sequence(_bars(spark, folder))


def bars_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Bars written as one CSV folder per ticker and read back."""
    out = f"{run_dir(spark, 'bars_csv_round_trip')}/normalized"
    sinks.write_bars(_bars(spark, folder), out)
    return sinks.read_written_bars(spark, out)


def duplicate_bar_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker dates with more than one bar, and whether they agree."""
    return rep.duplicate_bar_dates(_bars(spark, folder))


def ticker_history_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker, bar count, first and last date, and null closes."""
    return rep.ticker_history_summary(_bars(spark, folder))


def all_ticker_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Returns over every ticker's bars, with no selection."""
    return ret.with_returns(_bars(spark, folder))


def universe_from_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The universe selected from a manifest freshly built from the raw files."""
    manifest = prof.build_manifest(_payloads(spark, folder))
    return sel.select_universe(manifest, sel.USAGE_MIN_ROWS, sel.USAGE_LATEST_START)


# --- selection ---------------------------------------------------------------------------


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The given manifest's text fields typed."""
    return _typed_manifest(spark, folder)


def history_span(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days from first to last date per has_data line."""
    return sel.history_span(_typed_manifest(spark, folder))


def selection_rule_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each selection rule's outcome per has_data line."""
    return sel.selection_rule_flags(_typed_manifest(spark, folder))


def select_universe(spark: SparkSession, folder: str) -> DataFrame:
    """The universe (100 rows, start by 2018-01-01), written as one ordered CSV."""
    path = f"{run_dir(spark, 'select_universe')}/tickers_used.csv"
    sinks.write_universe(_universe(spark, folder), path)
    return sinks.read_universe_csv(spark, path)


def select_universe_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """The universe under the selection step's defaults (at least 50 records)."""
    path = f"{run_dir(spark, 'select_universe_defaults')}/tickers_used.csv"
    sinks.write_universe(sel.select_universe(_typed_manifest(spark, folder)), path)
    return sinks.read_universe_csv(spark, path)


def select_universe_span(spark: SparkSession, folder: str) -> DataFrame:
    """The universe with a minimum span of 365 calendar days as well."""
    universe = sel.select_universe(
        _typed_manifest(spark, folder), sel.USAGE_MIN_ROWS, sel.USAGE_LATEST_START, 365
    )
    path = f"{run_dir(spark, 'select_universe_span')}/tickers_used.csv"
    sinks.write_universe(universe, path)
    return sinks.read_universe_csv(spark, path)


def universe_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Universe lines ranked by rows descending, then ticker."""
    return sel.rank_universe(_universe(spark, folder))


def universe_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The universe written as one CSV and read back as the assembly reads it."""
    path = f"{run_dir(spark, 'universe_csv_round_trip')}/tickers_used.csv"
    sinks.write_universe(_universe(spark, folder), path)
    return sinks.read_universe_csv(spark, path).select(*UNIVERSE_COLUMNS)


def included_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tickers the universe includes."""
    return pan.included_tickers(_universe(spark, folder))


def missing_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Included tickers with no bars."""
    return pan.missing_tickers(_universe(spark, folder), _bars(spark, folder))


def manifest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The given stale manifest compared with a fresh profile, path by path."""
    stale = sel.read_manifest(read_manifest_text(spark, folder).distinct())
    current = prof.build_manifest(_payloads(spark, folder))
    return rep.manifest_reconciliation(stale, current)


# --- panel and returns ----------------------------------------------------------------


def compute_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Simple and log returns added to every panel row, written as Parquet."""
    path = f"{run_dir(spark, 'compute_returns')}/prices_with_returns.parquet"
    sinks.write_returns(_returns(spark, folder), path)
    return spark.read.parquet(path)


def previous_close(spark: SparkSession, folder: str) -> DataFrame:
    """The close of the row just before each panel row."""
    return ret.with_previous_close(_panel(spark, folder))


def pct_return(spark: SparkSession, folder: str) -> DataFrame:
    """Simple returns with null closes filled forward."""
    return ret.with_pct_return(_panel(spark, folder), fill=True)


def pct_return_unfilled(spark: SparkSession, folder: str) -> DataFrame:
    """Simple returns without filling null closes."""
    return ret.with_pct_return(_panel(spark, folder), fill=False)


def log_return(spark: SparkSession, folder: str) -> DataFrame:
    """Natural-log returns with no fill."""
    return ret.with_log_return(_panel(spark, folder))


def ticker_returns(spark: SparkSession, folder: str) -> DataFrame:
    """The inspected ticker's dates, closes and returns."""
    return ret.ticker_returns(_returns(spark, folder), INSPECTED_TICKER)


def panel_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five panel rows by ticker and bar order."""
    return ret.panel_preview(_panel(spark, folder))


def returns_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Returns written as Parquet and read back."""
    path = f"{run_dir(spark, 'returns_round_trip')}/prices_with_returns.parquet"
    sinks.write_returns(_returns(spark, folder), path)
    return spark.read.parquet(path)


def returns_with_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Returns with trade_date as a midnight timestamp without time zone."""
    return ret.with_timestamp_dates(_returns(spark, folder))


# --- the feed ---------------------------------------------------------------------------


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Raw files ingested as a stream; the current per-ticker bars."""
    configure(spark)
    out = run_dir(spark, "incremental_ingest")
    ingest.run_incremental_ingest(spark, table_path(folder, "payloads"), out)
    return ingest.read_current_bars(spark, out)


def manifest_unreadable_files(spark: SparkSession, folder: str) -> DataFrame:
    """has_data lines of the given manifest whose file is missing or has no record list."""
    return norm.unmatched_manifest_lines(_payloads(spark, folder), _typed_manifest(spark, folder))


def download_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Days added, days lost and closes restated by each newer download of a ticker."""
    return rep.download_changes(_payloads(spark, folder), EXCHANGE_OFFSET_MINUTES)


# --- market reports -------------------------------------------------------------------


def _local_bars(spark: SparkSession, folder: str) -> DataFrame:
    return norm.normalize_bars(_payloads(spark, folder), EXCHANGE_OFFSET_MINUTES)


def _selected_local_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars in exchange time of the tickers that a full run over the raw files selects."""
    return pan.assemble_panel(_local_bars(spark, folder), universe_from_payloads(spark, folder))


def bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker, the longest gap between bars and the number of gaps over 30 days."""
    return mkt.bar_gaps(_bars(spark, folder))


def bar_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker, bars with missing, zero or contradictory prices or without volume."""
    return mkt.bar_quality(_bars(spark, folder))


def missing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker, the market's trading days that it missed between its first and last bar."""
    return mkt.missing_sessions(_local_bars(spark, folder))


def market_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per trading day, the selected tickers' number, turnover and returns."""
    return mkt.market_days(_selected_local_bars(spark, folder))


def market_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each selected ticker's returns regressed on the market's."""
    return mkt.market_model(_selected_local_bars(spark, folder))


def return_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of selected tickers, how their daily returns correlate."""
    return com.return_correlations(_selected_local_bars(spark, folder))


def common_factors(spark: SparkSession, folder: str) -> DataFrame:
    """The few return series that best explain how the selected tickers move together."""
    return com.common_factors(_selected_local_bars(spark, folder))

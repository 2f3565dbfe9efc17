"""Named jobs over a folder of landing feeds, each a function of ``(spark, tables_dir)``.

``tables_dir`` holds the five landing feeds as ``<name>.parquet``: ``user_list``,
``login_feed``, ``deposit_feed``, ``withdrawal_feed`` and ``level_feed``. Jobs that
read or rewrite lake tables build their lake in a fresh folder under the session's
``spark.checkpoint.dir`` and return the tables read back from it, so what they return
is what was stored. The other jobs compose the same operators without writing.

Parameters default to the platform's span and the days the reports are usually run
for; every function also accepts them as keyword arguments.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import event_day
from ledgerlake.operators import approx, cleaning, diagnostics, merges, models, restatements
from ledgerlake.plans import analytics, jobs, revisions
from ledgerlake.sources import feeds as feed_io
from ledgerlake.sources.csv_export import read_csv, read_csv_text, write_csv
from ledgerlake.sources.lake import CURATED, REJECTED, TRUSTED, Lake
from ledgerlake.specs import (
    DEPOSITS,
    EVENTS,
    LEVELS,
    SPAN_END,
    SPAN_START,
    TIMESTAMPED_FEEDS,
    USERS,
    WITHDRAWALS,
)

REPORT_DAY = "2024-01-15"
DEPOSITORS_DAY = "2024-01-08"
LOGINS_START, LOGINS_END = "2024-01-05", "2024-01-20"
READ_START, READ_END = "2023-12-25", "2024-01-05"
CUTOFF = "2024-01-01 00:00:00"
LOAD_DAY = "2023-12-30"
FREQUENT_N = 5


class Sources:
    """Landing feeds of a folder and the trusted rows cleaned from them (lazily, no writes)."""

    def __init__(self, spark: SparkSession, tables_dir: str, landed_before: str | None = None,
                 drop_day: str | None = None, fmt: str = "parquet", line_breaks: bool = False):
        self.spark = spark
        self.feeds = feed_io.read_feeds(spark, tables_dir, fmt, landed_before, line_breaks)
        if drop_day is not None:
            # Remove every line whose event falls on that day, as if its feeds were emptied.
            whole, d = self.feeds, F.lit(drop_day).cast("date")

            def without_day(spec) -> DataFrame:
                lines = whole[spec.landing]
                return lines if spec is USERS else lines.where(
                    ~F.coalesce(event_day(spec.time_col) == d, F.lit(False)))
            self.feeds = feed_io.Feeds(without_day)

    def lines(self, spec) -> DataFrame:
        return self.feeds[spec.landing]

    @property
    def users(self) -> DataFrame:
        return cleaning.clean_user_list(self.feeds[USERS.landing])

    def trusted(self, spec) -> DataFrame:
        return cleaning.clean_feed(self.lines(spec), spec)

    @property
    def fact_levels(self) -> DataFrame:
        return models.fact_user_level(self.trusted(LEVELS))

    def snapshot(self) -> DataFrame:
        return models.user_daily_snapshot(self.users, self.trusted(DEPOSITS),
                                          self.trusted(WITHDRAWALS), self.trusted(EVENTS))

    def segment_rows(self) -> DataFrame:
        return models.segment_rows(self.trusted(DEPOSITS), self.trusted(WITHDRAWALS), self.fact_levels)

    def daily_stats(self) -> DataFrame:
        return models.daily_stats(self.segment_rows())

    def dim_user(self, start=SPAN_START, end=SPAN_END) -> DataFrame:
        return models.dim_user(self.users, self.trusted(EVENTS), start, end)

    def fact(self, spec) -> DataFrame:
        """The curated fact after loading every day: per id, its latest day's row."""
        builder = models.fact_deposit if spec is DEPOSITS else models.fact_withdrawal
        return merges.latest_per_id(builder(self.trusted(spec)))


def _lake(spark: SparkSession, name: str) -> Lake:
    return Lake(spark, jobs.work_root(spark, name))


def _trusted_cols(spec) -> list[str]:
    return ["batch_date", *spec.names]


# -- scans and cleaning ------------------------------------------------------------
def scan_feed_in_order(spark: SparkSession, tables_dir: str, landing: str = "deposit_feed") -> DataFrame:
    """The deposit feed by column name, as text, with lines numbered in landing order."""
    return feed_io.scan_feed_in_order(spark, feed_io.feed_path(tables_dir, landing), landing)


def dedup_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit lines reduced to the last landed line per event day and id, unvalidated."""
    return cleaning.dedup_keep_last(Sources(spark, tables_dir).lines(DEPOSITS), DEPOSITS)


def drop_empty_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level lines whose account, jurisdiction and event time are all non-empty."""
    lines = Sources(spark, tables_dir).lines(LEVELS)
    return cleaning.drop_empty_keys(lines, LEVELS).select(*LEVELS.names, "landed_at")


def validate_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdrawal lines whose every column holds its declared type, typed."""
    return cleaning.validate_schema(Sources(spark, tables_dir).lines(WITHDRAWALS), WITHDRAWALS)


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login-feed lines with event times as whole-second wall-clock timestamps."""
    return cleaning.normalize_timestamps(Sources(spark, tables_dir).lines(EVENTS), EVENTS)


def _clean_one(spark: SparkSession, tables_dir: str, spec) -> DataFrame:
    lake = _lake(spark, f"clean-{spec.name}")
    jobs.ingest(lake, {spec.landing: Sources(spark, tables_dir).lines(spec)}, specs=(spec,))
    jobs.clean(lake, specs=(spec,))
    return jobs.read_trusted(lake, spec).select(*_trusted_cols(spec))


def clean_deposit_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted deposits written per event day and read back."""
    return _clean_one(spark, tables_dir, DEPOSITS)


def clean_withdrawal_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted withdrawals written per event day and read back."""
    return _clean_one(spark, tables_dir, WITHDRAWALS)


def clean_login_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted account events written per event day and read back."""
    return _clean_one(spark, tables_dir, EVENTS)


def clean_level_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted level changes written per event day and read back."""
    return _clean_one(spark, tables_dir, LEVELS)


def clean_user_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed accounts: distinct non-empty ids. A missing list raises."""
    return Sources(spark, tables_dir).users


def clean_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every feed into the trusted layer; per feed and day, what each rule removed."""
    lake = _lake(spark, "clean-all")
    jobs.ingest(lake, Sources(spark, tables_dir).feeds)
    report = jobs.clean(lake)
    lake.replace_table(report, TRUSTED, "_cleaning_report")
    return lake.spark.read.parquet(lake.path(TRUSTED, "_cleaning_report"))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of every line that misses the trusted layer, with the first rule that removed it."""
    src = Sources(spark, tables_dir)
    out = None
    for spec in TIMESTAMPED_FEEDS:
        part = cleaning.rejected_lines(src.lines(spec), spec, spec.landing)
        out = part if out is None else out.unionByName(part)
    lake = _lake(spark, "rejected")
    lake.replace_table(out, REJECTED, "lines")
    return spark.read.parquet(lake.path(REJECTED, "lines"))


def ingest_feeds_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the timestamped feeds into raw day partitions; lines per feed and day."""
    lake = _lake(spark, "ingest")
    return jobs.ingest(lake, Sources(spark, tables_dir).feeds)


def read_day_partition(spark: SparkSession, tables_dir: str, start: str = READ_START,
                       end: str = READ_END) -> DataFrame:
    """A range of trusted deposit days read back with declared types."""
    lake = _lake(spark, "read-days")
    jobs.ingest(lake, Sources(spark, tables_dir).feeds, specs=(DEPOSITS,))
    jobs.clean(lake, specs=(DEPOSITS,))
    return jobs.read_trusted(lake, DEPOSITS, start, end).select(*_trusted_cols(DEPOSITS))


def overwrite_trusted_day(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF,
                          day: str = LOAD_DAY) -> DataFrame:
    """Clean deposits landed before the cutoff, then re-clean one day from all lines."""
    lake = _lake(spark, "overwrite-day")
    jobs.ingest(lake, Sources(spark, tables_dir, landed_before=cutoff).feeds, specs=(DEPOSITS,))
    jobs.clean(lake, specs=(DEPOSITS,))
    jobs.ingest(lake, Sources(spark, tables_dir).feeds, specs=(DEPOSITS,))
    jobs.clean(lake, days=[day], specs=(DEPOSITS,))
    return jobs.read_trusted(lake, DEPOSITS).select(*_trusted_cols(DEPOSITS))


# -- models ----------------------------------------------------------------------
def dim_user(spark: SparkSession, tables_dir: str, start: str = SPAN_START,
             end: str = SPAN_END) -> DataFrame:
    """User dimension increment for a day range."""
    return Sources(spark, tables_dir).dim_user(start, end)


def fact_deposit(spark: SparkSession, tables_dir: str, start: str = SPAN_START,
                 end: str = SPAN_END) -> DataFrame:
    """Deposit fact increment for a day range."""
    return models.fact_deposit(Sources(spark, tables_dir).trusted(DEPOSITS), start, end)


def fact_withdrawal(spark: SparkSession, tables_dir: str, start: str = SPAN_START,
                    end: str = SPAN_END) -> DataFrame:
    """Withdrawal fact increment for a day range."""
    return models.fact_withdrawal(Sources(spark, tables_dir).trusted(WITHDRAWALS), start, end)


def fact_user_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last level change per account, jurisdiction and day."""
    return Sources(spark, tables_dir).fact_levels.select(*LEVELS.names)


def user_daily_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed account and day: deposit, withdrawal and login counts."""
    return Sources(spark, tables_dir).snapshot()


def levels_as_of(spark: SparkSession, tables_dir: str, day: str = SPAN_END) -> DataFrame:
    """Level in force at the end of a day per account and jurisdiction."""
    return models.levels_as_of(Sources(spark, tables_dir).fact_levels, day)


def deposit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily deposit totals per currency, level and jurisdiction."""
    return models.deposit_totals(Sources(spark, tables_dir).segment_rows())


def withdrawal_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily withdrawal totals per currency, level and jurisdiction."""
    return models.withdrawal_totals(Sources(spark, tables_dir).segment_rows())


def active_users_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accounts that moved money per day, level and jurisdiction."""
    return models.active_users_by_segment(Sources(spark, tables_dir).segment_rows())


def daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics per currency, level and jurisdiction."""
    return Sources(spark, tables_dir).daily_stats()


def dim_user_jurisdiction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current level per account and jurisdiction, written as a table and read back."""
    lake = _lake(spark, "dim-user-jurisdiction")
    lake.replace_table(models.dim_user_jurisdiction(Sources(spark, tables_dir).fact_levels),
                       CURATED, "dim_user_jurisdiction")
    return jobs.read_curated(lake, "dim_user_jurisdiction")


def level_history_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's level history per jurisdiction as half-open day intervals."""
    return models.level_intervals(Sources(spark, tables_dir).fact_levels)


def level_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level lines that give one account, jurisdiction and instant different levels."""
    return diagnostics.level_conflicts(Sources(spark, tables_dir).lines(LEVELS))


def transactions_without_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions left out of the daily statistics because the account had no level yet."""
    src = Sources(spark, tables_dir)
    return diagnostics.transactions_without_level(src.trusted(DEPOSITS), src.trusted(WITHDRAWALS),
                                                  src.fact_levels)


def transactions_by_unlisted_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted transactions whose account is not in the user list."""
    src = Sources(spark, tables_dir)
    return diagnostics.transactions_by_unlisted_users(src.users, src.trusted(DEPOSITS),
                                                      src.trusted(WITHDRAWALS))


def ids_on_two_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit ids present on more than one event day."""
    return diagnostics.ids_on_two_days(Sources(spark, tables_dir).trusted(DEPOSITS))


def currency_flows_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily money in and out per currency, with net flow."""
    src = Sources(spark, tables_dir)
    return diagnostics.currency_flows_by_day(src.trusted(DEPOSITS), src.trusted(WITHDRAWALS))


def days_to_reload(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Event days that received lines after a load cutoff, per feed."""
    return jobs.late_days(Sources(spark, tables_dir).feeds, cutoff)


# -- business queries ---------------------------------------------------------------
def active_users_on_day(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return analytics.active_users_on_day(Sources(spark, tables_dir).snapshot(), day)


def transacting_users_on_day(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return analytics.active_users_on_day(Sources(spark, tables_dir).snapshot(), day,
                                         transacting_only=True)


def active_users_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.active_users_by_day(Sources(spark, tables_dir).snapshot())


def transacting_users_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.active_users_by_day(Sources(spark, tables_dir).snapshot(), transacting_only=True)


def users_without_deposit(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = Sources(spark, tables_dir)
    return analytics.users_without_deposit(src.dim_user(), src.fact(DEPOSITS))


def latest_level_per_jurisdiction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.latest_level_per_jurisdiction(
        models.dim_user_jurisdiction(Sources(spark, tables_dir).fact_levels))


def frequent_depositors_until(spark: SparkSession, tables_dir: str, day: str = DEPOSITORS_DAY,
                              n: int = FREQUENT_N) -> DataFrame:
    return analytics.frequent_depositors(Sources(spark, tables_dir).fact(DEPOSITS), day, n)


def frequent_depositors_through_day(spark: SparkSession, tables_dir: str, day: str = DEPOSITORS_DAY,
                                    n: int = FREQUENT_N) -> DataFrame:
    return analytics.frequent_depositors(Sources(spark, tables_dir).fact(DEPOSITS), day, n,
                                         whole_day=True)


def frequent_deposit_days(spark: SparkSession, tables_dir: str, n: int = FREQUENT_N) -> DataFrame:
    return analytics.frequent_deposit_days(Sources(spark, tables_dir).snapshot(), n)


def frequent_deposit_days_strict(spark: SparkSession, tables_dir: str, n: int = FREQUENT_N) -> DataFrame:
    return analytics.frequent_deposit_days(Sources(spark, tables_dir).snapshot(), n, strict=True)


def last_login_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.last_login(Sources(spark, tables_dir).dim_user())


def last_login_of_user(spark: SparkSession, tables_dir: str, user_id: str | None = None) -> DataFrame:
    """Last plain login of one account; by default the account with the most login lines."""
    src = Sources(spark, tables_dir)
    who = user_id if user_id is not None else analytics.most_active_login_user(src.lines(EVENTS))
    return analytics.last_login(src.dim_user(), who)


def logins_between(spark: SparkSession, tables_dir: str, start: str = LOGINS_START,
                   end: str = LOGINS_END) -> DataFrame:
    return analytics.logins_between(Sources(spark, tables_dir).snapshot(), start, end)


def deposit_currencies_from_stats(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return analytics.currencies_from_stats(Sources(spark, tables_dir).daily_stats(), day,
                                           "total_deposit_amount")


def withdrawal_currencies_from_stats(spark: SparkSession, tables_dir: str,
                                     day: str = REPORT_DAY) -> DataFrame:
    return analytics.currencies_from_stats(Sources(spark, tables_dir).daily_stats(), day,
                                           "total_withdrawal_amount")


def deposit_currencies_at_midnight(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return analytics.currencies_from_fact(Sources(spark, tables_dir).fact(DEPOSITS), day)


def deposit_currencies_on_day(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return analytics.currencies_from_fact(Sources(spark, tables_dir).fact(DEPOSITS), day, whole_day=True)


def withdrawal_currencies_at_midnight(spark: SparkSession, tables_dir: str,
                                      day: str = REPORT_DAY) -> DataFrame:
    return analytics.currencies_from_fact(Sources(spark, tables_dir).fact(WITHDRAWALS), day)


def withdrawal_currencies_on_day(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return analytics.currencies_from_fact(Sources(spark, tables_dir).fact(WITHDRAWALS), day,
                                          whole_day=True)


def answers_from_lake(lake: Lake, day: str = REPORT_DAY, until: str = DEPOSITORS_DAY,
                      start: str = LOGINS_START, end: str = LOGINS_END, n: int = FREQUENT_N) -> DataFrame:
    """All business questions from the curated tables of an existing lake; writes nothing."""
    tables = {name: jobs.read_curated(lake, name) for name in jobs.CURATED_ORDER}
    return analytics.business_answers(tables, day, until, start, end, n)


def business_answers_from_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the curated tables once, then answer all business questions from them alone."""
    return answers_from_lake(_loaded_lake(spark, tables_dir, "answers"))


def monthly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many accounts of each starting month come back in every later month."""
    return analytics.monthly_retention(Sources(spark, tables_dir).snapshot())


def flat_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All deposits and withdrawals with level and last login, written as one table and read back."""
    src = Sources(spark, tables_dir)
    flat = models.flat_transactions(src.fact(DEPOSITS), src.fact(WITHDRAWALS), src.fact_levels, src.dim_user())
    lake = _lake(spark, "flat-transactions")
    lake.replace_table(flat, CURATED, "flat_transactions")
    return lake.read(CURATED, "flat_transactions", flat.schema)


# -- merges ------------------------------------------------------------------------
def merge_dim_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert a late-2023-to-mid-2024 dimension increment into the 2022-2023 dimension."""
    src = Sources(spark, tables_dir)
    return merges.merge_dim_user(src.dim_user("2022-01-01", "2023-12-31"),
                                 src.dim_user("2023-12-01", "2024-06-30"))


def _merge_fact(spark: SparkSession, tables_dir: str, spec, name: str, cutoff: str, day: str) -> DataFrame:
    early = Sources(spark, tables_dir, landed_before=cutoff)
    late = Sources(spark, tables_dir)
    lake = _lake(spark, f"merge-{name}")
    lake.replace_days(early.fact(spec), CURATED, name, "batch_date")
    builder = models.fact_deposit if spec is DEPOSITS else models.fact_withdrawal
    jobs.merge_fact_by_id(lake, name, builder(late.trusted(spec), day, day), [day])
    return jobs.read_curated(lake, name)


def merge_fact_deposit(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF,
                       day: str = LOAD_DAY) -> DataFrame:
    """Replace one load day in the stored deposit fact; the increment wins its ids on any day."""
    return _merge_fact(spark, tables_dir, DEPOSITS, "deposit", cutoff, day)


def merge_fact_withdrawal(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF,
                          day: str = LOAD_DAY) -> DataFrame:
    """Replace one load day in the stored withdrawal fact; the increment wins its ids."""
    return _merge_fact(spark, tables_dir, WITHDRAWALS, "withdrawal", cutoff, day)


def _merged_levels(spark: SparkSession, tables_dir: str, cutoff: str, day: str) -> DataFrame:
    early = Sources(spark, tables_dir, landed_before=cutoff).fact_levels
    inc = models.fact_user_level(Sources(spark, tables_dir).trusted(LEVELS), day, day)
    return merges.replace_days(early, inc, "batch_date", day, day)


def merge_fact_user_level(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF,
                          day: str = LOAD_DAY) -> DataFrame:
    """Replace one load day of the level fact by deletion and append."""
    return _merged_levels(spark, tables_dir, cutoff, day).select(*LEVELS.names)


def refresh_dim_user_jurisdiction(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF,
                                  day: str = LOAD_DAY) -> DataFrame:
    """Rewrite the current-level dimension after a day of level changes is merged."""
    lake = _lake(spark, "refresh-dim-user-jurisdiction")
    lake.replace_table(models.dim_user_jurisdiction(_merged_levels(spark, tables_dir, cutoff, day)),
                       CURATED, "dim_user_jurisdiction")
    return jobs.read_curated(lake, "dim_user_jurisdiction")


def merge_user_daily_snapshot(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF,
                              day: str = LOAD_DAY) -> DataFrame:
    """Replace one day of the per-account daily snapshot."""
    target = Sources(spark, tables_dir, landed_before=cutoff).snapshot()
    src = Sources(spark, tables_dir)
    inc = models.user_daily_snapshot(src.users, src.trusted(DEPOSITS), src.trusted(WITHDRAWALS),
                                     src.trusted(EVENTS), day, day)
    return merges.replace_days(target, inc, "date", day, day)


def merge_daily_stats(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF,
                      day: str = LOAD_DAY) -> DataFrame:
    """Replace one day of the segment daily statistics."""
    target = Sources(spark, tables_dir, landed_before=cutoff).daily_stats()
    src = Sources(spark, tables_dir)
    inc = models.daily_stats(models.segment_rows(src.trusted(DEPOSITS), src.trusted(WITHDRAWALS),
                                                 src.fact_levels, day, day))
    return merges.replace_days(target, inc, "date", day, day)


# -- loads and range runs ----------------------------------------------------------
def _loaded_lake(spark: SparkSession, tables_dir: str, name: str, tables=jobs.CURATED_ORDER,
                 start: str = SPAN_START, end: str = SPAN_END) -> Lake:
    lake = _lake(spark, name)
    jobs.ingest(lake, Sources(spark, tables_dir).feeds)
    jobs.clean(lake)
    jobs.load(lake, start, end, tables=tables)
    return lake


def load_fact_deposit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated deposit fact after loading every day: one row per id."""
    lake = _loaded_lake(spark, tables_dir, "load-deposit", ("deposit",), None, None)
    return jobs.read_curated(lake, "deposit")


def load_fact_withdrawal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated withdrawal fact after loading every day: one row per id."""
    lake = _loaded_lake(spark, tables_dir, "load-withdrawal", ("withdrawal",), None, None)
    return jobs.read_curated(lake, "withdrawal")


def load_dim_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated user dimension after loading the whole span."""
    lake = _loaded_lake(spark, tables_dir, "load-dim-user", tables=("dim_user",))
    return jobs.read_curated(lake, "dim_user")


def load_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all curated tables over the whole span; rows per table. Registers SQL views."""
    lake = _loaded_lake(spark, tables_dir, "load-curated")
    tables = {name: jobs.read_curated(lake, name) for name in jobs.CURATED_ORDER}
    analytics.register_views(spark, tables)
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def export_curated_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the user dimension as headered CSV and read it back as text."""
    dim = Sources(spark, tables_dir).dim_user()
    path = jobs.work_root(spark, "export") + "/dim_user"
    write_csv(dim, path)
    return read_csv_text(spark, path, ["user_id", "last_login"])


EXPORT_COLUMNS = (
    "table_name", "id", "user_id", "jurisdiction", "event_timestamp", "date", "currency", "level", "last_login",
    "current_level", "amount", "interface", "tx_status", "qty_deposits", "qty_withdrawals", "qty_logins",
    "is_active", "total_active_users", "total_distinct_withdrawal_users", "total_distinct_deposit_users",
    "total_withdrawal_amount", "total_deposit_amount")


def export_star_schema_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every curated table as headered CSV; all files read back, in one table."""
    lake = _loaded_lake(spark, tables_dir, "export-all", start=None, end=None)
    folder = f"{lake.root}/csv"
    out = None
    for name, schema in jobs.export_csv(lake, folder).items():
        part = read_csv(spark, f"{folder}/{name}", schema).withColumn("table_name", F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.select(*EXPORT_COLUMNS)


def run_etl_range(spark: SparkSession, tables_dir: str, start: str = SPAN_START,
                  end: str = SPAN_END) -> DataFrame:
    """Landing feeds to the curated star schema for a range; the curated daily_stats."""
    lake = _lake(spark, "etl")
    return jobs.run_etl_range(lake, Sources(spark, tables_dir).feeds, start, end)


class _Stop(Exception):
    pass


def restart_after_stop(spark: SparkSession, tables_dir: str, stop_after: str = "deposit") -> DataFrame:
    """Stop a whole-span run once a curated table is written, rerun it; the curated snapshot."""
    lake = _lake(spark, "restart")
    feeds = Sources(spark, tables_dir).feeds

    def stop(layer, table):
        if (layer, table) == (CURATED, stop_after):
            raise _Stop(f"stopped after writing {layer}/{table}")

    lake.after_write.append(stop)
    try:
        jobs.run_etl_range(lake, feeds, SPAN_START, SPAN_END)
    except _Stop:
        pass
    lake.after_write.clear()
    jobs.run_etl_range(lake, feeds, SPAN_START, SPAN_END)
    return jobs.read_curated(lake, "user_daily_snapshot")


def reload_late_days(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Load lines landed before the cutoff; then load the new days and reload only late days.

    The second run is what a run at the cutoff does: days on or after the cutoff's date
    are loaded for the first time, and earlier days are reloaded only when lines
    arrived for them after the cutoff. Every other day keeps its files.
    """
    lake = _lake(spark, "reload-late")
    jobs.run_etl_range(lake, Sources(spark, tables_dir, landed_before=cutoff).feeds, SPAN_START, SPAN_END)
    feeds = Sources(spark, tables_dir).feeds
    late = {r[0].isoformat() for r in jobs.late_days(feeds, cutoff).select("batch_date").distinct().collect()}
    new = {r[0].isoformat() for spec in TIMESTAMPED_FEEDS
           for r in feeds[spec.landing].select(event_day(spec.time_col).alias("day")).distinct()
           .where(F.col("day") >= F.lit(cutoff[:10]).cast("date")).collect()}
    days = sorted(late | new)
    jobs.ingest(lake, feeds, days=days)
    jobs.clean(lake, days=days, authoritative=True)
    jobs.load(lake, days=days)
    return jobs.read_curated(lake, "user_daily_snapshot")


def reload_day_without_lines(spark: SparkSession, tables_dir: str, day: str = LOAD_DAY) -> DataFrame:
    """Load everything, then reload a day whose feed lines are gone; the curated daily_stats."""
    lake = _lake(spark, "reload-empty")
    jobs.run_etl_range(lake, Sources(spark, tables_dir).feeds, SPAN_START, SPAN_END)
    jobs.reload_days(lake, Sources(spark, tables_dir, drop_day=day).feeds, [day])
    return jobs.read_curated(lake, "daily_stats")


# -- sketches ------------------------------------------------------------------------
def approx_distinct_users_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics with sketch-estimated distinct-account counts."""
    return approx.approx_daily_stats(Sources(spark, tables_dir).segment_rows())


def approx_deposit_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile deposit amount per currency."""
    return approx.amount_quantiles(Sources(spark, tables_dir).fact(DEPOSITS))


# -- streams ---------------------------------------------------------------------------
def _stream_lake(spark: SparkSession, tables_dir: str, name: str, specs, derive=(),
                 late_limit_days: int | None = None) -> Lake:
    from ledgerlake.streaming import upkeep

    lake = _lake(spark, name)
    users = Sources(spark, tables_dir).users if "user_daily_snapshot" in derive else None
    upkeep.run(spark, tables_dir, lake, specs, upkeep.checkpoint_path(lake, name), users=users,
               derive=derive, late_limit_days=late_limit_days)
    return lake


def stream_clean_deposits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted deposits kept current from the deposit feed read as a stream."""
    lake = _stream_lake(spark, tables_dir, "stream-deposits", (DEPOSITS,))
    return jobs.read_trusted(lake, DEPOSITS).select(*_trusted_cols(DEPOSITS))


def stream_user_daily_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account daily snapshot kept current from the three event feeds as streams."""
    lake = _stream_lake(spark, tables_dir, "stream-snapshot", (EVENTS, DEPOSITS, WITHDRAWALS),
                        derive=("user_daily_snapshot",))
    return jobs.read_curated(lake, "user_daily_snapshot")


def stream_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily segment statistics kept current, revising days when late lines or levels arrive."""
    lake = _stream_lake(spark, tables_dir, "stream-stats", (DEPOSITS, WITHDRAWALS, LEVELS),
                        derive=("daily_stats",))
    return jobs.read_curated(lake, "daily_stats")


def stream_last_login(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's latest plain login kept current from the login feed as a stream."""
    lake = _stream_lake(spark, tables_dir, "stream-last-login", (EVENTS,), derive=("last_login",))
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("user_id", T.StringType()),
                           T.StructField("last_login", T.TimestampNTZType())])
    return lake.read(CURATED, "last_login", schema)


FINALIZE_AFTER_DAYS = 2


def stream_daily_stats_finalized(spark: SparkSession, tables_dir: str,
                                 delay_days: int = FINALIZE_AFTER_DAYS) -> DataFrame:
    """Daily statistics that ignore lines landing more than ``delay_days`` after their day ends."""
    lake = _stream_lake(spark, tables_dir, "stream-stats-final", (DEPOSITS, WITHDRAWALS, LEVELS),
                        derive=("daily_stats",), late_limit_days=delay_days)
    return jobs.read_curated(lake, "daily_stats")


def level_changes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and jurisdiction: first levels granted, upgrades, downgrades, unchanged."""
    return diagnostics.level_changes_by_day(Sources(spark, tables_dir).fact_levels)


def deposit_settlement_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per settlement day, currency and final status: how long deposits stayed pending."""
    return diagnostics.settlement_latency(Sources(spark, tables_dir).lines(DEPOSITS), DEPOSITS)


def daily_stats_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics that late lines changed after their nightly publication, old and new."""
    src = Sources(spark, tables_dir)
    return restatements.restatements(src.lines(DEPOSITS), src.lines(WITHDRAWALS), src.lines(LEVELS))


def catch_up_new_lines(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF,
                       until: str = "9999-01-01 00:00:00") -> DataFrame:
    """Load the lines landed before the cutoff, then take in only later ones; the curated daily_stats."""
    lake = _lake(spark, "catch-up")
    feeds = Sources(spark, tables_dir).feeds
    revisions.first_load(lake, feeds, cutoff)
    revisions.catch_up(lake, feeds, until)
    return jobs.read_curated(lake, "daily_stats")


def recover_quarantined_lines(spark: SparkSession, tables_dir: str, formats=(revisions.DAY_FIRST,)) -> DataFrame:
    """Load everything, then bring in quarantined lines of further timestamp formats; the curated daily_stats."""
    lake = _loaded_lake(spark, tables_dir, "recover", start=None, end=None)
    revisions.accept_formats(lake, formats)
    return jobs.read_curated(lake, "daily_stats")


def erase_unlisted_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load everything, then erase accounts that are not on the user list; the curated daily_stats."""
    lake = _loaded_lake(spark, tables_dir, "erase", start=None, end=None)
    revisions.erase_unlisted(lake, Sources(spark, tables_dir).feeds[USERS.landing])
    return jobs.read_curated(lake, "daily_stats")


def load_csv_dump(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Load the star schema from CSV feeds, in which the lowest line is the last; the curated daily_stats."""
    lake = _lake(spark, "csv-etl")
    return jobs.run_etl_range(lake, Sources(spark, dump_dir, fmt="csv", line_breaks=True).feeds)

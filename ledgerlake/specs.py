"""Table contracts: the columns, declared types and keys of every feed and table.

A feed lands as text. Its ``TableSpec`` says which type each column must parse to,
which columns form the de-duplication key, and which column carries the event time.
The cleaning operators are driven entirely by these specs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Event names that count as a login in the daily snapshot.
SNAPSHOT_LOGIN_EVENTS = ("login", "2falogin", "login_api")
# Event name that sets last_login in the user dimension.
PLAIN_LOGIN_EVENT = "login"

# The span the platform's data covers; range jobs default to it.
SPAN_START = "2022-01-01"
SPAN_END = "2024-06-30"


@dataclass(frozen=True)
class TableSpec:
    """A feed's contract.

    ``columns`` lists (name, type) in output order. ``keys`` are the de-duplication
    key columns; a key that is the timestamp column is compared after parsing.
    ``landing`` is the name of the landing feed table.
    """

    name: str
    landing: str
    columns: tuple[tuple[str, T.DataType], ...]
    keys: tuple[str, ...]
    time_col: str | None = "event_timestamp"

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]

    @property
    def trusted_schema(self) -> T.StructType:
        """Schema of the trusted table: batch_date, typed columns, landed_at."""
        fields = [T.StructField("batch_date", T.DateType())] if self.time_col else []
        fields += [T.StructField(c, t) for c, t in self.columns]
        fields.append(T.StructField("landed_at", T.TimestampNTZType()))
        return T.StructType(fields)

    @property
    def raw_schema(self) -> T.StructType:
        """Schema of the landing feed and of the raw layer: every value is text."""
        fields = [T.StructField(c, T.StringType()) for c, _ in self.columns]
        if self.time_col:
            fields.append(T.StructField("landed_at", T.TimestampNTZType()))
        return T.StructType(fields)


S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()

USERS = TableSpec("users", "user_list", (("user_id", S),), ("user_id",), time_col=None)
EVENTS = TableSpec(
    "events", "login_feed",
    (("id", L), ("event_timestamp", TS), ("user_id", S), ("event_name", S)),
    ("id",),
)
DEPOSITS = TableSpec(
    "deposits", "deposit_feed",
    (("id", L), ("event_timestamp", TS), ("user_id", S), ("amount", D), ("currency", S),
     ("tx_status", S)),
    ("id",),
)
WITHDRAWALS = TableSpec(
    "withdrawals", "withdrawal_feed",
    (("id", L), ("event_timestamp", TS), ("user_id", S), ("amount", D), ("interface", S),
     ("currency", S), ("tx_status", S)),
    ("id",),
)
LEVELS = TableSpec(
    "levels", "level_feed",
    (("user_id", S), ("jurisdiction", S), ("level", L), ("event_timestamp", TS)),
    ("user_id", "jurisdiction", "event_timestamp"),
)

TIMESTAMPED_FEEDS = (EVENTS, DEPOSITS, WITHDRAWALS, LEVELS)
ALL_FEEDS = (USERS,) + TIMESTAMPED_FEEDS
BY_LANDING = {s.landing: s for s in ALL_FEEDS}

# Curated tables: schema and the day column they are partitioned by (None: unpartitioned).
DIM_USER_SCHEMA = T.StructType([T.StructField("user_id", S), T.StructField("last_login", TS)])
DIM_USER_JURISDICTION_SCHEMA = T.StructType([
    T.StructField("user_id", S), T.StructField("jurisdiction", S),
    T.StructField("current_level", L),
])
FACT_DEPOSIT_SCHEMA = T.StructType([T.StructField("batch_date", T.DateType())]
                                   + [T.StructField(c, t) for c, t in DEPOSITS.columns])
FACT_WITHDRAWAL_SCHEMA = T.StructType([T.StructField("batch_date", T.DateType())]
                                      + [T.StructField(c, t) for c, t in WITHDRAWALS.columns])
FACT_USER_LEVEL_SCHEMA = T.StructType([T.StructField("batch_date", T.DateType())]
                                      + [T.StructField(c, t) for c, t in LEVELS.columns])
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("user_id", S), T.StructField("date", T.DateType()),
    T.StructField("qty_deposits", L), T.StructField("qty_withdrawals", L),
    T.StructField("qty_logins", L), T.StructField("is_active", T.BooleanType()),
])
DAILY_STATS_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("currency", S),
    T.StructField("level", L), T.StructField("jurisdiction", S),
    T.StructField("total_active_users", L),
    T.StructField("total_distinct_withdrawal_users", L),
    T.StructField("total_distinct_deposit_users", L),
    T.StructField("total_withdrawal_amount", D), T.StructField("total_deposit_amount", D),
])

# name -> (schema, day column or None)
CURATED = {
    "dim_user": (DIM_USER_SCHEMA, None),
    "dim_user_jurisdiction": (DIM_USER_JURISDICTION_SCHEMA, None),
    "deposit": (FACT_DEPOSIT_SCHEMA, "batch_date"),
    "withdrawal": (FACT_WITHDRAWAL_SCHEMA, "batch_date"),
    "user_level": (FACT_USER_LEVEL_SCHEMA, "batch_date"),
    "user_daily_snapshot": (SNAPSHOT_SCHEMA, "date"),
    "daily_stats": (DAILY_STATS_SCHEMA, "date"),
}

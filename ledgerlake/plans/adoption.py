"""Curated tables of an earlier system as the past of a new lake.

The earlier tables hold results without the lines behind them. So their days are closed: no later
job cleans or loads them again. Loads go on from the first open day, with the old levels still in
force. The lake also keeps the accounts and transactions as they were taken over. Where a later
correction takes back what had replaced one of them, it counts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import models
from ledgerlake.operators.days import as_date
from ledgerlake.plans import jobs
from ledgerlake.sources.csv_export import read_csv_text
from ledgerlake.sources.lake import CURATED, HISTORY, TRUSTED, Lake
from ledgerlake.specs import CURATED as CURATED_TABLES
from ledgerlake.specs import TIMESTAMPED_FEEDS


def adopt(lake: Lake, folder: str, first_day) -> None:
    """Take over `<table>.csv` for each curated table but dim_user_jurisdiction, which is built anew.

    Columns are found by their header, in any order. Rows from `first_day` on are left out, since
    the feeds give them. A value that is not of its column's type is an error, and so is a lake that
    was loaded before. A stopped run can be repeated; repeating a finished one changes nothing.
    """
    first = as_date(first_day).isoformat()
    done = jobs.first_open_day(lake)
    if done == first:
        return
    if done or any(lake.days(TRUSTED, spec.name, "batch_date") for spec in TIMESTAMPED_FEEDS):
        raise ValueError("only a lake that holds no days yet can take over earlier tables")
    for name, (_, day) in CURATED_TABLES.items():
        if name == "dim_user_jurisdiction":
            continue
        rows = read_earlier(lake, folder, name)
        if day is None:
            lake.replace_table(rows, CURATED, name)
        else:
            lake.replace_days(rows.where(F.col(day) < F.lit(first).cast("date")), CURATED, name, day, complete=True)
        if name in jobs.WITH_HISTORY:
            lake.replace_table(jobs.read_curated(lake, name), HISTORY, name)
    lake.replace_table(models.dim_user_jurisdiction(jobs.read_curated(lake, "user_level")), CURATED, "dim_user_jurisdiction")
    lake.set_note(jobs.FIRST_OPEN_DAY, [first])


def read_earlier(lake: Lake, folder: str, name: str) -> DataFrame:
    """A curated table from headered CSV, with its declared types; event days come from event times."""
    schema = [f for f in CURATED_TABLES[name][0] if f.name != "batch_date"]
    text = read_csv_text(lake.spark, f"{folder}/{name}.csv", [f.name for f in schema])
    rows = text.select(*(_typed(f).alias(f.name) for f in schema))
    return rows.withColumn("batch_date", F.to_date("event_timestamp")) if "event_timestamp" in rows.columns else rows


def _typed(field: T.StructField) -> Column:
    text = F.col(field.name)
    if field.dataType == T.StringType():
        return text
    # Many tools write whole numbers as 2.0 in a column with gaps.
    plain = F.regexp_replace(text, r"\.0+$", "") if field.dataType == T.LongType() else text
    value = plain.try_cast(field.dataType)
    wrong = F.concat(F.lit(f"not a value of {field.name}: "), text)
    return F.when((F.length(text) > 0) & value.isNull(), F.raise_error(wrong).cast(field.dataType)).otherwise(value)

"""Company table and listing jobs: universes, index tagging, listing history and loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.config import EXCHANGE_HSX, INDEX_VN100, new_work_dir
from tickflow.operators import snapshots as S
from tickflow.operators import universe as U
from tickflow.operators.loads import insert_if_absent, insert_into_table
from tickflow.schemas import COMPANY, LISTING_ATTRIBUTES
from tickflow.sinks.files import append_parquet, read_csv, write_new_version
from tickflow.sources.tables import read_table

COMPANY_COLUMNS = tuple(f.name for f in COMPANY.fields)
LISTING_COLUMNS = ("symbol",) + LISTING_ATTRIBUTES


def _company(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_store")


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly listing snapshots read with the listing schema; repeated rows collapse."""
    return read_table(spark, data_dir, "listing_feed").dropDuplicates(["snapshot_date", "symbol"])


def active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols still traded: exchange present and not DELISTED."""
    return U.active_symbols(_company(spark, data_dir))


def active_index_symbols(
    spark: SparkSession, data_dir: str, group: str = INDEX_VN100, include_untagged: bool = False
) -> DataFrame:
    """Active symbols tagged with the index group: the universe for bar loading."""
    return U.active_index_symbols(_company(spark, data_dir), group, include_untagged)


def untagged_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies without an index tag, with their exchange."""
    return U.untagged_companies(_company(spark, data_dir))


def tagged_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with an index tag, with their exchange."""
    return U.tagged_companies(_company(spark, data_dir))


def current_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest listing snapshot, one row per symbol, values kept exactly."""
    snaps = _snapshots(spark, data_dir)
    latest = snaps.agg(F.max("snapshot_date").alias("snapshot_date"))
    # A single-row table: the latest snapshot date.
    return snaps.join(F.broadcast(latest), "snapshot_date", "left_semi").select(*LISTING_COLUMNS)


def latest_members(members: DataFrame, group: str) -> DataFrame:
    """Members of ``group`` in its snapshot with the greatest as_of, repeats collapsed."""
    g = members.where(F.col("group_symbol") == F.lit(group))
    latest = g.agg(F.max("as_of").alias("as_of"))
    return (
        g.join(F.broadcast(latest), "as_of", "left_semi")
        .select("group_symbol", "symbol")
        .distinct()
    )


def index_members_of_group(spark: SparkSession, data_dir: str, group: str = INDEX_VN100) -> DataFrame:
    """Symbols of an index group in its latest membership snapshot."""
    return latest_members(read_table(spark, data_dir, "group_members"), group)


def index_joiners_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and snapshot, the symbols that joined or left since the previous snapshot."""
    members = read_table(spark, data_dir, "group_members").select("group_symbol", "as_of", "symbol").distinct()
    diff = S.diff_consecutive(members, "as_of", ["symbol"], [], group_cols=["group_symbol"])
    change = F.when(F.col("op") == "c", F.lit("joined")).when(F.col("op") == "d", F.lit("left"))
    return diff.select("group_symbol", "as_of", "symbol", change.alias("change")).where(
        F.col("change").isNotNull()
    )


def tag_members(company: DataFrame, members: DataFrame, group: str, clear_leavers: bool) -> DataFrame:
    """Set ``group_symbol`` to ``group`` for members; optionally clear former members' tags."""
    m = members.select("symbol").distinct().withColumn("__member", F.lit(True))
    j = company.join(m, "symbol", "left")
    is_member = F.col("__member").isNotNull()
    tag = F.when(is_member, F.lit(group))
    if clear_leavers:
        tag = tag.when(F.col("group_symbol") == F.lit(group), F.lit(None).cast("string"))
    tag = tag.otherwise(F.col("group_symbol"))
    return j.withColumn("group_symbol", tag).select(*COMPANY_COLUMNS)


def _tag_job(spark, data_dir, clear_leavers: bool, out_dir: str | None) -> DataFrame:
    company = _company(spark, data_dir)
    members = latest_members(read_table(spark, data_dir, "group_members"), INDEX_VN100)
    tagged = tag_members(company, members, INDEX_VN100, clear_leavers)
    out_dir = out_dir or new_work_dir(spark, "company_tagged")
    write_new_version(tagged, out_dir)
    return spark.read.schema(COMPANY).parquet(out_dir)


def tag_index_members(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag VN100 members in a new company table version; former members keep their tag."""
    return _tag_job(spark, data_dir, False, out_dir)


def tag_index_members_clear_leavers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Retag VN100 members in a new company table version and clear leavers' tags."""
    return _tag_job(spark, data_dir, True, out_dir)


def capture_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row changes between consecutive weekly listings, encoded as JSON change envelopes.

    The output columns are read back from each change's envelope (its after
    image), so they are exactly what a consumer of the envelopes sees.
    """
    diff = S.diff_consecutive(_snapshots(spark, data_dir), "snapshot_date", ["symbol"], LISTING_ATTRIBUTES)
    env = diff.select("snapshot_date", "symbol", "op", S.change_envelope(["symbol"], LISTING_ATTRIBUTES).alias("envelope"))
    after = F.from_json("envelope", "after struct<exchange string, type string, organ_short_name string, organ_name string>")
    return env.select(
        "snapshot_date",
        "symbol",
        "op",
        *[after["after"][c].alias(c) for c in LISTING_ATTRIBUTES],
    )


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing history with validity ranges, one row per version of a company's attributes."""
    ranges = S.validity_ranges(_snapshots(spark, data_dir), "snapshot_date", ["symbol"], LISTING_ATTRIBUTES)
    return ranges.select(
        "symbol", "valid_from", "valid_to", *LISTING_ATTRIBUTES, F.col("valid_to").isNull().alias("is_current")
    )


def load_listing_snapshots(company: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Insert each snapshot's absent symbols in date order; the first write wins.

    Applying snapshots one after another inserts, for every new symbol, its row
    from the earliest snapshot holding it, which one pass computes directly.
    Feed columns bind by name; group_symbol is null for inserted rows.
    """
    batch = listing_batch(snapshots)
    _, table = insert_if_absent(
        company.select(*COMPANY_COLUMNS).withColumn("snapshot_date", F.lit(None).cast("date")),
        batch,
        ["symbol"],
        [F.col("snapshot_date").asc()],
    )
    return table.select(*COMPANY_COLUMNS)


def listing_batch(snapshots: DataFrame) -> DataFrame:
    """Listing snapshot rows bound by name to the company table, group_symbol null."""
    return snapshots.select(
        *LISTING_COLUMNS, F.lit(None).cast("string").alias("group_symbol"), "snapshot_date"
    )


def load_companies(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Weekly listing load: append each absent symbol's earliest listing row; a rerun adds nothing.

    With ``table_dir`` the company table is that Parquet folder; otherwise a new
    table folder starts from company_store.
    """
    path = table_dir
    if path is None:
        path = new_work_dir(spark, "company_table")
        _company(spark, data_dir).select(*COMPANY_COLUMNS).write.parquet(path)
    batch = listing_batch(_snapshots(spark, data_dir))
    insert_into_table(path, batch, ["symbol"], [F.col("snapshot_date").asc()], COMPANY)
    return spark.read.schema(COMPANY).parquet(path)


# CSV options that keep text exactly: no trimming on write, and empty strings
# written unquoted so that empty and null both read back as null.
_CSV_WRITE = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "emptyValue": ""}


def write_company_csv(df: DataFrame, path: str) -> None:
    df.write.mode("append").options(header="true", **_CSV_WRITE).csv(path)


def export_companies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the HSX companies to a Parquet folder and a CSV folder with a header."""
    hsx = U.filter_exchange(_company(spark, data_dir), EXCHANGE_HSX).select(*COMPANY_COLUMNS)
    base = out_dir or new_work_dir(spark, "company_export")
    hsx = hsx.persist()
    append_parquet(hsx, f"{base}/parquet")
    write_company_csv(hsx, f"{base}/csv")
    hsx.unpersist()
    return spark.read.schema(COMPANY).parquet(f"{base}/parquet")


def csv_roundtrip_companies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the company table as CSV with a header and read it back with every column as text."""
    path = out_dir or new_work_dir(spark, "company_csv")
    write_company_csv(_company(spark, data_dir).select(*COMPANY_COLUMNS), path)
    return read_csv(spark, path)


def _empty_in_place(spark: SparkSession, path: str, schema) -> None:
    """Replace the rows of a Parquet table this job created by none, keeping its schema."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def clear_company_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Materialize the company table in a new folder, then empty it in place.

    Only the table this job has just written is emptied; a database table is
    emptied with ``sinks.jdbc.truncate_jdbc``. The result is the empty table.
    """
    path = out_dir or new_work_dir(spark, "company_table")
    _company(spark, data_dir).select(*COMPANY_COLUMNS).write.parquet(path)
    _empty_in_place(spark, path, COMPANY)
    return spark.read.schema(COMPANY).parquet(path)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their names) stating the
# result of each job above with default parameters; the tests compare with it.

ACTIVE_SYMBOLS_SQL = """
SELECT DISTINCT symbol FROM company_store WHERE exchange IS NOT NULL AND exchange <> 'DELISTED'
"""

ACTIVE_INDEX_SYMBOLS_SQL = """
SELECT DISTINCT symbol FROM company_store
WHERE exchange IS NOT NULL AND exchange <> 'DELISTED' AND group_symbol = 'VN100'
"""

UNTAGGED_COMPANIES_SQL = """
SELECT symbol, exchange FROM company_store WHERE group_symbol IS NULL
"""

TAGGED_COMPANIES_SQL = """
SELECT symbol, exchange FROM company_store WHERE group_symbol IS NOT NULL
"""

CURRENT_LISTING_SQL = """
SELECT DISTINCT ON (symbol) symbol, exchange, type, organ_short_name, organ_name
FROM listing_feed WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_feed)
"""

INDEX_MEMBERS_OF_GROUP_SQL = """
SELECT DISTINCT group_symbol, symbol FROM group_members
WHERE group_symbol = 'VN100' AND as_of = (SELECT max(as_of) FROM group_members WHERE group_symbol = 'VN100')
"""

INDEX_JOINERS_LEAVERS_SQL = """
WITH m AS (SELECT DISTINCT group_symbol, as_of, symbol FROM group_members),
d AS (
  SELECT group_symbol, as_of, lag(as_of) OVER (PARTITION BY group_symbol ORDER BY as_of) AS prev
  FROM (SELECT DISTINCT group_symbol, as_of FROM m) x
)
SELECT d.group_symbol, d.as_of, n.symbol, 'joined' AS change
FROM d JOIN m n ON n.group_symbol = d.group_symbol AND n.as_of = d.as_of
WHERE d.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM m o WHERE o.group_symbol = d.group_symbol AND o.as_of = d.prev AND o.symbol = n.symbol)
UNION ALL
SELECT d.group_symbol, d.as_of, o.symbol, 'left' AS change
FROM d JOIN m o ON o.group_symbol = d.group_symbol AND o.as_of = d.prev
WHERE NOT EXISTS (
  SELECT 1 FROM m n WHERE n.group_symbol = d.group_symbol AND n.as_of = d.as_of AND n.symbol = o.symbol)
"""

_MEMBERS_SQL = """
SELECT DISTINCT symbol FROM group_members
WHERE group_symbol = 'VN100' AND as_of = (SELECT max(as_of) FROM group_members WHERE group_symbol = 'VN100')
"""

TAG_INDEX_MEMBERS_SQL = f"""
SELECT symbol, exchange, type, organ_short_name, organ_name,
       CASE WHEN symbol IN ({_MEMBERS_SQL}) THEN 'VN100' ELSE group_symbol END AS group_symbol
FROM company_store
"""

TAG_INDEX_MEMBERS_CLEAR_LEAVERS_SQL = f"""
SELECT symbol, exchange, type, organ_short_name, organ_name,
       CASE WHEN symbol IN ({_MEMBERS_SQL}) THEN 'VN100'
            WHEN group_symbol = 'VN100' THEN NULL ELSE group_symbol END AS group_symbol
FROM company_store
"""

CAPTURE_LISTING_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT ON (snapshot_date, symbol) * FROM listing_feed),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
      FROM (SELECT DISTINCT snapshot_date FROM s) x),
n AS (SELECT s.* FROM s JOIN d USING (snapshot_date) WHERE d.prev IS NOT NULL),
o AS (SELECT d.snapshot_date, s.symbol, s.exchange, s.type, s.organ_short_name, s.organ_name
      FROM s JOIN d ON s.snapshot_date = d.prev)
SELECT coalesce(n.snapshot_date, o.snapshot_date) AS snapshot_date, coalesce(n.symbol, o.symbol) AS symbol,
       CASE WHEN o.symbol IS NULL THEN 'c' WHEN n.symbol IS NULL THEN 'd' ELSE 'u' END AS op,
       n.exchange, n.type, n.organ_short_name, n.organ_name
FROM n FULL OUTER JOIN o ON n.snapshot_date = o.snapshot_date AND n.symbol = o.symbol
WHERE o.symbol IS NULL OR n.symbol IS NULL
   OR n.exchange IS DISTINCT FROM o.exchange OR n.type IS DISTINCT FROM o.type
   OR n.organ_short_name IS DISTINCT FROM o.organ_short_name OR n.organ_name IS DISTINCT FROM o.organ_name
"""

COMPANY_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT ON (snapshot_date, symbol) * FROM listing_feed),
d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS seq
      FROM (SELECT DISTINCT snapshot_date FROM s) x),
r AS (
  SELECT s.*, d.seq,
         lag(d.seq) OVER w AS prev_seq,
         lag(exchange) OVER w AS p_exchange, lag(type) OVER w AS p_type,
         lag(organ_short_name) OVER w AS p_short, lag(organ_name) OVER w AS p_name
  FROM s JOIN d USING (snapshot_date)
  WINDOW w AS (PARTITION BY symbol ORDER BY d.seq)
),
v AS (
  SELECT *, sum(CASE WHEN prev_seq IS NULL OR prev_seq <> seq - 1
                      OR exchange IS DISTINCT FROM p_exchange OR type IS DISTINCT FROM p_type
                      OR organ_short_name IS DISTINCT FROM p_short OR organ_name IS DISTINCT FROM p_name
                     THEN 1 ELSE 0 END) OVER (PARTITION BY symbol ORDER BY seq) AS version
  FROM r
),
g AS (
  SELECT symbol, version, min(seq) AS first_seq, max(seq) AS last_seq,
         arg_min(exchange, seq) AS exchange, arg_min(type, seq) AS type,
         arg_min(organ_short_name, seq) AS organ_short_name, arg_min(organ_name, seq) AS organ_name
  FROM v GROUP BY symbol, version
)
SELECT g.symbol, f.snapshot_date AS valid_from, e.snapshot_date AS valid_to,
       g.exchange, g.type, g.organ_short_name, g.organ_name, e.snapshot_date IS NULL AS is_current
FROM g JOIN d f ON f.seq = g.first_seq LEFT JOIN d e ON e.seq = g.last_seq + 1
"""

LOAD_COMPANIES_SQL = """
WITH s AS (SELECT DISTINCT ON (snapshot_date, symbol) * FROM listing_feed),
first_seen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY snapshot_date) AS rn FROM s) t
  WHERE rn = 1
)
SELECT symbol, exchange, type, organ_short_name, organ_name, group_symbol FROM company_store
UNION ALL
SELECT symbol, exchange, type, organ_short_name, organ_name, NULL AS group_symbol FROM first_seen
WHERE symbol NOT IN (SELECT symbol FROM company_store)
"""

EXPORT_COMPANIES_SQL = """
SELECT symbol, exchange, type, organ_short_name, organ_name, group_symbol FROM company_store WHERE exchange = 'HSX'
"""

CSV_ROUNDTRIP_COMPANIES_SQL = """
SELECT symbol, nullif(exchange, '') AS exchange, nullif(type, '') AS type,
       nullif(organ_short_name, '') AS organ_short_name, nullif(organ_name, '') AS organ_name,
       nullif(group_symbol, '') AS group_symbol
FROM company_store
"""

CLEAR_COMPANY_TABLE_SQL = """
SELECT symbol, exchange, type, organ_short_name, organ_name, group_symbol FROM company_store WHERE false
"""

"""Warehouse loads that write tables: the full refresh and the yearly incremental replay.

Every load writes into a snapshot folder of its own and reads its own
outputs back, so each stage starts from stored data (short lineage, and a
lost executor only recomputes the current stage).  A stage whose output is
already complete is reused, which makes a restarted run continue where it
stopped and a rerun on the same input publish the same tables.

Publishing is a new numbered pointer file naming the snapshot; readers take
the highest one.  Until a snapshot passes the constraint check nothing
points at it, so the previously published state stays readable.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable
from importlib.resources import files

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.dimensions import build_company_dimension, build_dim_date, stage_index_members
from quotelake.operators.facts import Warehouse, fact_candidates, merge_insert_facts, merge_update_ema, new_fact_candidates
from quotelake.operators.history import merge_price_history, restrict_to_universe
from quotelake.operators.indicators import quarantined_rows, with_ema
from quotelake.operators.quality import check_constraints, load_audit
from quotelake.plans import storage
from quotelake.schemas import DIM_COMPANY, DIM_DATE, FACT_COLUMNS, STAGED_PRICES
from quotelake.sources import tables

FACT_SCHEMA = (
    "date_key int, company_key bigint, symbol string, open_price decimal(12,4), high_price decimal(12,4), "
    "low_price decimal(12,4), close_price decimal(12,4), volume bigint, traded_value decimal(20,2), "
    "daily_return_pct decimal(10,4), intraday_range decimal(12,4), sma_20 decimal(12,4), ema_20 decimal(12,4), "
    "volatility_20 decimal(10,4)"
)


class ValidationError(RuntimeError):
    """Raised when a built warehouse breaks a constraint; nothing is published."""


def complete_attempt(spark: SparkSession, path: str) -> str | None:
    """The first finished write attempt below ``path``, if any."""
    for name in storage.list_names(spark, path):
        if name.startswith("attempt-") and storage.is_complete(spark, f"{path}/{name}"):
            return f"{path}/{name}"
    return None


def stage(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Write ``build()`` below ``path`` unless a finished write is already there; read it back.

    Each try writes a new ``attempt-*`` folder and never replaces anything, so
    an interrupted try leaves only an unfinished folder that readers ignore.
    """
    done = complete_attempt(spark, path)
    if done is not None:
        try:
            return spark.read.parquet(done)
        except AnalysisException:
            # A finished write of no rows leaves no file to take the schema from.
            return spark.read.schema(build().schema).parquet(done)
    df = build()
    done = f"{path}/attempt-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(done)
    return spark.read.schema(df.schema).parquet(done)


def _write_fact(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Facts are stored as they come, each symbol's days together; folders by year would sort all of them again."""
    return stage(spark, path, lambda: build().select(*FACT_COLUMNS))


_WAREHOUSE_PARTS = ("functions", "operators", "plans", "sources")


def _code_digest() -> str:
    """Digest of the library's own source, so a changed build never reuses an old snapshot."""
    digest = hashlib.sha1()
    folders = [files("quotelake")]
    while folders:
        # Read through the import system, so that a library shipped as a zip has sources too.
        for item in sorted(folders.pop().iterdir(), key=lambda x: x.name):
            if item.is_dir():
                # Optional parts that no warehouse depends on don't count.
                folders += [item] if item.name in _WAREHOUSE_PARTS else []
            elif item.name.endswith(".py"):
                digest.update(item.read_bytes())
    return digest.hexdigest()


CODE_DIGEST = _code_digest()


def input_fingerprint(spark: SparkSession, base_dir: str, names: list[str], extra: str = "") -> str:
    """A stable id of the input tables (path, size, file count, modification time), the
    parameters and the library code."""
    digest = hashlib.sha1(f"{CODE_DIGEST}|{extra}".encode())
    for name in names:
        path = tables.table_path(base_dir, name)
        digest.update(f"{path}|{storage.signature(spark, path)}".encode())
    return digest.hexdigest()[:16]


def _violations(checks: DataFrame) -> list[tuple[str, str, int]]:
    return [(r["table_name"], r["constraint_name"], r["violations"]) for r in checks.filter("violations > 0").collect()]


def published_snapshot(spark: SparkSession, root: str) -> str | None:
    """The snapshot folder the highest pointer names, if any."""
    names = [n for n in storage.list_names(spark, f"{root}/published") if n.endswith(".txt")]
    # A pointer whose write was interrupted is empty and points at nothing.
    return next(filter(None, (storage.read_text(spark, f"{root}/published/{n}") for n in reversed(names))), None)


def publish(spark: SparkSession, root: str, snapshot: str) -> None:
    if published_snapshot(spark, root) == snapshot:
        return
    names = [n for n in storage.list_names(spark, f"{root}/published") if n.endswith(".txt")]
    seq = int(names[-1].split(".")[0]) + 1 if names else 1
    storage.write_new_text(spark, f"{root}/published/{seq:010d}.txt", snapshot)


def read_published(spark: SparkSession, root: str) -> Warehouse:
    snap = published_snapshot(spark, root)
    if snap is None:
        raise FileNotFoundError(f"nothing published under {root}")
    def table(name):
        return spark.read.parquet(complete_attempt(spark, f"{snap}/{name}"))

    return Warehouse(
        history=table("stg_daily_prices"),
        dim_date=table("dim_date"),
        dim_company=table("dim_company"),
        fact=table("fact_daily_quote").select(*FACT_COLUMNS),
    )


LANDING_INPUTS = ["price_rows", "company_profiles", "index_members"]

# Snapshots already opened in a session: their tables are immutable once written.
_OPENED: dict[tuple[str, str], Warehouse] = {}


def build_snapshot(spark: SparkSession, snap: str, history: Callable[[], DataFrame], companies: Callable[[], DataFrame], n: int = 20) -> Warehouse:
    """Write (or reuse) history, quarantine, calendar, company dimension and fact below ``snap``."""
    staged = stage(spark, f"{snap}/stg_daily_prices", history)
    stage(spark, f"{snap}/quarantine", lambda: quarantined_rows(staged))
    dim_date = stage(spark, f"{snap}/dim_date", lambda: build_dim_date(staged))
    dim_company = stage(spark, f"{snap}/dim_company", companies)
    fact = _write_fact(spark, f"{snap}/fact_daily_quote", lambda: with_ema(fact_candidates(staged, dim_company, n), n))
    return Warehouse(history=staged, dim_date=dim_date, dim_company=dim_company, fact=fact)


def publish_checked(spark: SparkSession, root: str, snap: str, wh: Warehouse) -> DataFrame:
    """Publish a snapshot if it breaks no constraint; returns one row of counts."""
    checks = stage(spark, f"{snap}/checks", lambda: check_constraints(wh.dim_date, wh.dim_company, wh.fact))
    bad = _violations(checks)
    if bad:
        raise ValidationError(f"warehouse snapshot {snap} breaks constraints: {bad}")
    audit = stage(spark, f"{snap}/audit", lambda: load_audit(wh.history, wh.fact, wh.dim_company, wh.dim_date))
    publish(spark, root, snap)
    return audit


def landed_before(spark: SparkSession, base_dir: str, as_of: dt.date | None) -> tuple[DataFrame, DataFrame]:
    """Price lines and company profiles that had landed by midnight UTC of ``as_of`` (all if None)."""
    rows, profiles = tables.price_rows(spark, base_dir), tables.company_profiles(spark, base_dir)
    if as_of is None:
        return rows, profiles
    midnight = dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)
    return rows.filter(F.col("load_ts") < F.lit(midnight)), profiles.filter(F.col("snapshot_date") < F.lit(as_of))


def materialize(spark: SparkSession, base_dir: str, root: str, n: int = 20, as_of: dt.date | None = None) -> tuple[str, Warehouse]:
    """Write (or reuse) the warehouse snapshot of the current inputs, as they stood at ``as_of``.

    The snapshot folder is named by a fingerprint of the input files, so the
    same inputs always map to the same, already written tables: analytical
    queries read the stored measures instead of recomputing them.
    """
    snap = f"{root}/snapshots/{input_fingerprint(spark, base_dir, LANDING_INPUTS, f'{n}|{as_of}')}"
    key = (spark.sparkContext.applicationId, snap)
    if key not in _OPENED:
        rows, profiles = landed_before(spark, base_dir, as_of)
        members = stage_index_members(tables.index_members(spark, base_dir))
        _OPENED[key] = build_snapshot(spark, snap, lambda: merge_price_history(rows), lambda: build_company_dimension(profiles, members), n)
    return snap, _OPENED[key]


def refresh_warehouse(spark: SparkSession, base_dir: str, root: str, n: int = 20, as_of: dt.date | None = None) -> DataFrame:
    """Whole load: staged history, calendar, company versions, facts with EMA.

    Rows with a NULL price or volume are quarantined; the result is checked
    with :func:`check_constraints` and published only when every count is 0.
    With ``as_of``, the load sees only what had landed by then.
    Returns one row of counts of what was published.
    """
    return publish_checked(spark, root, *materialize(spark, base_dir, root, n, as_of))


def warehouse_as_of(spark: SparkSession, base_dir: str, root: str, as_of: dt.date, symbols: list[str] | None = None, n: int = 20) -> DataFrame:
    """Facts of chosen symbols as a load on a past date would have made them.

    Without ``symbols``, every index member is loaded.  Only their lines are folded and
    measured, which changes no other symbol's rows.  Listed symbols without any price
    are written to ``without_prices`` beside the snapshot, which is checked and then
    published below ``root``/as_of, apart from the main warehouse.
    """
    members = tables.index_members(spark, base_dir)
    chosen = members if symbols is None else spark.createDataFrame([(s,) for s in symbols], "symbol string")
    chosen = chosen.select("symbol").filter(F.col("symbol").isNotNull()).distinct()
    names = "members" if symbols is None else hashlib.sha1("\0".join(sorted(set(symbols))).encode()).hexdigest()
    snap = f"{root}/snapshots/{input_fingerprint(spark, base_dir, LANDING_INPUTS, f'{n}|{as_of}|{names}')}"
    rows, profiles = (restrict_to_universe(df, chosen) for df in landed_before(spark, base_dir, as_of))
    wh = build_snapshot(spark, snap, lambda: merge_price_history(rows), lambda: build_company_dimension(profiles, stage_index_members(members)), n)
    stage(spark, f"{snap}/without_prices", lambda: chosen.join(wh.history, "symbol", "left_anti"))
    publish_checked(spark, f"{root}/as_of", snap, wh)
    company = wh.dim_company.select("company_key", "company_name", "sector", "industry", "valid_from", "is_current")
    return wh.fact.join(company, "company_key").join(wh.dim_date.select("date_key", "full_date"), "date_key").select(
        "symbol", "full_date", "company_name", "sector", "industry", "valid_from", "is_current",
        "close_price", "volume", "daily_return_pct", "sma_20", "ema_20", "volatility_20",
    )


# --------------------------------------------------------------------------- incremental replay


def yearly_cutoffs(first_year: int = 2012, last_year: int = 2027) -> list[dt.datetime]:
    """Midnight UTC of 1 January of each year."""
    return [dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc) for y in range(first_year, last_year + 1)]


def incremental_fact_load(spark: SparkSession, base_dir: str, root: str, cutoffs: list[dt.datetime] | None = None,
                          n: int = 20) -> DataFrame:
    """Replay loads at each cut-off with insert-only fact merges.

    A load at cut-off C sees landed lines with load_ts < C and profile
    snapshots taken before C, computes candidate facts as a full build would,
    inserts those whose (date_key, company_key) is not stored yet, and then
    recomputes ema_20 over every stored row.  Stored measures are never
    corrected.  Each load is written to its own folder; a complete folder is
    reused, so a restart continues with the next load.

    As the earliest line of a day wins, the history that a load sees is the part of
    the whole history that had landed by then; lines are folded once for all loads.
    """
    cutoffs = cutoffs or yearly_cutoffs()
    rows = tables.price_rows(spark, base_dir).filter(F.col("load_ts").isNotNull())
    profiles = tables.company_profiles(spark, base_dir)
    members = stage_index_members(tables.index_members(spark, base_dir))
    run = f"{root}/incremental/{input_fingerprint(spark, base_dir, ['price_rows', 'company_profiles', 'index_members'], str(cutoffs) + str(n))}"
    history = stage(spark, f"{run}/history", lambda: merge_price_history(rows))
    snapshots = [r[0] for r in profiles.select("snapshot_date").distinct().collect() if r[0] is not None]
    stored, since, dim_before, taken_before = spark.createDataFrame([], FACT_SCHEMA), None, None, -1
    for cut in cutoffs:
        taken = sum(s < cut.date() for s in snapshots)
        # Versions change only with a new profile snapshot.
        dim = dim_before if taken == taken_before else stage(
            spark, f"{run}/companies={taken}",
            lambda cut=cut: build_company_dimension(profiles.filter(F.col("snapshot_date") < F.lit(cut.date())), members),
        )

        def build(cut=cut, previous=stored, since=since, dim=dim, before=None if taken == taken_before else dim_before):
            seen = history.filter(F.col("load_ts") < F.lit(cut))
            found = fact_candidates(seen, dim, n) if since is None else new_fact_candidates(seen, dim, before, since, n)
            return merge_update_ema(merge_insert_facts(previous, found), n)

        stored = _write_fact(spark, f"{run}/load={cut:%Y%m%d}", build)
        since, dim_before, taken_before = cut, dim, taken
    return stored


def empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(
        history=spark.createDataFrame([], STAGED_PRICES),
        dim_date=spark.createDataFrame([], DIM_DATE),
        dim_company=spark.createDataFrame([], DIM_COMPANY),
        fact=spark.createDataFrame([], FACT_SCHEMA),
    )


"""Whole-warehouse jobs: the full build and the scheduled daily refresh.

Every stored table lives at ``<root>/<name>`` as a
:class:`~verdure.sources.store.VersionedTable`: a build commits a version of
each, a refresh commits new versions of what changed, and a stopped run leaves
the previous versions current, so rerunning it is always safe.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Set
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.functions import utc_wall_clock
from verdure.plans import checks, core, marts, refresh, staging
from verdure.plans.inputs import Staged
from verdure.sources.schemas import RAW_DDL
from verdure.sources.store import VersionedTable

STAGED = {
    "stage_addresses": (staging.stage_addresses, "addresses", ["address_id"]),
    "stage_users": (staging.stage_users, "users", ["user_id"]),
    "stage_events": (staging.stage_events, "web_events", ["event_id"]),
    "stage_orders": (staging.stage_orders, "shop_orders", ["order_id"]),
    "stage_order_items": (staging.stage_order_items, "order_items", ["order_id", "product_id"]),
    "stage_budget": (staging.stage_budget, "budget", ["product_budget_id"]),
}
HISTORIES = {
    "users_history": ("users", "user_id", "updated_at"),
    "addresses_history": ("addresses", "address_id", "_fivetran_synced"),
    "budget_history": ("budget", "_row", "_fivetran_synced"),
}
#: Tables that are refreshed by key, and so stored in parts by it.
KEYS = (
    {name: keys for name, (_, _, keys) in STAGED.items()}
    | {name: [key] for name, (_, key, _) in HISTORIES.items()}
    | {"shipping_dimension": ["order_id"], "purchase_fact": ["order_id"]}
)
#: Staged tables whose rows come dealt out by their keys.
DEALT = tuple(name for name in STAGED if name != "stage_budget")
#: What the purchase fact takes costs and prices from.
PRICED_BY = ("shipping_dimension", "stage_products")
MARTS = (
    "order_product_demand",
    "user_event_counts",
    "user_order_totals",
    "budget_vs_sales",
    "user_purchases",
    "user_web_analytics",
    "product_sales",
    "session_summary",
)


PARALLEL_JOBS = 4


def in_parallel(steps: list[Callable[[], object]], workers: int = PARALLEL_JOBS) -> list:
    """Run independent steps as concurrent Spark jobs (each from its own thread).

    Steps that write different tables do not depend on each other; submitting
    them together lets the cluster overlap their scheduling and commit costs.
    The first failure is raised after all submitted steps finish.
    """
    if len(steps) <= 1 or workers <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=min(workers, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


class Warehouse:
    """The stored tables under one root folder."""

    _open: dict[tuple[int, str], VersionedTable] = {}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> VersionedTable:
        """The versioned table ``name`` (one handle per table and session, so its state is read once)."""
        key = (id(self.spark), f"{self.root}/{name}")
        if key not in Warehouse._open:
            Warehouse._open[key] = VersionedTable(self.spark, f"{self.root}/{name}", KEYS.get(name, ()), gather=name not in DEALT)
        return Warehouse._open[key]

    def read(self, name: str) -> DataFrame:
        df = self.table(name).current()
        if df is None:
            raise FileNotFoundError(f"{name} has not been built under {self.root}")
        return df

    def put(self, name: str, df: DataFrame, mark: dt.datetime | None = None, sources: Mapping[str, int] | None = None) -> DataFrame:
        return self.table(name).commit(df, mark=mark, sources=sources)

    def versions(self, *names: str) -> dict[str, int]:
        """The current versions of some tables."""
        return {name: self.table(name).version() for name in names}

    def manifest(self, names) -> DataFrame:
        """``table_name, row_count`` of the current version of each table."""
        counts = [self.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in names]
        return reduce(DataFrame.unionByName, counts)


#: Raw tables whose rows reach each derived table.
SOURCES = {
    "shipping_dimension": {"shop_orders", "order_items", "addresses"},
    "purchase_fact": {"web_events", "shop_orders", "order_items", "addresses", "products"},
    "order_product_demand": {"shop_orders", "order_items", "products", "budget"},
    "user_event_counts": {"web_events"},
    "user_order_totals": {"shop_orders", "promos", "users"},
    "session_summary": {"web_events", "users"},
}
SOURCES |= {
    "budget_vs_sales": SOURCES["purchase_fact"] | SOURCES["order_product_demand"],
    "user_purchases": SOURCES["purchase_fact"] | SOURCES["user_order_totals"],
    "user_web_analytics": SOURCES["user_event_counts"] | SOURCES["user_order_totals"],
    "product_sales": SOURCES["purchase_fact"] | SOURCES["order_product_demand"],
}


def _marts(w: Warehouse, landed: Set[str] = frozenset(RAW_DDL)) -> None:
    """Rebuild the intermediates and marts that rows of the ``landed`` raw tables reach, from the stored
    staged tables, dimension and fact."""
    read = w.read
    intermediates = {
        "order_product_demand": lambda: core.order_product_demand(
            read("stage_order_items"), read("stage_orders"), read("stage_products"), read("stage_budget")
        ),
        "user_event_counts": lambda: core.user_event_counts(read("stage_events")),
        "user_order_totals": lambda: core.user_order_totals(read("stage_orders"), read("stage_promos"), read("stage_users")),
        "session_summary": lambda: marts.session_summary(read("stage_events"), read("stage_users")),
    }
    final = {
        "budget_vs_sales": lambda: marts.budget_vs_sales(read("purchase_fact"), read("order_product_demand")),
        "user_purchases": lambda: marts.user_purchases(read("user_order_totals"), read("purchase_fact")),
        "user_web_analytics": lambda: marts.user_web_analytics(read("stage_events"), read("user_event_counts"), read("user_order_totals")),
        "product_sales": lambda: marts.product_sales(read("stage_events"), read("purchase_fact"), read("order_product_demand")),
    }
    for models in (intermediates, final):
        in_parallel([lambda n=name, f=model: w.put(n, f()) for name, model in models.items() if SOURCES[name] & landed])


def _stored_checks(spark: SparkSession, w: Warehouse, raw_budget: DataFrame, raw: Staged, as_of=None) -> DataFrame:
    tables = {
        name: checks.Checked(w.read(name), keys)
        for name, keys in checks.STAGED_KEYS.items()
        if name.startswith("stage_") or name.endswith("_lookup") or name == "purchase_fact"
    }
    for name in ("web_events", "shop_orders", "users", "addresses", "budget"):
        tables[name] = checks.Checked(raw.raw(name), checks.STAGED_KEYS[name])
    return w.put("check_report", checks.full_report(spark, tables, raw_budget, as_of))


BUILT = (
    "stage_addresses", "stage_users", "stage_events", "stage_orders", "stage_order_items", "stage_products",
    "stage_promos", "order_status_lookup", "shipping_service_lookup", "stage_budget", "calendar_dimension",
    "shipping_dimension", "purchase_fact", *MARTS,
)


def build(spark: SparkSession, raw: str | Mapping[str, DataFrame], root: str, as_of=None, run_checks: bool = True) -> DataFrame:
    """Full rebuild from the raw tables, in dependency order; returns the manifest.

    Staged tables, lookups and the calendar are stored first; the dimension,
    fact and marts are then computed from the stored copies (each is read
    once from storage instead of recomputing its lineage), and finally the
    check report is stored.
    """
    s = Staged(spark, raw, as_of)  # raw tables are scanned with their declared schemas
    w = Warehouse(spark, root)
    steps = [lambda n=name, f=stage, r=raw_name: w.put(n, f(s.raw(r))) for name, (stage, raw_name, _) in STAGED.items()]
    steps += [
        lambda: w.put("stage_products", s.products),
        lambda: w.put("stage_promos", s.promos),
        lambda: w.put("order_status_lookup", s.status_lookup),
        lambda: w.put("shipping_service_lookup", s.service_lookup),
        lambda: w.put("calendar_dimension", staging.calendar(spark)),
    ]
    for name in BUILT:
        w.table(name)  # open every handle before threads use them
    in_parallel(steps)
    shipping = w.put(
        "shipping_dimension", core.shipping_dimension(w.read("stage_orders"), w.read("stage_order_items"), w.read("stage_addresses"))
    )
    fact_mark = max(
        (m for m in (w.read(n).agg(F.max("date_load_utc")).first()[0] for n in ("stage_events", "stage_orders", "stage_order_items")) if m),
        default=None,
    )
    w.put(
        "purchase_fact",
        core.purchase_fact(w.read("stage_events"), w.read("stage_orders"), w.read("stage_products"), shipping),
        mark=fact_mark,
        sources=w.versions(*PRICED_BY),
    )
    _marts(w)
    if run_checks:
        _stored_checks(spark, w, s.raw("budget"), s, as_of)
    return w.manifest(BUILT)


def build_histories(spark: SparkSession, raw: str | Mapping[str, DataFrame], root: str, through: dt.date | str | None = None) -> None:
    """Run the snapshots of users, addresses and budget up to the end of ``through`` (default: all days)."""
    s = Staged(spark, raw)
    w = Warehouse(spark, root)
    tables = {name: w.table(name) for name in HISTORIES}
    in_parallel([
        lambda n=name, r=raw_name, k=key, c=check: refresh.snapshot_run(tables[n], s.raw(r), k, c, through)
        for name, (raw_name, key, check) in HISTORIES.items()
    ])


def daily_refresh(
    spark: SparkSession, raw: str | Mapping[str, DataFrame], root: str, as_of=None, run_checks: bool = True
) -> DataFrame:
    """The scheduled cycle over a built warehouse; returns the manifest.

    Incremental loads past each staged table's mark, the append-only order-line
    log, the dimension and fact refreshed for touched orders, the three
    snapshots, a rebuild of the small reference tables and of the marts, and
    the check report. Every step commits a new version only when it is done,
    so a run stopped anywhere can simply be run again.
    """
    return _refresh(spark, raw, root, as_of, run_checks).manifest((*BUILT, *HISTORIES))


def _refresh(
    spark: SparkSession, raw: str | Mapping[str, DataFrame], root: str, as_of=None, run_checks: bool = True, landed: Set[str] = frozenset(RAW_DDL)
) -> Warehouse:
    """The cycle of :func:`daily_refresh`, for the tables that rows of the ``landed`` raw tables reach.

    Leave out a raw table only if a finished run has taken in all its rows.
    """
    s = Staged(spark, raw, as_of)
    w = Warehouse(spark, root)
    for name in (*BUILT, *HISTORIES):
        w.table(name)  # open every handle before threads use them
    steps = [
        lambda n=name, f=stage, r=raw_name, k=keys: refresh.incremental_load(w.table(n), s.raw(r), f, k)
        for name, (stage, raw_name, keys) in STAGED.items()
        if raw_name in landed
    ]
    steps += [
        lambda n=name, r=raw_name, k=key, c=check: refresh.snapshot_run(w.table(n), s.raw(r), k, c)
        for name, (raw_name, key, check) in HISTORIES.items()
        if raw_name in landed
    ]
    if "order_items" in landed:
        steps.append(lambda: refresh.append_increment(f"{root}/order_lines_log", s.raw("order_items"), order_lines))
    if "products" in landed:
        steps.append(lambda: w.put("stage_products", s.products))
    if "promos" in landed:
        steps.append(lambda: w.put("stage_promos", s.promos))
    if "shop_orders" in landed:
        steps.append(lambda: w.put("order_status_lookup", s.status_lookup))
        steps.append(lambda: w.put("shipping_service_lookup", s.service_lookup))
    if landed >= set(RAW_DDL):
        steps.append(lambda: w.put("calendar_dimension", staging.calendar(spark)))
    in_parallel(steps)
    orders, items = w.read("stage_orders"), w.read("stage_order_items")
    shipping, fact = w.table("shipping_dimension"), w.table("purchase_fact")
    if SOURCES["shipping_dimension"] & landed:
        refresh.refresh_shipping(shipping, orders, items, w.read("stage_addresses"))
    if SOURCES["purchase_fact"] & landed:
        # a run may have stopped after storing these tables, so the fact names the versions it was built from
        before = [w.table(name).at(fact.sources().get(name)) for name in PRICED_BY]
        products = w.read("stage_products")
        refresh.refresh_purchases(fact, w.read("stage_events"), orders, products, items, shipping.current(), *before, w.versions(*PRICED_BY))
    _marts(w, landed)
    if run_checks:
        _stored_checks(spark, w, s.raw("budget"), s, as_of)
    return w


def order_lines(raw_items: DataFrame) -> DataFrame:
    """Landed order lines as stored in the append-only log (copies kept)."""
    return raw_items.select(
        "order_id", "product_id", "quantity", utc_wall_clock("_fivetran_synced").alias("date_load_utc")
    )


def replay(spark: SparkSession, raw: str | Mapping[str, DataFrame], root: str, step_months: int | None = None) -> DataFrame:
    """Rebuild the warehouse and its histories by replaying the loads in order.

    Every UTC day on which rows landed is a run of its own, or, with
    ``step_months``, every period of so many calendar months. The first run is a
    full build, each later one the cycle of :func:`daily_refresh` over the rows
    landed so far, limited to the tables that the run's new rows reach. Snapshots
    are day-exact and incremental loads merge by key, so the end state is the
    same for any step. Returns ``loaded_through, table_name, row_count`` after
    every run, as stored while replaying.
    """
    s = Staged(spark, raw)
    frames = {name: s.raw(name) for name in RAW_DDL}
    logs = ("web_events", "addresses", "users", "shop_orders", "order_items", "budget")
    day = F.to_date(utc_wall_clock("_fivetran_synced")).alias("day")
    loads = reduce(DataFrame.unionByName, [frames[name].select(day, F.lit(name).alias("name")).distinct() for name in logs])
    runs: dict[dt.datetime, set[str]] = {}  # the raw tables with new rows before each bound
    cut = None
    for landed_on, name in loads.where("day IS NOT NULL").orderBy("day").collect():  # a row per table and day
        start = dt.datetime.combine(landed_on, dt.time(), dt.timezone.utc)
        if step_months is None:
            cut = start + dt.timedelta(days=1)
        else:
            cut = cut or start.replace(day=1)
            while cut <= start:
                month = cut.month - 1 + step_months
                cut = cut.replace(year=cut.year + month // 12, month=month % 12 + 1)
                runs[cut] = set()
        runs.setdefault(cut, set()).add(name)
    if not runs:
        raise ValueError("no landed rows to replay")
    log, w = f"{root}/_replay_log", Warehouse(spark, root)
    versions: dict[str, int | None] = {}
    counts: dict[str, int] = {}
    for i, (bound, landed) in enumerate(runs.items()):
        upto = {name: df.where(F.col("_fivetran_synced") < F.lit(bound)) if name in logs else df for name, df in frames.items()}
        if i == 0:
            build(spark, upto, root, run_checks=False)
            build_histories(spark, upto, root)
            refresh.append_increment(f"{root}/order_lines_log", upto["order_items"], order_lines)
        else:
            _refresh(spark, upto, root, run_checks=i == len(runs) - 1, landed=landed)
        now = {name: w.table(name).version() for name in (*BUILT, *HISTORIES)}
        if changed := [name for name in now if now[name] != versions.get(name)]:
            counts |= {r["table_name"]: r["row_count"] for r in w.manifest(changed).collect()}
        versions = now
        through = (bound - dt.timedelta(microseconds=1)).replace(tzinfo=None)
        entry = spark.createDataFrame(list(counts.items()), "table_name string, row_count long").coalesce(1)
        entry.select(F.lit(through).alias("loaded_through"), "table_name", "row_count").write.mode("append").parquet(log)
    return spark.read.parquet(log)

"""Staged inputs built lazily from a folder of raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from verdure.plans import core, staging
from verdure.session import tune
from verdure.sources.tables import read_raw


class Staged:
    """The staged tables of one raw source (a folder or a mapping of raw tables), each built once.

    Attributes are lazy DataFrames; using one in several models lets Spark
    reuse the shared exchange within a query.
    """

    def __init__(self, spark: SparkSession, source: str | Mapping[str, DataFrame], as_of=None):
        tune(spark)
        self.spark = spark
        self.source = source
        self.as_of = as_of

    def raw(self, name: str) -> DataFrame:
        """A raw table: scanned from the folder, or taken from the given mapping."""
        if isinstance(self.source, str):
            return read_raw(self.spark, self.source, name)
        return self.source[name]

    @cached_property
    def addresses(self) -> DataFrame:
        return staging.stage_addresses(self.raw("addresses"))

    @cached_property
    def users(self) -> DataFrame:
        return staging.stage_users(self.raw("users"))

    @cached_property
    def events(self) -> DataFrame:
        return staging.stage_events(self.raw("web_events"))

    @cached_property
    def orders(self) -> DataFrame:
        return staging.stage_orders(self.raw("shop_orders"))

    @cached_property
    def items(self) -> DataFrame:
        return staging.stage_order_items(self.raw("order_items"))

    @cached_property
    def products(self) -> DataFrame:
        return staging.stage_products(self.raw("products"))

    @cached_property
    def promos(self) -> DataFrame:
        return staging.stage_promos(self.raw("promos"), self.as_of)

    @cached_property
    def budget(self) -> DataFrame:
        return staging.stage_budget(self.raw("budget"))

    @cached_property
    def status_lookup(self) -> DataFrame:
        return staging.order_status_lookup(self.raw("shop_orders"))

    @cached_property
    def service_lookup(self) -> DataFrame:
        return staging.shipping_service_lookup(self.raw("shop_orders"))

    @cached_property
    def shipping(self) -> DataFrame:
        return core.shipping_dimension(self.orders, self.items, self.addresses)

    @cached_property
    def fact(self) -> DataFrame:
        # Event copies are identical, so the fact de-duplicates only the cart
        # candidates and takes session orders as a distinct over raw rows:
        # the full click stream is never shuffled by event id for it.
        raw = self.raw("web_events")
        cart = staging.stage_events(core.cart_candidates(raw))
        sessions = core.session_orders(staging.stage_events_rows(raw))
        return core.purchase_fact(cart, self.orders, self.products, self.shipping, sessions=sessions)

    @cached_property
    def demand(self) -> DataFrame:
        return core.order_product_demand(self.items, self.orders, self.products, self.budget)

    @cached_property
    def event_counts(self) -> DataFrame:
        return core.user_event_counts(self.events)

    @cached_property
    def order_totals(self) -> DataFrame:
        return core.user_order_totals(self.orders, self.promos, self.users)

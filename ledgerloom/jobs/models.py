"""Jobs that build the staging, intermediate and mart models from the raw tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.params import DEFAULT_PARAMS, RunParams
from ledgerloom.plans import marts, staging
from ledgerloom.session import new_run_dir
from ledgerloom.sources.publish import publish_table, publish_view
from ledgerloom.sources.tables import read_table


@dataclass
class Models:
    """The lazily built models of one run."""

    stg_customers: DataFrame
    stg_orders: DataFrame
    int_customer_orders: DataFrame
    dim_customers: DataFrame
    fct_orders: DataFrame


def staged(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_PARAMS) -> tuple[DataFrame, DataFrame]:
    """The staged customers and orders of the raw tables in ``data_dir``."""
    customers = staging.stg_customers(read_table(spark, data_dir, "raw_customers"), params.start_date, params.loaded_at)
    orders = staging.stg_orders(read_table(spark, data_dir, "raw_orders"), params.start_date, params.loaded_at)
    return customers, orders


def models_from(raw_customers: DataFrame, raw_orders: DataFrame, params: RunParams = DEFAULT_PARAMS, hot_keys=None) -> Models:
    """Builds every model from the two raw tables, as one lazy plan per model."""
    stg_c = staging.stg_customers(raw_customers, params.start_date, params.loaded_at)
    stg_o = staging.stg_orders(raw_orders, params.start_date, params.loaded_at)
    metrics = marts.int_customer_orders(stg_c, stg_o)
    dim = marts.dim_customers(metrics)
    fct = marts.fct_orders(stg_o, stg_c, params.start_date, params.loaded_at, hot_keys=hot_keys)
    return Models(stg_c, stg_o, metrics, dim, fct)


def build_models(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_PARAMS) -> Models:
    """Every model of the raw tables in ``data_dir``."""
    return models_from(read_table(spark, data_dir, "raw_customers"), read_table(spark, data_dir, "raw_orders"), params)


def stg_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customers: registered since the start date with a plausible email, cleaned.

    Published as the session view ``stg_customers``.
    """
    return publish_view(staged(spark, data_dir)[0], "stg_customers")


def stg_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders: since the start date, with a customer and a non-negative amount.

    Published as the session view ``stg_orders``.
    """
    return publish_view(staged(spark, data_dir)[1], "stg_orders")


def int_customer_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime order metrics per staged customer version."""
    customers, orders = staged(spark, data_dir)
    return marts.int_customer_orders(customers, orders)


def dim_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension with its three segment labels, stored in full as a new version."""
    customers, orders = staged(spark, data_dir)
    dim = marts.dim_customers(marts.int_customer_orders(customers, orders))
    path = publish_table(spark, dim, new_run_dir(spark, "dim-customers"), "dim_customers")
    return spark.read.parquet(path)


def fct_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact, stored in full as a new version."""
    customers, orders = staged(spark, data_dir)
    fact = marts.fct_orders(orders, customers)
    path = publish_table(spark, fact, new_run_dir(spark, "fct-orders"), "fct_orders")
    return spark.read.parquet(path)

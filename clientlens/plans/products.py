"""Reports on products and client product holdings."""

from pyspark.sql import DataFrame, SparkSession

from clientlens.operators import products
from clientlens.plans.context import Job


def product_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all products in the revenue or dictionary with their snapshot indicator positions."""
    job = Job(spark, data_dir)
    return products.build_catalogue(job["client_revenue"], job["product_dict"])


def product_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each value cohort holding each product at time zero."""
    job = Job(spark, data_dir)
    return products.compute_penetration(job["clv_projection"], job["client_revenue"])


def product_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holders gained and lost per product and month."""
    return products.compute_holder_flows(Job(spark, data_dir)["client_revenue"])


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly confidence and lift for products held together."""
    return products.compute_affinity(Job(spark, data_dir)["client_revenue"])


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets among the products clients held over the last year."""
    return products.find_frequent_itemsets(Job(spark, data_dir)["client_revenue"])


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a client sketch per month and product, and estimate monthly and yearly active clients."""
    job = Job(spark, data_dir)
    sketches = products.build_client_sketches(job["client_revenue"])
    return products.estimate_active_clients(
        job.folder.overwrite("client_sketches", sketches)
    )

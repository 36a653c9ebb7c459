"""Models fitted to the sales history, with their predictions."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import demand, elasticity, recommendations, risk, segments
from tallyhouse.sources.dataset import read_master, read_sales


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand from its sales lines."""
    return elasticity.price_elasticity(read_sales(spark, data_dir))


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's unit sales for the four weeks after the reporting period."""
    return demand.weekly_forecast(read_sales(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return segments.customer_segments(read_sales(spark, data_dir))


def customer_lapse_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict active customers' churn risk: no purchases in the four weeks after the period."""
    return risk.predict_churn_risk(
        read_master(spark, data_dir), read_sales(spark, data_dir)
    )


def overdue_debt_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's risk of overdue debt from purchasing behaviour and sale terms."""
    return risk.predict_debt_risk(
        read_master(spark, data_dir), read_sales(spark, data_dir)
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products each customer has not yet bought, based on similar customers."""
    return recommendations.recommend_products(read_sales(spark, data_dir))

"""Match returned units to their original purchases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    lag,
    least,
    lit,
    sort_array,
    struct,
    transform,
)

from tallyhouse.functions.dates import days_between
from tallyhouse.functions.measures import sum_if
from tallyhouse.operators.joins import lookup_join

_CUSTOMER_PRODUCT_KEY = ["cliente", "sku"]


def match_returns(sales: DataFrame) -> DataFrame:
    """Match returns to purchases in LIFO order, giving ``units`` per return date and sale date.

    Units with no prior purchase get a null ``sale_date`` and are never matched to a later one.

    Each customer and product has a stack of units. Purchases push a layer and returns pop units, so
    only the daily balance is needed. Lines are first aggregated by day, so the number of days
    bounds the data one task holds for a customer and product.
    """
    units = col("venta_unidades")
    lines = sales.dropna(subset=[*_CUSTOMER_PRODUCT_KEY, "fecha_cierre"])
    daily_units = lines.groupBy(
        *_CUSTOMER_PRODUCT_KEY, col("fecha_cierre").alias("day")
    ).agg(
        sum_if(units > 0, "venta_unidades").alias("bought"),
        (-sum_if(units < 0, "venta_unidades")).alias("returned"),
    )
    running_window = Window.partitionBy(_CUSTOMER_PRODUCT_KEY).orderBy("day")
    balances = (
        lookup_join(
            daily_units,
            lines.where(units < 0).select(_CUSTOMER_PRODUCT_KEY).distinct(),
            _CUSTOMER_PRODUCT_KEY,
            "left_semi",
        )
        .withColumn("net", F.sum(col("bought") - col("returned")).over(running_window))
        .withColumn(
            "left", col("net") - least(F.min("net").over(running_window), lit(0))
        )
        .withColumn("low", lag("left", default=0).over(running_window))
        .withColumn("high", col("low") + col("bought"))
        .groupBy(_CUSTOMER_PRODUCT_KEY)
        .agg(
            collect_list(struct("day", "low", "high", "left", "returned")).alias("days")
        )
    )
    layers = (
        array().cast("array<struct<day:date,low:bigint,high:bigint>>").alias("layers")
    )
    matches = array().cast(
        "array<struct<return_date:date,sale_date:date,units:bigint>>"
    )
    initial_state = struct(layers, matches.alias("matches"))
    final_state = aggregate(sort_array("days"), initial_state, _update_lifo_stack)
    allocations = balances.select(*_CUSTOMER_PRODUCT_KEY, inline(final_state.matches))
    return allocations.withColumn("days_held", days_between("sale_date", "return_date"))


def _update_lifo_stack(pile: Column, today: Column) -> Column:
    """Push the day's purchases, then pop and match all units above the closing balance ``left``."""

    def build_layer(source: Column, high: Column) -> Column:
        return struct(source.day, source.low, high.alias("high"))

    def build_match(sale_date: Column, units: Column) -> Column:
        fields = (
            today.day.alias("return_date"),
            sale_date.alias("sale_date"),
            units.alias("units"),
        )
        return struct(*fields)

    layers = array_append(pile.layers, build_layer(today, today.high))
    popped = transform(
        layers,
        lambda layer: build_match(
            layer.day, layer.high - greatest(layer.low, today.left)
        ),
    )
    unmatched = build_match(
        lit(None).cast("date"), today.returned - (today.high - today.left)
    )
    matches = F.filter(array_append(popped, unmatched), lambda match: match.units > 0)
    remaining = transform(
        layers, lambda layer: build_layer(layer, least(layer.high, today.left))
    )
    return struct(
        F.filter(remaining, lambda layer: layer.low < layer.high).alias("layers"),
        concat(pile.matches, matches).alias("matches"),
    )

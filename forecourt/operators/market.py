"""Descriptive market statistics. ``cars`` arguments are cleaned listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.cleaning import IS_PLAUSIBLE_PRICE
from forecourt.operators.quantiles import exact_quantiles
from forecourt.operators.skew import salted_join
from forecourt.sources.scratch import materialize

# Cars that match on these columns form a peer group with comparable prices.
PEER_KEY = ["brand", "model", "year"]
MIN_PEERS_TO_RATE = 5
OUTLIER_FACTOR = 2


def summarize_prices(cars: DataFrame) -> DataFrame:
    """Compute exact price quartiles and mean mileage by brand, model and year, with ``'*'`` subtotals."""
    # Pre-aggregate by price before the rollup to avoid shuffling each listing four times.
    price_counts = (
        cars.dropna(subset=[*PEER_KEY, "price_mad"])
        .groupBy(*PEER_KEY, "price_mad")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(mileage_km) AS km"),
            F.expr("count(mileage_km) AS n_km"),
        )
    )
    group_by = ["level", *PEER_KEY]
    rollup_rows = materialize(price_counts).selectExpr(
        f"""stack(4,
            'year', brand, model, string(year),
            'model', brand, model, '*',
            'brand', brand, '*', '*',
            'all', '*', '*', '*') AS ({", ".join(group_by)})""",
        "price_mad",
        "n",
        "km",
        "n_km",
    )
    quartiles = exact_quantiles(
        rollup_rows,
        group_by,
        "price_mad",
        {"p25": 0.25, "median": 0.5, "p75": 0.75},
        weight="n",
    )
    mileage = rollup_rows.groupBy(*group_by).agg(
        F.expr("try_divide(sum(km), sum(n_km)) AS mean_mileage_km")
    )
    return quartiles.withColumnRenamed("n_values", "n_listings").join(mileage, group_by)


def city_supply(search_listings: DataFrame) -> DataFrame:
    """Summarize each city ID: most common spelling, listing count, dealer and premium shares, and median price."""
    ads = search_listings.fillna({"city_id": ""})
    counts_by_spelling = ads.groupBy("city_id", "city").agg(
        F.expr("count(*) AS n"),
        F.expr("count(seller_type) AS n_sellers"),
        F.expr("count_if(seller_type = 'STORE') AS n_stores"),
        F.expr("count(is_premium) AS n_flags"),
        F.expr("count_if(is_premium) AS n_premium"),
    )
    city_stats = counts_by_spelling.groupBy("city_id").agg(
        F.expr(
            "min_by(city, struct(-n, city)) FILTER (WHERE city IS NOT NULL) AS city"
        ),
        F.expr("sum(n) AS n_listings"),
        F.expr(f"sum(n) / {ads.count()} AS market_share"),
        F.expr("try_divide(sum(n_stores), sum(n_sellers)) AS store_share"),
        F.expr("try_divide(sum(n_premium), sum(n_flags)) AS premium_share"),
    )
    medians = exact_quantiles(
        ads.filter(IS_PLAUSIBLE_PRICE), ["city_id"], "price_mad", {"median_price": 0.5}
    )
    return city_stats.join(medians, "city_id", "left").selectExpr(
        *city_stats.columns, "coalesce(n_values, 0) AS n_priced", "median_price"
    )


def flag_price_outliers(cars: DataFrame) -> DataFrame:
    """Classify each price as low, normal or high relative to its peer group's median, or as unrated."""
    priced_cars = materialize(
        cars.filter("price_mad IS NOT NULL").select(
            "listing_id", *PEER_KEY, "price_mad"
        )
    )
    medians = exact_quantiles(
        priced_cars.dropna(subset=PEER_KEY), PEER_KEY, "price_mad", {"median": 0.5}
    )
    verdict_expr = f"""CASE
        WHEN median_price IS NULL THEN 'unrated'
        WHEN price_mad * {OUTLIER_FACTOR} < median_price THEN 'low'
        WHEN price_mad > median_price * {OUTLIER_FACTOR} THEN 'high'
        ELSE 'normal' END"""
    return (
        salted_join(priced_cars, medians, PEER_KEY, ["listing_id"])
        .selectExpr(
            "listing_id",
            "price_mad",
            "coalesce(n_values, 0) AS group_size",
            f"IF(n_values >= {MIN_PEERS_TO_RATE}, median, NULL) AS median_price",
        )
        .selectExpr("*", f"{verdict_expr} AS verdict")
    )


def equipment_premium(cars: DataFrame) -> DataFrame:
    """Estimate the price ratio of cars with each equipment option to their peers without it.

    Residuals are linear in the log price, so their sums can be derived from aggregates per peer
    group and option, without joining listings back to their groups.
    """
    # Append a null option to every car to compute the group totals in the same pass.
    aggregates = materialize(
        cars.dropna(subset=[*PEER_KEY, "price_mad"])
        .selectExpr(
            *PEER_KEY,
            "ln(price_mad) AS log_price",
            "explode(array_append(equipment, NULL)) AS option_id",
        )
        .groupBy(*PEER_KEY, "option_id")
        .agg(F.expr("count(*) AS n"), F.expr("avg(log_price) AS mean"))
    )
    group_stats = aggregates.filter("option_id IS NULL AND n >= 2").selectExpr(
        *PEER_KEY, "n AS group_size", "mean AS group_mean"
    )
    option_stats = (
        aggregates.filter("option_id IS NOT NULL")
        .join(group_stats, PEER_KEY)
        .groupBy("option_id")
        .agg(
            F.expr("sum(n) AS n_with"), F.expr("sum(n * (mean - group_mean)) AS excess")
        )
        .withColumn(
            "n_without",
            group_stats.selectExpr("sum(group_size)").scalar() - F.col("n_with"),
        )
    )
    # Residuals sum to zero, so the residuals of cars without the option sum to -excess.
    factor_expr = "exp(excess / n_with + try_divide(excess, n_without))"
    return option_stats.selectExpr(
        "option_id", "n_with", "n_without", f"{factor_expr} AS price_factor"
    )


def depreciation_rates(cars: DataFrame) -> DataFrame:
    """Estimate annual value retention per car model by linear regression of log price on year."""
    regression_stats = (
        cars.dropna(subset=[*PEER_KEY, "price_mad"])
        .groupBy("brand", "model")
        .agg(
            F.expr("count(*) AS n_listings"),
            F.expr("min(year) AS oldest_year"),
            F.expr("max(year) AS newest_year"),
            F.expr("regr_slope(ln(price_mad), year) AS slope"),
            F.expr("avg(ln(price_mad)) AS mean_log_price"),
            F.expr("avg(year) AS mean_year"),
        )
    )
    return regression_stats.filter("oldest_year < newest_year").selectExpr(
        "* EXCEPT (slope, mean_log_price, mean_year)",
        "exp(-slope) AS kept_per_year",
        "exp(mean_log_price + slope * (newest_year - mean_year)) AS newest_price",
    )

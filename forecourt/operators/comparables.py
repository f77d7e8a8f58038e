"""Exact k-nearest-neighbour search over priced listings, without an all-pairs comparison per model.

Cars with the same model, year and mileage map to one *point* and share their neighbours. The priced
cars, or *candidates*, are sorted by mileage within each model and year, so the nearest ones are
adjacent to a point's position in that order. The first pass searches the point's own year to get an
upper bound on neighbour distance. The second searches only the other years within that bound,
which for dense data is usually none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.skew import salted_join
from forecourt.operators.windows import apply_blockwise_window, running_sum
from forecourt.sources.scratch import materialize

# In the distance metric, a one-year age difference is equivalent to this many kilometres.
KM_PER_YEAR = 20_000

# Each model year is ranked in mileage blocks of this size, which limits the number of points per task.
_BLOCK_KM = 50_000

_MODEL_KEY = ["brand", "model"]
_POINT_KEY = [*_MODEL_KEY, "year", "mileage_km"]
_MODEL_YEAR_KEY = [*_MODEL_KEY, "line_year"]


def find_comparable_listings(cars: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` nearest other priced cars of the same model for each car, breaking ties by lowest id."""
    cars = materialize(cars.select("listing_id", *_POINT_KEY, "price_mad")).dropna(
        subset=_POINT_KEY
    )
    # Fetch one extra neighbour because a car can match itself.
    k = count + 1
    # Only the k lowest ids at each point can be selected. Spark applies this limit in each task
    # before the shuffle, however skewed the key.
    candidates = materialize(
        cars.filter("price_mad IS NOT NULL")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join(_POINT_KEY)} ORDER BY listing_id) AS place",
        )
        .filter(f"place <= {k}")
        .selectExpr(
            *_MODEL_KEY, "year AS line_year", "mileage_km", "listing_id", "price_mad"
        )
    )

    same_year_probes = (
        cars.select(_POINT_KEY).distinct().selectExpr("*", "year AS line_year")
    )
    same_year_nearest = materialize(
        _find_nearest_by_year(same_year_probes, candidates, k)
    )

    # Cleaning allows about two hundred distinct years, which bounds the size of the arrays below.
    years = candidates.groupBy(_MODEL_KEY).agg(
        F.expr("collect_set(line_year) AS years")
    )
    other_year_probes = (
        salted_join(same_year_nearest, years, _MODEL_KEY, _POINT_KEY, "inner")
        .selectExpr(
            *_POINT_KEY,
            f"get(nearest, {k - 1}).distance AS bound",
            "explode(years) AS line_year",
        )
        .filter(
            f"line_year <> year AND (bound IS NULL OR abs(line_year - year) * {KM_PER_YEAR} <= bound)"
        )
        .drop("bound")
    )
    nearest = (
        same_year_nearest.union(_find_nearest_by_year(other_year_probes, candidates, k))
        .groupBy(_POINT_KEY)
        .agg(
            F.expr(
                f"slice(sort_array(flatten(collect_list(nearest))), 1, {k}) AS nearest"
            )
        )
    )

    comparables = f"slice(filter(nearest, offer -> offer.comparable_id <> listing_id), 1, {count})"
    return (
        salted_join(cars, nearest, _POINT_KEY, ["listing_id"])
        .selectExpr("listing_id", f"posexplode({comparables}) AS (place, offer)")
        .selectExpr("listing_id", "place + 1 AS position", "offer.*")
        .select(
            "listing_id", "position", "comparable_id", "distance", "comparable_price"
        )
    )


def _find_nearest_by_year(
    probes: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return ``nearest`` for each probe point: the ``k`` closest candidates in its ``line_year``, or null if none."""
    df = probes.unionByName(candidates, allowMissingColumns=True).selectExpr(
        "*", f"mileage_km div {_BLOCK_KM} AS block"
    )
    running_count = running_sum("int(listing_id IS NOT NULL)")
    ranked = materialize(
        apply_blockwise_window(
            df, _MODEL_YEAR_KEY, ["mileage_km", "listing_id"], rank=running_count
        )
    )

    # A probe needs the ``k`` candidates on either side of its rank. On the preceding side, it also needs
    # any that tie with the farthest one, because they have lower ids.
    n_following, n_preceding = k, 2 * k - 2
    # Bucket the ranks and collect, for each bucket, a shortlist of all candidates that its probes need.
    bucket_size = 2 * k
    buckets = f"sequence(greatest(rank - {n_following}, 0) div {bucket_size}, (rank + {n_preceding}) div {bucket_size})"
    shortlists = (
        ranked.filter("listing_id IS NOT NULL")
        .selectExpr("*", f"explode({buckets}) AS stretch")
        .groupBy(*_MODEL_YEAR_KEY, "stretch")
        .agg(
            F.expr(
                "collect_list(struct(mileage_km, listing_id, price_mad)) AS shortlist"
            )
        )
    )
    distances = f"""transform(shortlist, offer -> struct(
        abs(mileage_km - offer.mileage_km) + abs(year - line_year) * {KM_PER_YEAR} AS distance,
        offer.listing_id AS comparable_id,
        offer.price_mad AS comparable_price))"""
    return (
        ranked.filter("listing_id IS NULL")
        .selectExpr(*_POINT_KEY, "line_year", f"rank div {bucket_size} AS stretch")
        .transform(salted_join, shortlists, [*_MODEL_YEAR_KEY, "stretch"], _POINT_KEY)
        .selectExpr(*_POINT_KEY, f"slice(sort_array({distances}), 1, {k}) AS nearest")
    )

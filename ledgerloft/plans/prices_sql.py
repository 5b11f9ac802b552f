"""DuckDB SQL equivalents of the price model queries that have exact results."""

from ledgerloft.plans.listings_sql import TRAINING_SET, USABLE_LISTINGS

_PROPERTY_TYPES = f"(SELECT coalesce(list_sort(list(DISTINCT property_type)), []) FROM ({TRAINING_SET}))"

ALIGNED_REQUESTS = f"""
SELECT request_id, list_contains(kinds, kind) AS known_type,
       CASE WHEN beds IS NOT NULL AND isfinite(rating) THEN
           [CAST(beds AS DOUBLE), rating, CAST(is_desert IS TRUE AS DOUBLE),
            CAST(is_luxe IS TRUE AS DOUBLE)] || [CAST(known = kind AS DOUBLE) FOR known IN kinds]
       END AS features
FROM (SELECT DISTINCT *, coalesce(property_type, 'house') AS kind, {_PROPERTY_TYPES} AS kinds
      FROM price_requests)
"""

REQUEST_SKEW = f"""
WITH inputs AS (
    SELECT generate_subscripts(labels, 1) AS place, unnest(labels) AS feature
    FROM (SELECT ['number_of_beds', 'rating', 'is_desert', 'is_luxe']
                     || ['PROPERTY_' || known FOR known IN kinds] AS labels
          FROM (SELECT {_PROPERTY_TYPES} AS kinds))
), matrix AS (
    SELECT [number_of_beds, rating, is_desert, is_luxe]
               || [CAST(known = property_type AS DOUBLE) FOR known IN kinds] AS features
    FROM (SELECT *, {_PROPERTY_TYPES} AS kinds FROM ({TRAINING_SET}))
), trained AS (
    SELECT place, avg(value) AS training_mean, min(value) AS training_min, max(value) AS training_max
    FROM (SELECT generate_subscripts(features, 1) AS place, unnest(features) AS value FROM matrix)
    GROUP BY place
), asked AS (
    SELECT generate_subscripts(features, 1) AS place, unnest(features) AS value
    FROM ({ALIGNED_REQUESTS})
)
SELECT feature, training_mean, training_min, training_max, count(value) AS requests,
       avg(value) AS request_mean,
       count(*) FILTER (value < training_min OR value > training_max) AS out_of_range
FROM inputs LEFT JOIN trained USING (place) LEFT JOIN asked USING (place)
GROUP BY 1, 2, 3, 4
"""

GROUP_MEAN_ERRORS = f"""
WITH labelled AS (
    SELECT *, ln(1 + final_price) AS y,
           CASE WHEN listing_date >= TIMESTAMP '2023-10-01' THEN 'test' ELSE 'train' END AS split
    FROM ({USABLE_LISTINGS})
), predicted AS (
    SELECT *, coalesce(
        avg(y) FILTER (split = 'train') OVER (PARTITION BY number_of_beds, is_desert, is_luxe),
        avg(y) FILTER (split = 'train') OVER (), 0) AS p
    FROM labelled
)
SELECT split, count(*) AS row_count, avg((y - p) ** 2) AS mse,
       CASE WHEN min(y) = max(y) THEN CAST(mse = 0 AS DOUBLE) ELSE 1 - mse / var_pop(y) END AS r2,
       avg(abs(exp(p) - 1 - final_price)) AS dollar_mae
FROM predicted GROUP BY split
"""

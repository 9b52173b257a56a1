"""DuckDB reference queries for the density jobs."""

from shutterwatch.plans.shared_sql import ON_MAP, TRAINING_LABELS, haversine, located

PLACE_DENSITY = f"""
    WITH points AS MATERIALIZED (SELECT id, lat, lon FROM {located("places")} WHERE {ON_MAP})
    SELECT a.id, count(*) - 1 AS neighbors
    FROM points a JOIN points b ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002
    WHERE round({haversine("a", "b")}, 6) <= 200 GROUP BY a.id"""

DENSITY_CLOSURE_RATES = f"""
    SELECT city, if(neighbors = 0, 0, pow(2, floor(log2(neighbors + 0.5))))::BIGINT AS band, count(*) AS n_rows,
        sum(y)::BIGINT AS n_closed, avg(y) AS closure_rate
    FROM ({PLACE_DENSITY}) JOIN {TRAINING_LABELS} USING (id) GROUP BY ALL"""

"""DuckDB SQL equivalents of the scoring and reporting jobs for the saved four-layer network."""

from hazeline.functions.aqi import (
    AQI_COLORS,
    AQI_LIMITS,
    CATEGORIES,
    PM25_COLORS,
    PM25_LIMITS,
)
from hazeline.functions.fragments_sql import (
    aqi,
    band_label_sql,
    render_per_column,
    present,
    summary_stats_sql,
)
from hazeline.plans.monthly_sql import MONTHLY_DATABASE
from hazeline.schema import MONTHLY_FEATURES


def _predictions_sql(features_sql: str, keys: str) -> str:
    """Build a query for ``pred_pm25`` per key in ``features_sql``, skipping keys with any null feature ``amount``."""
    layer_sql = f"""
        SELECT {keys}, list((amount - center) / spread ORDER BY input_no) AS signal
        FROM ({features_sql}) JOIN net_inputs USING (feature) GROUP BY ALL HAVING count(amount) = count(*)"""
    for layer_no, lower_bound in enumerate(
        ("0", "0", "0", "'-Infinity'::DOUBLE"), start=1
    ):
        layer_sql = f"""
        SELECT {keys}, list(greatest(bias + list_dot_product(weights, signal), {lower_bound}) ORDER BY unit_no) AS signal
        FROM ({layer_sql}) JOIN net_units ON layer_no = {layer_no} GROUP BY ALL"""
    return f"SELECT {keys}, signal[1] AS pred_pm25 FROM ({layer_sql})"


_MONTHLY_VALUES = f"""
SELECT * FROM months UNPIVOT INCLUDE NULLS (amount FOR feature IN ({render_per_column("{c}", MONTHLY_FEATURES)}))"""

SAVED_NET_AQI = f"""
WITH months AS ({MONTHLY_DATABASE})
SELECT city, month_no, pm25, pred_pm25, pred_pm25 - pm25 AS pred_error, {aqi("pred_pm25")} AS aqi,
    {band_label_sql("aqi", AQI_LIMITS, CATEGORIES)} AS aqi_category, latitude, longitude
FROM months JOIN cities USING (city)
LEFT JOIN ({_predictions_sql(_MONTHLY_VALUES, "city, month_no")}) USING (city, month_no)"""

_SCENARIO_VALUES = f"""
SELECT scenario_id, feature,
    coalesce({present("list_filter(settings, lambda s: s.feature = feature)[-1].amount")}, 0) AS amount
FROM (SELECT scenario_id, settings, unnest(known) AS feature FROM checked WHERE accepted)"""

WHAT_IF_SCORING = f"""
WITH listed AS (SELECT *, (SELECT list(feature) FROM net_inputs) AS known FROM scenarios),
checked AS (
    SELECT *, coalesce(len(list_filter(settings, lambda s: list_position(known, s.feature) IS NULL)), 0) = 0
        AS accepted
    FROM listed)
SELECT scenario_id, accepted, pred_pm25
FROM checked LEFT JOIN ({_predictions_sql(_SCENARIO_VALUES, "scenario_id")}) USING (scenario_id)"""

_SCORED = f"SELECT * FROM ({SAVED_NET_AQI}) WHERE pred_pm25 IS NOT NULL"

AQI_CATEGORY_COUNTS = f"""
SELECT aqi_category, count(*) AS city_months,
    (row_number() OVER (ORDER BY count(*) DESC, aqi_category))::INT AS rank_no
FROM ({_SCORED}) GROUP BY aqi_category"""

AQI_MAP_MARKERS = f"""
SELECT city, month_no, latitude, longitude, aqi, 10 AS radius, {band_label_sql("aqi", AQI_LIMITS, AQI_COLORS)} AS color,
    printf('City: %s<br>AQI: %.1f<br>Category: %s<br>PM2.5: %.1f', city, aqi, aqi_category, pred_pm25) AS popup
FROM ({_SCORED}) WHERE month_no IN (1, 6, 10, 12)"""

PM25_HEAT_FEED = f"""
SELECT *, {band_label_sql("weight", PM25_LIMITS, CATEGORIES)} AS aqi_category, {band_label_sql("weight", PM25_LIMITS, PM25_COLORS)} AS color
FROM (SELECT city, latitude, longitude, avg(pred_pm25) AS weight FROM ({_SCORED}) GROUP BY ALL)"""

PM25_MAP_MARKERS = f"""
SELECT city, latitude, longitude, 12 AS radius, color,
    printf('<b>%s</b><br>PM2.5: %.1f<br>AQI: %s', city, weight, aqi_category) AS popup
FROM ({PM25_HEAT_FEED})"""

AQI_SUMMARY = f"SELECT {summary_stats_sql('aqi')} FROM ({_SCORED})"

PREDICTION_ERROR_HISTOGRAM = f"""
WITH errors AS (SELECT pred_error FROM ({_SCORED}) WHERE pred_error IS NOT NULL),
span AS (
    SELECT if(min(pred_error) = max(pred_error), 0.5, 0) AS margin,
        min(pred_error) - margin AS low, max(pred_error) + margin AS high
    FROM errors HAVING count(*) > 0),
bins AS (
    SELECT bin_no, low + bin_no * ((high - low) / 30) AS lower_edge,
        if(bin_no = 29, high, low + (bin_no + 1) * ((high - low) / 30)) AS upper_edge
    FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM span))
SELECT bins.*, count(pred_error) AS city_months
FROM bins LEFT JOIN errors ON pred_error >= lower_edge AND (pred_error < upper_edge OR bin_no = 29) GROUP BY ALL"""

PREDICTION_METRICS = f"""
SELECT count(*) AS n,
    CASE WHEN count(DISTINCT pm25) > 1 THEN 1 - sum(pow(pred_error, 2)) / sum(pow(deviation, 2)) END AS r2,
    avg(abs(pred_error)) AS mae, sqrt(avg(pow(pred_error, 2))) AS rmse
FROM (SELECT *, pm25 - avg(pm25) OVER () AS deviation FROM ({_SCORED}) WHERE pm25 IS NOT NULL)"""

RESIDUAL_FEED = f"""
SELECT city, month_no, pm25, pred_pm25, pm25 - pred_pm25 AS residual,
    min(pm25) OVER () AS line_start, max(pm25) OVER () AS line_end
FROM ({_SCORED}) WHERE pm25 IS NOT NULL"""

AQI_WITH_FEATURES = f"""
    SELECT features.*, scored.* EXCLUDE (city, month_no, pm25)
    FROM ({MONTHLY_DATABASE}) AS features JOIN ({SAVED_NET_AQI}) AS scored USING (city, month_no)"""
